"""Jobs over a data folder: each reads its table, runs one operator and returns a
compact digest of what the operator found. `<root>/<name>.parquet` holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import (alignment, byte_bpe, collocations, language, line_dedup, minhash, mixing, nearest, quality,
                          secret_scan, token_store, url_rules, vectors)
from caseflow.llm.storage import written
from caseflow.session import work_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts of the known forms, a digest of their places, and all places."""
    docs = _table(spark, root, "documents")
    model = secret_scan.learn_models(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, model)

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, secret_scan.KNOWN_FORMS), F.sha2(places(F.col("known")), 256).alias("base_sha256"),
                        places(F.array_sort(F.concat("known", "random"))).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with equal labels and a cosine of at least 0.93, grouped."""
    return vectors.near_duplicate_vectors(_table(spark, root, "embeddings"), 0.93)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Defects of each document, and whether it reads like those labelled good."""
    trusted = _table(spark, root, "labels").where("quality = 1")
    return quality.judge(_table(spark, root, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose sets of two-word shingles are at least 80 % alike, grouped."""
    return minhash.near_duplicates(_table(spark, root, "documents"), width=2, percent=80)


def stored_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token shards; return place, length and checksum of each as read back."""
    path = work_path(spark, "tokens")
    token_store.write_shards(_table(spark, root, "documents"), path, token_store.read_definition(tokenizers))
    return token_store.read_documents(spark, path)


#: Sites with a verdict of their own.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used: by the rule for its site, or by unwanted words in its host."""
    rules = [url_rules.site_rule(site, verdict) for site, verdict in SITE_RULES.items()]
    rules += map(url_rules.word_rule, url_rules.UNWANTED_WORDS)
    found = url_rules.judge_urls(_table(spark, root, "pages"), rules)
    own = F.when(F.col("rule").isin(*SITE_RULES), F.col("rule"))
    return found.select("page_id", "host", "path", own.alias("rule"), "verdict", F.col("rule").alias("decided_by"))


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with every passage removed that an earlier document has."""
    return line_dedup.remove_shared_passages(_table(spark, root, "documents").select("doc_id", "text"))


def byte_token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and of the bytes decoded from them."""
    encoded = byte_bpe.encode_documents(_table(spark, root, "documents"), byte_bpe.read_ranks(tokenizers))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources by weights 5, 2, 1 takes from each document."""
    docs = _table(spark, root, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(docs, F.col("size")).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; a third of the documents is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language.learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predicted_language("text", profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def token_links(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model overlap in each document, and how
    many documents share these overlaps."""
    pair = alignment.read_tokenizers(tokenizers)
    aligned = alignment.align_documents(_table(spark, root, "documents"), pair)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    counts = alignment.link_counts(aligned, alignment.size_of_b(pair))
    return alignment.with_link_support(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding, among all."""
    index = nearest.build_index(_table(spark, root, "embeddings"))
    return nearest.nearest(index, index.where("vec_id % 50 = 0"), 5)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"), least=30)
