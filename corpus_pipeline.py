"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept, as Parquet, and returns a
table with the same columns; the last returns token ids. `run` writes the table of each
stage to the shared work folder, so that a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import byte_bpe, language, line_dedup, minhash, mixing
from caseflow.llm.storage import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language: those that are null, have no letter, or share no n-gram with any profile.

    Profiles are learned from the documents' own language labels. Rows are otherwise
    unchanged; without any label nothing can be told, and only letterless texts go."""
    profiles = written(language.learn_profiles(docs), "profiles")
    found = language.predicted_language("text", profiles)["score"] > 0
    known = found if profiles.head(1) else F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.where(known)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete passages that an earlier document has; drop documents that had nothing else."""
    out = line_dedup.remove_shared_passages(docs)
    out = out.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _counted(out.select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat a doc_id one stays. Rows without doc_id all stay. The ids that go are written
    first: while they are few, Spark sends them to the texts and no text is shuffled."""
    dropped = written(minhash.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), "dropped")
    repeated = written(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("_rows"))
                       .where("_rows > 1").select("doc_id"), "repeated")
    left = docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
    once = left.join(repeated, left["doc_id"] == repeated["doc_id"], "left_anti")
    return once.union(left.join(repeated, left["doc_id"] == repeated["doc_id"], "left_semi").dropDuplicates(["doc_id"]))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents until the sources have about their target weights. No text is cut."""
    return _counted(mixing.mixed_documents(docs, whole=True))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, n_tokens, ids): byte-level BPE ids that decode to the text they came from."""
    encoded = byte_bpe.encode_documents(docs, byte_bpe.read_ranks())
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids",
                          F.sha2("decoded", 256).alias("text_sha256"))


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with n_chars, if they have it, set to the length of the text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(length))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_shared_passages),
    ("MinHash near-dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte BPE", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to `<root>/documents.parquet`."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
