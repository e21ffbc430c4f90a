"""Single stages of the corpus pipeline, on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
from caseflow.llm import mixing


def test_source_mix_cuts_no_text(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCS", 10)
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{i}" for _ in range(rng.randrange(1, 200))), f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in mixed} <= {(i, text) for i, text, _ in rows}
    targets = {r.source: r.target for r in mixing.mix_sources(docs, mixing.word_count("text")).collect()}
    for source, target in targets.items():
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == source) - target) <= 200 + mixing.BLOCK_WORDS


def test_texts_in_an_unknown_script_are_dropped(spark):
    rows = [(1, "some plain words", "en"), (2, "ქართული ენა", None), (3, "words", None), (4, "12", None), (5, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 3}


def test_source_mix_keeps_columns_of_any_name(spark):
    names = ["quota", "shards", "shard", "shard_size", "source_key", "_size", "_row", "_draw", "document", "copy", "taken", "left", "blocks", "weight"]
    rows = [(i, f"one two w{i}", f"s{i % 2}", *[i] * len(names)) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert mixed and {tuple(r) for r in mixed} <= set(rows)
    assert {r.quota for r in mixing.mix_sources(docs, mixing.word_count("text")).collect()} == set(range(40))


def test_a_few_words_are_mixed_too(spark):
    docs = spark.createDataFrame([(1, "one two", "a"), (2, "three", "b")], "doc_id bigint, text string, source string")
    assert sum(r.taken for r in mixing.mix_sources(docs, mixing.word_count("text")).collect()) == 3


def test_exact_copies_and_edited_ones_lose_what_they_share(spark):
    """Copies of a whole text go, however often it is copied; short texts stay."""
    from caseflow.llm import line_dedup

    whole = "\n" + " ".join(f"w{i}" for i in range(90)) + "\n\nlast line of it\n"
    rows = [(5, whole), (5, whole), (6, whole), (7, whole), (8, "new start\n" + whole), (1, "too short to go"), (2, "too short to go"), (9, None)]
    found = line_dedup.remove_shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in found if r.text is not None) == [
        (1, "too short to go", 0), (2, "too short to go", 0), (5, whole, 0), (5, whole, 0), (6, "", 5), (7, "", 5), (8, "new start", 5)]


def test_languages_are_learned_from_few_texts_at_a_time(spark):
    """Gathering profiles hands texts to Python in small batches, as writing does."""
    from pyspark.sql import functions as F

    from caseflow.llm import language

    def first_rows(batches):
        for batch in batches:
            assert batch.nbytes < 4 << 20
            yield batch.slice(0, 1).select(["lang", "gram", "place"])

    texts = spark.range(9000, numPartitions=1).select(
        F.lit("de").alias("lang"), F.col("id").alias("gram"), F.lit(0).cast("bigint").alias("place"), F.repeat(F.lit("wort "), 2000).alias("text"))
    language.predicted_language("text", texts.mapInArrow(first_rows, "lang string, gram bigint, place bigint"))


def test_passages_are_taken_out_once(spark):
    """Dropping emptied documents doesn't run the removal a second time, in Python workers of its own."""
    docs = spark.createDataFrame([(1, "some words", "en")], "doc_id bigint, text string, lang string")
    plan = corpus_pipeline.drop_shared_passages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
