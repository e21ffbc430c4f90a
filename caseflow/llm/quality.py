"""Quality rules: countable defects of a text, and how much it reads like trusted text.

Two multinomials over hashed byte n-grams are counted, one of trusted documents and one of
the whole corpus. A document's score is the mean log-likelihood ratio of its n-grams. A
score below the threshold means that the text is less typical of trusted documents than of
the corpus at large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import is_space, line_table, mix, per_text, text_chunks, word_hashes

#: N-grams have four bytes and fall into 2**18 buckets.
BUCKET_BITS = 18

#: Trusted documents whose ids are gathered to learn from, at most.
TRUSTED_DOCS = 20_000

#: Characters that count as symbols, and the least number of words.
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True

FINDINGS = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, score double")


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket at each byte, whether an n-gram of one text starts there)."""
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    grams = wide[:-3] | (wide[1:-2] << 8) | (wide[2:-1] << 16) | (wide[3:] << 24)
    inside = np.ones(len(data), bool)
    for back in (1, 2, 3):
        ends = offsets[1:] - back
        inside[ends[ends >= offsets[:-1]]] = False
    return ((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), inside


def learn_ratio(docs: DataFrame, trusted: DataFrame, limit: int = TRUSTED_DOCS) -> np.ndarray:
    """The log-likelihood ratio of each bucket, trusted documents over all of `docs`.

    docs: doc_id and text. trusted: doc_id of trusted documents; if there are more than
    `limit`, those whose ids hash lowest are used. All documents count for the corpus. One is
    added to every bucket's count. Without trusted documents all ratios are 0."""
    sample = trusted.select("doc_id").where("doc_id is not null").distinct()
    ids = np.array([r[0] for r in sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).collect()], np.int64)
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size), np.int64)
        for batch in batches:
            chosen = np.isin(batch.column(0).fill_null(-1).to_numpy(), ids) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            for first, data, offsets in text_chunks(batch.column(1)):
                buckets, inside = _buckets(data, offsets)
                totals[0] += np.bincount(buckets[inside], minlength=size)
                inside &= np.repeat(chosen[first:first + len(offsets) - 1], np.diff(offsets))
                totals[1] += np.bincount(buckets[inside], minlength=size)
        found = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(t[found]) for t in totals)], ["bucket", "n", "n_trusted"])

    rows = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(count, "bucket bigint, n bigint, n_trusted bigint")
            .groupBy("bucket").agg(F.sum("n"), F.sum("n_trusted")).collect())
    counts = np.ones((2, size))
    for bucket, n, n_trusted in rows:
        counts[:, bucket] += n, n_trusted
    if not len(ids):
        return np.zeros(size, np.float32)
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0]).astype(np.float32)


def _repeated_words(hashes: np.ndarray) -> int:
    """Words of one text that lie in a 3-word window found twice or more."""
    if len(hashes) < 4:
        return 0
    base = np.uint64(0x9E3779B97F4A7C15)
    windows = mix(mix(hashes[:-2] * base + hashes[1:-1]) * base + hashes[2:])
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(hashes), bool)
    for at in (order[1:][same], order[:-1][same]):
        covered[at] = covered[at + 1] = covered[at + 2] = True
    return int(covered.sum())


def measure(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """The findings for every whole text; see FINDINGS for the columns.

    word_chars: characters in words. n_symbols: characters of SYMBOLS. n_dup_lines: lines with
    a word that equal an earlier line. n_repeat_words: words in 3-word windows that occur twice
    or more. score: the mean log ratio of the text's n-grams, 0 for less than four bytes. A null
    text counts as empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                hashes, firsts = word_hashes(data, offsets)
                lines, words, ends = line_table(data, offsets)
                repeats, copies = np.zeros(n, np.int64), np.zeros(n, np.int64)
                for i in range(n):
                    repeats[i] = _repeated_words(hashes[firsts[i]:firsts[i + 1]])
                    own = lines[ends[i]:ends[i + 1]][words[ends[i]:ends[i + 1]] > 0]
                    copies[i] = len(own) - len(np.unique(own)) if len(own) > 1 else 0
                buckets, inside = _buckets(data, offsets)
                values = np.where(inside, ratio[buckets], np.float32(0)).astype(np.float64)
                sums = np.diff(np.concatenate([[0.0], np.cumsum(values)])[offsets])
                letters = ~is_space(data) & ((data & 0xC0) != 0x80)
                score = np.round(sums / np.maximum(1, per_text(inside, offsets)), 9)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), *map(pa.array, (
                        np.diff(firsts), per_text(letters, offsets), per_text(_IS_SYMBOL[data], offsets), copies, repeats, score))],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(scan, FINDINGS)


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = 0.0) -> DataFrame:
    """`measure`, with base_failed and kept.

    base_failed: fewer than 50 words, or over half of the words repeat. kept: not base_failed,
    and a score of `threshold` or more."""
    found = measure(docs, learn_ratio(docs, trusted))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
