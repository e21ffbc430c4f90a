"""Phrases whose words occur together far more often than apart.

Counting every phrase of a corpus would take a counter for each, and most occur once. So phrases
are found in two steps. First, Misra-Gries summaries of phrase hashes, one for each hash partition:
tasks summarise their texts, and the summaries of a partition are merged. A summary that holds more
counters than the partition's phrases divided by the least frequency loses no phrase of that
frequency, only rarer ones. Then a second pass over the tasks' summaries counts the phrases that are
left exactly. With each comes the mark of one text that has it, so that a last pass over the texts
spells out every phrase about once, not once for each task.

A phrase of three or four words is frequent only if its pairs of neighbours are, so longer phrases
are summarised after the shorter ones, and only where those are left.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.hash_filter import filter_of, may_hold
from caseflow.llm.storage import written
from caseflow.llm.words import mix, run_hashes, text_chunks

#: Phrases have at most this many words.
LONGEST = 4

#: Phrases of a hash partition at most, about. It needs this many counters divided by the least frequency.
PARTITION_PHRASES = 1 << 26

#: A task hands on its summaries or counts once they hold this many phrases.
HELD = 1 << 20

#: Bytes of text that a task looks at once.
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_COUNTER = np.dtype([("hash", np.uint64), ("count", np.int32), ("text", np.uint32)])
_GAP, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_GAP[[0x20, 0x09]] = True
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


class _Words:
    """The words of some texts: where they begin and end, their hashes, and which belong to one piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> None:
        inside = ~(_GAP | _BREAK)[data]
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = True
        first = inside & edges[:-1]
        first[1:] |= inside[1:] & ~inside[:-1]
        last = inside & edges[1:]
        last[:-1] |= inside[:-1] & ~inside[1:]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        self.piece = np.cumsum(_BREAK[data])[self.starts] + self.text
        self.hashes = run_hashes(_BYTE_VALUE[data], self.starts, self.ends)
        self.language = languages[self.text]
        edges = np.searchsorted(self.text, np.arange(len(offsets)))
        #: For each word, a number made from all words of its text.
        self.text_mark = (run_hashes(self.hashes, edges[:-1], edges[1:]) >> np.uint64(32)).astype(np.uint32)[self.text]

        self._phrases: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._dropped: dict[int, np.ndarray] = {}

    def phrases(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash of each phrase of `width` words, its first word)."""
        if width not in self._phrases:
            count = max(0, len(self.starts) - width + 1)
            at = np.flatnonzero(self.piece[:count] == self.piece[width - 1:width - 1 + count])
            hashes = self.language[at]
            for i in range(width):
                hashes = mix(hashes * _BASE + self.hashes[at + i])
            self._phrases[width] = hashes, at
        return self._phrases[width]

    def left(self, width: int, known: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The phrases of which all parts, of every width with a filter, are left."""
        hashes, at = self.phrases(width)
        for part in known:
            if part > width:
                continue
            if part not in self._dropped:
                parts, first = self.phrases(part)
                dropped = np.zeros(len(self.starts) + 1, np.int64)
                dropped[first[~may_hold(known[part], parts)] + 1] = 1
                self._dropped[part] = np.cumsum(dropped)
            before = self._dropped[part]
            kept = before[at + width - part + 1] == before[at]
            hashes, at = hashes[kept], at[kept]
        return hashes, at


def _language_hashes(names: pa.Array) -> np.ndarray:
    """A 64-bit number for each row's language."""
    coded = names.dictionary_encode()
    values = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest()) for v in coded.dictionary.to_pylist()]
    return np.array(values, np.uint64)[coded.indices.to_numpy()]


def _word_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, np.ndarray, pa.Array]]:
    """(words, text bytes, languages) of the texts of all batches, a chunk at a time."""
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
            names = batch.column(0).slice(first, len(offsets) - 1)
            yield _Words(data, offsets, _language_hashes(names)), data, names


def _merged(hashes: np.ndarray, counts: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct hash with the sum of its counts, and one of its values in each other array."""
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts, *(x[order[first]] for x in others)


def _summaries(widths: tuple[int, ...], known, parts: int):
    """Misra-Gries summaries of the phrases in one task's texts, one for each hash partition.

    They hold a counter for every phrase: a task reads a small part of the corpus, so its phrases are
    fewer than the counters that the whole partition may have."""
    def handed_on(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        merged, sums, texts = _merged(*map(np.concatenate, zip(*held, strict=True)))
        part = (merged >> np.uint64(40)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        columns = merged[order].view(np.int64), sums[order].astype(np.int32), texts[order].view(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x)) for x in columns]
        summaries = pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), *lists], ["part", "hashes", "counts", "texts"])
        return summaries.filter(pa.array(np.diff(edges) > 0))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {width: bits.value for width, bits in known.items()}
        held: list[tuple[np.ndarray, ...]] = []
        for words, _, _ in _word_tables(batches):
            hashes, at = map(np.concatenate, zip(*(words.left(w, filters) for w in widths), strict=True))
            found, sample, times = np.unique(hashes, return_index=True, return_counts=True)
            held.append((found, times, words.text_mark[at[sample]]))
            if sum(len(x[0]) for x in held) >= HELD:
                yield handed_on(held)
                held = []
        if held:
            yield handed_on(held)

    return summarise


class Summary:
    """A Misra-Gries summary: counters for hashes, of which none is lost that occurs `least` times.

    Beyond its capacity, all counters lose what the first one too many has, and those at 0 go. A
    counter loses less than `least` in all, for which a capacity of the phrases divided by `least` is
    enough; should a partition hold more phrases than expected, the summary grows instead."""

    def __init__(self, least: int, capacity: int) -> None:
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.capacity, self._may_lose = capacity, least - 1

    def merge(self, hashes: list[np.ndarray], counts: list[np.ndarray]) -> None:
        """Take in the counters of other summaries."""
        self.hashes, self.counts = _merged(np.concatenate([self.hashes, *hashes]), np.concatenate([self.counts, *counts]))
        extra = len(self.counts) - self.capacity
        if extra > 0:
            loss = min(self._may_lose, int(np.partition(self.counts, extra - 1)[extra - 1]))
            self._may_lose -= loss
            left = self.counts > loss
            self.hashes, self.counts = self.hashes[left], self.counts[left] - loss

    def frequent(self) -> np.ndarray:
        """The hashes that may occur `least` times: the others stay below, also with all that their counters lost."""
        return self.hashes[self.counts > self._may_lose]


def _places(hashes: np.ndarray, texts: np.ndarray) -> list[np.ndarray]:
    """Two numbers for each phrase in a text with this mark."""
    first = mix(hashes + texts * _BASE)
    return [first, mix(first + _BASE)]


def _merge(least: int):
    """Merge the summaries of each hash partition; return the phrases that occur `least` times, with exact counts.

    The summaries are kept in a temporary file meanwhile, and read again for the phrases that are left."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, Summary] = {}
        waiting: dict[int, list[np.ndarray]] = {}
        blocks: dict[int, list[tuple[int, int]]] = {}

        def settle(part: int) -> None:
            summary = merged.setdefault(part, Summary(least, PARTITION_PHRASES // least + 1))
            counters = waiting.pop(part)
            summary.merge([c["hash"] for c in counters], [c["count"].astype(np.int64) for c in counters])

        with TemporaryFile() as file:
            for batch in batches:
                for part, *lists in zip(batch.column(0).to_pylist(), *batch.columns[1:], strict=True):
                    counters = np.empty(len(lists[0]), _COUNTER)
                    for name, values in zip(_COUNTER.names, lists, strict=True):
                        counters[name] = values.values.to_numpy().view(_COUNTER[name])
                    blocks.setdefault(part, []).append((file.tell(), counters.nbytes))
                    file.write(counters.tobytes())
                    waiting.setdefault(part, []).append(counters)
                    if sum(map(len, waiting[part])) >= HELD:
                        settle(part)
            for part in list(waiting):
                settle(part)
            for part, summary in merged.items():
                left = summary.frequent()
                times, texts = np.zeros(len(left), np.int64), np.zeros(len(left), np.uint32)
                for start, size in blocks[part] if len(left) else []:
                    file.seek(start)
                    counters = np.frombuffer(file.read(size), _COUNTER)
                    at = np.minimum(np.searchsorted(left, counters["hash"]), len(left) - 1)
                    found = left[at] == counters["hash"]
                    times[at[found]] += counters["count"][found]
                    texts[at[found]] = counters["text"][found]
                often = times >= least
                left, times, places = left[often], times[often], np.stack(_places(left[often], texts[often]), axis=1)
                for i in range(0, len(left), HELD):
                    some = slice(i, i + HELD)
                    ends = np.arange(0, 2 * len(left[some]) + 1, 2, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(left[some].view(np.int64)), pa.array(times[some]),
                         pa.ListArray.from_arrays(ends, places[some].reshape(-1).view(np.int64))], ["hash", "times", "places"])

    return merge


def _speller(wanted: Broadcast):
    """The phrases that are wanted from one task's texts, and the number of all words of a language as phrase ''."""
    def rows(found: dict[int, tuple[str, bytes]]) -> pa.RecordBatch:
        langs, phrases = zip(*found.values(), strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.fromiter(found, np.uint64, len(found)).view(np.int64)), pa.array(langs), pa.array([p.decode() for p in phrases]),
             pa.nulls(len(found), pa.int64())], ["hash", "lang", "phrase", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[str, bytes]] = {}
        totals: Counter = Counter()
        for words, data, names in _word_tables(batches):
            names, raw = names.to_pylist(), data.tobytes().lower()
            for lang, n in zip(names, np.bincount(words.text, minlength=len(names)).tolist(), strict=True):
                totals[lang] += n
            for width in range(1, LONGEST + 1):
                hashes, at = words.phrases(width)
                for i in (0, 1):
                    held = may_hold(wanted.value, _places(hashes, words.text_mark[at])[i])
                    hashes, at = hashes[held], at[held]
                hashes, sample = np.unique(hashes, return_index=True)
                at = at[sample]
                for key, a, b, text in zip(hashes.tolist(), words.starts[at].tolist(), words.ends[at + width - 1].tolist(),
                                           words.text[at].tolist(), strict=True):
                    if key not in found:
                        found[key] = names[text], b" ".join(raw[a:b].split()) if width > 1 else raw[a:b]
            if len(found) >= HELD:
                yield rows(found)
                found = {}
        if found:
            yield rows(found)
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(totals), pa.int64()), pa.array(totals), pa.array([""] * len(totals)), pa.array(totals.values(), pa.int64())],
                ["hash", "lang", "phrase", "n"])

    return spell


def frequent_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """(lang, phrase, times) of every phrase of one to four words that a language has `least` times or more.

    docs: text and lang, other columns are ignored; repeated rows count each. A null text has no words, a
    null lang is `und`. A to Z count as lower case. Phrases don't cross `.,;:!?` or ends of lines; their
    words are separated by spaces or tabs, and returned with one space between them. The row with an
    empty phrase, there for every language, has the number of all its words."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # A word takes two bytes with its gap, so there are at most half as many phrases of each width as bytes.
    parts = -(-size // PARTITION_PHRASES) or 1
    known: dict = {}
    counts = None
    for widths in ((1, 2), (3, 4)):
        summaries = texts.mapInArrow(_summaries(widths, known, parts), "part bigint, hashes array<bigint>, counts array<int>, texts array<int>")
        left = written(summaries.repartition(parts, "part").mapInArrow(_merge(least), "hash bigint, times bigint, places array<bigint>"), "phrases")
        known |= dict.fromkeys(widths, filter_of(left.select("hash")))
        counts = left if counts is None else counts.union(left)
    wanted = filter_of(counts.select(F.explode("places")))
    spelled = written(texts.mapInArrow(_speller(wanted), "hash bigint, lang string, phrase string, n bigint"), "spelled")
    totals = spelled.where("phrase = ''").groupBy("lang", "phrase").agg(F.sum("n").alias("times"))
    phrases = spelled.where("phrase != ''").join(counts.select("hash", "times"), "hash").select("lang", "phrase", "times").distinct()
    return written(phrases.union(totals), "phrase-counts")


def collocations(docs: DataFrame, least: int = 30, absorbed: int = 80, most: int = 2000) -> DataFrame:
    """The `most` best phrases of two to four words in each language.

    docs and `least` as for `frequent_phrases`. A phrase with frequency a is cut behind each word into
    parts with frequencies l and r; its score is the lowest of floor(2,000,000 a / (l + r)), ties going
    to the shorter first part. A phrase inside a longer one that has `absorbed` percent of its frequency
    or more is left out. Returns lang, rank, phrase, a, l, r, n (words of the language) and score, ordered
    by score, then a, then phrase in byte order."""
    counts = frequent_phrases(docs, least)
    phrases = counts.where("phrase != ''").select("lang", "phrase", "times", F.split("phrase", " ", -1).alias("words"))
    width = F.size("words")
    longer = phrases.where(width > 1).select("lang", "phrase", F.col("times").alias("a"), "words")

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = longer.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), width - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"),
                       joined(F.col("k") + 1, width - F.col("k")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        known = phrases.select("lang", F.col("phrase").alias(part), F.col("times").alias(name))
        cuts = cuts.join(known, ["lang", part])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*"))

    inner = longer.where(width > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), width - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), width - F.col("length") + 1)).alias("start"))
    inner = (inner.select("lang", joined(F.col("start"), F.col("length")).alias("phrase"), F.col("a").alias("longer"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    part_of_longer = F.expr(f"cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {absorbed}")
    kept = scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(part_of_longer, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
