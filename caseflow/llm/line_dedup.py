"""Removal of passages that a document shares with an earlier one.

Every line of some length, or run of shorter lines that reaches it, points to the earliest
document that has it. A document is aligned with each of these by patience diff, and the common blocks
are deleted from the later one, so that each passage stays where it first occurs.

A long passage is also found where it begins or ends inside a line. Every run of
`PASSAGE_WORDS` words has a mark, the least hash of the short runs in it. Equal runs have equal
marks, so that only runs whose mark occurs in several documents are compared, by their hashes.

Texts that an earlier document has word for word go first, and take no part in any of this.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.hash_filter import filter_of, may_hold
from caseflow.llm.storage import written
from caseflow.llm.words import WORD, line_table, run_hashes, text_chunks, word_hashes

#: A common block goes if it has this many words; lines that reach it together find partners.
MIN_WORDS = 8

#: A common run of this many words goes wherever it begins and ends. Shorter ones inside
#: lines are often mere phrases.
PASSAGE_WORDS = 50

#: Bytes of text that a task looks at once; it needs some eighty times as much memory.
CHUNK_BYTES = 1 << 17

_WORD = re.compile(WORD)
_LINES = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("lines", pa.list_(pa.int64())),
                    ("words", pa.list_(pa.int32())), ("keys", pa.list_(pa.int64())), ("marks", pa.list_(pa.int64()))])
_RUNS = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("place", pa.int32()), ("run", pa.int64())])


def line_runs(words: np.ndarray, firsts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest runs [start, end) of lines with `min_words` words that begin or that end at each line.

    words: of each line; firsts: each text's first line, and the end. No run leaves its text. Together
    they cover every block of lines with as many words."""
    total = np.concatenate([[0], np.cumsum(words)])
    at = np.arange(len(words))
    text_start, text_end = (np.repeat(x, np.diff(firsts)) for x in (firsts[:-1], firsts[1:]))
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    onward, back = ends <= text_end, starts >= text_start
    back &= ends[starts] != at + 1
    return np.concatenate([at[onward], starts[back]]), np.concatenate([ends[onward], at[back] + 1])


def _passage_runs(data: np.ndarray, offsets: np.ndarray, size: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, and for each run of `size` words in a text: the text, the run's first word, its mark).

    First words are counted over all texts."""
    hashes, firsts = word_hashes(data, offsets)
    counts = np.maximum(np.diff(firsts) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text)) + np.repeat(firsts[:-1] - np.cumsum(counts) + counts, counts)
    if not len(at):
        return hashes, text, at, np.zeros(0, np.uint64)
    short = (size + 1) // 2
    starts = np.arange(len(hashes) - short + 1)
    least, width, wanted = run_hashes(hashes, starts, starts + short), 1, size - short + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return hashes, text, at, least[at]


def _read_lines(min_words: int, passage_words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(2), CHUNK_BYTES):
                n = len(offsets) - 1
                hashes, words, ends = line_table(data, offsets)
                first_line, last_line = line_runs(words, ends, min_words)
                worded = (words[first_line] > 0) & (words[last_line - 1] > 0)
                order = np.argsort(first_line[worded], kind="stable")
                first_line, last_line = first_line[worded][order], last_line[worded][order]
                keys = run_hashes(hashes, first_line, last_line)
                key_ends = pa.array(np.searchsorted(first_line, ends), pa.int32())
                ends = pa.array(ends, pa.int32())
                _, text, _, marks = _passage_runs(data, offsets, passage_words)
                new = np.ones(len(marks), bool)
                new[1:] = (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])
                mark_ends = pa.array(np.searchsorted(text[new], np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), batch.column(1).slice(first, n),
                     pa.ListArray.from_arrays(ends, hashes.view(np.int64)), pa.ListArray.from_arrays(ends, words.astype(np.int32)),
                     pa.ListArray.from_arrays(key_ends, keys.view(np.int64)),
                     pa.ListArray.from_arrays(mark_ends, marks[new].view(np.int64))], schema=_LINES)

    return read


def _read_runs(shared: Broadcast, passage_words: int):
    """The runs of all texts whose mark may be a shared one."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_ids = (batch.column(i).to_numpy() for i in (0, 1))
            for first, data, offsets in text_chunks(batch.column(2), CHUNK_BYTES):
                hashes, text, at, marks = _passage_runs(data, offsets, passage_words)
                starts = np.searchsorted(text, np.arange(len(offsets)))
                keep = may_hold(shared.value, marks)
                place = (at - at[starts[text]])[keep]
                text, at = text[keep], at[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + text]), pa.array(text_ids[first + text]), pa.array(place, pa.int32()),
                     pa.array(run_hashes(hashes, at, at + passage_words).view(np.int64))], schema=_RUNS)

    return read


def _increasing(places: list[int]) -> list[int]:
    """Positions of a longest increasing run of values, by patience sorting."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for i, x in enumerate(places):
        k = bisect_left(tops, x)
        tops[k:k + 1], at[k:k + 1] = [x], [i]
        before.append(at[k - 1] if k else -1)
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def patience_pairs(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions (i, j) with a[i] == b[j], in increasing order.

    Lines that occur once on both sides are anchors; their longest increasing run is
    kept, and the gaps between them are aligned in the same way after common lines at
    their ends are matched."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        count_a, count_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: j for j, x in enumerate(b[b0:b1], b0) if count_b[x] == 1}
        once = [i for i in range(a0, a1) if count_a[a[i]] == 1 and a[i] in place]
        anchors = [(once[k], place[a[once[k]]]) for k in _increasing([place[a[i]] for i in once])]
        if anchors:
            for (i, j), (k, m) in zip([(a0, b0), *anchors], [*anchors, (a1, b1)], strict=True):
                todo.append((i, k, j, m))
    return sorted(set(pairs))


def common_blocks(a: list[int], words: list[int], b: list[int], min_words: int) -> list[tuple[int, int]]:
    """Blocks [start, end) of `a` that `b` has too, with `min_words` words or more.

    Alignment finds the blocks that come in the same order. One that has moved, that `a`
    repeats, or that alignment broke up at a common line, is then looked up by its runs of lines."""
    match = [-1] * len(a)
    for i, j in patience_pairs(a, b):
        match[i] = j
    gone, start = np.zeros(len(a) + 2, bool), 0
    for i in range(1, len(a) + 1):
        if i == len(a) or match[i] < 0 or match[i] != match[i - 1] + 1:
            if match[start] >= 0 and sum(words[start:i]) >= min_words:
                gone[start + 1:i + 1] = True
            start = i
    known = set(b)
    if any(x in known and not g for x, g in zip(a, gone[1:-1].tolist(), strict=True)):
        count = dict(zip(a, words, strict=True))
        (starts, ends, runs), (_, _, others) = (
            (*(at := line_runs(np.array(n), np.array([0, len(n)]), min_words)), run_hashes(np.array(x, np.int64).view(np.uint64), *at))
            for x, n in ((a, words), (b, [count.get(x, min_words) for x in b])))
        for k in np.flatnonzero(np.isin(runs, others)).tolist():
            gone[starts[k] + 1:ends[k] + 1] = True
    edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
    return list(zip(edges[::2], edges[1::2], strict=True))


def _align(min_words: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_ids, starts, ends = [], [], [], []
            for row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                for start, end in common_blocks(row[2], row[3], row[4], min_words):
                    ids.append(row[0])
                    text_ids.append(row[1])
                    starts.append(start)
                    ends.append(end)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (ids, text_ids)), *(pa.array(x, pa.int32()) for x in (starts, ends))],
                ["doc_id", "text_id", "first", "last"])

    return align


def _without_words(line: str, words: list[tuple[int, int]], gone: list[bool]) -> str:
    """The line without some of its words and the space after them, or before them at its end."""
    out, at = [], 0
    for i, (start, end) in enumerate(words):
        if gone[i] and not (i and gone[i - 1]):
            last = next((k for k in range(i, len(words)) if not gone[k]), None)
            out.append(line[at:start if last is not None or not i else words[i - 1][1]])
            at = words[-1][1] if last is None else words[last][0]
    return "".join(out) + line[at:]


def without_passages(text: str, blocks: list[tuple[int, int]], runs: list[int], passage_words: int) -> tuple[str, int]:
    """The text without blocks of lines [start, end) and runs of words, and how many lines went.

    runs: the first word of each. A line that loses all its words goes too."""
    lines = text.split("\n")
    whole = np.zeros(len(lines), bool)
    for start, end in blocks:
        whole[start:end] = True
    if not len(runs):
        left = [x for x, gone in zip(lines, whole.tolist(), strict=True) if not gone]
        return "\n".join(left), len(lines) - len(left)
    edges = np.zeros(max(runs) + passage_words + 1, np.int64)
    edges[runs] += 1
    edges[np.add(runs, passage_words)] -= 1
    covered = (np.cumsum(edges) > 0).tolist()
    left, first = [], 0
    for line, gone in zip(lines, whole.tolist(), strict=True):
        words = [m.span() for m in _WORD.finditer(line)]
        lost = covered[first:first + len(words)]
        lost += [False] * (len(words) - len(lost))
        first += len(words)
        if not gone and not (words and all(lost)):
            left.append(_without_words(line, words, lost) if any(lost) else line)
    return "\n".join(left), len(lines) - len(left)


def _shared(keys: DataFrame, key: str) -> DataFrame:
    """(key, owner) of the keys that several documents have; the owner is the earliest."""
    return (keys.groupBy(key).agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"))
            .where("latest > owner").select(key, "owner"))


def _later_copies(texts: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_id) of the texts that an earlier document has word for word, if they have `min_words` words."""
    space = WORD.replace("^", "")[:-1]
    long = texts.where(F.col("text").rlike(f"^{space}*(?:{WORD}{space}+){{{min_words - 1}}}{WORD}"))
    named = long.select("doc_id", "text_id", F.xxhash64(F.lit(1), "text").alias("check"))
    first = named.groupBy("text_id", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    return written(named.join(first, ["text_id", "check"]).where("doc_id > first").select("doc_id", "text_id").distinct(), "copies")


def _repeated_runs(texts: DataFrame, lines: DataFrame, copies: DataFrame, passage_words: int) -> DataFrame:
    """(doc_id, text_id, runs): first words of the runs of `passage_words` words that an earlier document has."""
    marks = _shared(lines.select("doc_id", F.explode("marks").alias("mark")), "mark")
    shared = filter_of(written(marks.select("mark"), "marks"))
    runs = texts.mapInArrow(_read_runs(shared, passage_words), "doc_id bigint, text_id bigint, place int, run bigint")
    runs = written(runs.join(copies, ["doc_id", "text_id"], "left_anti"), "runs")
    return (runs.join(_shared(runs, "run"), "run").where("doc_id > owner")
            .groupBy("doc_id", "text_id").agg(F.collect_set("place").alias("_runs")))


def _remover(passage_words: int):
    """The UDF that takes passages out. It counts as nondeterministic, or Spark would run it again, in further
    Python workers, for each condition on its result."""
    @F.pandas_udf("text string, lines bigint")
    def remove(texts: pd.Series, blocks: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if text is None else
                without_passages(text, [] if b is None else np.reshape(b, (-1, 2)).tolist(), [] if r is None else r, passage_words)
                for text, b, r in zip(texts, blocks, runs, strict=True)]
        return pd.DataFrame(rows, columns=["text", "lines"])

    return remove.asNondeterministic()


def remove_shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents without the passages that an earlier document has.

    docs: doc_id, text and any other columns, which stay as they are. Earlier means a
    smaller doc_id. A passage is a block of whole lines (separated by U+000A) with
    `min_words` words or more in all, or any run of `passage_words` words or more, whatever
    space is between them. Adds removed_lines (bigint), the lines of which nothing is left; a
    column of that name is replaced. A document that is all repeats keeps its row with an empty
    text. Null and empty texts, and rows without doc_id, stay unchanged; rows that repeat a doc_id
    are one document and don't shorten each other."""
    docs = docs.drop("removed_lines")
    text_id = F.xxhash64(F.col("text").cast("string"))
    texts = (docs.where("doc_id is not null and text is not null")
             .select(F.col("doc_id").cast("bigint"), text_id.alias("text_id"), F.col("text").cast("string")))
    copies = _later_copies(texts, min_words)
    lines = written(texts.mapInArrow(_read_lines(min_words, passage_words), "doc_id bigint, text_id bigint, lines array<bigint>, "
                                                                 "words array<int>, keys array<bigint>, marks array<bigint>")
                    .join(copies, ["doc_id", "text_id"], "left_anti"), "lines")
    keys = lines.select("doc_id", F.explode("keys").alias("key"))
    pairs = keys.join(_shared(keys, "key"), "key").where("doc_id > owner").select("doc_id", "owner").distinct()
    blocks = (pairs.join(lines.select("doc_id", "text_id", "lines", "words"), "doc_id")
              .join(lines.select(F.col("doc_id").alias("owner"), F.col("lines").alias("others")), "owner")
              .select("doc_id", "text_id", "lines", "words", "others")
              .mapInArrow(_align(min_words), "doc_id bigint, text_id bigint, first int, last int"))
    blocks = blocks.groupBy("doc_id", "text_id").agg(F.flatten(F.collect_set(F.array("first", "last"))).alias("_blocks"))
    removed = blocks.join(_repeated_runs(texts, lines, copies, passage_words), ["doc_id", "text_id"], "full")
    removed = (removed.withColumn("_copy", F.lit(False)).unionByName(copies.withColumn("_copy", F.lit(True)), allowMissingColumns=True)
               .withColumnsRenamed({"doc_id": "_doc_id", "text_id": "_text_id"}))

    out = docs.join(removed, (F.col("doc_id") == F.col("_doc_id")) & (text_id == F.col("_text_id")), "left")
    text, copy, changed = F.col("text").cast("string"), F.col("_copy"), F.col("_doc_id").isNotNull()
    out = out.withColumn("_left", _remover(passage_words)(F.when(~copy, text), "_blocks", "_runs"))
    return out.select(
        *(F.when(copy, "").when(changed, F.col("_left.text")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`")
          for c in docs.columns),
        F.when(copy, F.size(F.split(text, "\n", -1))).when(changed, F.col("_left.lines")).otherwise(0).cast("bigint").alias("removed_lines"))
