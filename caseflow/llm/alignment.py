"""Which tokens of two tokenizers cover the same bytes.

Tokenizer A is byte-level BPE and reads a space and the text; B is a sentencepiece model, which
adds that space itself. Both report where a token ends: A in characters, B in bytes. These places
are exact but for tokens that end inside a character: parts of a character in A and byte tokens in
B. Those are placed by the bytes that they decode to, counted from the last exact place.

Neither tokenizer joins a character to the space behind it, so a text is a row of segments that
can be encoded apart. A task encodes a segment once and remembers it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caseflow.llm.storage import written
from caseflow.llm.words import mix, run_hashes, text_chunks

#: Bytes of text that are aligned at once, and bytes that go to a tokenizer as one text.
BATCH_BYTES, TEXT_BYTES = 1 << 22, 1 << 16

#: A task forgets its segments once it knows more than these.
KNOWN_SEGMENTS = 500_000

#: Link counts that tasks hold at once.
COUNTS_HELD = 4_000_000

_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_SPACE = 0x20


def read_tokenizers(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model"
                    ) -> tuple[str, bytes]:
    """The two tokenizers' files in `folder`, by default the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, a), encoding="utf-8") as first, open(os.path.join(folder, b), "rb") as second:
        return first.read(), second.read()


def byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class _Vocabulary:
    """The bytes of all tokens, end to end."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in tokens])
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return self._data[_ranges(self._starts[ids], self.lengths[ids])]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all ranges, one range after the other."""
    after = np.cumsum(lengths)
    return np.repeat(starts - (after - lengths), lengths) + np.arange(after[-1] if len(after) else 0)


def _refined(ends: np.ndarray, exact: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Token ends, of which those that are not exact follow from decoded lengths since the last exact one."""
    total = np.concatenate([[0], np.cumsum(lengths)])
    last = np.maximum.accumulate(np.where(exact, np.arange(1, len(ends) + 1), 0))
    return np.concatenate([[0], ends])[last] + total[1:] - total[last]


@dataclass
class _Segments:
    """Encoded segments: their counts (tokens of A, tokens of B, groups, links, 1 if a tokenizer changes them),
    groups as text, and the pairs of all links, end to end."""

    counts: np.ndarray
    names: list[str]
    pairs: np.ndarray

    def with_more(self, other: _Segments) -> _Segments:
        return _Segments(np.concatenate([self.counts, other.counts], axis=1), self.names + other.names,
                         np.concatenate([self.pairs, other.pairs]))


class TokenAligner:
    """Encodes texts with both tokenizers and cuts them where tokens of both end."""

    def __init__(self, a: str, b: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a, self._b = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b)
        self._a.encode_special_tokens = True
        byte_of = byte_of_character()
        names = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.a_bytes = _Vocabulary([bytes(byte_of[c] for c in name if c in byte_of) for name in names])
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._is_byte = np.array([self._b.is_byte(i) for i in range(len(pieces))])
        self.b_bytes = _Vocabulary([bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode()
                                    for p, is_byte in zip(pieces, self._is_byte, strict=True)])
        self.size_b = len(pieces)
        self._splits = not any(re.search("[^▁]▁", p) for p in pieces)
        self._names = [f"{i}{mark}" for i in range(max(len(names), len(pieces))) for mark in ",|;"]
        self._forget()

    def _closes(self, data: np.ndarray) -> np.ndarray:
        """Whether a text may be cut behind each byte, if a space follows: the byte ends a visible character."""
        if not self._splits:
            return np.zeros(len(data), bool)
        closes = (data > _SPACE) & (data < 0x7F)
        closes[1:] |= (data[1:] >= 0x80) & (data[1:] < 0xC0) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        return closes

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        """(ids of A, their ends, ids of B, their ends) in the bytes of all texts; each text begins with a space."""
        parts: list[tuple[np.ndarray, ...]] = []
        base = 0
        for text in texts:
            a, b = self._a.encode(text, add_special_tokens=False), self._b.encode(text[1:], return_type="proto")
            size = len(text.encode())
            a_ids = np.array(a.ids, np.int64)
            at = np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(a_ids)).reshape(-1, 2)
            if size > len(text):
                points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                byte_at = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
            else:
                byte_at = np.arange(size + 1)
            whole = np.append(at[1:, 0] >= at[:-1, 1], True)
            a_ends = _refined(byte_at[at[:, 1]], whole, self.a_bytes.lengths[a_ids])
            b_ids, b_ends = np.array([x for p in b.pieces for x in (p.id, p.end)], np.int64).reshape(-1, 2).T
            b_ends = _refined(b_ends + 1, ~self._is_byte[b_ids], self.b_bytes.lengths[b_ids])
            parts.append((a_ids, a_ends + base, b_ids, b_ends + base))
            base += size
        return [np.concatenate(p) for p in zip(*parts, strict=True)]

    def _changed(self, stream: np.ndarray, ids: np.ndarray, ends: np.ndarray, vocabulary: _Vocabulary) -> np.ndarray:
        """Ends of the tokens that don't decode to the bytes they cover."""
        lengths = vocabulary.lengths[ids]
        wrong = np.diff(ends, prepend=0) != lengths
        fits = ~wrong
        differs = stream[_ranges(ends[fits] - lengths[fits], lengths[fits])] != vocabulary.decode(ids[fits])
        owner = np.repeat(np.flatnonzero(fits), lengths[fits])
        wrong[owner[differs]] = True
        return ends[wrong]

    def _learn(self, stream: np.ndarray, limits: np.ndarray, closed: np.ndarray) -> _Segments:
        """Encode new segments, which lie end to end; the closed ones come first.

        The others end in white space, which would run into the next segment: each is a text of its own."""
        together = int(closed.sum())
        last_of_text = np.append(np.diff(limits[:together] // TEXT_BYTES) > 0, True)[:together]
        cuts = np.concatenate([limits[:together][last_of_text], limits[together:]]).tolist()
        raw = stream.tobytes()
        a_ids, a_ends, b_ids, b_ends = self._encode([raw[a:b].decode() for a, b in zip([0, *cuts], cuts, strict=False)])

        # Every end of a token closes the overlap of one token of A with one of B.
        ends_a, ends_b = (np.zeros(len(stream) + 1, bool) for _ in "ab")
        ends_a[a_ends] = ends_b[b_ends] = True
        either, both = ends_a | ends_b, ends_a & ends_b
        places = np.flatnonzero(either) - 1
        pairs = (a_ids[np.minimum(np.cumsum(ends_a)[places], len(a_ids) - 1)] * self.size_b
                 + b_ids[np.minimum(np.cumsum(ends_b)[places], len(b_ids) - 1)])
        changed = np.zeros(len(limits), bool)
        for wrong in (self._changed(stream, a_ids, a_ends, self.a_bytes), self._changed(stream, b_ids, b_ends, self.b_bytes)):
            changed[np.searchsorted(limits, wrong)] = True
        counts = np.stack([np.diff(np.cumsum(x)[limits], prepend=0) for x in (ends_a, ends_b, both, either)] + [changed])
        return _Segments(counts, self._group_names(a_ids, a_ends, b_ids, b_ends, both, counts[0] + counts[1]), pairs)

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """The place of each segment among the known ones, once the new ones are encoded."""
        hashes, sample, which = np.unique(run_hashes(_BYTE_VALUE[data], starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > KNOWN_SEGMENTS:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self._hashes))
        if len(new):
            closed = closes[ends[sample[new]] - 1]
            new, closed = (x[np.argsort(~closed, kind="stable")] for x in (new, closed))
            lengths = (ends - starts)[sample[new]]
            learned = self._learn(data[_ranges(starts[sample[new]], lengths)], np.cumsum(lengths), closed)
            self._known = self._known.with_more(learned)
            self._hashes = np.concatenate([self._hashes, hashes[new]])
        order = np.argsort(self._hashes)
        return order[np.searchsorted(self._hashes, hashes, sorter=order)][which]

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._known = _Segments(np.zeros((5, 0), np.int64), [], np.zeros(0, np.int64))

    def align(self, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        """The alignment of each text; texts are bytes end to end, each with its space in front, empty ones without.

        Returns n_a, n_b, n_groups, n_links, groups, pairs and times, as `align_documents` describes."""
        closes = self._closes(data)
        seam = np.zeros(len(data) + 1, bool)
        seam[1:-1] = closes[:-1] & (data[1:] == _SPACE)
        # A single space at the end stays with what is before it: B gives no token for a lone one.
        seam[offsets[1:] - 1] = False
        seam[offsets] = True
        edges = np.flatnonzero(seam)
        firsts = np.searchsorted(edges[:-1], offsets)
        which = self._look_up(data, edges[:-1], edges[1:], closes)
        counts, names, pairs = self._known.counts, self._known.names, self._known.pairs

        totals = np.concatenate([np.zeros((5, 1), np.int64), np.cumsum(counts[:, which], axis=1)], axis=1)
        totals = totals[:, firsts[1:]] - totals[:, firsts[:-1]]
        usable = totals[4] == 0
        groups = ["".join(map(names.__getitem__, which[a:b].tolist()))[:-1] if ok else ""
                  for a, b, ok in zip(firsts[:-1].tolist(), firsts[1:].tolist(), usable.tolist(), strict=True)]

        text_of = np.repeat(np.arange(len(usable)), np.diff(firsts))
        kept = usable[text_of]
        which, text_of, links = which[kept], text_of[kept], counts[3]
        pairs = pairs[_ranges((np.cumsum(links) - links)[which], links[which])]
        span = self.size_b * len(self.a_bytes.lengths)
        keys, times = np.unique(np.repeat(text_of, links[which]) * span + pairs, return_counts=True)
        at = np.searchsorted(keys, np.arange(len(usable) + 1) * span).astype(np.int32)
        lists = [pa.ListArray.from_arrays(at, pa.array(x, t)) for x, t in ((keys % span, pa.int64()), (times, pa.int32()))]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c * usable) for c in totals[:4]), pa.array(groups, pa.string()), *lists],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    def _group_names(self, a_ids: np.ndarray, a_ends: np.ndarray, b_ids: np.ndarray, b_ends: np.ndarray,
                     both: np.ndarray, tokens: np.ndarray) -> list[str]:
        """The groups of each segment as text, each closed by a semicolon."""
        before = np.cumsum(both)
        group = np.concatenate([before[a_ends - 1] * 2, before[b_ends - 1] * 2 + 1])
        mark = np.concatenate([both[a_ends] * 1, both[b_ends] * 2])
        order = np.argsort(group, kind="stable")
        parts = list(map(self._names.__getitem__, (np.concatenate([a_ids, b_ids]) * 3 + mark)[order].tolist()))
        after = np.cumsum(tokens).tolist()
        return ["".join(parts[a:b]) for a, b in zip([0, *after], after, strict=False)]


@lru_cache(maxsize=1)
def _aligner(a: str, b: bytes) -> TokenAligner:
    return TokenAligner(a, b)


def align_documents(docs: DataFrame, tokenizers: tuple[str, bytes]) -> DataFrame:
    """Tokens of A and B that belong together, in every whole text.

    docs: doc_id and text, other columns are ignored; repeated rows are aligned each. Returns for
    every row doc_id, n_a and n_b (tokens), groups (token ids between places where tokens of both
    end, as `a1,a2|b1;a3|b2,b3`), n_groups, n_links (overlaps of a token of A with one of B), pairs
    (their distinct id pairs, as id of A times size of B's vocabulary plus id of B) and times (how
    often the text has each). A text that is null or empty, or that a tokenizer changes, has no tokens."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), BATCH_BYTES):
                found = aligner.align(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), *found.columns],
                                                 ["doc_id", *found.schema.names])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("bigint"), F.when(text != "", F.concat(F.lit(" "), text))).mapInArrow(
        align, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
               "pairs array<bigint>, times array<int>")


def size_of_b(tokenizers: tuple[str, bytes]) -> int:
    """The size of B's vocabulary, by which a pair is divided to get the id of A."""
    return SentencePieceProcessor(model_proto=tokenizers[1]).get_piece_size()


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """(pair, documents, best) of every linked id pair: how many documents have it, and whether no
    pair with the same id of A is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.expr(f"pair div {size_b}")))
    return counts.withColumn("best", F.col("documents") == most)


def with_link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The aligned texts with n_best (links whose pair is the best for its id of A) and count_sum
    (documents that have the pair, summed over the text's links).

    The number of pairs is bounded by the vocabularies, not by the corpus. Tasks hold COUNTS_HELD
    of them at once; if there are more, the texts are read once for every such part."""
    spark = aligned.sparkSession
    counts = written(counts, "link-counts")
    parts = -(-counts.count() // COUNTS_HELD)
    zero = F.lit(0).cast("bigint")
    out = aligned.withColumn("n_best", zero).withColumn("count_sum", zero)
    for part in range(parts):
        held = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow().sort_by("pair")
        table = spark.sparkContext.broadcast([held[c].to_numpy() for c in ("pair", "documents", "best")])
        out = out.mapInArrow(_adder(table, out.columns), out.schema)
        if part + 1 < parts:
            out = written(out, "link-support")
    return out


def _adder(table, columns: list[str]):
    """Add the support of the pairs in one part of the link counts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = table.value
        for batch in batches:
            pairs, times = batch.column(columns.index("pairs")), batch.column(columns.index("times"))
            lengths = pairs.value_lengths().to_numpy()
            pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = times * (known[at] == pairs)
            ends = np.cumsum(lengths)
            new = {}
            for name, values in (("n_best", times * best[at]), ("count_sum", times * documents[at])):
                total = np.concatenate([[0], np.cumsum(values)])
                new[name] = pa.array(batch.column(columns.index(name)).to_numpy() + total[ends] - total[ends - lengths])
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(i)) for i, c in enumerate(columns)], columns)

    return add

