"""Token ids in compact files that can be searched without unpacking.

A shard holds the ids of many documents as a wavelet matrix: one plane of bits for each
binary digit of the ids, from the highest down. Each plane lists the tokens in the order that
the planes above sort them to, zeros before ones. Counts of ones per block give fast ranks,
by which a token can be read, counted or located through the planes.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from caseflow.llm.words import is_space, mix, run_hashes, text_chunks, word_starts

#: Tokens in a shard, about; a longer document is a shard of its own.
SHARD_TOKENS = 1 << 20

#: The id that ends every document.
END_ID = 1

#: Words whose ids a task remembers, and bytes of text that it looks up at once.
CACHED_WORDS, LOOKUP_BYTES = 1_000_000, 1 << 21

_BLOCK = 64

_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_FULL_STOP, _LETTER_OR_DIGIT = (np.isin(np.arange(256), list(x)) for x in (
    b".,", b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


class WaveletMatrix:
    """A sequence of non-negative integers as planes of bits with ranks."""

    def __init__(self, length: int, planes: np.ndarray) -> None:
        """planes: one row of packed 64-bit words for each binary digit."""
        self.length, self.planes = length, planes
        ones = np.bitwise_count(planes).astype(np.int64)
        self._ones = np.concatenate([np.zeros((len(planes), 1), np.int64), ones.cumsum(axis=1)], axis=1)
        self.zeros = length - self._ones[:, -1]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build the planes for a sequence."""
        depth = max(1, int(values.max(initial=0)).bit_length())
        planes = np.zeros((depth, -(-len(values) // _BLOCK) + 1), np.uint64)
        for row, digit in enumerate(range(depth - 1, -1, -1)):
            bits = (values >> digit) & 1 == 1
            packed = np.packbits(bits, bitorder="little")
            planes[row].view(np.uint8)[:len(packed)] = packed
            values = np.concatenate([values[~bits], values[bits]])
        return cls(len(values), planes)

    def _bit(self, row: int, at: np.ndarray) -> np.ndarray:
        return (self.planes[row][at // _BLOCK] >> (at % _BLOCK).astype(np.uint64)) & np.uint64(1) == 1

    def _rank(self, row: int, at: np.ndarray) -> np.ndarray:
        """Ones before each position of a plane."""
        below = (np.uint64(1) << (at % _BLOCK).astype(np.uint64)) - np.uint64(1)
        return self._ones[row][at // _BLOCK] + np.bitwise_count(self.planes[row][at // _BLOCK] & below)

    def unpack(self) -> np.ndarray:
        """All values, put back in order from the lowest plane up."""
        values = np.zeros(self.length, np.int32)
        for row in range(len(self.planes) - 1, -1, -1):
            bits = np.unpackbits(self.planes[row].view(np.uint8), count=self.length, bitorder="little").view(bool)
            zeros = int(self.zeros[row])
            values[zeros:] += 1 << (len(self.planes) - 1 - row)
            sorted_by_bit, values = values, np.empty_like(values)
            values[~bits], values[bits] = sorted_by_bit[:zeros], sorted_by_bit[zeros:]
        return values

    def read(self, start: int, end: int) -> np.ndarray:
        """The values at the positions from `start` up to `end`."""
        at, values = np.arange(start, end), np.zeros(end - start, np.int64)
        for row in range(len(self.planes)):
            bits, rank = self._bit(row, at), self._rank(row, at)
            values = values * 2 + bits
            at = np.where(bits, self.zeros[row] + rank, at - rank)
        return values

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the last plane would sort the occurrences of a value before position `end`."""
        edges = np.array([0, end])
        if value >> len(self.planes):
            return 0, 0
        for row in range(len(self.planes)):
            rank = self._rank(row, edges)
            edges = self.zeros[row] + rank if (value >> (len(self.planes) - 1 - row)) & 1 else edges - rank
        return int(edges[0]), int(edges[1])

    def count(self, value: int, end: int | None = None) -> int:
        """How often a value occurs before position `end`."""
        first, last = self._range(value, self.length if end is None else end)
        return last - first

    def positions(self, value: int) -> np.ndarray:
        """All positions of a value, in order: its sorted places, followed back up the planes."""
        at = np.arange(*self._range(value, self.length))
        for row in range(len(self.planes) - 1, -1, -1):
            one = bool((value >> (len(self.planes) - 1 - row)) & 1)
            bits = np.unpackbits(self.planes[row].view(np.uint8), count=self.length, bitorder="little") == one
            at = np.flatnonzero(bits)[at - self.zeros[row] * one]
        return at

    def to_bytes(self) -> bytes:
        """The planes, compressed, behind their number and the length."""
        return struct.pack("<IQ", len(self.planes), self.length) + zstandard.compress(self.planes.tobytes(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        """The reverse of to_bytes."""
        depth, length = struct.unpack_from("<IQ", data)
        planes = np.frombuffer(zstandard.decompress(data[struct.calcsize("<IQ"):]), np.uint64)
        return cls(length, planes.reshape(depth, -1))


class WordTokenizer:
    """A tokenizer that drops white space, run once for each distinct word.

    White space never joins or splits tokens in such a tokenizer, so the ids of a text are
    those of its words. A full stop or comma after a Latin letter or digit begins a token of its own,
    and case is ignored, so that most forms of a word share its ids. Words are remembered by their
    hashes, and only new ones become Python objects. If the model marks the ends of words, words of
    lower-case Latin letters go to it side by side; other words go through the whole tokenizer, with a token between them
    that no word holds."""

    def __init__(self, definition: str, separator: str = "<|startoftext|>") -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._separator, self._mark = separator, self._tokenizer.token_to_id(separator)
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix, tokens = self._tokenizer.model.end_of_word_suffix, self._letters.get_vocab()
        self._ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self._ends_word[[i for token, i in tokens.items() if suffix and token.endswith(suffix)]] = True
        # The hashes of known words in order, and where the ids of each begin and how many they are.
        self._known = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(1, np.int32)

    def _encode_letters(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each) for words of lower-case letters."""
        texts = [b" ".join(words[i:i + 1000]).decode() for i in range(0, len(words), 1000)]
        encoded = self._letters.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.int32), *(np.array(e.ids, np.int32) for e in encoded)])
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each) for any words."""
        mark = self._separator.encode()
        found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        plain = [i for i, w in enumerate(words) if mark not in w]
        batches = [plain[i:i + 200] for i in range(0, len(plain), 200)] + [[i] for i, w in enumerate(words) if mark in w]
        texts = [self._separator.join(words[i].decode() for i in b) for b in batches]
        for batch, encoding in zip(batches, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, np.int32)
            cuts = np.flatnonzero(ids == self._mark).tolist() if len(batch) > 1 else []
            for i, start, end in zip(batch, [0, *(c + 1 for c in cuts)], [*cuts, len(ids)], strict=True):
                found[i] = ids[start:end]
        return np.concatenate([np.zeros(0, np.int32), *found]), np.array([len(x) for x in found], np.int64)

    def _look_up(self, hashes: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, where those of each word begin, how many they are) for distinct words, in the order of their hashes."""
        known, places, sizes = self._known
        at = np.searchsorted(known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(known)
        new[inside] = known[at[inside]] != hashes[inside]
        ids = self._ids
        if new.any():
            starts, ends, raw = starts[new], ends[new], text.tobytes()
            other, accented = (text < ord("a")) | (text > ord("z")), _accented(text)
            other[:-1] &= ~accented
            other[1:] &= ~accented
            others = np.concatenate([[0], np.cumsum(other)])
            letters = (others[ends] == others[starts]) & self._ends_word.any()
            new_places, new_sizes = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
            for chosen, encode in ((letters, self._encode_letters), (~letters, self._encode_words)):
                found, counts = encode([raw[a:b] for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)])
                new_places[chosen], new_sizes[chosen] = len(ids) + np.cumsum(counts) - counts, counts
                ids = np.concatenate([ids, found])
            known, places, sizes = (np.insert(x, at[new], y) for x, y in (
                (known, hashes[new]), (places, new_places), (sizes, new_sizes)))
            at += np.cumsum(new) - new
            if len(known) <= CACHED_WORDS:
                self._known, self._ids = (known, places, sizes), ids
        return ids, places[at], sizes[at]

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each closed by end_id; number of ids of each text)."""
        text, starts, ends = _split_words(data, offsets)
        hashes = run_hashes(_BYTE_VALUE[text], starts, ends)
        hashes, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        ids, places, sizes = self._look_up(hashes, text, starts[sample], ends[sample])
        firsts = np.searchsorted(starts, offsets[1:])
        lengths = np.insert(sizes[which], firsts, 1)
        after = np.cumsum(lengths)
        source = np.repeat(np.insert(places[which], firsts, 0) - (after - lengths), lengths) + np.arange(lengths.sum())
        closed = after[firsts + np.arange(len(firsts))]
        found = ids[source]
        found[closed - 1] = end_id
        return found, np.diff(closed, prepend=0)


def _accented(data: np.ndarray) -> np.ndarray:
    """Which bytes but the last begin one of the letters from U+00DF to U+00FF, all in lower case."""
    return (data[:-1] == 0xC3) & (data[1:] >= 0x9F) & (data[1:] != 0xB7)


def _split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes in lower case, where words begin, where they end); a full stop or comma after a letter or digit begins a word.

    Words keep their case if they have a character beyond ASCII, whose accents may join with a capital
    only, or may hold the name of a special token."""
    space, first = is_space(data), np.zeros(len(data), bool)
    first[1:] = _FULL_STOP[data[1:]] & _LETTER_OR_DIGIT[data[:-1]]
    first[2:] |= _FULL_STOP[data[2:]] & _accented(data)[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = False
    first[word_starts(data, offsets)] = True
    edges = np.flatnonzero(first | space)
    at = np.flatnonzero(first[edges])
    starts, ends = edges[at], np.append(edges, len(data))[at + 1]
    text, special = _LOWER[data], data >= 0x80
    special[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))
    if special.any():
        before = np.concatenate([[0], np.cumsum(special)])
        kept = before[ends] > before[starts]
        edge = np.zeros(len(data) + 1, np.int8)
        edge[starts[kept]] += 1
        edge[ends[kept]] -= 1
        inside = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
        text[inside] = data[inside]
    return text, starts, ends


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's file in `folder`, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write_shards(docs: DataFrame, path: str, definition: str) -> None:
    """Tokenize whole texts and write them as shards in ascending order of doc_id.

    docs: doc_id and text; a null text counts as empty and a null doc_id comes first. A shard is one row:
    task and place (which order the shards), doc_ids, lengths and matrix. Spark commits the files of a task
    only when it has ended, so a lost executor leaves no half of a shard."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([h[0] for h in held])
            lengths, ids = (np.concatenate([h[i] for h in held]) for i in (1, 2))
            return pa.RecordBatch.from_arrays(
                [pa.array([task]), pa.array([place]), pa.array([len(ids)]),
                 *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (doc_ids, pa.array(lengths, pa.int64()))),
                 pa.array([WaveletMatrix.of(ids).to_bytes()], pa.binary())],
                ["task", "place", "n_tokens", "doc_ids", "lengths", "matrix"])

        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), LOOKUP_BYTES):
                ids, lengths = _tokenizer(definition).encode(data, offsets, END_ID)
                held.append((batch.column(0).slice(first, len(lengths)), lengths, ids))
                if sum(len(h[2]) for h in held) >= SHARD_TOKENS:
                    yield packed()
                    place, held = place + 1, []
        if held:
            yield packed()

    (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, "task bigint, place bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, matrix binary")
     .write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the shards.

    start counts the ids of all documents before it; ids_crc32 is the checksum of the ids as
    little-endian unsigned 32-bit integers."""
    shards = spark.read.parquet(path)
    before = Window.partitionBy(F.lit(0)).orderBy("task", "place").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("task", "place", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, data = (batch.column(i)[row] for i in range(4))
                ids = WaveletMatrix.from_bytes(data.as_py()).unpack().astype("<u4")
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.join(starts, ["task", "place"]).select("start", "doc_ids", "lengths", "matrix")
            .mapInArrow(unpack, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
