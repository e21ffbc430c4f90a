"""Byte-level BPE by tree reduction.

Encoded texts form a monoid: a text is halved until its parts are short, the parts are
encoded, and neighbours are joined. A join encodes anew only a window around the seam.
It grows until its ends are places where every tokenizer run would cut, whatever stands
beside them; the tokens outside then can't change. A long run without such a place is
joined token by token: a sequence is the encoding of its bytes exactly if each pair of
neighbours is the encoding of its own bytes, so the window grows until both seams pass
that test. Decoding joins bytes up the same tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import text_chunks

#: How text is cut into matches, each encoded on its own.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Parts of this many characters are encoded at once.
LEAF = 4096

#: No match reaches across these places, so every encoding has a token end there.
_CUT = re.compile(r"(?<=\w)(?=[ \n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")


class ByteBpe:
    """The tokenizer of one file of ranks (lines of a base64 token and its rank)."""

    def __init__(self, ranks: bytes, leaf: int = LEAF) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.leaf = leaf
        self.bytes_of = dict(zip(table.values(), table, strict=True))
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self._piece = self._encoding._encode_single_piece

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        return self._encode(text, 0, len(text))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self._encoding.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        left, right = self._encode(text, start, seam), self._encode(text, seam, end)
        first, last = self._cut_before(text, start, seam), self._cut_after(text, seam, end)
        middle = text[first:last]
        ids = self._encoding.encode_ordinary(middle) if len(middle) <= self.leaf else self._encode_run(middle)
        kept = len(left) - self._covering(reversed(left), text[first:seam])
        return left[:kept] + ids + right[self._covering(right, text[seam:last]):]

    @staticmethod
    def _cut_before(text: str, start: int, seam: int) -> int:
        width = 64
        while True:
            low = max(start + 1, seam - width)
            if found := [m.start() for m in _CUT.finditer(text, low, seam + 1) if m.start() <= seam]:
                return found[-1]
            if low == start + 1:
                return start
            width *= 4

    @staticmethod
    def _cut_after(text: str, seam: int, end: int) -> int:
        found = _CUT.search(text, seam, end)
        return found.start() if found else end

    def _covering(self, ids: Iterator[int] | list[int], text: str) -> int:
        """How many of the first ids make up the bytes of the text."""
        left, count = len(text.encode()), 0
        ids = iter(ids)
        while left > 0:
            left -= len(self.bytes_of[next(ids)])
            count += 1
        return count

    def _encode_run(self, text: str) -> list[int]:
        """A text in which some match may be very long."""
        return [i for match in regex.findall(SPLIT_PATTERN, text) for i in self._encode_match(match.encode())]

    def _encode_match(self, data: bytes) -> list[int]:
        if len(data) <= self.leaf // 8:
            return self._piece(data)
        seam = len(data) // 2
        left, right = self._encode_match(data[:seam]), self._encode_match(data[seam:])
        width = 4
        while True:
            i, j = max(0, len(left) - width), min(len(right), width)
            middle = self._piece(self.decode(left[i:] + right[:j]))
            if (i == 0 or self._stable(left[i - 1], middle[0])) and (j == len(right) or self._stable(middle[-1], right[j])):
                return left[:i] + middle + right[j:]
            width *= 2

    def _stable(self, a: int, b: int) -> bool:
        return self._piece(self.bytes_of[a] + self.bytes_of[b]) == [a, b]


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The ranks file in `folder`, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, decoded): the token ids of each whole text and the bytes they decode to.

    docs: doc_id and text, other columns are ignored. A null or empty text has no ids. The ranks
    travel with the tasks, so executors need no copy of the file."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(ranks)
        for batch in batches:
            for first, _, offsets in text_chunks(batch.column(1)):
                part = batch.slice(first, len(offsets) - 1)
                ids = [bpe.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(encode, "doc_id bigint, ids array<int>, decoded binary"))
