"""Token alignment against a plain version that walks both token lists. The texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from caseflow.llm import alignment, queries

PARTS = ["a", "b", "the", "ing", "é", "ü", "İ", "i̇", " ", "  ", "\n", " \n", "\t", ".", ",", "'s", "1", "23", "😀", "漢", "ﬁ", "½",
         "\xa0", "▁", "<s>", "<|endoftext|>", "<0x0A>", "க", "𐍈", "﻿", "\x00", "\r", "Ω", "д", "x" * 30]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 25))) for _ in range(1500)]
    return [None, "", " ", "\n", "a", "a ", "a  ", "same text", "same text", "long text " * 20_000, *made]


def walked(aligner: alignment.TokenAligner, text: str | None):
    """(tokens of A, tokens of B, groups as text, linked id pairs), or None without tokens."""
    byte_of = alignment.byte_of_character()
    a = [(i, bytes(byte_of[c] for c in aligner._a.id_to_token(i)))
         for i in aligner._a.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = [(i, bytes([int(p[1:-1], 16)]) if aligner._b.is_byte(i) else p.replace("▁", " ").encode())
         for i in aligner._b.encode(text or "") for p in [aligner._b.id_to_piece(i)]]
    whole = (" " + (text or "")).encode()
    if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return None
    links, groups, i, j, end_a, end_b, first = [], [], 0, 0, len(a[0][1]), len(b[0][1]), (0, 0)
    while True:
        links.append((a[i][0], b[j][0]))
        if end_a == end_b:
            groups.append("|".join(",".join(str(x) for x, _ in part) for part in (a[first[0]:i + 1], b[first[1]:j + 1])))
            first = i + 1, j + 1
        step_a, step_b = end_a <= end_b, end_b <= end_a
        i, j = i + step_a, j + step_b
        if i == len(a) or j == len(b):
            return len(a), len(b), ";".join(groups), links
        end_a, end_b = end_a + step_a * len(a[i][1]), end_b + step_b * len(b[j][1])


@pytest.mark.parametrize("held", [alignment.COUNTS_HELD, 3000])
def test_links_equal_a_walk_over_both_token_lists(spark, texts, tmp_path, monkeypatch, held):
    monkeypatch.setattr(alignment, "COUNTS_HELD", held)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, pairs string").write.parquet(str(tmp_path / "documents.parquet"))
    aligner = alignment.TokenAligner(*alignment.read_tokenizers())
    plain = {i: walked(aligner, t) for i, t in enumerate(texts)}
    documents = Counter(pair for found in plain.values() if found for pair in set(found[3]))
    most: Counter = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    wanted = {i: (0,) * 6 + ("",) if not x else (
        x[0], x[1], x[2].count(";") + 1, len(x[3]), sum(documents[p] == most[p[0]] for p in x[3]), sum(documents[p] for p in x[3]),
        hashlib.sha256(x[2].encode()).hexdigest()) for i, x in plain.items()}
    assert {r.doc_id: tuple(r)[1:] for r in queries.token_links(spark, str(tmp_path)).collect()} == wanted


def test_segments_are_forgotten_without_a_change(texts, monkeypatch):
    import numpy as np

    some = [(" " + t).encode() for t in texts[10:300]]
    data = np.frombuffer(b"".join(some), np.uint8)
    offsets = np.cumsum([0, *map(len, some)])
    aligner = alignment.TokenAligner(*alignment.read_tokenizers())
    first = aligner.align(data, offsets)
    monkeypatch.setattr(alignment, "KNOWN_SEGMENTS", 5)
    assert aligner.align(data, offsets).equals(first)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    aligned = alignment.align_documents(none, alignment.read_tokenizers())
    assert alignment.with_link_support(aligned, alignment.link_counts(aligned, 10)).count() == 0
