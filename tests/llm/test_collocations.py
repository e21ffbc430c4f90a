"""Collocations against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from caseflow.llm import collocations
from caseflow.llm.storage import written

SCHEMA = "doc_id bigint, text string, lang string, phrase string"


def plain(rows, least: int, most: int) -> list[tuple]:
    counts: Counter = Counter()
    n: Counter = Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for width in range(1, 5):
                counts.update((lang, tuple(words[i:i + width])) for i in range(len(words) - width + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = {(lang, words[i:i + width]) for (lang, words), a in frequent.items() for width in range(2, len(words))
              for i in range(len(words) - width + 1) if 100 * a >= 80 * counts[lang, words[i:i + width]]}
    ranked: dict[str, list] = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in inside:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, n[lang], -score) for lang, found in ranked.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    words = ["of", "The", "the", "New", "york", "city", "é", "Überall", "a\xa0b", "-", "x1", *(f"w{i}" for i in range(60))]
    gaps = [" ", " ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "; "]

    def text() -> str:
        fixed = ["new york city hall", "Over  the\tmoon", "once upon a time"]
        return "".join((rng.choice(fixed) if rng.random() < 0.1 else rng.choice(words)) + rng.choice(gaps) for _ in range(rng.randrange(90)))

    made = [(text(), rng.choice(["en", "en", "de", None, "und"])) for _ in range(700)]
    return [*made, (None, "en"), ("", "fr"), (" .\n", "fr"), ("again and again " * 5000, "en")]


@pytest.mark.parametrize("phrases, held, most", [(1 << 26, 1 << 20, 2000), (3000, 500, 7)])
def test_phrases_equal_plain_counting(spark, monkeypatch, rows, phrases, held, most):
    """Also with many hash partitions, whose summaries are cut again and again."""
    monkeypatch.setattr(collocations, "PARTITION_PHRASES", phrases)
    monkeypatch.setattr(collocations, "HELD", held)
    docs = spark.createDataFrame([(i, t, lang, "clash") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    found = sorted(map(tuple, collocations.collocations(docs, least=12, most=most).collect()))
    assert found == plain([(lang, t) for t, lang in rows], 12, most) and found


def test_a_full_summary_keeps_what_is_frequent():
    rng = np.random.default_rng(2)
    stream = np.concatenate([np.repeat(np.arange(40), 30), rng.integers(1000, 10**9, 9000)]).astype(np.uint64)
    rng.shuffle(stream)
    summary = collocations.Summary(30, len(stream) // 30 + 1)
    for part in np.split(stream, 30):
        hashes, counts = np.unique(part, return_counts=True)
        summary.merge([hashes], [counts])
    assert set(range(40)) <= set(summary.frequent().tolist()) and len(summary.hashes) <= summary.capacity


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_phrase_is_spelled_out_once_however_many_tasks_have_it(spark, monkeypatch):
    tables = {}

    def kept(df, name):
        tables[name] = written(df, name)
        return tables[name]

    monkeypatch.setattr(collocations, "written", kept)
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(40)}" for _ in range(100)), "en", None) for i in range(400)]
    found = collocations.frequent_phrases(spark.createDataFrame(rows, SCHEMA).repartition(8), least=12).where("phrase != ''").count()
    assert found > 1000 and found <= tables["spelled"].where("phrase != ''").count() < 1.1 * found
