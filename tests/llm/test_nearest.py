"""Nearest neighbours against exact search, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from caseflow.llm import nearest

SCHEMA = "vec_id bigint, embedding array<double>, label int, bits string"


def exact(rows: dict[int, list[float]], query: int, k: int) -> list[tuple[int, float]]:
    a = np.array(rows[query])
    found = [(-float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))), i)
             for i, b in ((i, np.array(v)) for i, v in rows.items()) if i != query and len(b) == len(a)]
    return [(i, -s) for s, i in sorted(found)[:k]]


@pytest.mark.parametrize("size, spread", [(64, 1.0), (24, 1.0), (100, 0.2)])
def test_neighbours_are_those_of_exact_search(spark, monkeypatch, size, spread):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 13)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, size))
    rows = {i: (centres[i % 12] + spread * rng.standard_normal(size)).tolist() for i in range(1500)}
    rows[3] = rows[30] = rows[301] = rows[50]                                # ties
    rows[7], rows[8] = [1e-170 * x for x in rows[9]], [1e160 * x for x in rows[9]]
    table = spark.createDataFrame([(i, v, None, "clash") for i, v in rows.items()], SCHEMA)
    index = nearest.build_index(table)
    got: dict[int, list] = {}
    for r in nearest.nearest(index, index.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    del rows[7], rows[8]                                                     # too small or large for the plain version
    wanted = {q: exact(rows, q, 5) for q in range(0, 1500, 50)}
    hits = [len({i for i, _ in got[q]} & {i for i, _ in wanted[q]}) for q in wanted]
    assert sum(hits) >= 0.97 * 5 * len(wanted)
    assert [i for i, _ in got[50]][:3] == [3, 30, 301]
    for q, found in got.items():
        known = dict(exact(rows, q, len(rows)))
        assert all(abs(s - known[i]) < 1e-12 for i, s in found if i in known)


def test_vectors_without_a_direction_and_few_others(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (50, [0.0, 1.0]), (100, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    index = nearest.build_index(spark.createDataFrame([(i, v, 1, "") for i, v in rows], SCHEMA))
    found = nearest.nearest(index, index.where("vec_id % 50 = 0")).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {(0, 1, 1), (0, 2, 50), (50, 1, 1), (50, 2, 0)}


def test_no_vectors(spark):
    index = nearest.build_index(spark.createDataFrame([], SCHEMA))
    assert nearest.nearest(index, index).count() == 0
