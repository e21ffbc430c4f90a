"""Profiles, the partition advisor, schema and NULL gates, record checks."""

from __future__ import annotations

import pytest

from caseflow.operators import profile, quality
from caseflow.sources.contracts import Contract


def test_advisor_rules(spark):
    # unique: skipped; constant: distinct 1, cv 0, score 1.0; NULL is a value.
    rows = [(i, 7, None if i % 2 else 1, i % 2, i % 2) for i in range(8)]
    df = spark.createDataFrame(rows, "u int, c int, n int, t1 int, t2 int")
    scores = {r["column_name"]: r for r in profile.partition_scores(df).collect()}
    assert "u" not in scores
    assert scores["c"]["score"] == pytest.approx(1.0)
    assert scores["n"]["distinct_count"] == 2
    # n, t1 and t2 tie; the earliest column wins.
    pick = profile.partition_advisor(df).first()
    assert pick["partition_column"] == "n" and scores["n"]["rank"] == 1


def test_ratio_of_exactly_half_is_eligible(spark):
    df = spark.createDataFrame([(1,), (2,), (1,), (2,)], "x int")
    assert [r["column_name"] for r in profile.partition_scores(df).collect()] == ["x"]


def test_advisor_empty_table_has_no_pick(spark):
    df = spark.createDataFrame([], "x int")
    assert profile.partition_advisor(df).first()["partition_column"] is None
    assert profile.pick_partition_column(df) is None
    assert profile.group_size_skew(df).count() == 0


def test_group_size_skew_single_group(spark):
    df = spark.createDataFrame([(1,)] * 4 + [(None,)] * 0, "x int")
    row = profile.group_size_skew(df).first()
    assert (row["groups"], row["stddev_size"], row["cv"]) == (1, 0.0, 0.0)


def test_bounds_profile_and_null_counts(spark):
    df = spark.createDataFrame([(None, -9), (None, 4), (None, None)], "a int, b int")
    bounds = {r["column_name"]: (r["min_value"], r["max_value"])
              for r in profile.column_bounds(df).collect()}
    assert bounds == {"a": (None, None), "b": (-9, 4)}
    prof = {r["column_name"]: r for r in profile.bronze_profile(df).collect()}
    assert (prof["b"]["null_count"], prof["b"]["missing_count"], prof["b"]["distinct_count"]) == (1, 1, 2)
    assert tuple(profile.null_counts(df).first()) == (3, 1)


CONTRACT = Contract("bronze", (("a", "integer", False), ("b", "long", False),
                               ("c", "string", True)))


def test_schema_diff_reports_every_violation(spark):
    df = spark.createDataFrame([], "b int, a int, d string")
    rows = {(r["column_name"], r["issue"]): (r["expected"], r["actual"])
            for r in quality.schema_diff(spark, df.schema, [CONTRACT]).collect()}
    assert rows == {("c", "missing"): ("string", None), ("d", "extra"): (None, "string"),
                    ("b", "type"): ("long", "integer")}
    reordered = spark.createDataFrame([], "c string, b long, a int")
    assert quality.schema_diff(spark, reordered.schema, [CONTRACT]).count() == 0


def test_layer_gate_raises_before_writing(spark):
    df = spark.createDataFrame([], "a int")
    with pytest.raises(quality.GateFailed, match="bronze"):
        quality.layer_gate(df, CONTRACT)


def test_null_gate(spark):
    df = spark.createDataFrame([(1, None, None), (None, 2, "x")], "a int, b long, c string")
    report = {r["column_name"]: r["null_count"] for r in
              quality.null_gate_report(df, CONTRACT).collect()}
    assert report == {"a": 1, "b": 1}
    with pytest.raises(quality.GateFailed):
        quality.null_gate(df, CONTRACT)


def test_caseid_conflicts_names_differing_columns(spark):
    df = spark.createDataFrame(
        [(1, 2020, None, 5), (1, 2021, None, 5), (2, 2020, 3, 5), (2, 2020, None, 5),
         (3, 2020, 1, 1), (None, 2020, 1, 1), (None, 2021, 1, 1)],
        "CASEID long, YEAR int, AGE int, SUB int")
    out = {r["CASEID"]: (r["versions"], r["years"], r["differing_columns"])
           for r in quality.caseid_conflicts(df, columns=["YEAR", "AGE", "SUB", "CASEID"]).collect()}
    assert out == {1: (2, 2, ["YEAR"]), 2: (2, 1, ["AGE"])}


def test_geography_and_nummhs_checks(spark):
    geo = spark.createDataFrame([(6, 9, 4), (6, 9, 4), (6, None, 4), (7, 1, 1), (None, 1, 2)],
                                "STATEFIP int, DIVISION int, REGION int")
    assert sorted((r["DIVISION"] or 0, r["records"]) for r in
                  quality.geography_consistency(geo).collect()) == [(0, 1), (9, 2)]
    mh = spark.createDataFrame([(1, 3, -9, -9, 1), (2, 3, 4, -9, 1), (3, 3, 4, 5, None)],
                               "CASEID long, MH1 int, MH2 int, MH3 int, NUMMHS int")
    out = quality.nummhs_consistency(mh).collect()
    assert [(r["CASEID"], r["filled"]) for r in out] == [(2, 2)]
