"""Cleaning, decoding, encodings, scalings and marts on small made-up records."""

from __future__ import annotations

import pytest

from caseflow.operators import marts
from caseflow.operators.cleaning import clean, drop_duplicate_rows, drop_empty_rows
from caseflow.operators.transforms import (
    cast_to_float, decode_codes, encode_binary, lowercase_columns, min_max_normalize,
    normalize_and_standardize, stratum_key, sum_flags,
)
from caseflow.sources.contracts import Codebook

SCHEMA = "id long, a int, b int"


def test_drop_empty_rows_keeps_partial_rows_and_copies(spark):
    df = spark.createDataFrame([(None, None, None), (1, None, None), (1, None, None),
                                (2, 3, 4)], SCHEMA)
    assert drop_empty_rows(df).count() == 3


def test_drop_duplicates_null_safe_and_idempotent(spark):
    df = spark.createDataFrame([(None, None, None), (None, None, None), (1, None, 2),
                                (1, None, 2), (1, 5, 2)], SCHEMA)
    once = drop_duplicate_rows(df)
    assert once.count() == 3
    assert drop_duplicate_rows(once).count() == 3
    assert clean(df).count() == 2


def test_decode_looks_up_once_and_keeps_unknown_codes(spark):
    # A label equal to another code must not be decoded again.
    book = Codebook({"c": {1: "2", 2: "x", -9: "missing "}})
    df = spark.createDataFrame([(1,), (2,), (-9,), (99,), (None,)], "c int")
    out = [r["c"] for r in decode_codes(df, book, ["c"]).collect()]
    assert out == ["2", "x", "missing ", "99", None]


def test_decode_unknown_column_is_key_error(spark):
    df = spark.createDataFrame([(1,)], "c int")
    with pytest.raises(KeyError):
        decode_codes(df, Codebook({"d": {1: "x"}}), ["c"])


def test_stratum_key_skips_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), (None, None)], "x string, y string")
    keys = [r["k"] for r in df.select(stratum_key(["x", "y"]).alias("k")).collect()]
    assert keys == ["a", "a", ""]


def test_encode_binary_strings_and_codes(spark):
    book = Codebook({"GENDER": {1: "Male", 2: "Female", -9: "Missing"},
                     "VETERAN": {1: "Yes", 2: "No", -9: "Missing"}})
    df = spark.createDataFrame([("Female", 2), ("Male", 1), ("Missing", -9), (None, None),
                                ("3", 7)], "GENDER string, VETERAN int")
    out = encode_binary(df, {"GENDER": "Female", "VETERAN": "No"}, book).collect()
    assert [(r["GENDER"], r["VETERAN"]) for r in out] == [(0, 0), (1, 1), (1, 1), (1, 1), (1, 1)]


def test_sum_flags_adds_raw_codes(spark):
    df = spark.createDataFrame([(1, 0, 1), (1, 2, 2), (1, None, 0), (-9, 1, 1)],
                               "a int, b int, c int")
    out = [r["T"] for r in sum_flags(df, ["a", "b", "c"], "T").collect()]
    assert out == [2, 5, None, -7]


def test_min_max_normalize_edges(spark):
    df = spark.createDataFrame([(1, -9), (2, 5), (3, 11), (4, None)], "id long, AGE int")
    out = {r["id"]: r["AGE_NORMALIZED"] for r in min_max_normalize(df, "AGE").collect()}
    assert out == {1: 0.0, 2: 0.7, 3: 1.0, 4: None}
    constant = spark.createDataFrame([(1, 4), (2, 4)], "id long, AGE int")
    assert {r["AGE_NORMALIZED"] for r in min_max_normalize(constant, "AGE").collect()} == {None}
    empty = spark.createDataFrame([], "id long, AGE int")
    assert min_max_normalize(empty, "AGE").count() == 0


def test_min_max_normalize_per_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 10), ("b", 20), (None, 5)],
                               "split string, AGE int")
    out = sorted((r["split"] or "", r["AGE_NORMALIZED"])
                 for r in min_max_normalize(df, "AGE", by=["split"]).collect())
    assert out == [("", None), ("a", 0.0), ("a", 1.0), ("b", 0.0), ("b", 1.0)]


def test_normalize_and_standardize(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 6)], "id long, x int")
    out = normalize_and_standardize(df, ["x"]).orderBy("id").collect()
    assert [r["x_normalized"] for r in out] == [0.0, 0.5, 1.0]
    assert [round(r["x_standardized"], 6) for r in out] == [-1.0, 0.0, 1.0]


def test_lowercase_and_float_casts(spark):
    df = spark.createDataFrame([(1, 2)], "YEAR int, CASEID long")
    assert lowercase_columns(df).columns == ["year", "caseid"]
    types = dict(cast_to_float(df).dtypes)
    assert types == {"YEAR": "double", "CASEID": "bigint"}


def test_marts_columns_and_per_split_scaling(spark):
    book = Codebook({"GENDER": {1: "Male", 2: "Female"}, "VETERAN": {1: "Yes", 2: "No"},
                     "RACE": {}, "ETHNIC": {}, "MARSTAT": {}, "EMPLOY": {}})
    from caseflow.schema import BRONZE_COLUMNS

    values = {c: 1 for c in BRONZE_COLUMNS}
    rows = []
    for i, (split, age) in enumerate([("training", 2), ("training", 4), ("testing", 7),
                                      ("testing", 9)]):
        r = dict(values, AGE=age, CASEID=i, GENDER="Female" if i % 2 else "Male",
                 RACE="r", ETHNIC="e", MARSTAT="m", EMPLOY="x", VETERAN=2)
        rows.append(tuple(r[c] for c in BRONZE_COLUMNS) + (split,))
    types = ", ".join(f"{c} {'string' if c in ('GENDER', 'RACE', 'ETHNIC', 'MARSTAT', 'EMPLOY') else ('long' if c == 'CASEID' else 'int')}"
                      for c in BRONZE_COLUMNS)
    silver = spark.createDataFrame(rows, types + ", split string")
    demo = marts.demographics(silver, book)
    assert demo.columns == list(marts.DEMOGRAPHICS_COLUMNS)
    assert {(r["GENDER"], r["VETERAN"]) for r in demo.collect()} == {(0, 0), (1, 0)}
    assert marts.diagnosis(silver).columns == list(marts.DIAGNOSIS_COLUMNS)
    assert "ALCSUBFLG" not in marts.diagnosis(silver).columns
    services = marts.service_utilization(silver).collect()
    assert {r["TOTAL_SERVICES"] for r in services} == {5}
    scaled = marts.outcomes(silver, by=["split"]).collect()
    assert sorted(r["AGE_NORMALIZED"] for r in scaled) == [0.0, 0.0, 1.0, 1.0]
    assert marts.column_order(marts.OUTCOMES)[-1] == "AGE_NORMALIZED"
    with pytest.raises(ValueError):
        marts.build("health_outcomes", silver, book)
