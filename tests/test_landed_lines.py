"""Landed CSV lines: the strict field rule, line verdicts and header checks.

Every line below is made up for the test.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from caseflow.functions.fields import parse_integer, split_fields, field_at
from caseflow.operators.intake import file_intake_report, quarantine_bad_lines, redelivered_files
from caseflow.schema import BRONZE_COLUMNS
from caseflow.sources.contracts import Contract
from caseflow.sources.landed import parse_lines

CONTRACT = Contract("bronze", tuple((c, "long" if c == "CASEID" else "integer", False)
                                    for c in BRONZE_COLUMNS))
HEADER = ",".join(BRONZE_COLUMNS)
T0 = datetime.datetime(2021, 3, 1, 12, 0, 0)


def row(values: list[str]) -> str:
    return ",".join(values)


def good(caseid: str = "40000000001", year: str = "2020") -> list[str]:
    return [year] + ["1"] * 38 + [caseid]


def lines_frame(spark, rows, path="landing/2020/st01_0000001.csv", received=T0, first_id=1):
    data = [(first_id + i, path, i + 1, received, text) for i, text in enumerate(rows)]
    return spark.createDataFrame(
        data, "line_id long, file_path string, line_no int, received_at timestamp, line string")


@pytest.mark.parametrize("text, expected", [
    ("7", 7), ("+5", 5), ("-9", -9), ("-0", 0), ("0004", 4), ("１２", 12), ('"3"', 3),
    (" 4", None), ("4 ", None), ("NA", None), ("3.0", None), ("", None), ("-", None),
    ("x1", None), ("2147483648", None), ("99999999999", None),
])
def test_integer_field_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "line string")
    out = df.select(parse_integer(field_at(split_fields(F.col("line")), 0), "int").alias("v"))
    assert out.first()["v"] == expected


def test_bigint_column_takes_eleven_digits(spark):
    df = spark.createDataFrame([("40000000001",), ("99999999999999999999",)], "line string")
    out = df.select(parse_integer(field_at(split_fields(F.col("line")), 0), "bigint").alias("v"))
    assert [r["v"] for r in out.collect()] == [40000000001, None]


def test_parse_binds_by_position_and_pads_short_rows(spark):
    short = good()[:20]
    long = good() + ["extra", "#comment"]
    crlf = row(good(caseid="40000000002")) + "\r"
    df = lines_frame(spark, [row(short), row(long), crlf])
    out = parse_lines(df, CONTRACT, ["line_no"]).orderBy("line_no").collect()
    assert out[0]["YEAR"] == 2020 and out[0]["DETNLF"] == 1 and out[0]["VETERAN"] is None
    assert out[0]["CASEID"] is None
    assert out[1]["CASEID"] == 40000000001
    assert out[2]["CASEID"] == 40000000002


def test_quarantine_reasons_in_order(spark):
    bad_value = good()
    bad_value[5] = "NA"
    empty_cell = good()
    empty_cell[7] = ""
    rows = [
        HEADER,                                   # line 1: header, never data
        row(good()),                              # clean
        row(good()[:39]),                         # too few fields
        row(good() + ["#note"]),                  # too many fields
        ",".join([""] * 40),                      # all empty
        row(bad_value),                           # NA
        row(empty_cell),                          # empty cell alone is fine
        "\r",                                     # empty once CR is dropped: not data
        row(good(caseid="1234567890123456789012")),  # overflows bigint
    ]
    out = quarantine_bad_lines(lines_frame(spark, rows), CONTRACT)
    got = {r["line_no"]: r["reason"] for r in out.collect()}
    assert got == {3: "field_count", 4: "field_count", 5: "all_empty", 6: "bad_value",
                   9: "bad_value"}


def test_non_csv_paths_are_not_data(spark):
    df = lines_frame(spark, ["free text", "more, text"], path="landing/2023/readme_00.txt")
    assert quarantine_bad_lines(df, CONTRACT).count() == 0


def test_intake_report_header_and_lateness(spark):
    bom_header = "\ufeff" + HEADER + "\r"
    swapped = HEADER.replace("RACE,GENDER", "GENDER,RACE")
    on_time = lines_frame(spark, [bom_header, row(good()), ""],
                          path="landing/2020/st01_0000001.csv",
                          received=datetime.datetime(2021, 12, 31, 23, 59, 59))
    late = lines_frame(spark, [swapped, row(good()[:3])], path="landing/2020/st02_0000002.csv",
                       received=datetime.datetime(2022, 1, 1, 0, 0, 0), first_id=100)
    text = lines_frame(spark, ["hello"], path="landing/2023/readme_00.txt",
                       received=datetime.datetime(2024, 2, 1), first_id=200)
    report = {r["file_path"]: r for r in
              file_intake_report(on_time.unionByName(late).unionByName(text), CONTRACT).collect()}
    first = report["landing/2020/st01_0000001.csv"]
    assert (first["lines"], first["data_lines"], first["bad_lines"]) == (3, 1, 0)
    assert first["header_ok"] is True and first["late"] is False and first["data_year"] == 2020
    second = report["landing/2020/st02_0000002.csv"]
    assert second["header_ok"] is False and second["late"] is True and second["bad_lines"] == 1
    readme = report["landing/2023/readme_00.txt"]
    assert readme["is_csv"] is False and readme["data_lines"] is None
    assert readme["header_ok"] is None and readme["bad_lines"] is None


def test_redelivered_files_counts_changed_and_missing_lines(spark):
    path = "landing/2021/st03_0000003.csv"
    first = lines_frame(spark, [HEADER, row(good()), row(good("40000000002"))], path=path)
    second = lines_frame(spark, [HEADER, row(good()), row(good("40000000009")),
                                 row(good("40000000010"))],
                         path=path, received=T0 + datetime.timedelta(days=30), first_id=10)
    same = lines_frame(spark, [HEADER], path="landing/2021/st04_0000004.csv", first_id=20)
    same2 = lines_frame(spark, [HEADER], path="landing/2021/st04_0000004.csv",
                        received=T0 + datetime.timedelta(days=1), first_id=30)
    single = lines_frame(spark, [HEADER], path="landing/2021/st05_0000005.csv", first_id=40)
    out = {r["file_path"]: r for r in redelivered_files(
        first.unionByName(second).unionByName(same).unionByName(same2)
        .unionByName(single)).collect()}
    assert set(out) == {path, "landing/2021/st04_0000004.csv"}
    assert out[path]["changed_lines"] == 2 and out[path]["identical"] is False
    assert out[path]["deliveries"] == 2
    assert out["landing/2021/st04_0000004.csv"]["identical"] is True
