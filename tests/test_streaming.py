"""Streaming intake across stops and restarts, on made-up landed lines."""

from __future__ import annotations

import datetime

from caseflow.schema import BRONZE_COLUMNS
from caseflow.sources.contracts import Contract
from caseflow.streaming import intake as stream

CONTRACT = Contract("bronze", tuple((c, "long" if c == "CASEID" else "integer", False)
                                    for c in BRONZE_COLUMNS))
HEADER = ",".join(BRONZE_COLUMNS)


def _row(caseid: int, year: int = 2020) -> str:
    return ",".join([str(year)] + ["1"] * 35 + ["6", "9", "4", str(caseid)])


def _land(spark, landing, name, path, received, texts, first_id):
    data = [(first_id + i, path, i + 1, received, t) for i, t in enumerate(texts)]
    (spark.createDataFrame(data, stream.LINE_SCHEMA).coalesce(1)
     .write.parquet(f"{landing}/{name}"))


def test_bronze_stream_survives_restarts_without_repeats(spark, tmp_path):
    landing, bronze, ckpt = (str(tmp_path / n) for n in ("landing", "bronze", "ckpt"))
    t0 = datetime.datetime(2021, 3, 1)
    _land(spark, landing, "a1", "landing/2020/st06_1.csv", t0,
          [HEADER, _row(1), _row(2), _row(2), ",".join([""] * 40)], 1)
    stream.start_bronze_ingest(stream.read_landed_stream(spark, landing), CONTRACT,
                               bronze, ckpt).awaitTermination()
    # Restart: a corrected redelivery repeats row 1 and adds row 3.
    _land(spark, landing, "a2", "landing/2020/st06_1.csv", t0 + datetime.timedelta(days=9),
          [HEADER, _row(1), _row(3)], 100)
    stream.start_bronze_ingest(stream.read_landed_stream(spark, landing), CONTRACT,
                               bronze, ckpt).awaitTermination()
    # Restart with nothing new: nothing is written twice.
    stream.start_bronze_ingest(stream.read_landed_stream(spark, landing), CONTRACT,
                               bronze, ckpt).awaitTermination()
    ids = sorted(r["CASEID"] for r in spark.read.parquet(bronze).collect())
    assert ids == [1, 2, 3]


def test_daily_and_counts_streams(spark, tmp_path):
    landing = str(tmp_path / "landing")
    days, counts = str(tmp_path / "days"), str(tmp_path / "counts")
    t0 = datetime.datetime(2021, 3, 1, 10)
    _land(spark, landing, "a1", "landing/2020/st06_1.csv", t0, [HEADER, _row(1), _row(1)], 1)
    _land(spark, landing, "a2", "landing/2019/st06_2.csv", t0 + datetime.timedelta(hours=1),
          [HEADER, _row(5, 2019), ""], 10)
    _land(spark, landing, "a3", "landing/2020/st06_3.csv", t0 + datetime.timedelta(days=2),
          [HEADER, _row(2)], 20)
    for _ in range(2):
        stream.start_daily_arrivals(stream.read_landed_stream(spark, landing), days,
                                    str(tmp_path / "ck1")).awaitTermination()
        for q in stream.start_state_year_counts(stream.read_landed_stream(spark, landing),
                                                CONTRACT, counts, str(tmp_path / "ck2")):
            q.awaitTermination()
    closed = stream.daily_arrivals(spark, days).collect()
    assert [(r["deliveries"], r["lines"], r["data_lines"], r["late_deliveries"])
            for r in closed] == [(2, 6, 3, 1)]
    arrived = (spark.read.schema(stream.LINE_SCHEMA).option("recursiveFileLookup", "true")
               .parquet(landing))
    assert stream.daily_arrivals(spark, days, arrived).count() == 2
    got = {(r["YEAR"], r["STATEFIP"]): (r["rows"], r["clients"])
           for r in stream.state_year_counts(spark, counts).collect()}
    assert got == {(2020, 6): (3, 2), (2019, 6): (1, 1)}


def test_upsert_by_file_replaces_and_hides_old_rows(spark, tmp_path):
    from caseflow.plans.upsert import read_file_table, upsert_by_file

    table, ledger = str(tmp_path / "table"), str(tmp_path / "ledger")
    t0 = datetime.datetime(2021, 3, 1)
    schema = stream.LINE_SCHEMA

    def lines(rows):
        return spark.createDataFrame(rows, schema)

    first = [(1, "landing/2020/a.csv", 1, t0, HEADER), (2, "landing/2020/a.csv", 2, t0, _row(1)),
             (3, "landing/2020/b.csv", 1, t0, HEADER), (4, "landing/2020/b.csv", 2, t0, _row(7))]
    later = t0 + datetime.timedelta(days=5)
    second = first + [(5, "landing/2020/a.csv", 1, later, HEADER),
                      (6, "landing/2020/a.csv", 2, later, _row(2)),
                      (7, "landing/2020/b.csv", 1, later, HEADER)]
    upsert_by_file(spark, lines(first), CONTRACT, table, ledger)
    # The same run again applies nothing twice.
    assert upsert_by_file(spark, lines(first), CONTRACT, table, ledger).count() == 0
    upsert_by_file(spark, lines(second), CONTRACT, table, ledger)
    got = sorted((r["file_path"], r["CASEID"]) for r in
                 read_file_table(spark, table, ledger, CONTRACT).collect())
    # a.csv now holds its second delivery; b.csv's redelivery has no rows left.
    assert got == [("landing/2020/a.csv", 2)]
