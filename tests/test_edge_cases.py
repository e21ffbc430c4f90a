"""Small tables, invented for the tests, on which whole jobs must still report everything."""

from __future__ import annotations

import datetime as dt
import io
import shutil
import zipfile

import pytest
from pyspark.sql import functions as F

from caseflow.operators.balance import percent_text
from caseflow.plans import intake_jobs, layer_jobs, record_jobs
from caseflow.plans.inputs import Inputs
from caseflow.plans.refresh import bronze_stage
from caseflow.plans.upsert import read_file_table, upsert_by_file
from caseflow.sources.bundles import archive_lines
from caseflow.sources.layers import layer_scan


@pytest.fixture
def three_records(spark, sf0001, tmp_path):
    """A data folder with three client records."""
    for name in ("code_labels", "layer_fields"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    spark.read.parquet(f"{sf0001}/case_records.parquet").where("AGE is not null").limit(3).write.parquet(
        str(tmp_path / "case_records.parquet"))
    return str(tmp_path)


def test_every_split_is_counted(spark, three_records):
    counts = record_jobs.layer_row_counts(spark, three_records).collect()
    assert len(counts) == 4
    assert sum(r.rows for r in counts if r.dataset == "silver") == 3
    gold = layer_jobs.gold_build(spark, three_records).collect()
    assert len(gold) == 12 and sum(r.rows for r in gold) == 12


def test_percentages_are_rounded_once(spark):
    rows = spark.createDataFrame([(36, 240_001), (1, 8), (1, 800), (3, 800), (5, 5), (None, 5)], "n bigint, total bigint")
    found = [r[0] for r in rows.coalesce(1).select(percent_text(F.col("n"), F.col("total"))).collect()]
    assert found == ["0.01", "12.50", "0.12", "0.38", "100.00", None]


def test_unknown_split_is_an_error(spark):
    with pytest.raises(ValueError, match="unknown split"):
        layer_scan(spark, "/nowhere", "silver", "trainign")


def test_nulls_can_stop_the_bronze_stage(spark, sf0001, tmp_path):
    src = Inputs(spark, sf0001)
    with pytest.raises(ValueError):
        bronze_stage(spark, src.bronze(), src.bronze_contract, str(tmp_path / "out"), reject_nulls=True)
    assert not (tmp_path / "out").exists()


def test_inferred_scan_is_not_led_by_one_line(spark, sf0001, tmp_path):
    shutil.copy(f"{sf0001}/layer_fields.parquet", tmp_path)
    names = Inputs(spark, sf0001).bronze_contract.names
    swapped = [names[6], *names[1:6], names[0], *names[7:]]
    line = ",".join(["1"] * 39 + ["12345678901"])
    at = dt.datetime(2021, 1, 1)
    rows = [(1, "a/1.csv", 1, at, ",".join(swapped)), (2, "a/1.csv", 2, at, "1,2,3"), (3, "a/1.csv", 3, at, line),
            (4, "a/2.csv", 1, at, ",".join(names).lower()), (5, "a/2.csv", 2, at, line), (6, "a/2.csv", 3, at, "x" + line)]
    spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, received_at timestamp, line string").coalesce(
        1).write.parquet(str(tmp_path / "case_lines.parquet"))
    out = intake_jobs.csv_scan_inferred(spark, str(tmp_path))
    assert out.columns == names and out.count() == 4
    assert [out.schema[i].dataType.simpleString() for i in (0, 1, 39)] == ["string", "int", "bigint"]


def test_older_delivery_does_not_replace_a_newer_one(spark, sf0001, tmp_path):
    contract = Inputs(spark, sf0001).bronze_contract
    table, ledger = str(tmp_path / "table"), str(tmp_path / "ledger")

    def deliver(day: int, year: int) -> None:
        rows = [("a.csv", dt.datetime(2021, 1, day), 1, ",".join(contract.names)),
                ("a.csv", dt.datetime(2021, 1, day), 2, ",".join([str(year)] + ["1"] * 39))]
        upsert_by_file(spark, spark.createDataFrame(rows, "file_path string, received_at timestamp, line_no int, line string"),
                       contract, table, ledger)

    for day, year in ((2, 2020), (1, 2019)):
        deliver(day, year)
        assert [r.YEAR for r in read_file_table(spark, table, ledger, contract).collect()] == [2020]


def test_bad_byte_spoils_only_its_own_field(spark):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        archive.writestr("data/a.csv", b"h\n1,\xff\n2,3")
    out = archive_lines(spark.createDataFrame([(1, held.getvalue())], "archive_id bigint, content binary"))
    assert sorted(r.line for r in out.collect()) == ["1,�", "2,3", "h"]


def test_csv_files_and_sql_on_their_written_layer(spark, sf0001, tmp_path):
    names = Inputs(spark, sf0001).bronze_contract.names
    for i, first in enumerate((["2021", "5"], ["20x1", ""])):
        fields = first + ["1"] * (len(names) - 2)
        (tmp_path / f"part{i}.csv").write_text(",".join(names) + "\n" + ",".join(fields) + "\n")
    layers = str(tmp_path / "layers")
    layer_jobs.bronze_from_csv(spark, str(tmp_path / "*.csv"), sf0001, layers)
    found = layer_jobs.sql_on_written_layer(
        spark, layers, f"SELECT {names[0]}, {names[1]}, {names[2]} FROM table", "bronze", None)
    assert {tuple(r) for r in found.collect()} == {(2021, 5, 1), (None, None, 1)}


def test_reports_read_a_written_bronze_layer(spark, three_records):
    before = {tuple(r) for r in record_jobs.caseid_conflicts(spark, three_records).collect()}
    assert "bronze" not in "".join(Inputs(spark, three_records).bronze().inputFiles())
    layer_jobs.bronze_clean(spark, three_records, three_records)
    layer = Inputs(spark, three_records).bronze()
    assert all("/bronze/" in f for f in layer.inputFiles())
    assert "Exchange" not in layer._jdf.queryExecution().executedPlan().toString()
    assert layer.count() == 3
    assert {tuple(r) for r in record_jobs.caseid_conflicts(spark, three_records).collect()} == before


def test_auto_partitioned_write_keeps_every_row(spark, sf0001):
    report = layer_jobs.write_auto_partitioned(spark, sf0001).collect()
    assert len({r.partition_column for r in report}) == 1
    assert sum(r.rows for r in report) == Inputs(spark, sf0001).cleaned().count()
