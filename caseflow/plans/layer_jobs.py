"""Layer jobs: build, write and read back the bronze, silver and gold layers.

Every job takes the Spark session and the folder holding the input tables,
plus an optional output folder (default: a fresh folder under the session's
shared work folder, see :func:`caseflow.session.work_path`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import marts
from caseflow.operators.profile import pick_partition_column
from caseflow.operators.cleaning import clean
from caseflow.plans.inputs import CASE_RECORDS, Inputs
from caseflow.plans.refresh import (
    bronze_stage, gold_stage, ingest_landed, refresh_from_rows, silver_stage,
    split_row_counts,
)
from caseflow.session import work_path
from caseflow.sources.landed import read_csv_files
from caseflow.sources.layers import (
    BRONZE_PARTITIONS, layer_scan as scan_layer, read_layer, write_partitioned,
)


def bronze_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean ``case_records`` into bronze: gate the table's own schema, write
    by STATEFIP, read back."""
    src = Inputs(spark, root)
    rows = clean(src.table(CASE_RECORDS))
    return bronze_stage(spark, rows, src.bronze_contract, out or work_path(spark, "layers"))


def bronze_from_csv(spark: SparkSession, csv: str, root: str, out: str | None = None) -> DataFrame:
    """The ``.csv`` files of a folder, each with a header line, into cleaned, written bronze, under the
    contract in the data folder ``root``."""
    contract = Inputs(spark, root).bronze_contract
    return bronze_stage(spark, clean(read_csv_files(spark, csv, contract)), contract,
                        out or work_path(spark, "layers"))


def bronze_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed CSV (latest delivery per path) into cleaned, written bronze."""
    src = Inputs(spark, root)
    rows = ingest_landed(src.lines(), src.bronze_contract)
    return bronze_stage(spark, rows, src.bronze_contract, out or work_path(spark, "layers"))


def silver_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean records to bronze, then decode and split into written silver."""
    src = Inputs(spark, root)
    out = out or work_path(spark, "layers")
    bronze_stage(spark, src.cleaned(), src.bronze_contract, out)
    return silver_stage(spark, out, src.bronze_contract, src.silver_contract, src.codebook,
                        src.seed)


def gold_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bronze and silver, then the four gold tables per split; row counts per
    (table, split)."""
    src = Inputs(spark, root)
    out = out or work_path(spark, "layers")
    bronze_stage(spark, src.cleaned(), src.bronze_contract, out)
    silver_stage(spark, out, src.bronze_contract, src.silver_contract, src.codebook, src.seed)
    gold = gold_stage(spark, out, src.silver_contract, src.codebook)
    counts = [split_row_counts(df, table) for table, df in gold.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.select(F.col("dataset").alias("table_name"), "split", "rows")


def full_layer_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed CSV to bronze, silver and gold; row counts of all 16 datasets."""
    src = Inputs(spark, root)
    rows = ingest_landed(src.lines(), src.bronze_contract)
    return refresh_from_rows(spark, rows, src.bronze_contract, src.silver_contract,
                             src.codebook, out or work_path(spark, "layers"), src.seed)


def partitioned_layer_roundtrip(spark: SparkSession, root: str,
                                out: str | None = None) -> DataFrame:
    """Write cleaned records partitioned by STATEFIP and read them back under
    the contract (types and column order restored)."""
    src = Inputs(spark, root)
    path = out or work_path(spark, "roundtrip")
    write_partitioned(src.cleaned(), path, BRONZE_PARTITIONS)
    return read_layer(spark, path, src.bronze_contract)


def _partition_report(written: DataFrame, column: str | None) -> DataFrame:
    """One row per partition written: column, value as text, rows."""
    if column is None:
        return written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(None).cast("string").alias("partition_column"),
            F.lit(None).cast("string").alias("partition_value"), "rows")
    return (written.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(column).alias("partition_column"),
                    F.col(column).cast("string").alias("partition_value"), "rows"))


def write_by_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write cleaned records partitioned by STATEFIP (replacing the target);
    one row per partition written."""
    src = Inputs(spark, root)
    path = out or work_path(spark, "by-state")
    write_partitioned(src.cleaned(), path, BRONZE_PARTITIONS)
    return _partition_report(read_layer(spark, path, src.bronze_contract), "STATEFIP")


def write_flat(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write cleaned records as flat Parquet (replacing the target) and read
    them back under the bronze contract."""
    src = Inputs(spark, root)
    path = out or work_path(spark, "flat")
    write_partitioned(src.cleaned(), path)
    return read_layer(spark, path, src.bronze_contract)


def write_auto_partitioned(spark: SparkSession, root: str, out: str | None = None,
                           threshold: float = 0.5) -> DataFrame:
    """Write cleaned records partitioned by the advisor's pick (unpartitioned
    when nothing qualifies); one row per partition written."""
    src = Inputs(spark, root)
    path = out or work_path(spark, "auto")
    # The advice and the write both read the cleaned rows: clean them once.
    cleaned = work_path(spark, "cleaned")
    write_partitioned(src.cleaned(), cleaned)
    rows = read_layer(spark, cleaned, src.bronze_contract)
    column = pick_partition_column(rows, threshold)
    write_partitioned(rows, path, column)
    return _partition_report(read_layer(spark, path, src.bronze_contract), column)


def build_layers(spark: SparkSession, root: str, out: str, gold: bool = True) -> Inputs:
    """Write bronze, silver and (optionally) gold from ``case_records``."""
    src = Inputs(spark, root)
    bronze_stage(spark, src.cleaned(), src.bronze_contract, out)
    silver_stage(spark, out, src.bronze_contract, src.silver_contract, src.codebook, src.seed)
    if gold:
        gold_stage(spark, out, src.silver_contract, src.codebook)
    return src


def layer_scan(spark: SparkSession, root: str, layer: str = "gold",
               split: str | None = "training", table: str | None = marts.DEMOGRAPHICS,
               out: str | None = None) -> DataFrame:
    """Build the layers from ``case_records`` and read one written dataset back
    by (layer, split, gold table); training by default."""
    out = out or work_path(spark, "layers")
    src = build_layers(spark, root, out, gold=(layer == "gold"))
    contracts = {"bronze": src.bronze_contract, "silver": src.silver_contract}
    return scan_layer(spark, out, layer, split, table, contracts)


# The SQL runner's default query: how many records of each region report more
# than one diagnosis.
REGIONS_WITH_SEVERAL_DIAGNOSES_SQL = """
SELECT REGION, count_if(NUMMHS > 1) AS several_diagnoses, count(*) AS records
FROM table
GROUP BY REGION
"""


def run_sql_on_layer(spark: SparkSession, dataset: DataFrame, sql: str,
                     view: str = "table") -> DataFrame:
    """Expose ``dataset`` as the temporary view ``view`` and run ``sql``."""
    dataset.createOrReplaceTempView(view)
    return spark.sql(sql)


def sql_on_written_layer(spark: SparkSession, layers: str, sql: str, layer: str = "silver",
                         split: str | None = "training", table: str | None = None) -> DataFrame:
    """Run ``sql`` over a dataset of layers written earlier under ``layers``, as view ``table``."""
    return run_sql_on_layer(spark, scan_layer(spark, layers, layer, split, table), sql)


def adhoc_sql(spark: SparkSession, root: str, sql: str = REGIONS_WITH_SEVERAL_DIAGNOSES_SQL,
              layer: str = "silver", split: str | None = "training",
              table: str | None = None, out: str | None = None) -> DataFrame:
    """Build the layers, expose one written dataset as view ``table`` and run
    user SQL over it (by default a count by region on silver training)."""
    dataset = layer_scan(spark, root, layer, split, table, out)
    return run_sql_on_layer(spark, dataset, sql)

