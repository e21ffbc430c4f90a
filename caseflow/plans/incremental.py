"""New and corrected files into layers that are already written.

A run parses only the deliveries that it has not seen, and rewrites only the parts of bronze,
silver and gold that they touch. A part holds the rows of one state and year. Under the root::

    delivered     typed rows of every delivery, kept for good and only added to
    applied       the deliveries that the layers hold, added when all layers are written
    bronze, silver, gold/<table>, age_bounds

`delivered` says which files hold a row, so a row goes only when no file has it any more. Every
layer is rewritten from the one before it, and no part from itself. A run that stops anywhere is
simply repeated: its deliveries are not in `applied` yet, so the same parts are written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from caseflow.operators import marts
from caseflow.operators.cleaning import all_null, drop_duplicate_rows
from caseflow.operators.quality import layer_gate
from caseflow.operators.sampling import DEFAULT_SEED
from caseflow.operators.transforms import min_max_normalize
from caseflow.plans.refresh import silver_frame
from caseflow.plans.upsert import applied_deliveries, pending_deliveries
from caseflow.sources.contracts import Codebook, Contract
from caseflow.sources.landed import csv_data_lines, parse_lines
from caseflow.sources.layers import (
    BRONZE, GOLD, SILVER, SPLIT, exists, layer_path, split_field, stored,
)

PART = "part"
DELIVERY = ("file_path", "received_at")
AGE_BOUNDS_SCHEMA = f"{SPLIT} string, lo int, hi int"


def part_of() -> Column:
    """The part that a row belongs to: its state and year."""
    return F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ("STATEFIP", "YEAR")])


def read_parts(spark: SparkSession, path: str, schema: StructType,
               parts: Sequence[str] | None = None) -> DataFrame:
    """A dataset laid out by part, all of it or the folders of some parts."""
    whole = StructType([*schema.fields, StructField(PART, StringType())])
    df = spark.read.schema(whole).parquet(path)
    return df if parts is None else df.where(F.col(PART).isin(list(parts)))


def replace_parts(df: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Replace the given parts of a dataset by the rows of ``df``, whose column ``part`` names theirs.

    Other parts stay as they are. A part without rows is left as an empty file."""
    (df.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(path))
    filled = {r[PART] for r in df.select(PART).distinct().collect()}
    for part in sorted(set(parts) - filled):
        df.drop(PART).limit(0).write.mode("overwrite").parquet(f"{path}/{PART}={part}")


def _schema(contract: Contract, *extra: StructField) -> StructType:
    return StructType([*contract.schema.fields, *extra])


def _delivered(spark: SparkSession, root: str, contract: Contract,
               parts: Sequence[str] | None = None) -> DataFrame:
    delivery = StructField("file_path", StringType()), StructField("received_at", TimestampType())
    return read_parts(spark, f"{root}/delivered", _schema(contract, *delivery), parts)


def refresh_layers(spark: SparkSession, lines: DataFrame, bronze_contract: Contract,
                   silver_contract: Contract, codebook: Codebook, root: str,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Bring the layers under ``root`` up to date with the landed lines received so far.

    The first run writes them. Afterwards bronze holds the rows of each ``.csv`` path's latest
    delivery, cleaned. Returns per STATEFIP (NULL a group of its own) the bronze rows before and
    after the run, and how many were removed and added."""
    root = root.rstrip("/")
    applied = applied_deliveries(spark, f"{root}/applied")
    pending = stored(pending_deliveries(lines, applied), "pending")
    if pending.isEmpty():
        return _changes(spark, root, bronze_contract, None)

    new = lines.join(pending, list(DELIVERY), "left_semi")
    rows = drop_duplicate_rows(parse_lines(csv_data_lines(new), bronze_contract, DELIVERY)
                               .where(~all_null(bronze_contract.names))).withColumn(PART, part_of())
    rows.hint("rebalance", PART).write.mode("append").partitionBy(PART).parquet(f"{root}/delivered")

    before = applied.groupBy("file_path").agg(F.max("received_at").alias("before_at"))
    versions = stored(before.join(pending.withColumnRenamed("received_at", "new_at"), "file_path", "full")
                      .withColumn("after_at", F.coalesce("new_at", "before_at")), "versions")
    # Also the parts that a stopped run may have changed for a delivery that is no longer the latest.
    unsettled = (_delivered(spark, root, bronze_contract).join(versions.where("new_at is not null"), "file_path")
                 .where(F.col("before_at").isNull() | (F.col("received_at") >= F.col("before_at"))))
    parts = [r[PART] for r in unsettled.select(PART).distinct().collect()]

    compared = (_delivered(spark, root, bronze_contract, parts).join(versions, "file_path")
                .groupBy(*bronze_contract.names, PART)
                .agg(F.max(F.col("received_at").eqNullSafe(F.col("before_at"))).alias("had"),
                     F.max(F.col("received_at") == F.col("after_at")).alias("has")))
    compared = stored(compared.where("had or has"), "compared")

    bronze = layer_gate(compared.where("has").select(*bronze_contract.names), bronze_contract)
    replace_parts(bronze.withColumn(PART, part_of()), layer_path(root, BRONZE), parts)
    _update_silver(spark, root, bronze_contract, silver_contract, codebook, seed, parts)
    _update_gold(spark, root, silver_contract, codebook, parts)
    pending.write.mode("append").parquet(f"{root}/applied")
    return _changes(spark, root, bronze_contract, compared)


def _update_silver(spark: SparkSession, root: str, bronze_contract: Contract, silver_contract: Contract,
                   codebook: Codebook, seed: int, parts: Sequence[str]) -> None:
    bronze = read_parts(spark, layer_path(root, BRONZE), bronze_contract.schema, parts)
    silver = silver_frame(bronze, bronze_contract, codebook, seed)
    layer_gate(silver.drop(SPLIT, PART), silver_contract)
    replace_parts(silver.select(*silver_contract.names, SPLIT, PART), layer_path(root, SILVER), parts)


def _update_gold(spark: SparkSession, root: str, contract: Contract, codebook: Codebook,
                 parts: Sequence[str]) -> None:
    """The four gold tables. Normalized ages depend on the bounds of the whole split: when
    these have moved, the outcomes are written anew for all parts."""
    path, schema = layer_path(root, SILVER), _schema(contract, split_field())
    whole, touched = read_parts(spark, path, schema), read_parts(spark, path, schema, parts)
    for table in (marts.DEMOGRAPHICS, marts.DIAGNOSIS, marts.SERVICES):
        replace_parts(marts.build(table, touched, codebook, by=[SPLIT, PART]), layer_path(root, GOLD, table), parts)

    bounds = [tuple(r) for r in whole.groupBy(SPLIT).agg(F.min("AGE"), F.max("AGE")).orderBy(SPLIT).collect()]
    known = f"{root}/age_bounds"
    same = exists(spark, f"{known}/_SUCCESS") and bounds == [
        tuple(r) for r in spark.read.schema(AGE_BOUNDS_SCHEMA).parquet(known).orderBy(SPLIT).collect()]
    if not same:
        touched, parts = whole, [r[PART] for r in whole.select(PART).distinct().collect()] + list(parts)
    ages = spark.createDataFrame([(s, age) for s, lo, hi in bounds for age in (lo, hi)], f"{SPLIT} string, AGE int")
    outcomes = min_max_normalize(touched.select(*marts.OUTCOME_COLUMNS, SPLIT, PART), "AGE", "AGE_NORMALIZED",
                                 by=[SPLIT], fit_on=ages, few_groups=True)
    replace_parts(outcomes, layer_path(root, GOLD, marts.OUTCOMES), parts)
    if not same:
        spark.createDataFrame(bounds, AGE_BOUNDS_SCHEMA).write.mode("overwrite").parquet(known)


def _changes(spark: SparkSession, root: str, contract: Contract, compared: DataFrame | None) -> DataFrame:
    """Rows before and after, removed and added, per STATEFIP."""
    schema = "STATEFIP int, removed bigint, added bigint, rows_after bigint"
    path = layer_path(root, BRONZE)
    counted = spark.createDataFrame([], schema)
    if exists(spark, path):
        counted = read_parts(spark, path, contract.schema).groupBy("STATEFIP").agg(
            F.lit(0).alias("removed"), F.lit(0).alias("added"), F.count(F.lit(1)).alias("rows_after"))
    if compared is not None:
        counted = counted.union(compared.groupBy("STATEFIP").agg(
            F.count_if(F.col("had") & ~F.col("has")), F.count_if(F.col("has") & ~F.col("had")), F.lit(0)))
    total = counted.groupBy("STATEFIP").agg(*[F.sum(c).alias(c) for c in ("removed", "added", "rows_after")])
    before = F.col("rows_after") - F.col("added") + F.col("removed")
    return stored(total.select("STATEFIP", before.alias("rows_before"), "removed", "added", "rows_after"), "changes")
