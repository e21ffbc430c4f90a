"""Writing and reading the bronze, silver and gold layers.

Layout under a layer root::

    <root>/bronze                     partitioned by STATEFIP
    <root>/silver                     partitioned by split, GENDER, RACE, ETHNIC, MARSTAT, EMPLOY
    <root>/gold/<table>               partitioned by split (demographics also by STATEFIP)

Splits are a partition column, so reading one split prunes to its folders.
Writes rebalance rows on the partition columns first: each partition value is
written by few tasks (few files per folder) while adaptive execution splits a
value that holds a large share of the rows over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caseflow.operators.marts import (
    DEMOGRAPHICS, GOLD_TABLES,
)
from caseflow.schema import SPLITS
from caseflow.session import work_path
from caseflow.sources.contracts import Contract

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)
SPLIT = "split"
BRONZE_PARTITIONS = ("STATEFIP",)
SILVER_PARTITIONS = (SPLIT, "GENDER", "RACE", "ETHNIC", "MARSTAT", "EMPLOY")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that later steps start from the files."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gold_partitions(table: str) -> tuple[str, ...]:
    return (SPLIT, "STATEFIP") if table == DEMOGRAPHICS else (SPLIT,)


def layer_path(root: str, layer: str, table: str | None = None) -> str:
    """Folder of a layer (and gold table) under ``root``."""
    root = root.rstrip("/")
    if layer == BRONZE:
        return f"{root}/bronze"
    if layer == SILVER:
        return f"{root}/silver"
    if layer == GOLD:
        if table not in GOLD_TABLES:
            raise ValueError(f"unknown gold table {table!r}; expected one of {GOLD_TABLES}")
        return f"{root}/gold/{table}"
    raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")


def write_partitioned(df: DataFrame, path: str,
                      partition_by: Sequence[str] | str | None = None,
                      mode: str = "overwrite") -> None:
    """Write Snappy Parquet, partitioned by one column or a list (or not at
    all), replacing the target by default."""
    if isinstance(partition_by, str):
        partition_by = [partition_by]
    partition_by = list(partition_by or [])
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_with_schema(spark: SparkSession, path: str, schema: StructType,
                     order: Sequence[str] | None = None) -> DataFrame:
    """Read a written dataset under a known schema and restore column order.

    Partition columns come back typed by ``schema`` (digits stay strings for a
    string column, NULL partitions stay NULL) and move back to their place.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(order or schema.names))


def read_layer(spark: SparkSession, path: str, contract: Contract,
               extra: Sequence[StructField] = ()) -> DataFrame:
    """Read a layer written under ``contract`` (plus ``extra`` columns such as
    ``split``), in contract order."""
    schema = StructType(list(contract.schema.fields) + list(extra))
    return read_with_schema(spark, path, schema, contract.names + [f.name for f in extra])


def split_field() -> StructField:
    return StructField(SPLIT, StringType(), True)


def layer_scan(spark: SparkSession, root: str, layer: str, split: str | None = "training",
               table: str | None = None, contracts: dict[str, Contract] | None = None
               ) -> DataFrame:
    """Resolve (layer, split, gold table) to its dataset and read it.

    Split defaults to training and is a partition filter; bronze has no split.
    An unknown layer, split or gold table is a ``ValueError``.
    """
    if split is not None and split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; known: {', '.join(SPLITS)}")
    path = layer_path(root, layer, table)
    contracts = contracts or {}
    if layer == BRONZE:
        if BRONZE in contracts:
            return read_layer(spark, path, contracts[BRONZE])
        return spark.read.parquet(path)
    if layer == SILVER and SILVER in contracts:
        df = read_layer(spark, path, contracts[SILVER], [split_field()])
    else:
        df = spark.read.parquet(path)
        if layer == GOLD:
            from caseflow.operators.marts import column_order

            df = df.select(*column_order(table), SPLIT)
    if split is not None:
        df = df.where(F.col(SPLIT) == split)
    return df
