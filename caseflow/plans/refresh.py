"""The bronze -> silver -> gold refresh, stage by stage.

Each stage reads the previous layer's written table (so any stage can be
rerun alone), gates its schema against the contract *before* writing, and
replaces its own output. A failing gate raises and leaves that layer
unwritten. Writing each layer also cuts the lineage: a lost executor costs a
recomputation from the last written layer, never from the raw input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import marts
from caseflow.operators.cleaning import clean
from caseflow.operators.quality import layer_gate, null_gate
from caseflow.operators.sampling import DEFAULT_SEED, stratified_split
from caseflow.operators.transforms import decode_codes
from caseflow.schema import SPLITS
from caseflow.sources.contracts import Codebook, Contract
from caseflow.sources.landed import csv_data_lines, latest_delivery_lines, parse_lines
from caseflow.sources.layers import (
    BRONZE, BRONZE_PARTITIONS, GOLD, SILVER, SILVER_PARTITIONS, SPLIT, gold_partitions,
    layer_path, read_layer, split_field, write_partitioned,
)

COUNT_SCHEMA = "dataset string, split string, rows long"


def parse_landed(lines: DataFrame, contract: Contract, latest_only: bool = True,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of landed CSV data lines (every field bound by position).

    With ``latest_only`` each path contributes its latest delivery alone.
    """
    chosen = latest_delivery_lines(lines) if latest_only else lines
    return parse_lines(csv_data_lines(chosen), contract, keep)


def ingest_landed(lines: DataFrame, contract: Contract) -> DataFrame:
    """Bronze rows from landed lines: latest delivery per path, parsed, cleaned."""
    return clean(parse_landed(lines, contract))


def bronze_stage(spark: SparkSession, rows: DataFrame, contract: Contract, root: str,
                 reject_nulls: bool = False) -> DataFrame:
    """Gate and write cleaned rows as bronze (partitioned by STATEFIP).

    With ``reject_nulls``, a NULL in a column that the contract declares
    non-nullable fails the stage before anything is written."""
    gated = layer_gate(rows, contract).select(*contract.names)
    if reject_nulls:
        null_gate(gated, contract)
    path = layer_path(root, BRONZE)
    write_partitioned(gated, path, BRONZE_PARTITIONS)
    return read_layer(spark, path, contract)


def read_bronze(spark: SparkSession, root: str, contract: Contract) -> DataFrame:
    return read_layer(spark, layer_path(root, BRONZE), contract)


def silver_frame(bronze: DataFrame, bronze_contract: Contract, codebook: Codebook,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Split (hash of the bronze row), then decode the five stratum columns."""
    tagged = stratified_split(bronze, seed=seed, key_columns=bronze_contract.names)
    return decode_codes(tagged, codebook)


def silver_stage(spark: SparkSession, root: str, bronze_contract: Contract,
                 silver_contract: Contract, codebook: Codebook,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Read written bronze, decode and split it, gate, write silver."""
    silver = silver_frame(read_bronze(spark, root, bronze_contract), bronze_contract,
                          codebook, seed)
    layer_gate(silver.drop(SPLIT), silver_contract)
    path = layer_path(root, SILVER)
    write_partitioned(silver.select(*silver_contract.names, SPLIT), path, SILVER_PARTITIONS)
    return read_layer(spark, path, silver_contract, [split_field()])


def read_silver(spark: SparkSession, root: str, contract: Contract) -> DataFrame:
    return read_layer(spark, layer_path(root, SILVER), contract, [split_field()])


def gold_stage(spark: SparkSession, root: str, silver_contract: Contract,
               codebook: Codebook, tables: Sequence[str] = marts.GOLD_TABLES
               ) -> dict[str, DataFrame]:
    """Build every gold table from written silver, per split, and write it.

    Each mart reads only its own columns of the columnar silver layer, so the
    four writes together read about one copy of silver. Age bounds per split
    come from a small aggregate over (split, AGE).
    """
    silver = read_silver(spark, root, silver_contract)
    written = {}
    for table in tables:
        built = marts.build(table, silver, codebook, by=[SPLIT])
        path = layer_path(root, GOLD, table)
        write_partitioned(built, path, gold_partitions(table))
        written[table] = spark.read.parquet(path).select(*marts.column_order(table), SPLIT)
    return written


def split_row_counts(df: DataFrame, dataset: str) -> DataFrame:
    """``(dataset, split, rows)`` of a split-partitioned dataset: a row for every
    split, with 0 where it is empty."""
    counts = df.agg(*[F.count_if(F.col(SPLIT) == s).alias(s) for s in SPLITS])
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).alias("rows"))
                               for s in SPLITS]))
    return counts.select(each.alias("x")).select(F.lit(dataset).alias("dataset"), "x.*")


def refresh_from_rows(spark: SparkSession, rows: DataFrame, bronze_contract: Contract,
                      silver_contract: Contract, codebook: Codebook, root: str,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Bronze, silver and gold from cleaned rows; row counts per dataset."""
    bronze = bronze_stage(spark, rows, bronze_contract, root)
    silver = silver_stage(spark, root, bronze_contract, silver_contract, codebook, seed)
    gold = gold_stage(spark, root, silver_contract, codebook)
    counts = [bronze.agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(BRONZE).alias("dataset"), F.lit(None).cast("string").alias("split"),
                      "rows"),
              split_row_counts(silver, SILVER)]
    counts += [split_row_counts(df, table) for table, df in gold.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
