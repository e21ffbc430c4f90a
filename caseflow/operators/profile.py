"""Column profiles and the partition-column advisor.

Per-column statistics over many columns are computed in one plan: the table
is unpivoted to ``(position, value)`` inside the scan's code-generated stage
and aggregated to ``(position, value) -> rows``. Low-cardinality columns
collapse to a handful of rows in each task's partial aggregate before any
shuffle. From that one aggregate come distinct counts (NULL as a value or
not), group-size skew, NULL and missing-code counts and bounds -- instead of
one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, ByteType, IntegerType, LongType, MapType, ShortType, StructType,
)

from caseflow.schema import MISSING_CODE

_INTEGRAL = (IntegerType, LongType, ShortType, ByteType)
_NESTED = (ArrayType, MapType, StructType, BinaryType)


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(position, column_name, value, rows)``: every distinct value of every
    column (NULL kept as a value) with its row count.

    Integral columns unpivot as bigint; others as string. Nested and binary
    columns are skipped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = [c for c in (columns or df.columns) if not isinstance(types[c], _NESTED)]
    integral = all(isinstance(types[c], _INTEGRAL) for c in columns)
    target = "bigint" if integral else "string"
    tags = [f"{i}" for i in range(len(columns))]
    wide = df.select(*[F.col(c).cast(target).alias(t) for c, t in zip(columns, tags)])
    names = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(i), F.lit(c))])
    return (wide.unpivot([], tags, "__tag", "value")
            .groupBy("__tag", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("__tag").cast("int").alias("position"),
                    F.element_at(names, F.col("__tag").cast("int")).alias("column_name"),
                    "value", "rows"))


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct values per column, NULL counted as one value, and the ratio to
    the row count."""
    return column_skew(df, columns).select("column_name", "position",
                                           F.col("groups").alias("distinct_count"), "ratio")


def column_skew(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: distinct values (NULL a value), ratio to rows, and the mean,
    sample deviation (0 for one group) and CV of group sizes."""
    counts = value_counts(df, columns)
    per_column = counts.groupBy("position", "column_name").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("rows").alias("__rows"),
        F.avg("rows").alias("mean_size"),
        F.coalesce(F.stddev_samp("rows"), F.lit(0.0)).alias("stddev_size"))
    return per_column.select(
        "column_name", "position", "groups",
        (F.col("groups") / F.col("__rows").cast("double")).alias("ratio"),
        "mean_size", "stddev_size",
        (F.col("stddev_size") / F.col("mean_size")).alias("cv"))


def group_size_skew(df: DataFrame, threshold: float = 0.5,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Group-size statistics of the columns whose cardinality ratio is at most
    ``threshold``. Empty input gives no rows."""
    return (column_skew(df, columns).where(F.col("ratio") <= threshold)
            .select("column_name", "groups", "mean_size", "stddev_size", "cv"))


def partition_scores(df: DataFrame, threshold: float = 0.5,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Every eligible column with its score ``0.5*distinct + 0.5/(1+cv)`` and
    rank (1 = best; ties go to the earlier column)."""
    eligible = column_skew(df, columns).where(F.col("ratio") <= threshold)
    scored = eligible.select(
        "column_name", "position", F.col("groups").alias("distinct_count"), "cv",
        (F.lit(0.5) * F.col("groups") + F.lit(0.5) / (F.lit(1.0) + F.col("cv"))).alias("score"))
    # One row per column: the window holds at most as many rows as columns.
    order = Window.orderBy(F.col("score").desc(), F.col("position").asc())
    return scored.withColumn("rank", F.row_number().over(order).cast("int"))


def partition_advisor(df: DataFrame, threshold: float = 0.5,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the best column to partition by and its score (NULLs when no
    column is eligible or the input is empty)."""
    best = (partition_scores(df, threshold, columns).where(F.col("rank") == 1)
            .select(F.col("column_name").alias("partition_column"), "score"))
    empty = df.sparkSession.createDataFrame(
        [(None, None)], "partition_column string, score double")
    # Exactly one row: the pick, else the NULL row.
    return (best.unionByName(empty)
            .orderBy(F.col("partition_column").isNull(), "partition_column").limit(1))


def pick_partition_column(df: DataFrame, threshold: float = 0.5,
                          columns: Sequence[str] | None = None) -> str | None:
    """The advisor's pick as a Python value (a single-row decision)."""
    row = partition_advisor(df, threshold, columns).first()
    return None if row is None else row["partition_column"]


def bronze_profile(df: DataFrame, columns: Sequence[str] | None = None,
                   missing_code: int = MISSING_CODE) -> DataFrame:
    """Per column in one pass: NULLs, missing codes, distinct non-NULL values,
    and the bounds of non-NULL values as bigint."""
    counts = value_counts(df, columns)
    v = F.col("value")
    return counts.groupBy("column_name", "position").agg(
        F.coalesce(F.sum(F.when(v.isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(v == missing_code, F.col("rows"))), F.lit(0)).cast("long")
        .alias("missing_count"),
        F.count(v).alias("distinct_count"),
        F.min(v).cast("long").alias("min_value"),
        F.max(v).cast("long").alias("max_value"))


def column_bounds(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Smallest and largest non-NULL value of every column, as bigint; one
    aggregate, one row per column."""
    columns = list(columns or df.columns)
    row = df.agg(*[F.struct(F.lit(c).alias("column_name"),
                            F.min(c).cast("long").alias("min_value"),
                            F.max(c).cast("long").alias("max_value")).alias(f"__{i}")
                   for i, c in enumerate(columns)])
    return row.select(F.inline(F.array(*[F.col(f"__{i}") for i in range(len(columns))])))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row holding each column's NULL count, same names and order."""
    columns = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
