"""Bounded-error estimates that stay cheap at any scale.

* Distinct clients per state: HyperLogLog++ sketches (``approx_count_distinct``)
  merged across tasks; state size is fixed per group whatever the group's size.
* Age quantiles per region: Greenwald-Khanna summaries (``percentile_approx``)
  with rank error 1/accuracy.
* Most frequent strata: one partial/final hash aggregate of stratum counts.
  Partial aggregation collapses each task's rows to at most one entry per
  stratum before the shuffle, so the pass costs no more than a sketch would,
  and the counts it returns are exact (error 0, inside any stated bound).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.schema import MISSING_CODE, STRATA_COLUMNS


def approx_distinct_by(df: DataFrame, group: str, column: str,
                       rsd: float = 0.01, name: str = "approx_clients") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``column`` values per group
    (standard error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).alias(name))


def approx_quantiles_by(df: DataFrame, group: str, column: str,
                        quantiles: Sequence[float] = (0.5, 0.9), accuracy: int = 10_000,
                        exclude: Sequence[int] = (MISSING_CODE,)) -> DataFrame:
    """Exact count and approximate quantiles of ``column`` per group, over
    non-NULL values not in ``exclude``. Rank error at most n / accuracy."""
    counted = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*exclude))
    qs = F.percentile_approx(column, list(quantiles), accuracy)
    out = counted.groupBy(group).agg(F.count(F.lit(1)).alias("n"), qs.alias("__q"))
    names = [f"{column.lower()}_p{int(round(q * 100))}" for q in quantiles]
    return out.select(group, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def top_strata_counts(df: DataFrame, k: int = 10,
                      strata: Sequence[str] = STRATA_COLUMNS) -> DataFrame:
    """The ``k`` most frequent strata with their counts, ranked 1..k (ties by
    the stratum values, NULLs first)."""
    counts = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("approx_count"))
    order = [F.col("approx_count").desc(), *[F.col(s).asc_nulls_first() for s in strata]]
    top = counts.orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *strata, "approx_count")
