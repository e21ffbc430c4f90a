"""Split-balance reports: do the splits keep every stratum's share?

All three work on one split-tagged frame. Per-stratum counts of every split
come from a single pivot aggregate (rather than the three full outer joins of
separately counted splits), so a stratum missing from a split is a NULL count
and NULL strata match null-safely by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.sampling import TESTING, TRAINING, VALIDATION
from caseflow.schema import STRATA_COLUMNS

_PREFIX = {TRAINING: "train", TESTING: "test", VALIDATION: "validation"}


def percent_text(count: Column, total: Column) -> Column:
    """count*100/total rounded half-to-even to two decimals, as text with
    exactly two decimals ('12.35'). Rounded once, from the integer quotient of
    hundredths and its remainder."""
    scaled = count.cast("bigint") * 10_000
    rest = F.pmod(scaled, total)
    floor = ((scaled - rest) / total).cast("bigint")
    up = (2 * rest > total) | ((2 * rest == total) & (floor % 2 == 1))
    hundredths = floor + up.cast("bigint")
    return F.when(count.isNotNull(), (hundredths.cast("decimal(20,0)") / 100).cast("decimal(20,2)")
                  .cast("string"))


def split_counts(silver: DataFrame, strata: Sequence[str] = STRATA_COLUMNS,
                 split_column: str = "split") -> DataFrame:
    """One row per stratum with ``<train|test|validation>_count`` (NULL where
    the split lacks the stratum)."""
    pivoted = (silver.groupBy(*strata)
               .pivot(split_column, [TRAINING, TESTING, VALIDATION])
               .agg(F.count(F.lit(1))))
    return pivoted.select(*strata, *[F.col(s).alias(f"{_PREFIX[s]}_count")
                                     for s in (TRAINING, TESTING, VALIDATION)])


def _totals(counts: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    # Window over the per-stratum aggregate (bounded by the number of strata).
    everything = Window.partitionBy()
    return {n: F.sum(n).over(everything) for n in names}


def split_balance(silver: DataFrame, strata: Sequence[str] = STRATA_COLUMNS,
                  split_column: str = "split") -> DataFrame:
    """Per-stratum counts and percentages (two-decimal text) of every split."""
    counts = split_counts(silver, strata, split_column)
    names = [f"{_PREFIX[s]}_count" for s in (TRAINING, TESTING, VALIDATION)]
    totals = _totals(counts, names)
    out = [*strata]
    for s in (TRAINING, TESTING, VALIDATION):
        p = _PREFIX[s]
        out += [F.col(f"{p}_count"),
                percent_text(F.col(f"{p}_count"), totals[f"{p}_count"]).alias(f"{p}_proportion")]
    return counts.select(*out)


def source_split_balance(silver: DataFrame, strata: Sequence[str] = STRATA_COLUMNS,
                         split_column: str = "split") -> DataFrame:
    """Each stratum's count and share in the whole source and in the training
    and testing splits (unrounded doubles; NULL where a frame lacks it)."""
    split = F.col(split_column)
    counts = silver.groupBy(*strata).agg(
        F.count(F.lit(1)).alias("original_count"),
        F.count_if(split == TRAINING).alias("train_count"),
        F.count_if(split == TESTING).alias("test_count"))
    counts = counts.select(*strata, "original_count",
                           *[F.when(F.col(c) > 0, F.col(c)).alias(c)
                             for c in ("train_count", "test_count")])
    totals = _totals(counts, ["original_count", "train_count", "test_count"])
    out = [*strata]
    for p in ("original", "train", "test"):
        c = F.col(f"{p}_count")
        out += [c, (c.cast("double") / totals[f"{p}_count"].cast("double")).alias(f"{p}_proportion")]
    return counts.select(*out)


def top_strata(balance: DataFrame, k: int = 20,
               strata: Sequence[str] = STRATA_COLUMNS) -> DataFrame:
    """The ``k`` strata with the most training rows (NULL counts last, ties by
    the stratum columns, NULLs first), ranked 1..k."""
    order = [F.col("train_count").desc_nulls_last(),
             *[F.col(s).asc_nulls_first() for s in strata]]
    top = balance.orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *balance.columns)
