"""Stratified sampling and training / testing / validation splits.

Default split (:func:`stratified_split`): each row draws ``u`` in [0, 1) from
a seeded hash of its own content. ``u >= train_fraction`` is testing;
``u < train_fraction * validation_fraction`` is validation; the rest is
training -- with the defaults 0.8 and 0.1 that is 72 / 20 / 8, validation
being a share of the training pool. Every stratum gets the same fractions, so
per-row draws are already a stratified Bernoulli sample. This is a pure
projection: no shuffle, no sort, deterministic under any partitioning.

Exact split (:func:`stratified_split_exact`): per stratum of ``n`` rows the
pool holds floor or ceil of ``0.8 n`` and validation floor or ceil of ``0.1 m``
of a pool of ``m``. Rows are ranked by their hash within the stratum without
ever sorting a whole stratum in one task: a histogram of hash buckets per
stratum tells which two buckets hold the cuts. Every row is compared with the
cuts of its stratum, a table of one row per stratum, and only rows in the
cut buckets themselves are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.hashing import group_draw, row_hash, unit_draw
from caseflow.session import shared_dir

TRAINING, TESTING, VALIDATION = "training", "testing", "validation"
DEFAULT_SEED = 12345


def split_label(u: Column, train_fraction: float, validation_fraction: float) -> Column:
    """The split of a row with draw ``u``."""
    return (F.when(u >= F.lit(train_fraction), F.lit(TESTING))
            .when(u < F.lit(train_fraction * validation_fraction), F.lit(VALIDATION))
            .otherwise(F.lit(TRAINING)))


def stratified_split(df: DataFrame, seed: int = DEFAULT_SEED, train_fraction: float = 0.8,
                     validation_fraction: float = 0.1, key_columns: Sequence[str] | None = None,
                     name: str = "split") -> DataFrame:
    """Tag every row with ``training``, ``testing`` or ``validation``.

    ``key_columns`` (default: every column) feed the hash; rows that are
    identical in them get the same split.
    """
    keys = list(key_columns or df.columns)
    u = unit_draw(keys, seed)
    return df.withColumn(name, split_label(u, train_fraction, validation_fraction))


def grouped_split(df: DataFrame, group_columns: Sequence[str], seed: int = DEFAULT_SEED,
                  train_fraction: float = 0.8, validation_fraction: float = 0.1,
                  name: str = "split") -> DataFrame:
    """Like :func:`stratified_split`, but every row of one group (a client id)
    gets the group's split, so no group straddles training and evaluation.
    Rows whose group key is NULL draw from their own content."""
    groups = list(group_columns)
    has_key = F.coalesce(*[F.col(c) for c in groups]).isNotNull() if len(groups) > 1 \
        else F.col(groups[0]).isNotNull()
    u = F.when(has_key, unit_draw(groups, seed)).otherwise(unit_draw(df.columns, seed))
    return df.withColumn(name, split_label(u, train_fraction, validation_fraction))


def stratified_sample(df: DataFrame, fraction: float = 0.8, seed: int = DEFAULT_SEED,
                      key_columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, as if drawn independently,
    without replacement. With the default seed the kept rows are exactly the
    training pool of :func:`stratified_split`."""
    keys = list(key_columns or df.columns)
    return df.where(unit_draw(keys, seed) < F.lit(fraction))


def stratum_fractions(df: DataFrame, strata: Sequence[str], fraction: float = 0.8) -> DataFrame:
    """Every distinct stratum (NULL a value of its own) with its sampling fraction."""
    return df.select(*strata).distinct().withColumn("fraction", F.lit(float(fraction)))


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that equal no row of ``b``, whole rows, NULLs equal."""
    return a.subtract(b)


def _quota(n: Column, fraction: float, draw: Column) -> Column:
    """floor(n*f) or ceil(n*f), ceil with probability frac(n*f); exact decimal."""
    exact = n.cast("decimal(38,0)") * F.lit(Decimal(str(fraction))).cast("decimal(20,18)")
    base = F.floor(exact)
    bump = F.when(draw < (exact - base).cast("double"), F.lit(1)).otherwise(F.lit(0))
    return (base + bump).cast("long")


def stratified_split_exact(df: DataFrame, strata: Sequence[str], seed: int = DEFAULT_SEED,
                           train_fraction: float = 0.8, validation_fraction: float = 0.1,
                           key_columns: Sequence[str] | None = None, bucket_bits: int = 16,
                           name: str = "split") -> DataFrame:
    """Split with exact per-stratum quotas (see the module docstring)."""
    strata = list(strata)
    keys = list(key_columns or df.columns)
    cols = list(df.columns)
    low_bits = 64 - bucket_bits
    h = row_hash(keys, seed)
    tagged = df.select(*cols,
                       F.shiftrightunsigned(h, low_bits).alias("__b"),
                       h.bitwiseAND(F.lit((1 << low_bits) - 1)).alias("__h"))
    # Read three times below (histogram, settled rows, open rows): materialise once
    # in the shared checkpoint folder and cut the lineage.
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)

    by_stratum = Window.partitionBy(*strata)
    hist = (tagged.groupBy(*strata, "__b").agg(F.count(F.lit(1)).alias("__c"))
            .withColumn("__upto", F.sum("__c").over(by_stratum.orderBy("__b").rowsBetween(
                Window.unboundedPreceding, Window.currentRow)))
            .withColumn("__n", F.sum("__c").over(by_stratum))
            .withColumn("__pool", _quota(F.col("__n"), train_fraction, group_draw(strata, seed)))
            .withColumn("__val", _quota(F.col("__pool"), validation_fraction, group_draw(strata, seed + 1))))

    # The bucket that holds the first row past each quota, and the rows before it.
    beyond = F.lit(1 << bucket_bits)

    def cut(quota: str) -> list[Column]:
        past = F.col("__upto") > F.col(quota)
        return [F.coalesce(F.min(F.when(past, F.col("__b"))), beyond).alias(f"{quota}_b"),
                F.min(F.when(past, F.col("__upto") - F.col("__c"))).alias(f"{quota}_before")]

    keys_h = [f"__s{i}" for i in range(len(strata))]
    cuts = (hist.groupBy(*strata, "__val", "__pool").agg(*cut("__val"), *cut("__pool"))
            .withColumnsRenamed(dict(zip(strata, keys_h))))
    placed = tagged.join(cuts, [F.col(s).eqNullSafe(F.col(k)) for s, k in zip(strata, keys_h)])

    b, val_b, pool_b = F.col("__b"), F.col("__val_b"), F.col("__pool_b")
    is_open = (b == val_b) | (b == pool_b)
    settled = placed.where(~is_open).select(*cols, F.when(b < val_b, F.lit(VALIDATION)).when(
        b < pool_b, F.lit(TRAINING)).otherwise(F.lit(TESTING)).alias(name))
    before = F.when(b == val_b, F.col("__val_before")).otherwise(F.col("__pool_before"))
    in_bucket = Window.partitionBy(*strata, "__b").orderBy("__h", *keys)
    ranked = placed.where(is_open).withColumn("__rank", before + F.row_number().over(in_bucket) - 1)
    rank = F.col("__rank")
    straddling = ranked.select(*cols, F.when(rank < F.col("__val"), F.lit(VALIDATION)).when(
        rank < F.col("__pool"), F.lit(TRAINING)).otherwise(F.lit(TESTING)).alias(name))
    return settled.unionByName(straddling)
