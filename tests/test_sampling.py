"""Splits and samples: determinism, disjointness, proportions and quotas."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from caseflow.operators.sampling import (
    except_distinct, stratified_sample, stratified_split, stratified_split_exact,
    stratum_fractions,
)
from caseflow.plans.inputs import Inputs
from caseflow.schema import STRATA_COLUMNS


def _split_map(df, key="CASEID"):
    return {(r[key], r["h"]): r["split"] for r in
            df.select(key, F.xxhash64(*df.columns[:-1]).alias("h"), "split").collect()}


def test_split_is_deterministic_under_partitioning(spark, sf001):
    bronze = Inputs(spark, sf001).bronze()
    maps = []
    for parts in (1, 2, 5):
        shuffled = bronze.repartition(parts, F.rand(parts)).sortWithinPartitions(F.rand(7))
        maps.append(_split_map(stratified_split(shuffled, key_columns=bronze.columns)))
    assert maps[0] == maps[1] == maps[2]
    assert len(maps[0]) == bronze.count()


def test_split_proportions_within_bounds_per_stratum(spark, sf001):
    src = Inputs(spark, sf001)
    silver = src.silver()
    counts = {(tuple(r[c] for c in STRATA_COLUMNS), r["split"]): r["n"] for r in
              silver.groupBy(*STRATA_COLUMNS, "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = Counter()
    for (stratum, _), n in counts.items():
        sizes[stratum] += n
    for stratum, n in sizes.items():
        for split, p in (("training", 0.72), ("testing", 0.2), ("validation", 0.08)):
            got = counts.get((stratum, split), 0)
            assert abs(got - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    total = sum(sizes.values())
    training = sum(n for (s, sp), n in counts.items() if sp == "training")
    assert abs(training / total - 0.72) < 0.02


def test_sample_is_the_training_pool(spark, sf001):
    src = Inputs(spark, sf001)
    bronze = src.bronze()
    keys = src.bronze_contract.names
    sample = stratified_sample(bronze, 0.8, 12345, keys)
    pool = stratified_split(bronze, 12345, key_columns=keys).where(F.col("split") != "testing")
    assert sample.exceptAll(pool.drop("split")).count() == 0
    assert pool.drop("split").exceptAll(sample).count() == 0


def test_exact_split_quotas(spark):
    rows = [("a", None, i) for i in range(23)] + [(None, "a", i) for i in range(7)] + \
           [("b", "b", 0)]
    df = spark.createDataFrame(rows, "g string, h string, i int")
    out = stratified_split_exact(df, ["g", "h"], 12345, key_columns=["g", "h", "i"], bucket_bits=4)
    got = Counter((r["g"], r["h"], r["split"]) for r in out.collect())
    assert sum(got.values()) == len(rows)
    for stratum, n in ((("a", None), 23), ((None, "a"), 7), (("b", "b"), 1)):
        testing = got[(*stratum, "testing")]
        pool = n - testing
        assert math.floor(0.8 * n) <= pool <= math.ceil(0.8 * n)
        validation = got[(*stratum, "validation")]
        assert math.floor(0.1 * pool) <= validation <= math.ceil(0.1 * pool)
    again = stratified_split_exact(df.repartition(3), ["g", "h"], 12345,
                                   key_columns=["g", "h", "i"], bucket_bits=4)
    def key(r):
        return (r["g"] or "", r["h"] or "", r["i"], r["split"])

    assert sorted(map(key, out.collect())) == sorted(map(key, again.collect()))


def test_stratum_fractions_keep_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    out = stratum_fractions(df, ["x", "y"], 0.8).collect()
    assert len(out) == 2 and {r["fraction"] for r in out} == {0.8}


def test_except_distinct_null_safe(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, 3), (4, 5)], "x int, y int")
    b = spark.createDataFrame([(1, None), (4, 5), (4, 5)], "x int, y int")
    assert [tuple(r) for r in except_distinct(a, b).collect()] == [(2, 3)]


def test_grouped_split_keeps_clients_together(spark, sf001):
    from caseflow.operators.sampling import grouped_split

    bronze = Inputs(spark, sf001).bronze()
    tagged = grouped_split(bronze, ["CASEID"])
    leaks = (tagged.where(F.col("CASEID").isNotNull()).groupBy("CASEID")
             .agg(F.countDistinct("split").alias("n")).where("n > 1").count())
    assert leaks == 0
    share = tagged.where(F.col("split") == "training").count() / tagged.count()
    assert abs(share - 0.72) < 0.03
