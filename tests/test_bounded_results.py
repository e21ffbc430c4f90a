"""Queries whose result depends on the split or on an estimate: their laws and
error bounds, checked against exact counts computed here."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from caseflow.plans import layer_jobs, record_jobs
from caseflow.plans.inputs import Inputs
from caseflow.schema import STRATA_COLUMNS

SHARES = {"training": 0.72, "testing": 0.20, "validation": 0.08}


def _within(got: int, n: int, p: float) -> bool:
    return abs(got - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_full_refresh_laws(spark, sf001, tmp_path):
    counts = {(r["dataset"], r["split"]): r["rows"] for r in
              layer_jobs.full_layer_refresh(spark, sf001, str(tmp_path)).collect()}
    bronze = counts[("bronze", None)]
    assert bronze == layer_jobs.bronze_ingest(spark, sf001, str(tmp_path / "b")).count()
    assert sum(counts[("silver", s)] for s in SHARES) == bronze
    for split, p in SHARES.items():
        assert _within(counts[("silver", split)], bronze, p)


def test_split_balance_counts_and_percentages(spark, sf001):
    balance = record_jobs.split_balance(spark, sf001).collect()
    totals = {p: sum(r[f"{p}_count"] or 0 for r in balance)
              for p in ("train", "test", "validation")}
    for r in balance:
        n = sum(r[f"{p}_count"] or 0 for p in ("train", "test", "validation"))
        for p, share in zip(("train", "test", "validation"), SHARES.values()):
            count = r[f"{p}_count"]
            assert _within(count or 0, n, share)
            if count is None:
                assert r[f"{p}_proportion"] is None
            else:
                assert r[f"{p}_proportion"] == f"{round(count * 100 / totals[p], 2):.2f}" or \
                    abs(float(r[f"{p}_proportion"]) - count * 100 / totals[p]) <= 0.005
    top = record_jobs.top_strata(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    assert [r["train_count"] for r in top] == sorted((r["train_count"] for r in top), reverse=True)


def test_cross_split_overlap_bound(spark, sf001):
    bronze = Inputs(spark, sf001).bronze()
    sizes = Counter(r["CASEID"] for r in bronze.select("CASEID").collect() if r["CASEID"] is not None)
    expected = sum(1 - sum(p ** k for p in SHARES.values()) for k in sizes.values() if k >= 2)
    overlap = record_jobs.cross_split_caseid_overlap(spark, sf001).collect()
    assert abs(len(overlap) - expected) <= 4 * math.sqrt(expected) + 1
    assert all(r["rows"] == sizes[r["CASEID"]] and r["splits"] == sorted(r["splits"])
               for r in overlap)


def test_exact_split_quotas_per_stratum(spark, sf001):
    out = record_jobs.stratified_split_exact(spark, sf001)
    counts = defaultdict(Counter)
    for r in out.groupBy(*STRATA_COLUMNS, "split").count().collect():
        counts[tuple(r[c] for c in STRATA_COLUMNS)][r["split"]] = r["count"]
    assert sum(sum(c.values()) for c in counts.values()) == Inputs(spark, sf001).bronze().count()
    for c in counts.values():
        n = sum(c.values())
        pool = n - c["testing"]
        assert math.floor(0.8 * n) <= pool <= math.ceil(0.8 * n)
        assert math.floor(0.1 * pool) <= c["validation"] <= math.ceil(0.1 * pool)


def test_layer_row_counts_law(spark, sf001):
    rows = {(r["dataset"], r["split"]): r["rows"]
            for r in record_jobs.layer_row_counts(spark, sf001).collect()}
    assert rows[("bronze", None)] == sum(rows[("silver", s)] for s in SHARES)


def test_estimates_within_bounds(spark, sf001):
    bronze = Inputs(spark, sf001).bronze()
    exact = {r["STATEFIP"]: r["n"] for r in bronze.groupBy("STATEFIP").agg(
        F.count_distinct("CASEID").alias("n")).collect()}
    approx = {r["STATEFIP"]: r["approx_clients"] for r in
              record_jobs.approx_distinct_clients_by_state(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[s] - exact[s]) <= 0.05 * exact[s] + 2 for s in exact)

    ages = defaultdict(list)
    for r in bronze.where("AGE is not null and AGE <> -9").select("REGION", "AGE").collect():
        ages[r["REGION"]].append(r["AGE"])
    for r in record_jobs.approx_age_quantiles(spark, sf001).collect():
        values = ages[r["REGION"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["age_p50"]), (0.9, r["age_p90"])):
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n

    decoded = Inputs(spark, sf001).decoded()
    strata = Counter(tuple(r[c] for c in STRATA_COLUMNS) for r in decoded.collect())
    total = sum(strata.values())
    tenth = sorted(strata.values(), reverse=True)[9]
    top = record_jobs.approx_top_strata(spark, sf001).collect()
    assert len(top) == 10 and len({tuple(r[c] for c in STRATA_COLUMNS) for r in top}) == 10
    for r in top:
        true = strata[tuple(r[c] for c in STRATA_COLUMNS)]
        assert abs(r["approx_count"] - true) <= 0.001 * total
        assert true >= tenth - 0.002 * total


def test_outcome_model_reports_held_out_metrics(spark, sf001):
    from caseflow.plans.model_jobs import outcome_model

    src = Inputs(spark, sf001)
    labelled = {r["split"]: r["count"] for r in src.silver().where(
        F.col("SMISED").isin(1, 2, 3)).groupBy("split").count().collect()}
    metrics = {r["split"]: r for r in outcome_model(spark, sf001).collect()}
    assert set(metrics) == set(SHARES)
    for split, r in metrics.items():
        assert r["rows"] == labelled[split]
        assert 0.4 <= r["auc"] <= 1.0 and 0.4 <= r["accuracy"] <= 1.0
