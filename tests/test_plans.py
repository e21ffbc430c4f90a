"""Plan checks: the plans Spark runs are the ones these jobs intend."""

from __future__ import annotations

import re

import pytest

from caseflow.operators import profile, quality
from caseflow.operators.cleaning import drop_duplicate_rows
from caseflow.operators.sampling import stratified_split
from caseflow.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_split_is_a_projection(spark, sf001):
    records = Inputs(spark, sf001).records()
    plan = _plan(stratified_split(records))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_profile_reads_the_table_once(spark, sf001):
    records = Inputs(spark, sf001).records()
    plan = profile.partition_scores(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") + plan.count("Relation[") == 1


def test_projection_reaches_the_scan(spark, sf001):
    from caseflow.operators.approx import approx_distinct_by

    plan = _plan(approx_distinct_by(Inputs(spark, sf001).records(), "STATEFIP", "CASEID"))
    assert re.search(r"ReadSchema: (\S+)", plan)[1] == "struct<STATEFIP:int,CASEID:bigint>"
    decoded = Inputs(spark, sf001).decoded()
    assert "BroadcastHashJoin" not in _plan(decoded)


def test_outcomes_are_scaled_where_they_are(spark, sf001):
    """Sorted out by split, all rows of a large table would go to three tasks."""
    from caseflow.operators import marts

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent whole
    try:
        plan = _plan(marts.outcomes(stratified_split(Inputs(spark, sf001).records()), by=["split"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("compare_rows", [drop_duplicate_rows, quality.duplicate_row_report])
def test_rows_are_dealt_out_before_they_are_compared(spark, sf001, compare_rows):
    """No task holds all rows of an input split in memory to look for copies."""
    plan = _plan(compare_rows(Inputs(spark, sf001).records()))
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
