"""Writing and reading layers: partition values, column order, gates, names."""

from __future__ import annotations

import os

import pytest

from caseflow.sources.contracts import Contract
from caseflow.sources.layers import layer_path, layer_scan, read_layer, write_partitioned


def test_partition_values_types_and_order_survive(spark, tmp_path):
    contract = Contract("silver", (("id", "long", True), ("label", "string", True),
                                   ("code", "integer", True)))
    values = [(1, "a/b", 1), (2, "x,y", 2), (3, "trailing ", None), (4, "0042", 3),
              (5, None, 4)]
    df = spark.createDataFrame(values, "id long, label string, code int")
    path = str(tmp_path / "layer")
    write_partitioned(df, path, ["label", "code"])
    back = read_layer(spark, path, contract)
    assert back.columns == ["id", "label", "code"]
    assert dict(back.dtypes) == {"id": "bigint", "label": "string", "code": "int"}
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == values


def test_unknown_names_raise(spark, tmp_path):
    with pytest.raises(ValueError):
        layer_path(str(tmp_path), "platinum")
    with pytest.raises(ValueError):
        layer_scan(spark, str(tmp_path), "gold", table="aggregated_services")


def test_failed_gate_leaves_layer_unwritten(spark, tmp_path):
    from caseflow.operators.quality import GateFailed
    from caseflow.plans.refresh import bronze_stage

    contract = Contract("bronze", (("a", "integer", False), ("STATEFIP", "integer", False)))
    wrong = spark.createDataFrame([(1, "x")], "a int, STATEFIP string")
    with pytest.raises(GateFailed):
        bronze_stage(spark, wrong, contract, str(tmp_path))
    assert not os.path.exists(tmp_path / "bronze")


def test_layer_refresh_end_to_end(spark, sf0001, tmp_path):
    from caseflow.plans.layer_jobs import full_layer_refresh

    counts = {(r["dataset"], r["split"]): r["rows"] for r in
              full_layer_refresh(spark, sf0001, str(tmp_path)).collect()}
    assert len(counts) == 16
    bronze = counts[("bronze", None)]
    splits = [counts[("silver", s)] for s in ("training", "testing", "validation")]
    assert sum(splits) == bronze
    for table in ("patient_demographics", "mental_health_diagnosis", "service_utilization",
                  "outcome_and_label"):
        for s in ("training", "testing", "validation"):
            assert counts[(table, s)] == counts[("silver", s)]
    training = layer_scan(spark, str(tmp_path), "silver")
    assert training.count() == counts[("silver", "training")]
    plan = training._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "split" in plan


def test_bronze_clean_gates_the_table_schema(spark, sf0001, tmp_path):
    import shutil

    from caseflow.operators.quality import GateFailed
    from caseflow.plans.layer_jobs import bronze_clean

    # A copy of the inputs whose case_records lacks a contract column.
    root = tmp_path / "inputs"
    root.mkdir()
    for name in ("layer_fields", "code_labels"):
        source = os.path.join(sf0001, f"{name}.parquet")
        copy = shutil.copytree if os.path.isdir(source) else shutil.copy
        copy(source, root / f"{name}.parquet")
    (spark.read.parquet(os.path.join(sf0001, "case_records.parquet")).drop("SUB")
     .write.parquet(str(root / "case_records.parquet")))
    out = tmp_path / "layers"
    with pytest.raises(GateFailed, match="SUB missing"):
        bronze_clean(spark, str(root), str(out))
    assert not os.path.exists(out / "bronze")
