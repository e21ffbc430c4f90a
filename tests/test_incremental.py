"""Layers brought up to date run by run, against layers built at once. The landed lines are made up for the test."""

from __future__ import annotations

import datetime

import pytest

from caseflow.operators import marts
from caseflow.plans import incremental, refresh
from caseflow.plans.inputs import Inputs
from caseflow.plans.layer_sql import open_dataset
from caseflow.schema import BRONZE_COLUMNS

LINES = "file_path string, received_at timestamp, line_no int, line string"


def record(year, state, age, client) -> str:
    fields = dict.fromkeys(BRONZE_COLUMNS, "1") | {"YEAR": year, "STATEFIP": state, "AGE": age, "CASEID": client}
    return ",".join(str(v) for v in fields.values())


def delivery(path: str, day: int, *rows: str) -> list[tuple]:
    at = datetime.datetime(2024, 1, day)
    return [(path, at, i, line) for i, line in enumerate(["header", *rows], 1)]


def shared(client: int) -> str:
    return record(2021, 6, 3, client)


#: Deliveries in the order of their arrival.
ARRIVALS = [
    delivery("landing/2021/a.csv", 1, *[record(2021, 6, 2 + i % 9, i) for i in range(60)], shared(900), shared(901))
    + delivery("landing/2021/b.csv", 1, *[record(2021, 8, 4, 100 + i) for i in range(40)], shared(900), record("", "", 5, 7))
    + delivery("landing/readme.txt", 1, "no record"),
    # a.csv is corrected: both shared records go from it, b.csv still has one. c.csv is new, with the lowest and highest age.
    delivery("landing/2021/a.csv", 2, *[record(2021, 6, 2 + i % 9, i) for i in range(5, 60)], record(2021, 6, 7, 902))
    + delivery("landing/2022/c.csv", 2, *[record(2022, 6, 1 + 13 * (i % 2), 200 + i) for i in range(60)]),
    # b.csv comes again without any record, and state 8 has none left.
    delivery("landing/2021/b.csv", 3),
]


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return Inputs(spark, sf0001)


def update(inputs, arrivals, root) -> dict:
    lines = inputs.spark.createDataFrame([row for arrival in arrivals for row in arrival], LINES)
    changes = incremental.refresh_layers(inputs.spark, lines, inputs.bronze_contract, inputs.silver_contract, inputs.codebook, root)
    return {r.STATEFIP: tuple(r)[1:] for r in changes.collect()}


def contents(spark, root, inputs) -> dict[str, list]:
    columns = {"bronze": inputs.bronze_contract.names, "silver": [*inputs.silver_contract.names, "split"]}
    columns |= {t: [*marts.column_order(t), "split"] for t in marts.GOLD_TABLES}
    return {name: sorted(map(str, spark.read.parquet(f"{root}/{'gold/' * (name in marts.GOLD_TABLES)}{name}").select(*c).collect()))
            for name, c in columns.items()}


@pytest.fixture(scope="module")
def at_once(spark, inputs, tmp_path_factory) -> list[dict]:
    """The layers after each arrival, built from all lines received until then."""
    found = []
    for n in range(1, len(ARRIVALS) + 1):
        root = str(tmp_path_factory.mktemp("whole"))
        lines = spark.createDataFrame([row for arrival in ARRIVALS[:n] for row in arrival], LINES)
        rows = refresh.ingest_landed(lines, inputs.bronze_contract)
        refresh.refresh_from_rows(spark, rows, inputs.bronze_contract, inputs.silver_contract, inputs.codebook, root).collect()
        found.append(contents(spark, root, inputs))
    return found


def test_updated_layers_equal_layers_built_at_once(spark, inputs, at_once, tmp_path):
    root = str(tmp_path)
    assert update(inputs, ARRIVALS[:1], root) == {6: (0, 0, 62, 62), 8: (0, 0, 40, 40), None: (0, 0, 1, 1)}
    assert contents(spark, root, inputs) == at_once[0]
    # Of the shared records one is still in b.csv: only the other is removed, with the five first ones.
    assert update(inputs, ARRIVALS[:2], root) == {6: (62, 6, 61, 117), 8: (40, 0, 0, 40), None: (1, 0, 0, 1)}
    assert contents(spark, root, inputs) == at_once[1]
    assert update(inputs, ARRIVALS, root) == {6: (117, 1, 0, 116), 8: (40, 40, 0, 0), None: (1, 1, 0, 0)}
    assert contents(spark, root, inputs) == at_once[2]
    assert update(inputs, ARRIVALS, root) == {6: (116, 0, 0, 116)}


@pytest.mark.parametrize("stage", ["_update_silver", "_update_gold", "_changes"])
def test_a_run_that_stops_between_layers_is_repeated(spark, inputs, at_once, tmp_path, monkeypatch, stage):
    root = str(tmp_path)
    update(inputs, ARRIVALS[:1], root)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, stage, stop)
        with pytest.raises(RuntimeError):
            update(inputs, ARRIVALS[:2], root)
    # The next run may also find newer deliveries of the same files.
    update(inputs, ARRIVALS, root)
    assert contents(spark, root, inputs) == at_once[2]


def test_ages_are_scaled_anew_if_a_run_stops_amid_the_outcomes(spark, inputs, at_once, tmp_path, monkeypatch):
    root, replace = str(tmp_path), incremental.replace_parts
    update(inputs, ARRIVALS[:1], root)

    def only_some(df, path, parts):
        if path.endswith(marts.OUTCOMES):
            replace(df.where("part = '6-2022'"), path, ["6-2022"])
            raise RuntimeError("stopped")
        replace(df, path, parts)

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "replace_parts", only_some)
        with pytest.raises(RuntimeError):
            update(inputs, ARRIVALS[:2], root)
    update(inputs, ARRIVALS[:2], root)
    assert contents(spark, root, inputs) == at_once[1]


def test_updated_layers_open_by_name(inputs, tmp_path):
    update(inputs, ARRIVALS[:1], str(tmp_path))
    assert open_dataset(inputs.spark, str(tmp_path), "silver").count() == 103
