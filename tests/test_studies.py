"""Laws of the history, release, segments and comparisons. All records are made up for the test."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from caseflow.operators.clients import latest_records
from caseflow.operators.comparisons import employment_factors, state_adjusted_rates, yearly_code_drift
from caseflow.operators.history import record_history
from caseflow.operators.lineage import line_fates
from caseflow.operators.release import LEVELS, QUASI_IDENTIFIERS, deidentified_release
from caseflow.operators.segments import segment_profiles
from caseflow.plans import layer_jobs, layer_sql
from caseflow.schema import BRONZE_COLUMNS
from caseflow.sources.contracts import Contract

SCHEMA = ", ".join(f"{c} {'bigint' if c == 'CASEID' else 'int'}" for c in BRONZE_COLUMNS)


def records(spark, rows: list[dict]):
    return spark.createDataFrame([tuple((dict.fromkeys(BRONZE_COLUMNS, 1) | r).values()) for r in rows], SCHEMA)


def test_history_shows_bronze_as_it_stood(spark):
    contract = Contract("bronze", (("a", "integer", True), ("b", "long", True)))
    held = [["1,1", "2,2", "2,2", ","], ["2,2"], ["1,1", "3,3"], [], ["1,1"]]
    days = [datetime.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [(path, day, n, line) for path, texts in (("x.csv", held), ("y.csv", held[:1]), ("z.txt", held))
            for day, lines in zip(days, texts) for n, line in enumerate(["a,b", *lines], 1)]
    lines = spark.createDataFrame(rows, "file_path string, received_at timestamp, line_no int, line string")
    found = [tuple(r) for r in record_history(lines, contract).collect()]
    assert sorted(r[3] for r in found if r[:2] == ("x.csv", 1)) == [days[0], days[2], days[4]]
    assert len(found) == len(set(found)) == 7
    for i, day in enumerate(days):
        valid = {r[1:3] for r in found if r[3] <= day and (r[4] is None or r[4] > day)}
        assert valid == {tuple(map(int, t.split(","))) for t in [*held[i], *held[0]] if t != ","}


def test_no_published_group_has_few_clients(spark):
    rng = random.Random(5)
    rows = [{"STATEFIP": s, "DIVISION": s and s % 11, "REGION": s and s % 4, "YEAR": 2020 + rng.randrange(2), "AGE": rng.choice([1, 2, 2, 2, None, -9]),
             "CASEID": rng.choice([None, *range(900)]), "MH1": i} for i in range(1500) for s in [rng.choice([1, 1, 1, None, *range(2, 30)])]]
    out = deidentified_release(records(spark, rows)).collect()
    assert "CASEID" not in out[0] and {r.geo_level for r in out} == {level for level, _ in LEVELS}
    by_row = {r.MH1: r for r in out}
    assert len(by_row) == len(out)
    clients: dict = {}
    left = dict(enumerate(rows))
    for level, place in LEVELS:
        groups: dict = {}
        for i, r in left.items():
            groups.setdefault((r.get(place), r["YEAR"], r["AGE"]), []).append(i)
        for key, members in groups.items():
            clients = {left[i]["CASEID"] for i in members} - {None}
            for i in members:
                released = i in by_row and by_row[i].geo_level == level
                assert released == (len(clients) >= 10)
                if released:
                    assert (by_row[i].geo_code, by_row[i].YEAR, by_row[i].AGE) == key
                    del left[i]
    assert left and not set(left) & set(by_row) and set(QUASI_IDENTIFIERS) < set(out[0].asDict())


COLUMNS = ["a", "b", "c", "d"]


def check_segments(found: list, k: int) -> None:
    def mode(members, column):
        counts = Counter()
        for r in members:
            counts[r[column]] += r["records"]
        return min(counts, key=lambda v: (-counts[v], v is None, v if v is not None else 0))

    centres = {s: [mode([r for r in found if r["segment"] == s], c) for c in COLUMNS] for s in {r["segment"] for r in found}}
    assert set(centres) == set(range(1, min(k, len(found)) + 1))
    for r in found:
        apart = {s: sum(r[c] != v for c, v in zip(COLUMNS, centre)) for s, centre in centres.items()}
        assert r["distance"] == apart[r["segment"]] == min(apart.values())
    sizes = [sum(r["records"] for r in found if r["segment"] == s) for s in sorted(centres)]
    assert sizes == sorted(sizes, reverse=True)


@pytest.mark.parametrize("distinct, k", [(600, 8), (600, 3), (5, 8), (1, 8), (8, 8)])
def test_segments_keep_their_laws_in_any_order(spark, distinct, k):
    rng = random.Random(distinct)
    profiles = {(rng.choice([1, 2, 3, None]), rng.choice([None, "x", "Y", "é"]), rng.randrange(5), rng.choice(["p", "q"])) for _ in range(distinct)}
    rows = [p for p in sorted(profiles, key=str) for _ in range(rng.choice([1, 1, 2, 30]))]
    schema = "a int, b string, c int, d string"
    found = [r.asDict() for r in segment_profiles(spark.createDataFrame(rows, schema), COLUMNS, k).collect()]
    assert len(found) == len(profiles)
    check_segments(found, k)
    rng.shuffle(rows)
    again = segment_profiles(spark.createDataFrame(rows, schema).repartition(7), COLUMNS, k).collect()
    assert sorted(map(str, found)) == sorted(str(r.asDict()) for r in again)


def test_segments_of_no_records(spark):
    assert segment_profiles(spark.createDataFrame([], "a int, b string"), ["a", "b"]).count() == 0


def test_drift_ignores_renamed_codes_and_sees_moved_ones(spark):
    rows = [{"YEAR": y, "STATEFIP": s, "EDUC": i % 3 if y == 2020 else i % 2, "SUB": i % 4 or None} for s in (1, 2) for y in (2020, 2021, 2023) for i in range(12)]
    rows += [{"YEAR": None, "STATEFIP": 1}, {"YEAR": 2021, "STATEFIP": None}, {"YEAR": 2 ** 31 - 1, "STATEFIP": 1}]
    found = {(r.STATEFIP, r.YEAR, r.column_name): r for r in yearly_code_drift(records(spark, rows)).collect()}
    assert {key[:2] for key in found} == {(1, 2021), (2, 2021)} and len(found) == 2 * 35
    assert (found[1, 2021, "SUB"].shift, found[1, 2021, "SUB"].chi_square, found[1, 2021, "SUB"].degrees) == (0, 0, 3)
    assert found[1, 2021, "EDUC"].shift == pytest.approx(1 / 3) and found[1, 2021, "EDUC"].chi_square == pytest.approx(4.8)
    renamed = records(spark, [r | {"EDUC": {0: 7, 1: 0, 2: None}[r.get("EDUC", 0)]} for r in rows])
    again = {(r.STATEFIP, r.YEAR, r.column_name): r for r in yearly_code_drift(renamed).collect()}
    assert again[1, 2021, "EDUC"].chi_square == pytest.approx(4.8)


def test_adjusted_odds_undo_the_mix_of_ages(spark):
    """In each age group the factor changes nothing, but it is commoner among the old, who work less."""
    cells = [(1, 1, 1, 30), (1, 1, 5, 10), (1, 0, 2, 90), (1, 0, 4, 30), (2, 1, 3, 30), (2, 1, 5, 90), (2, 0, 1, 10), (2, 0, 5, 30)]
    rows = [{"AGE": age, "ANXIETYFLG": flag, "EMPLOY": status, "ADHDFLG": -9} for age, flag, status, n in cells for _ in range(n)]
    rows += [{"EMPLOY": -9, "ANXIETYFLG": 1}, {"EMPLOY": None, "ANXIETYFLG": 0}, {"ANXIETYFLG": None, "ADHDFLG": None}]
    found = {r.factor: r for r in employment_factors(records(spark, rows)).collect()}
    assert len(found) == 18 and tuple(found["ANXIETYFLG"])[1:5] == (160, 60, 160, 100)
    assert found["ANXIETYFLG"].odds_ratio < 0.5 and found["ANXIETYFLG"].adjusted_odds_ratio == pytest.approx(1)
    assert tuple(found["ADHDFLG"])[1:] == (0, 0, 0, 0, None, None)


def test_folder_of_files_becomes_bronze(spark, sf0001, tmp_path):
    """Files of other kinds, nested folders, an empty first line, and one file read in many pieces."""
    def row(i):
        return ",".join(["2021", str(i), *["1"] * 38])

    (tmp_path / "in" / "year=2021").mkdir(parents=True)
    (tmp_path / "in" / "a.csv").write_text("﻿age,YEAR\r\n" + row(1) + "\r\n" + row(2) + "\r\n\r\n", newline="")
    (tmp_path / "in" / "b.csv").write_text("\n" + row(3) + "\n" + row(1) + "\n")
    (tmp_path / "in" / "year=2021" / "long.csv").write_text("header\n" + "\n".join(row(i) for i in range(5000)))
    (tmp_path / "in" / "notes.txt").write_text("header\n" + row(9999))
    (tmp_path / "in" / "only header.csv").write_text(row(8888))
    (tmp_path / "in" / "empty.csv").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        found = layer_jobs.bronze_from_csv(spark, str(tmp_path / "in"), sf0001, str(tmp_path / "out"))
        assert sorted(r.AGE for r in found.collect()) == list(range(5000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sql_on_written_layers_names_what_is_missing(spark, tmp_path):
    layers = str(tmp_path)
    spark.range(3).withColumn("split", (layer_sql.F.lit("training"))).write.parquet(f"{layers}/silver")
    assert layer_sql.sql_on_layers(spark, layers, "SELECT sum(id) FROM table", ["silver"]).first()[0] == 3
    assert layer_sql.sql_on_layers(spark, layers, "SELECT count(*) FROM silver", ["silver"], "testing").first()[0] == 0
    with pytest.raises(FileNotFoundError, match="service_utilization"):
        layer_sql.sql_on_layers(spark, layers, "SELECT 1", ["silver", "service_utilization"])
    with pytest.raises(ValueError, match="platinum"):
        layer_sql.open_dataset(spark, layers, "platinum")
    with pytest.raises(ValueError, match="evening"):
        layer_sql.open_dataset(spark, layers, "silver", "evening")


def test_states_with_the_common_shares_have_ratio_one(spark):
    with_adhd = {1: 1, None: 3}  # of four records in each age group, in every state
    rows = [{"STATEFIP": state, "AGE": age, "ADHDFLG": int(i % 4 < with_adhd[age]), "TRAUSTREFLG": -9, "ODDFLG": 0}
            for state, age, n in ((1, 1, 4), (1, None, 12), (None, 1, 8), (None, None, 4)) for i in range(n)]
    out = {(r.STATEFIP, r.measure): r for r in state_adjusted_rates(records(spark, rows)).collect()}
    assert not any(m == "TRAUSTREFLG" for _, m in out)
    assert out[1, "ODDFLG"].ratio is None and out[1, "ODDFLG"].adjusted_rate is None
    for state in (1, None):
        assert out[state, "ADHDFLG"].ratio == pytest.approx(1)
    assert sum(out[s, "ADHDFLG"].expected for s in (1, None)) == pytest.approx(sum(r["ADHDFLG"] for r in rows))


def test_a_client_keeps_one_whole_record(spark):
    rng = random.Random(3)
    rows = [{c: rng.choice([None, -9, 1, 2]) for c in BRONZE_COLUMNS} | {"YEAR": rng.choice([None, 2020, 2021]), "CASEID": i % 40 or None}
            for i in range(400)]
    rows += [dict.fromkeys(BRONZE_COLUMNS) | {"CASEID": 77}]

    def order(r):
        values = [r[c] for c in BRONZE_COLUMNS]
        return -(r["YEAR"] or 0), sum(v in (None, -9) for v in values), [(v is None, v or 0) for v in values]

    out = {r.CASEID: r.asDict() for r in latest_records(records(spark, rows)).collect()}
    assert set(out) == {*range(1, 40), 77}
    for client, found in out.items():
        own = [r for r in rows if r["CASEID"] == client]
        assert found == min(own, key=order) | {"records": len(own)}


def test_every_line_has_one_fate(spark):
    contract = Contract("bronze", (("a", "integer", True), ("b", "long", True)))
    old, new = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 2)
    rows = [(9, "x.csv", old, 2, "1,1", "superseded", None), (8, "x.csv", new, 1, "1,1", "header", None),
            (7, "x.csv", new, 2, "1,", "duplicate", 3), (6, "x.csv", new, 3, "\r", "blank", None),
            (5, "x.csv", new, 4, "?,", "all_null", None), (4, "x.txt", old, 2, "1,1", "not_csv", None),
            (3, "y.csv", old, 2, "+1,?", "bronze", 3), (2, "y.csv", old, 3, ",1", "bronze", 2)]
    lines = spark.createDataFrame([r[:5] for r in rows], "line_id long, file_path string, received_at timestamp, line_no int, line string")
    assert {tuple(r) for r in line_fates(lines, contract).collect()} == {(r[0], *r[5:]) for r in rows}
    assert line_fates(lines.limit(0), contract).count() == 0
