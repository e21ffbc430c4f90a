"""ZIP bundles read inside the executors. The archives are made up for the test."""

from __future__ import annotations

import io
import zipfile

from caseflow.schema import BRONZE_COLUMNS
from caseflow.sources.bundles import archive_lines
from caseflow.sources.contracts import Contract
from caseflow.sources.landed import parse_lines


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_archive_members_become_lines(spark):
    header = ",".join(BRONZE_COLUMNS)
    row = ",".join(["2020"] + ["1"] * 38 + ["40000000001"])
    good = _zip({"data/clients_2020_1.csv": f"{header}\n{row}\n{row}\n",
                 "data/clients_2020_2.csv": f"{header}\r\n{row}\r\n",
                 "readme.txt": "not data\n"})
    truncated = _zip({"data/clients_2020_3.csv": f"{header}\n{row}\n"})[:40]
    archives = spark.createDataFrame([(1, good), (2, truncated)], "archive_id long, content binary")
    lines = archive_lines(archives)
    got = sorted((r["member"], r["line_no"]) for r in lines.collect())
    assert ("data/clients_2020_1.csv", 2) in got and ("data/clients_2020_2.csv", 2) in got
    assert all(m.endswith(".csv") for m, _ in got)
    data = lines.where("line_no <> 1 and regexp_replace(line, '\\r$', '') <> ''")
    contract = Contract("bronze", tuple((c, "long" if c == "CASEID" else "integer", False)
                                        for c in BRONZE_COLUMNS))
    parsed = parse_lines(data, contract, ["archive_id", "member", "line_no"]).collect()
    assert len(parsed) == 3 and {r["CASEID"] for r in parsed} == {40000000001}


def test_zip_ingest_matches_a_plain_python_read(spark, sf001):
    import os
    import re

    import pyarrow.parquet as pq

    from caseflow.plans.intake_jobs import zip_bundle_ingest

    table = pq.read_table(os.path.join(sf001, "landing_archives.parquet"),
                          columns=["archive_id", "content"]).to_pylist()
    digits = str.maketrans("０１２３４５６７８９", "0123456789")
    expected = {}
    for archive in table:
        try:
            z = zipfile.ZipFile(io.BytesIO(archive["content"]))
            names = z.namelist()
        except zipfile.BadZipFile:
            continue
        for name in names:
            if not name.endswith(".csv"):
                continue
            for no, line in enumerate(z.read(name).decode("utf-8").split("\n"), start=1):
                text = line[:-1] if line.endswith("\r") else line
                if no == 1 or text == "":
                    continue
                fields = [f[1:-1] if len(f) >= 2 and f[0] == f[-1] == '"' else f
                          for f in text.translate(digits).split(",")]
                value = fields[39] if len(fields) > 39 else None
                ok = value is not None and re.fullmatch(r"[+-]?[0-9]+", value)
                caseid = int(value) if ok and -2 ** 63 <= int(value) < 2 ** 63 else None
                expected[(archive["archive_id"], name, no)] = caseid
    got = {(r["archive_id"], r["member"], r["line_no"]): r["CASEID"]
           for r in zip_bundle_ingest(spark, sf001).collect()}
    assert got == expected and len(got) > 0


def test_unreadable_members_are_reported_and_the_others_read(spark):
    """Damaged data, an encrypted member and unknown compression, beside a good member each."""
    from caseflow.sources.bundles import unreadable_members

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("bad.csv", "h\n" + "1,2,3\n" * 500)
        z.writestr("good.csv", "h\n4\n")
    plain = buf.getvalue()
    start = plain.index(b"bad.csv") + len("bad.csv")
    damaged = plain[:start] + b"\xff" * 8 + plain[start + 8:]
    entry = plain.index(b"PK\x01\x02")                          # the first member's entry in the directory
    encrypted, unknown = bytearray(plain), bytearray(plain)
    encrypted[entry + 8] |= 1
    encrypted[6] |= 1
    unknown[entry + 10] = unknown[8] = 99
    rows = [(i, bytes(c)) for i, c in enumerate((damaged, encrypted, unknown, plain[:50]))] + [(9, None)]
    archives = spark.createDataFrame(rows, "archive_id long, content binary")
    assert sorted(tuple(r) for r in archive_lines(archives).collect()) == [
        (i, "good.csv", n, line) for i in range(3) for n, line in ((1, "h"), (2, "4"))]
    assert {(r.archive_id, r.member) for r in unreadable_members(archives).collect()} == {
        (0, "bad.csv"), (1, "bad.csv"), (2, "bad.csv"), (3, None)}
