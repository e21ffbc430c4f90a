"""Intake checks over landed CSV lines: quarantine, delivery report, redeliveries.

A single landed file can hold a large share of all lines, so nothing here
groups a file's lines into one task: per-delivery figures are partial
aggregates, and comparing two deliveries of a file is a join on
``(file_path, line_no)``, which spreads one file over every reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.fields import strip_trailing_cr
from caseflow.sources.contracts import Contract
from caseflow.sources.landed import (
    csv_data_lines, header_matches, is_csv_path, is_data_line, judge_lines,
)

QUARANTINE_COLUMNS = ("line_id", "file_path", "line_no", "received_at", "reason")


def quarantine_bad_lines(lines: DataFrame, contract: Contract) -> DataFrame:
    """Every CSV data line that does not parse cleanly, with its first reason."""
    judged = judge_lines(csv_data_lines(lines), contract,
                         ["line_id", "file_path", "line_no", "received_at"])
    return judged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def data_year(path) -> F.Column:
    """The four-digit year folder after 'landing/' in a landed path."""
    year = F.regexp_extract(path, r"landing/(\d{4})/", 1)
    return F.when(year != "", year.cast("int"))


def is_late(received_at, year) -> F.Column:
    """Received on or after 1 January of ``year + 2`` (UTC)."""
    cutoff = F.make_timestamp(year + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0),
                              F.lit("UTC"))
    return received_at >= cutoff


def file_intake_report(lines: DataFrame, contract: Contract) -> DataFrame:
    """One row per delivery ``(file_path, received_at)``: line counts, bad
    lines, header conformance, data year and lateness."""
    keep = ["file_path", "received_at", "line_no", "line"]
    csv = is_csv_path(F.col("file_path"))
    data = is_data_line(F.col("line_no"), F.col("line"))
    parsed = judge_lines(lines, contract, keep)
    grouped = parsed.groupBy("file_path", "received_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(data).alias("__data"),
        F.count_if(data & F.col("reason").isNotNull()).alias("__bad"),
        F.max(F.when(F.col("line_no") == 1, header_matches(F.col("line"), contract)))
        .alias("__header"))
    year = data_year(F.col("file_path"))
    return grouped.select(
        "file_path", "received_at", csv.alias("is_csv"), "lines",
        F.when(csv, F.col("__data")).alias("data_lines"),
        F.when(csv, F.col("__bad")).alias("bad_lines"),
        F.when(csv, F.coalesce(F.col("__header"), F.lit(False))).alias("header_ok"),
        year.alias("data_year"),
        is_late(F.col("received_at"), year).alias("late"))


def delivery_ranks(lines: DataFrame) -> DataFrame:
    """One row per delivery with its rank within the path (1 = latest) and the
    path's delivery count, first and last arrival.

    The window runs over deliveries (one row each), not over lines.
    """
    deliveries = lines.select("file_path", "received_at").distinct()
    path = Window.partitionBy("file_path")
    return (deliveries
            .withColumn("__rank", F.row_number().over(path.orderBy(F.col("received_at").desc())))
            .withColumn("deliveries", F.count(F.lit(1)).over(path))
            .withColumn("first_received", F.min("received_at").over(path))
            .withColumn("last_received", F.max("received_at").over(path)))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Paths delivered more than once, and how many line numbers differ
    (text or presence) between the latest and the previous delivery.

    The two newest deliveries of each path are tagged by a join with the
    (small) delivery table; then one aggregate keyed on (file_path, line_no)
    compares them -- a line number is changed when only one of the two
    deliveries has it or their texts differ. A large file spreads over all
    reducers by line number.
    """
    ranks = delivery_ranks(lines).where(F.col("deliveries") >= 2)
    newest_two = ranks.where(F.col("__rank") <= 2).select("file_path", "received_at", "__rank")
    tagged = lines.select("file_path", "received_at", "line_no", "line").join(
        newest_two, ["file_path", "received_at"])
    per_line = tagged.groupBy("file_path", "line_no").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("line").alias("__lo"), F.max("line").alias("__hi"))
    changed = (per_line.where((F.col("__n") < 2) | (F.col("__lo") != F.col("__hi")))
               .groupBy("file_path").agg(F.count(F.lit(1)).alias("__changed")))
    summary = ranks.where(F.col("__rank") == 1).select(
        "file_path", F.col("deliveries").cast("long").alias("deliveries"),
        "first_received", "last_received")
    out = summary.join(changed, "file_path", "left")
    changed_lines = F.coalesce(F.col("__changed"), F.lit(0)).cast("long")
    return out.select("file_path", "deliveries", "first_received", "last_received",
                      changed_lines.alias("changed_lines"),
                      (changed_lines == 0).alias("identical"))


def late_delivery_impact(rows: DataFrame) -> DataFrame:
    """Per data year (from the path) and STATEFIP: rows, rows from late
    deliveries, distinct clients, and distinct clients seen in on-time
    deliveries -- how much a year's client count depends on late files.

    ``rows`` are parsed landed rows carrying ``file_path`` and
    ``received_at``. One aggregate; the distinct counts are exact.
    """
    year = data_year(F.col("file_path"))
    late = F.coalesce(is_late(F.col("received_at"), year), F.lit(False))
    tagged = rows.select(year.alias("data_year"), "STATEFIP", "CASEID", late.alias("__late"))
    return tagged.groupBy("data_year", "STATEFIP").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__late")).alias("late_rows"),
        F.count_distinct("CASEID").alias("clients"),
        F.count_distinct(F.when(~F.col("__late"), F.col("CASEID"))).alias("on_time_clients"))


def voted_names(headers: DataFrame, expected: Sequence[str], width: int) -> list[str]:
    """The name most header lines give each of ``width`` positions, ignoring case.

    A tie goes to the expected name. A name already taken, or none, gives way to
    the expected one, then to ``_c<position>``."""
    text = F.upper(F.regexp_replace(strip_trailing_cr(F.col("line")), "^\ufeff", ""))
    wanted = F.try_element_at(F.array(*map(F.lit, expected)), F.col("pos") + 1)
    votes = (headers.select(F.posexplode(F.split(text, ",")).alias("pos", "name"))
             .where((F.col("pos") < width) & (F.col("name") != "")).groupBy("pos", "name").count())
    best = votes.groupBy("pos").agg(F.max_by("name", F.struct(
        "count", F.coalesce(F.col("name") == F.upper(wanted), F.lit(False)), "name")).alias("name"))
    chosen = {r["pos"]: r["name"] for r in best.collect()}
    names: list[str] = []
    for i in range(width):
        options = [chosen.get(i), expected[i] if i < len(expected) else None, f"_c{i}"]
        names.append(next(n for n in options if n and n not in names))
    return names
