"""Every version of the landed records, with the period it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.cleaning import all_null
from caseflow.sources.contracts import Contract
from caseflow.sources.landed import csv_data_lines, is_csv_path, parse_lines


def record_history(lines: DataFrame, contract: Contract) -> DataFrame:
    """One row per ``.csv`` path, distinct record and unbroken run of the path's deliveries that hold it.

    A delivery ``(file_path, received_at)`` replaces the path's earlier one whole. ``valid_from`` is
    when the run's first delivery came, ``valid_to`` when the next delivery after the run did, NULL
    while the record is valid. Records whose columns are all NULL are left out, copies within a delivery
    count once, and a delivery without any record ends all periods of its path.

    The deliveries of a path are numbered. The numbers of those that hold a record are gathered in one
    array per record, which is as long as the path has deliveries, and cut where one is missing."""
    order = Window.partitionBy("file_path").orderBy("received_at")
    deliveries = (lines.where(is_csv_path(F.col("file_path"))).groupBy("file_path", "received_at").agg(F.lit(1).alias("one"))
                  .select("file_path", "received_at", F.row_number().over(order).alias("n"),
                          F.lead("received_at").over(order).alias("next_at")))
    rows = (parse_lines(csv_data_lines(lines), contract, ["file_path", "received_at"])
            .where(~all_null(contract.names)).join(deliveries, ["file_path", "received_at"]))
    keys = ["file_path", *contract.names]
    held = (rows.groupBy(*keys).agg(F.collect_set(F.struct("n", "received_at", "next_at")).alias("held"))
            .withColumn("held", F.array_sort("held")))

    def number(index):
        return F.get("held", index)["n"]

    starts = F.filter("held", lambda d, i: (i == 0) | (number(i - 1) < d["n"] - 1))
    ends = F.filter("held", lambda d, i: (i == F.size("held") - 1) | (number(i + 1) > d["n"] + 1))
    periods = F.zip_with(starts, ends, lambda a, b: F.struct(a["received_at"].alias("valid_from"), b["next_at"].alias("valid_to")))
    return held.select(*keys, F.explode(periods).alias("period")).select(*keys, "period.*")
