"""What became of every landed line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.fields import is_empty_line
from caseflow.operators.cleaning import all_null
from caseflow.sources.contracts import Contract
from caseflow.sources.landed import is_csv_path, latest_deliveries, parse_lines


def line_fates(lines: DataFrame, contract: Contract) -> DataFrame:
    """One row per line: ``line_id``, its ``fate`` and ``bronze_line_id``, the line whose record bronze holds for it.

    The fate is the first that applies: ``not_csv`` (the path is no CSV file), ``superseded`` (the path was delivered
    again later), ``header``, ``blank``, ``all_null`` (no field has a value), ``duplicate`` (a line with a smaller id has the same
    record), else ``bronze``. ``bronze_line_id`` is NULL unless the record is in bronze.

    Lines that have no record are told apart before records are compared, so that they meet no join on it."""
    latest = latest_deliveries(lines).withColumnRenamed("received_at", "latest")
    early = (F.when(~is_csv_path(F.col("file_path")), "not_csv").when(F.col("received_at") < F.col("latest"), "superseded")
             .when(F.col("line_no") == 1, "header").when(is_empty_line(F.col("line")), "blank"))
    told = lines.join(latest, "file_path").withColumn("fate", early)
    parsed = parse_lines(told.where("fate is null"), contract, ["line_id"])
    empty = all_null(contract.names)
    records = parsed.where(~empty).select("line_id", F.struct(*contract.names).alias("record"))
    first = records.groupBy("record").agg(F.min("line_id").alias("bronze_line_id"))
    kept = records.join(first, "record").select(
        "line_id", F.when(F.col("line_id") == F.col("bronze_line_id"), "bronze").otherwise("duplicate").alias("fate"), "bronze_line_id")
    none = F.lit(None).cast(lines.schema["line_id"].dataType).alias("bronze_line_id")
    return (told.where("fate is not null").select("line_id", "fate", none)
            .union(parsed.where(empty).select("line_id", F.lit("all_null"), none)).union(kept))
