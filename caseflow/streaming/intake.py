"""Structured Streaming intake of landed CSV lines.

Landed lines arrive as Parquet files of ``case_lines`` rows in a landing
folder, in arrival (``received_at``) order. Every query here is restartable:
progress lives in its checkpoint folder, sinks are exactly-once (the Parquet
file sink's commit log, or ``foreachBatch`` writes keyed by the batch id),
so a stop and restart between any two arrivals loses and repeats nothing.

* :func:`start_bronze_ingest` -- parsed rows, NULL rows dropped, deduplicated
  against every row seen before (state keyed by a 128-bit row hash, so state
  stays small per row), appended to bronze partitioned by STATEFIP.
* :func:`start_quarantine` -- bad lines with their reason; stateless, appended
  through the file sink.
* :func:`start_state_year_counts` -- running rows and distinct clients per
  (YEAR, STATEFIP): a streaming count, and a streaming dedup of
  (YEAR, STATEFIP, CASEID) followed by a count; each batch appends only the
  groups it changed.
* :func:`start_daily_arrivals` -- deliveries, lines, data lines and late
  deliveries per UTC day: per-delivery aggregate, then per-day window, both
  under a watermark on ``received_at`` so each day is emitted once, when
  complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from caseflow.functions.hashing import row_hash
from caseflow.operators.cleaning import all_null
from caseflow.operators.intake import QUARANTINE_COLUMNS, data_year, is_late, quarantine_bad_lines
from caseflow.sources.contracts import Contract
from caseflow.sources.landed import csv_data_lines, is_csv_path, is_data_line, parse_lines
from caseflow.sources.layers import exists

LINE_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_path", StringType()),
    StructField("line_no", IntegerType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])

# Seeds of the two 64-bit halves of the row key used for streaming dedup.
ROW_KEY_SEEDS = (1_000_003, 2_000_029)


def read_landed_stream(spark: SparkSession, landing: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed line files of ``landing``, oldest first."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def parsed_rows(lines: DataFrame, contract: Contract) -> DataFrame:
    """Typed rows of CSV data lines, rows whose columns are all NULL dropped."""
    rows = parse_lines(csv_data_lines(lines), contract)
    return rows.where(~all_null(contract.names))


def row_key(columns: Sequence[str]) -> list[Column]:
    """Two seeded 64-bit hashes of the row: a 128-bit identity for dedup."""
    return [row_hash(columns, seed).alias(f"__key{i}") for i, seed in enumerate(ROW_KEY_SEEDS)]


def start_bronze_ingest(lines: DataFrame, contract: Contract, bronze: str, checkpoint: str,
                        available_now: bool = True, interval: str | None = None
                        ) -> StreamingQuery:
    """Append every row not seen before to bronze (partitioned by STATEFIP).

    The state holds a key for every row ever seen, so it is kept in RocksDB, on disk, for
    this query alone. A checkpoint remembers its store; one begun with another keeps it."""
    rows = parsed_rows(lines, contract)
    keyed = rows.select(*contract.names, *row_key(contract.names))
    fresh = keyed.dropDuplicates(["__key0", "__key1"]).select(*contract.names)
    writer = (fresh.writeStream.format("parquet").outputMode("append")
              .partitionBy("STATEFIP").option("checkpointLocation", checkpoint))
    conf = lines.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return _trigger(writer, available_now, interval).start(bronze)
    finally:
        if before is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, before)


def start_quarantine(lines: DataFrame, contract: Contract, quarantine: str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append bad lines (same verdicts as the batch quarantine) to their table."""
    bad = quarantine_bad_lines(lines, contract)
    writer = (bad.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start(quarantine)


def _append_updates(path: str):
    """foreachBatch sink: append the groups a batch changed, tagged with the
    batch id. A replayed batch appends the same values again, which readers
    collapse, so the table stays exactly-once in effect."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
            .write.mode("append").parquet(path)
    return write


def start_state_year_counts(lines: DataFrame, contract: Contract, results: str,
                            checkpoint: str, available_now: bool = True,
                            interval: str | None = None) -> list[StreamingQuery]:
    """Two queries: rows per (YEAR, STATEFIP), and distinct clients per group
    (a streaming dedup of (YEAR, STATEFIP, CASEID), then a count). Both emit
    only the groups each batch changed (update mode)."""
    rows = parsed_rows(lines, contract).select("YEAR", "STATEFIP", "CASEID")
    counts = rows.groupBy("YEAR", "STATEFIP").agg(F.count(F.lit(1)).alias("rows"))
    clients = (rows.where(F.col("CASEID").isNotNull())
               .dropDuplicates(["YEAR", "STATEFIP", "CASEID"])
               .groupBy("YEAR", "STATEFIP").agg(F.count(F.lit(1)).alias("clients")))
    queries = []
    for name, frame in (("rows", counts), ("clients", clients)):
        writer = (frame.writeStream.outputMode("update")
                  .foreachBatch(_append_updates(f"{results}/{name}"))
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        queries.append(_trigger(writer, available_now, interval).start())
    return queries


def latest_values(spark: SparkSession, path: str, schema: str, value: str) -> DataFrame:
    """Each group's value from the newest batch that updated it."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    updates = spark.read.schema(schema + ", batch_id long").parquet(path)
    return updates.groupBy("YEAR", "STATEFIP").agg(
        F.max_by(value, "batch_id").alias(value))


def state_year_counts(spark: SparkSession, results: str) -> DataFrame:
    """Current running counts: rows and distinct clients per (YEAR, STATEFIP)."""
    rows = latest_values(spark, f"{results}/rows", "YEAR int, STATEFIP int, rows long", "rows")
    clients = latest_values(spark, f"{results}/clients",
                            "YEAR int, STATEFIP int, clients long", "clients")
    joined = rows.join(clients, [rows["YEAR"].eqNullSafe(clients["YEAR"]),
                                 rows["STATEFIP"].eqNullSafe(clients["STATEFIP"])], "left")
    return joined.select(rows["YEAR"], rows["STATEFIP"], rows["rows"],
                         F.coalesce(clients["clients"], F.lit(0)).alias("clients"))


def delivery_summary(lines: DataFrame) -> DataFrame:
    """One row per delivery: lines, data lines and lateness (batch or stream)."""
    csv = is_csv_path(F.col("file_path"))
    data = csv & is_data_line(F.col("line_no"), F.col("line"))
    return (lines.groupBy("file_path", "received_at")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(data).alias("data_lines"))
            .withColumn("late", F.coalesce(
                is_late(F.col("received_at"), data_year(F.col("file_path"))), F.lit(False))))


def daily_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per UTC day of ``received_at``: deliveries, lines, data lines, late ones."""
    daily = deliveries.groupBy(F.window("received_at", "1 day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("data_lines").cast("long").alias("data_lines"),
        F.count_if(F.col("late")).alias("late_deliveries"))
    return daily.select(F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"),
                        "deliveries", "lines", "data_lines", "late_deliveries")


def start_daily_arrivals(lines: DataFrame, days: str, checkpoint: str,
                         delay: str = "1 hour", available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Emit each complete UTC day once (append mode under a watermark).

    ``delay`` tolerates files that land slightly out of arrival order; a day
    is emitted once an arrival later than its end plus the delay is seen.
    """
    watermarked = lines.withWatermark("received_at", delay)
    daily = daily_from_deliveries(delivery_summary(watermarked))
    writer = (daily.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start(days)


DAILY_SCHEMA = ("window_start timestamp, window_end timestamp, deliveries long, lines long, "
                "data_lines long, late_deliveries long")


def daily_arrivals(spark: SparkSession, days: str, arrived: DataFrame | None = None) -> DataFrame:
    """Days emitted by the stream; with ``arrived`` (the lines landed so far)
    also the days still open, computed in batch from those lines."""
    closed = (spark.read.schema(DAILY_SCHEMA).parquet(days) if exists(spark, days)
              else spark.createDataFrame([], DAILY_SCHEMA))
    if arrived is None:
        return closed
    open_days = daily_from_deliveries(delivery_summary(arrived))
    return closed.unionByName(open_days.join(closed.select("window_start"), "window_start",
                                             "left_anti"))


__all__ = [
    "LINE_SCHEMA", "QUARANTINE_COLUMNS", "read_landed_stream", "start_bronze_ingest",
    "start_quarantine", "start_state_year_counts", "state_year_counts",
    "start_daily_arrivals", "daily_arrivals", "delivery_summary", "daily_from_deliveries",
]
