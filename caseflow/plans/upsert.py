"""File-keyed bronze: merge new and re-delivered landed files, run after run.

The table is partitioned by ``file_path``. A run takes, for every path, its
latest delivery not yet applied, parses it, and overwrites exactly those
paths' partitions (dynamic partition overwrite) -- an earlier delivery's rows
disappear with their partition, untouched paths stay as they are. Applied
deliveries are then appended to a ledger. A run that stops between the two
writes is simply repeated: it finds the same deliveries unapplied and
rewrites the same partitions with the same rows, so no delivery is ever
applied twice and the result does not depend on how deliveries were grouped
into runs.

Rows also carry their delivery's ``received_at``, and reading the table keeps
only each path's latest applied delivery. So a redelivery that parses to no
rows at all (and therefore rewrites no partition) still hides the path's
earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from caseflow.operators.cleaning import all_null, drop_duplicate_rows
from caseflow.session import shared_dir
from caseflow.sources.contracts import Contract
from caseflow.sources.landed import csv_data_lines, is_csv_path, parse_lines
from caseflow.sources.layers import exists

LEDGER_SCHEMA = "file_path string, received_at timestamp"


def applied_deliveries(spark: SparkSession, ledger: str) -> DataFrame:
    if exists(spark, ledger):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def pending_deliveries(lines: DataFrame, applied: DataFrame) -> DataFrame:
    """Each ``.csv`` path's latest delivery, when newer than all applied ones."""
    latest = (lines.where(is_csv_path(F.col("file_path")))
              .groupBy("file_path").agg(F.max("received_at").alias("received_at")))
    newest = applied.groupBy("file_path").agg(F.max("received_at").alias("applied_at"))
    return (latest.join(newest, "file_path", "left")
            .where(F.col("applied_at").isNull() | (F.col("received_at") > F.col("applied_at")))
            .select("file_path", "received_at"))


def upsert_by_file(spark: SparkSession, lines: DataFrame, contract: Contract,
                   table: str, ledger: str) -> DataFrame:
    """Apply every pending delivery to the file-keyed table; returns the
    deliveries applied by this run."""
    pending = pending_deliveries(lines, applied_deliveries(spark, ledger))
    # Pin the run's decision: the ledger records exactly what was written.
    shared_dir(spark)
    pending = pending.checkpoint(eager=True)
    if pending.isEmpty():
        return pending
    chosen = lines.join(pending, ["file_path", "received_at"], "left_semi")
    rows = drop_duplicate_rows(parse_lines(csv_data_lines(chosen), contract, ["file_path", "received_at"])
                               .where(~all_null(contract.names)))
    (rows.hint("rebalance", "file_path").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_path").parquet(table))
    pending.write.mode("append").parquet(ledger)
    return pending


def read_file_table(spark: SparkSession, table: str, ledger: str,
                    contract: Contract) -> DataFrame:
    """The file-keyed table: file_path, then the contract columns, rows of
    each path's latest applied delivery only."""
    columns = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in contract.schema.fields])
    if not exists(spark, table):
        return spark.createDataFrame([], "file_path string, " + columns)
    schema = StructType([*contract.schema.fields, StructField("received_at", TimestampType()),
                         StructField("file_path", StringType())])
    df = spark.read.schema(schema).parquet(table)
    # A path's partition holds one delivery. It may be newer than the ledger's, when a
    # run stopped between the two writes; an older one was replaced by an empty delivery.
    applied = (applied_deliveries(spark, ledger).groupBy("file_path")
               .agg(F.max("received_at").alias("applied_at")))
    current = F.col("applied_at").isNull() | (F.col("received_at") >= F.col("applied_at"))
    return df.join(applied, "file_path", "left").where(current).select("file_path", *contract.names)
