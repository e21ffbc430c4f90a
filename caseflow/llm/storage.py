"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from caseflow.session import work_path

#: Spark counts rows by default, and 10,000 texts can be very large.
BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python about two megabytes at a time; a longer text goes alone."""
    key, value = BATCH_LIMIT
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared work folder and read it back.

    This cuts the lineage: work after it restarts from the files, also when an
    executor is lost."""
    spark = df.sparkSession
    path = work_path(spark, name)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
