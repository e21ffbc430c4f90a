"""Landed CSV lines: parsing under the bronze contract and line verdicts.

Landed files arrive as a table of lines (``file_path``, ``received_at``,
``line_no``, ``line``). One delivery is one ``(file_path, received_at)``.
Parsing is a pure per-line projection, so it needs no shuffle and a single
large file is spread over as many tasks as its lines fill.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.fields import (
    field_at, has_bad_value, is_empty_line, parse_integer, split_fields, strip_trailing_cr,
)
from caseflow.sources.contracts import Contract

FIELDS = "_fields"

# Verdicts of a bad data line, in the order they are tested.
REASON_FIELD_COUNT = "field_count"
REASON_ALL_EMPTY = "all_empty"
REASON_BAD_VALUE = "bad_value"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file. A task reads the lines of a file in order, one file after the other;
    only the task that reads a file from its start sees the header."""
    last = None
    for batch in batches:
        files, starts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if len(files):
            first = np.append(last is None or files[0] != last, files[1:] != files[:-1])
            last = files[-1]
            yield pa.RecordBatch.from_arrays([batch.column(2).filter(pa.array(~(first & (starts == 0))))], ["line"])


def read_csv_files(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """Typed rows of the CSV files in a folder and all folders in it, each file with a header line.

    Only files whose names end in ``.csv`` are read; ``path`` may also name one file or a pattern. Headers are
    skipped unread. Fields are bound by position; what is no value of its column's type is NULL."""
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(path))
    lines = text.select(F.xxhash64("_metadata.file_path").alias("file"), "_metadata.file_block_start", "value").mapInArrow(
        _without_headers, "line string")
    return parse_lines(lines.where(~is_empty_line(F.col("line"))), contract)


def is_csv_path(path: Column) -> Column:
    return path.endswith(".csv")


def is_data_line(line_no: Column, line: Column) -> Column:
    """A CSV data line: not the header (line 1) and not empty."""
    return (line_no != 1) & ~is_empty_line(line)


def csv_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every delivery of every ``.csv`` path."""
    return lines.where(is_csv_path(F.col("file_path"))
                       & is_data_line(F.col("line_no"), F.col("line")))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """``(file_path, received_at)`` of each path's latest delivery.

    An aggregate over the line table (partial aggregation map-side); the
    result has one row per path.
    """
    return lines.groupBy("file_path").agg(F.max("received_at").alias("received_at"))


def latest_delivery_lines(lines: DataFrame) -> DataFrame:
    """The lines of each path's latest delivery only."""
    return lines.join(latest_deliveries(lines), ["file_path", "received_at"], "left_semi")


def with_fields(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the split field array of each line."""
    return lines.select(*keep, split_fields(F.col("line")).alias(FIELDS))


def parsed_columns(contract: Contract) -> list[Column]:
    """One strictly parsed column per contract column, bound by position."""
    fields = F.col(FIELDS)
    return [parse_integer(field_at(fields, i), contract.schema[name].dataType).alias(name)
            for i, name in enumerate(contract.names)]


def parse_lines(lines: DataFrame, contract: Contract,
                keep: Sequence[str] = ()) -> DataFrame:
    """Parse data lines into ``keep`` + the contract columns, nothing dropped."""
    return with_fields(lines, keep).select(*keep, *parsed_columns(contract))


def line_reason(contract: Contract) -> Column:
    """Verdict of a data line: NULL when it parses cleanly, else the first of
    'field_count', 'all_empty', 'bad_value' that applies.

    Needs the ``_fields`` array in scope.
    """
    fields = F.col(FIELDS)
    types = [f.dataType for f in contract.schema.fields]
    every_empty = F.forall(fields, lambda f: f == "")
    return (F.when(F.size(fields) != len(types), F.lit(REASON_FIELD_COUNT))
            .when(every_empty, F.lit(REASON_ALL_EMPTY))
            .when(has_bad_value(fields, types), F.lit(REASON_BAD_VALUE)))


def judge_lines(lines: DataFrame, contract: Contract, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``reason`` for every data line (NULL = clean)."""
    return with_fields(lines, keep).select(*keep, line_reason(contract).alias("reason"))


def header_matches(line: Column, contract: Contract) -> Column:
    """The header line, without a leading BOM and a trailing CR, equals the
    contract's column names joined by commas (case-sensitive)."""
    cleaned = F.regexp_replace(strip_trailing_cr(line), "^\ufeff", "")
    return cleaned == F.lit(contract.header())
