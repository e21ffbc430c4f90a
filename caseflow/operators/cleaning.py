"""Row cleaning for the bronze layer.

* :func:`drop_empty_rows` removes rows whose every column is NULL.
* :func:`drop_duplicate_rows` keeps one copy of identical rows, NULLs equal.
  Rows are dealt out by all their columns first (:func:`dealt_by_row`), so a
  task holds the distinct rows of its own share, not those of a whole file.
* :func:`clean` is both, in that order -- the bronze cleaning step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_null(columns: Sequence[str]) -> Column:
    """True when every one of ``columns`` is NULL."""
    if len(columns) == 1:
        return F.col(columns[0]).isNull()
    return F.coalesce(*[F.col(c) for c in columns]).isNull()


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with at least one non-NULL value among ``columns`` (default: all)."""
    return df.where(~all_null(list(columns or df.columns)))


def dealt_by_row(df: DataFrame) -> DataFrame:
    """The same rows, with all copies of a row in one partition.

    Nearly every record is distinct, so combining copies before the shuffle would
    hold all rows of an input split in memory and save nothing."""
    return df.repartition(*df.columns)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal. Not keyed on any id."""
    return dealt_by_row(df).dropDuplicates()


def clean(df: DataFrame) -> DataFrame:
    """Bronze cleaning: drop all-NULL rows, then collapse exact copies."""
    return drop_duplicate_rows(drop_empty_rows(df))
