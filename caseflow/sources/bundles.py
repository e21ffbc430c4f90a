"""ZIP bundles: CSV members of landed archives as lines, inside the executors.

Spark has no ZIP reader, so this step runs Python per task: each archive is opened in the
task that holds its row, its ``.csv`` members are read line by line, and lines leave in bounded
batches. Parsing the lines into typed columns is then ordinary Spark code
(:mod:`caseflow.sources.landed`). An archive cannot be split, so this scales
with the number of archives, not with the size of one.

An archive or member that is damaged, encrypted or packed in an unknown way gives no lines and
stops nothing; :func:`unreadable_members` lists it.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

LINE_SCHEMA = "archive_id long, member string, line_no int, line string"
PROBLEM_SCHEMA = "archive_id long, member string, problem string"
BATCH_LINES = 50_000
PART_BYTES = 1 << 20

#: What reading raises for truncated or damaged data, encryption, and unknown compression.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, NotImplementedError)


def _members(content: bytes) -> Iterator[tuple[zipfile.ZipFile | None, str | None, str | None]]:
    """(archive, name, problem) of every CSV member, or one without a name if the archive doesn't open.

    Each member is first read to its end, part by part, so that a damaged one gives no lines at all."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = [name for name in archive.namelist() if name.endswith(".csv")]
    except UNREADABLE as error:
        yield None, None, f"{type(error).__name__}: {error}"
        return
    for name in names:
        problem = None
        try:
            with archive.open(name) as member:
                while member.read(PART_BYTES):
                    pass
        except UNREADABLE as error:
            problem = f"{type(error).__name__}: {error}"
        yield archive, name, problem


def _member_lines(archive_id: int, content: bytes) -> Iterator[tuple[int, str, int, str]]:
    """(archive_id, member, line_no, line) of every line of every readable CSV member.

    A byte that is not UTF-8 becomes U+FFFD and spoils its own field only."""
    for archive, name, problem in _members(content):
        if problem is None:
            with archive.open(name) as member:
                for number, line in enumerate(io.TextIOWrapper(member, "utf-8", errors="replace", newline="\n"), start=1):
                    yield archive_id, name, number, line.removesuffix("\n")


def _problems(archive_id: int, content: bytes) -> Iterator[tuple[int, str | None, str]]:
    for _, name, problem in _members(content):
        if problem is not None:
            yield archive_id, name, problem


def _each_archive(archives: DataFrame, read: Callable, schema: str) -> DataFrame:
    """The rows that ``read`` gives for each archive."""
    columns = [field.split()[0] for field in schema.split(", ")]

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for batch in batches:
            for archive_id, content in zip(batch["archive_id"], batch["content"], strict=True):
                for row in read(int(archive_id), bytes(content)) if content is not None else ():
                    rows.append(row)
                    if len(rows) >= BATCH_LINES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    # Ship this module's functions by value, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("archive_id", "content").repartition(tasks, "archive_id").mapInPandas(rows_of, schema)


def archive_lines(archives: DataFrame) -> DataFrame:
    """Every line of every readable CSV member of every archive."""
    return _each_archive(archives, _member_lines, LINE_SCHEMA)


def unreadable_members(archives: DataFrame) -> DataFrame:
    """(archive_id, member, problem) of what could not be read; ``member`` is NULL for a whole archive."""
    return _each_archive(archives, _problems, PROBLEM_SCHEMA)
