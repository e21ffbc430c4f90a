"""Seeded row hashing: the randomness behind splits and samples.

A row's draw is a hash of its own content and the seed, so the same input and
seed give every row the same outcome whatever the row order, partitioning or
executor that evaluates it -- and a task retried after an executor loss
recomputes exactly the same draws. It is a pure projection: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^53: the number of distinct doubles in [0, 1) a 53-bit draw can take.
_UNIT = float(2 ** 53)


def null_mask(columns: Sequence[str]) -> Column:
    """A bit per column set where it is NULL, so rows that differ only in
    where their NULLs sit hash differently (the hash itself skips NULLs)."""
    mask = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << (i % 63))).otherwise(F.lit(0))
    return mask


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """64-bit seeded hash of the values of ``columns``."""
    cols = list(columns)
    return F.xxhash64(F.lit(int(seed)).cast("long"), null_mask(cols),
                      *[F.col(c) for c in cols])


def unit_draw(columns: Sequence[str], seed: int) -> Column:
    """A uniform draw in [0, 1) determined by the row content and the seed."""
    return F.shiftrightunsigned(row_hash(columns, seed), 11).cast("double") / F.lit(_UNIT)


def group_draw(columns: Sequence[str], seed: int) -> Column:
    """A uniform draw in [0, 1) per group of ``columns`` (same for all rows)."""
    return unit_draw(columns, seed * 31 + 7)
