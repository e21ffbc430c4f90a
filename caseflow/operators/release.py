"""Records for release outside the agency, in which nobody stands out."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.schema import DIAGNOSIS_COLUMNS, SERVICE_COLUMNS
from caseflow.sources.layers import stored

#: Levels of place, the finest first, and the column that holds the place's code.
LEVELS = (("state", "STATEFIP"), ("division", "DIVISION"), ("region", "REGION"), ("nation", None))

#: What is published of a person besides the place.
QUASI_IDENTIFIERS = ("YEAR", "AGE", "GENDER", "RACE", "ETHNIC")

#: What else is published of a record.
RELEASED_COLUMNS = (*DIAGNOSIS_COLUMNS, *SERVICE_COLUMNS)


def _same(a: DataFrame, b: DataFrame, columns: Sequence[str]):
    """Equality of the columns on both sides, NULLs equal."""
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])


def deidentified_release(records: DataFrame, least_clients: int = 10) -> DataFrame:
    """Release records level by level, the finest place first.

    At each level, of what was not released before, those records go out whose combination of place
    and quasi-identifiers covers at least ``least_clients`` distinct ids (CASEID, NULL not counted).
    NULL and -9 are values like others. What is left after the last level is withheld.

    Records with the same places and quasi-identifiers share their fate. So levels are decided on one row
    for each such cell and id, and the records get the level of their cell in a single join."""
    places = [c for _, c in LEVELS if c]
    cell = [*places, *QUASI_IDENTIFIERS]
    left = stored(records.select(*cell, "CASEID").distinct(), "cells")
    decided = []
    for level, place in LEVELS:
        group = [*([place] if place else []), *QUASI_IDENTIFIERS]
        wide = left.groupBy(*group).agg(F.count_distinct("CASEID").alias("clients")).where(F.col("clients") >= least_clients)
        released = left.join(wide, _same(left, wide, group), "left_semi")
        decided.append(released.select(*cell).distinct().select("*", F.lit(level).alias("geo_level")))
        if place:
            left = stored(left.join(wide, _same(left, wide, group), "left_anti"), "cells-left")
    levels = reduce(DataFrame.union, decided)
    code = reduce(lambda when, entry: when.when(F.col("geo_level") == entry[0], F.col(entry[1])),
                  [entry for entry in LEVELS if entry[1]], F.when(F.lit(False), F.lit(None).cast("int")))
    rows = records.select(*cell, *RELEASED_COLUMNS)
    return (rows.join(levels, _same(rows, levels, cell)).select(*[rows[c] for c in rows.columns], "geo_level")
            .select("geo_level", code.alias("geo_code"), *QUASI_IDENTIFIERS, *RELEASED_COLUMNS))
