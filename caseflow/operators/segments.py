"""Typical profiles of clients: k-modes over coded columns.

Equal records collapse into one profile with a weight, so the work depends on how many profiles
there are, not on the records. The start and every tie are settled by the values themselves:
the same records give the same segments, in whatever order they come.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.sources.layers import stored

WEIGHT, SEGMENT, DISTANCE = "records", "segment", "distance"
Centre = tuple


def _distance(columns: Sequence[str], centre: Centre) -> Column:
    """The number of columns in which a profile differs from a centre, NULLs equal."""
    total = F.lit(0)
    for c, value in zip(columns, centre, strict=True):
        total = total + F.when(F.col(c).eqNullSafe(F.lit(value)), 0).otherwise(1)
    return total


def _ranked(column: Column | str) -> Column:
    """A value as a struct that sorts NULL last."""
    column = F.col(column) if isinstance(column, str) else column
    return F.struct(column.isNull().alias("missing"), column.alias("value"))


def _farthest(profiles: DataFrame, columns: Sequence[str]) -> Centre | None:
    """The profile that adds most to the total distance; of equals the smallest. None if all are at 0."""
    cost = F.col(WEIGHT) * F.col(DISTANCE)
    first = F.min(F.struct((-cost).alias("cost"), *[_ranked(c).alias(f"c{i}") for i, c in enumerate(columns)]))
    best = profiles.where(F.col(DISTANCE) > 0).agg(first.alias("best")).first()["best"]
    return best and tuple(best[f"c{i}"]["value"] for i in range(len(columns)))


def _centres(profiles: DataFrame, columns: Sequence[str]) -> dict[int, Centre]:
    """The commonest value of every column in each segment; of equally common ones the smallest, NULL last."""
    types = dict(profiles.dtypes)
    kinds = sorted({types[c] for c in columns})
    values = [F.struct(F.lit(i).alias("i"), *[(F.col(c) if types[c] == kind else F.lit(None).cast(kind)).alias(kind) for kind in kinds])
              for i, c in enumerate(columns)]
    counts = (profiles.select(SEGMENT, WEIGHT, F.explode(F.array(*values)).alias("x"))
              .groupBy(SEGMENT, "x").agg(F.sum(WEIGHT).alias("n")))
    missing = F.coalesce(*[F.col(f"x.{kind}").cast("string") for kind in kinds]).isNull()
    first = F.min(F.struct((-F.col("n")).alias("n"), missing.alias("missing"), *[F.col(f"x.{kind}").alias(kind) for kind in kinds]))
    found: dict[int, dict[int, object]] = {}
    for row in counts.groupBy(SEGMENT, "x.i").agg(first.alias("mode")).collect():
        found.setdefault(row[SEGMENT], {})[row["i"]] = row["mode"][types[columns[row["i"]]]]
    return {segment: tuple(modes[i] for i in range(len(columns))) for segment, modes in found.items()}


def _moved(profiles: DataFrame, columns: Sequence[str], centres: dict[int, Centre]) -> DataFrame:
    """Each profile in the segment with the nearest centre: its own, unless another is nearer."""
    options = [F.struct(_distance(columns, centre).alias(DISTANCE), (F.lit(s) != F.coalesce(F.col(SEGMENT), F.lit(-1))).alias("other"),
                        F.lit(s).alias(SEGMENT)) for s, centre in sorted(centres.items())]
    best = F.array_min(F.array(*options))
    return profiles.withColumn("best", best).select(
        *columns, WEIGHT, F.col(f"best.{SEGMENT}").alias(SEGMENT), F.col(f"best.{DISTANCE}").alias(DISTANCE), F.col("best.other").alias("moved"))


def segment_profiles(records: DataFrame, columns: Sequence[str], k: int = 8) -> DataFrame:
    """Segment records into ``k`` typical profiles.

    Returns every distinct combination of ``columns`` (NULL a value), its ``records``, its ``segment`` (from
    1, the segment with most records first) and ``distance``, the number of columns that differ from the
    segment's centre. A centre has the commonest value of each column. No profile is nearer to another
    centre and no segment is empty; with fewer than ``k`` profiles each is a segment of its own.

    Starts from the profiles that add most to the total distance. Profiles move only to a nearer
    centre, and an emptied segment takes the farthest profile, so that the total distance falls until nothing moves."""
    columns = list(columns)
    none = F.lit(None).cast("int")
    profiles = stored(records.groupBy(*columns).agg(F.count(F.lit(1)).alias(WEIGHT))
                      .select(*columns, WEIGHT, none.alias(SEGMENT), none.alias(DISTANCE)), "profiles")
    if profiles.isEmpty():
        return profiles
    centres = _centres(profiles.withColumn(SEGMENT, F.lit(0)), columns)
    # The centre of all is a combination that no record need have: the first profile is the farthest from it.
    start = profiles.withColumn(DISTANCE, _distance(columns, centres[0]))
    chosen = [_farthest(start, columns) or centres[0]]
    while len(chosen) < k:
        nearest = F.least(*[_distance(columns, c) for c in chosen]) if len(chosen) > 1 else _distance(columns, chosen[0])
        farthest = _farthest(profiles.withColumn(DISTANCE, nearest), columns)
        if farthest is None:
            break
        chosen.append(farthest)
    centres = dict(enumerate(chosen))
    while True:
        profiles = stored(_moved(profiles, columns, centres), "segmented")
        found = _centres(profiles, columns)
        empty = [s for s in range(len(chosen)) if s not in found]
        if empty:
            farthest = _farthest(_moved(profiles, columns, found), columns)
            if farthest is not None:
                found[empty[0]] = farthest
        if found == centres:
            break
        centres = found
    sizes = sorted((-r["n"], r[SEGMENT]) for r in profiles.groupBy(SEGMENT).agg(F.sum(WEIGHT).alias("n")).collect())
    number = F.create_map(*[F.lit(x) for i, (_, s) in enumerate(sizes, 1) for x in (s, i)])
    return profiles.select(*columns, WEIGHT, number[F.col(SEGMENT)].cast("int").alias(SEGMENT), F.col(DISTANCE).cast("int").alias(DISTANCE))
