"""Column transforms: decoding, keys, encodings, sums and scalings.

All are single projections of built-in expressions. Codebook lookups are
literal maps (see :mod:`caseflow.sources.contracts`), so decoding a table is a
map-only stage. Scalings that need table-wide statistics compute them in one
aggregate and apply them as literals (one row of bounds) or, per group, as a
join on the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType, StringType

from caseflow.schema import DECODED_COLUMNS, SERVICE_COLUMNS, STRATA_COLUMNS
from caseflow.sources.contracts import Codebook


def decoded(column: str, codebook: Codebook) -> Column:
    """The label of a column's code; the code's digits when the codebook has
    no such pair; NULL stays NULL. One lookup, never applied twice."""
    code = F.col(column)
    return F.coalesce(F.try_element_at(codebook.label_map(column), code.cast("int")),
                      code.cast("string"))


def decode_codes(df: DataFrame, codebook: Codebook,
                 columns: Sequence[str] = DECODED_COLUMNS) -> DataFrame:
    """Replace the codes of ``columns`` with their labels, in place.

    A column absent from the codebook is a ``KeyError``.
    """
    for column in columns:
        codebook.label_map(column)
    return df.withColumns({c: decoded(c, codebook) for c in columns})


def stratum_key(columns: Sequence[str] = STRATA_COLUMNS, sep: str = "_") -> Column:
    """Non-NULL values of ``columns`` joined by ``sep`` (NULLs skipped, so
    ``(a, NULL)`` and ``(NULL, a)`` share a key; all NULL gives '')."""
    return F.concat_ws(sep, *[F.col(c) for c in columns])


def binary_indicator(column: str, zero_value: str,
                     codebook: Codebook | None = None, data_type=None) -> Column:
    """0 where the value means ``zero_value``, else 1 (NULL and unknown too).

    A string column is compared with the label directly. An integer column
    is compared through the codebook: the codes whose label is ``zero_value``.
    """
    col = F.col(column)
    if isinstance(data_type, StringType) or codebook is None:
        hit = col.cast("string") == F.lit(zero_value)
    else:
        codes = codebook.codes_with_label(column, zero_value)
        hit = col.isin(codes) if codes else F.lit(False)
    return F.when(hit, F.lit(0)).otherwise(F.lit(1)).cast("int")


def encode_binary(df: DataFrame, encodings: dict[str, str],
                  codebook: Codebook | None = None) -> DataFrame:
    """Replace each ``column -> zero label`` of ``encodings`` with a 0/1
    indicator; never NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: binary_indicator(c, z, codebook, types[c])
                           for c, z in encodings.items()})


def sum_columns(columns: Sequence[str]) -> Column:
    """Row-wise sum of raw values; NULL when any of them is NULL."""
    total = F.col(columns[0])
    for c in columns[1:]:
        total = total + F.col(c)
    return total


def sum_flags(df: DataFrame, columns: Sequence[str] = SERVICE_COLUMNS,
              name: str = "TOTAL_SERVICES") -> DataFrame:
    """Add ``name``, the raw sum of ``columns`` (a -9 adds -9) as int."""
    return df.withColumn(name, sum_columns(list(columns)).cast("int"))


def column_stats(df: DataFrame, columns: Sequence[str],
                 with_moments: bool = False) -> dict[str, dict[str, float | None]]:
    """Min and max (and optionally mean and sample deviation) of ``columns``
    over the non-NULL values, computed in one aggregate returning one row."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
        if with_moments:
            aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd")]
    row = df.agg(*aggs).first()
    stats = {}
    for c in columns:
        entry = {"lo": row[f"{c}__lo"], "hi": row[f"{c}__hi"]}
        if with_moments:
            entry.update(mean=row[f"{c}__mean"], sd=row[f"{c}__sd"])
        stats[c] = entry
    return stats


def scaled(value: Column, offset: Column, scale: Column) -> Column:
    """``(value - offset) / scale`` as double; NULL when the scale is 0 or NULL."""
    scale = scale.cast("double")
    return F.when(scale.isNotNull() & (scale != 0),
                  (value.cast("double") - offset.cast("double")) / scale)


def min_max_normalize(df: DataFrame, column: str = "AGE",
                      name: str | None = None, by: Sequence[str] | None = None,
                      fit_on: DataFrame | None = None, few_groups: bool = False) -> DataFrame:
    """Add ``name`` = (x - lo) / (hi - lo) with bounds from the frame itself
    (or ``fit_on``), per group of ``by`` when given.

    NULL where x is NULL or hi equals lo. Without ``by`` the bounds are one
    row and become literals; with ``by`` they are one row per group, joined
    back on the group key. With ``few_groups`` (splits, say) every task gets the
    bounds; otherwise all rows of a group could end up in one task.
    """
    name = name or f"{column}_NORMALIZED"
    source = fit_on if fit_on is not None else df
    if not by:
        stats = column_stats(source, [column])[column]
        lo, hi = stats["lo"], stats["hi"]
        if lo is None:
            return df.withColumn(name, F.lit(None).cast("double"))
        return df.withColumn(name, scaled(F.col(column), F.lit(lo), F.lit(hi - lo)))
    keys = [f"__k{i}" for i in range(len(by))]
    bounds = (source.groupBy(*by).agg(F.min(column).alias("__lo"), F.max(column).alias("__hi"))
              .select(*[F.col(k).alias(a) for k, a in zip(by, keys)], "__lo", "__hi"))
    if few_groups:
        bounds = F.broadcast(bounds)
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(by, keys)]
    joined = df.join(bounds, cond, "left")
    return joined.select(*df.columns, scaled(F.col(column), F.col("__lo"),
                                             F.col("__hi") - F.col("__lo")).alias(name))


def normalize_and_standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<c>_normalized`` (min-max) and ``<c>_standardized`` ((x - mean) /
    sample deviation) for each column, statistics over the whole frame."""
    stats = column_stats(df, columns, with_moments=True)
    out = {}
    for c in columns:
        s = stats[c]
        rng = None if s["lo"] is None else s["hi"] - s["lo"]
        out[f"{c}_normalized"] = scaled(F.col(c), F.lit(s["lo"]), F.lit(rng))
        out[f"{c}_standardized"] = scaled(F.col(c), F.lit(s["mean"]), F.lit(s["sd"]))
    return df.withColumns(out)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case; values, types and order unchanged."""
    return df.toDF(*[c.lower() for c in df.columns])


def cast_to_float(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast integer columns (all 8-32 bit integer columns by default) to double."""
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, (IntegerType, ShortType, ByteType))]
    return df.withColumns({c: F.col(c).cast("double") for c in columns})

