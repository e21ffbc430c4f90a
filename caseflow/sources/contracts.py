"""Layer contracts and codebooks.

Both are small lookup tables (a few dozen rows). They are read to the
driver once, behind an explicit size check, and turned into a ``StructType``
or a literal map expression. A literal map is constant inside the generated
code, so decoding needs no join and no broadcast at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DataType, DateType, DoubleType, FloatType, IntegerType, LongType,
    ShortType, StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

# Largest lookup table we accept on the driver; a codebook or contract
# beyond this is a data error, not something to ship inside a plan.
MAX_LOOKUP_ROWS = 100_000

_TYPE_NAMES = {
    "integer": "int", "int": "int", "long": "bigint", "bigint": "bigint",
    "string": "string", "double": "double", "boolean": "boolean",
    "short": "smallint", "byte": "tinyint", "float": "float",
    "date": "date", "timestamp": "timestamp", "timestamp_ntz": "timestamp_ntz",
}


class LookupTooLarge(ValueError):
    """A lookup table is too large to be used as a driver-side constant."""


def collect_bounded(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list:
    """Collect a small lookup table, refusing anything above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LookupTooLarge(f"lookup table has more than {limit} rows")
    return rows


_SIMPLE_TYPES = {
    "int": IntegerType(), "bigint": LongType(), "string": StringType(),
    "double": DoubleType(), "boolean": BooleanType(), "smallint": ShortType(),
    "tinyint": ByteType(), "float": FloatType(), "date": DateType(),
    "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
}


def spark_type(type_name: str) -> DataType:
    """The Spark type for a contract type name such as 'integer' or 'long'."""
    name = type_name.strip().lower()
    name = _TYPE_NAMES.get(name, name)
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(name)


@dataclass(frozen=True)
class Contract:
    """One layer's contract: ordered column names, types and nullability."""

    layer: str
    fields: tuple[tuple[str, str, bool], ...]   # (name, type name, nullable)

    @property
    def names(self) -> list[str]:
        return [name for name, _, _ in self.fields]

    @cached_property
    def schema(self) -> StructType:
        return StructType([StructField(n, spark_type(t), bool(nul))
                           for n, t, nul in self.fields])

    @property
    def type_names(self) -> dict[str, str]:
        return {name: type_name for name, type_name, _ in self.fields}

    @property
    def non_nullable(self) -> list[str]:
        return [name for name, _, nullable in self.fields if not nullable]

    def header(self) -> str:
        """The CSV header line this contract expects."""
        return ",".join(self.names)


def load_contract(layer_fields: DataFrame, layer: str) -> Contract:
    """Read one layer's contract from a ``layer_fields`` table."""
    rows = collect_bounded(
        layer_fields.where(F.col("layer") == layer)
        .select("position", "column_name", "data_type", "nullable")
        .distinct())
    if not rows:
        raise ValueError(f"no contract for layer {layer!r}")
    rows = sorted(rows, key=lambda r: r["position"])
    positions = [r["position"] for r in rows]
    if len(set(positions)) != len(positions):
        raise ValueError(f"contract for layer {layer!r} lists a position twice")
    return Contract(layer, tuple((r["column_name"], r["data_type"],
                                  bool(r["nullable"])) for r in rows))


def load_contracts(layer_fields: DataFrame) -> dict[str, Contract]:
    """Every layer's contract, keyed by layer name."""
    layers = [r["layer"] for r in collect_bounded(layer_fields.select("layer").distinct())]
    return {layer: load_contract(layer_fields, layer) for layer in sorted(layers)}


@dataclass(frozen=True)
class Codebook:
    """Column -> code -> label, labels verbatim (trailing spaces kept)."""

    entries: dict[str, dict[int, str]]

    @property
    def columns(self) -> list[str]:
        return sorted(self.entries)

    def label_map(self, column: str):
        """A literal ``map<int,string>`` expression for one column."""
        pairs = self.entries.get(column)
        if pairs is None:
            raise KeyError(f"codebook has no column {column!r}")
        if not pairs:
            return F.create_map().cast("map<int,string>")
        args = []
        for code, label in sorted(pairs.items()):
            args += [F.lit(code).cast("int"), F.lit(label)]
        return F.create_map(*args)

    def codes_with_label(self, column: str, label: str) -> list[int]:
        return sorted(c for c, lab in self.entries.get(column, {}).items() if lab == label)


def load_codebook(code_labels: DataFrame) -> Codebook:
    """Read a ``code_labels`` table; a pair listed twice must carry one label."""
    rows = collect_bounded(code_labels.select("column_name", "code", "label").distinct())
    entries: dict[str, dict[int, str]] = {}
    for r in rows:
        column = entries.setdefault(r["column_name"], {})
        if r["code"] in column and column[r["code"]] != r["label"]:
            raise ValueError(
                f"codebook gives {r['column_name']} code {r['code']} two labels")
        column[r["code"]] = r["label"]
    return Codebook(entries)
