"""Column expressions for parsing landed CSV text.

Landed files are parsed line by line inside Spark, so one large file spreads
over many tasks (a file can hold a large share of all rows). Every expression
here is a built-in Spark function and stays inside whole-stage code generation.

Field rule: after dropping a trailing carriage return and unquoting a
double-quoted field, a field is a value only when it is an optional ``+``/``-``
sign followed by decimal digits (any Unicode decimal digit, e.g. full-width
``１``) and the number fits the column type. Anything else -- padding, ``NA``,
``3.0``, letters, an empty field, overflow -- is NULL.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


@lru_cache(maxsize=1)
def unicode_digit_table() -> tuple[str, str]:
    """All Unicode decimal digits other than ASCII, and their ASCII values.

    Built from the Unicode database (category Nd), so it covers full-width,
    Arabic-Indic, Devanagari and every other decimal digit script.
    """
    source, target = [], []
    for code_point in range(sys.maxunicode + 1):
        ch = chr(code_point)
        if "0" <= ch <= "9":
            continue
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


# A field that is a value: optional sign, then ASCII digits only (Unicode
# digits are mapped to ASCII on the whole line first, see ascii_digits).
INTEGER_FIELD_PATTERN = "^[+-]?[0-9]+$"


def ascii_digits(text: Column) -> Column:
    """``text`` with every Unicode decimal digit replaced by its ASCII digit."""
    digits, ascii_values = unicode_digit_table()
    return F.translate(text, digits, ascii_values)


def strip_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def unquote(field: Column) -> Column:
    """Strip one pair of enclosing double quotes from a field."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def split_fields(line: Column) -> Column:
    """Fields of a line: trailing CR dropped, Unicode digits made ASCII, split
    on commas (empty fields kept), each field unquoted -- in one array."""
    raw = F.split(ascii_digits(strip_trailing_cr(line)), ",", -1)
    return F.transform(raw, unquote)


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line; NULL when absent."""
    return F.get(fields, index)


def parse_integer(field: Column, data_type: DataType | str) -> Column:
    """Strict integer parse of one field of a split line; NULL for anything
    that is not a value (padding, decimals, letters, empty, overflow)."""
    return F.when(field.rlike(INTEGER_FIELD_PATTERN), field.try_cast(data_type))


def has_bad_value(fields: Column, types: list[DataType]) -> Column:
    """True when some non-empty field among the first ``len(types)`` is not a
    value of its column's integer type. One pass over the field array."""
    limits = {"int": (-(2 ** 31), 2 ** 31 - 1), "smallint": (-(2 ** 15), 2 ** 15 - 1),
              "tinyint": (-128, 127)}
    lows = F.array(*[F.lit(limits.get(t.simpleString(), (None, None))[0]).cast("long")
                     for t in types])
    highs = F.array(*[F.lit(limits.get(t.simpleString(), (None, None))[1]).cast("long")
                      for t in types])
    width = len(types)

    def bad(field: Column, i: Column) -> Column:
        value = field.try_cast("long")
        low, high = F.get(lows, i), F.get(highs, i)
        fits = (value.isNotNull() & (low.isNull() | (value >= low))
                & (high.isNull() | (value <= high)))
        ok = field.rlike(INTEGER_FIELD_PATTERN) & fits
        return (i < width) & (field != "") & ~ok

    return F.exists(F.transform(fields, bad), lambda x: x)


def is_empty_line(line: Column) -> Column:
    """True when the line is empty once a trailing carriage return is dropped."""
    return strip_trailing_cr(line) == ""
