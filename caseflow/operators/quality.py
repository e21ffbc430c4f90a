"""Quality gates and record-level checks.

Schema checks compare metadata only (no job). Data checks are single
aggregates with map-side partial aggregation: a client id or a state holding a
large share of the rows is combined inside each task before the shuffle, and
no group is ever collected into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseflow.operators.cleaning import dealt_by_row
from caseflow.schema import BRONZE_COLUMNS, DIAGNOSIS_COLUMNS, MISSING_CODE
from caseflow.sources.contracts import Codebook, Contract, spark_type

SCHEMA_DIFF_SCHEMA = "layer string, column_name string, issue string, expected string, actual string"


class GateFailed(ValueError):
    """A layer failed its gate; nothing was written."""


def schema_violations(schema: StructType, contract: Contract) -> list[tuple]:
    """Missing, extra and retyped columns of ``schema`` against ``contract``.

    Names compare case-sensitively; order and nullability are ignored.
    """
    actual = {f.name: f.dataType for f in schema.fields}
    expected = contract.type_names
    out = []
    for name in contract.names:
        if name not in actual:
            out.append((contract.layer, name, "missing", expected[name], None))
    for f in schema.fields:
        if f.name not in expected:
            out.append((contract.layer, f.name, "extra", None, f.dataType.typeName()))
    for name in contract.names:
        if name in actual:
            want = spark_type(expected[name])
            if want != actual[name]:
                out.append((contract.layer, name, "type", expected[name],
                            actual[name].typeName()))
    return out


def schema_diff(spark: SparkSession, schema: StructType,
                contracts: Sequence[Contract]) -> DataFrame:
    """Every violation of every contract, one row each; no rows = pass."""
    rows = [v for c in contracts for v in schema_violations(schema, c)]
    return spark.createDataFrame(rows, SCHEMA_DIFF_SCHEMA)


def layer_gate(df: DataFrame, contract: Contract) -> DataFrame:
    """Pass ``df`` through unchanged when it matches ``contract``; raise
    :class:`GateFailed` naming the layer otherwise (before any write)."""
    problems = schema_violations(df.schema, contract)
    if problems:
        detail = ", ".join(f"{c} {issue}" for _, c, issue, _, _ in problems)
        raise GateFailed(f"{contract.layer} layer schema check failed: {detail}")
    return df


def null_counts_row(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: the NULL count of every column, same names and order."""
    columns = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def null_gate_report(df: DataFrame, contract: Contract) -> DataFrame:
    """Non-nullable contract columns that hold NULLs, with their NULL counts."""
    required = [c for c in contract.non_nullable if c in df.columns]
    if not required:
        return df.sparkSession.createDataFrame([], "column_name string, null_count long")
    counts = null_counts_row(df, required)
    return (counts.unpivot([], required, "column_name", "null_count")
            .where(F.col("null_count") > 0))


def null_gate(df: DataFrame, contract: Contract) -> DataFrame:
    """Pass ``df`` through when no non-nullable column holds a NULL, else raise."""
    bad = null_gate_report(df, contract).collect()
    if bad:
        detail = ", ".join(f"{r['column_name']}={r['null_count']}" for r in bad)
        raise GateFailed(f"{contract.layer} layer NULL check failed: {detail}")
    return df


def _differs(column: str) -> Column:
    """Aggregate: the column's values are not all equal within the group
    (NULL equal to NULL)."""
    c = F.col(column)
    mixed_nulls = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
    return (F.min(c) != F.max(c)) | mixed_nulls


def caseid_conflicts(records: DataFrame, id_column: str = "CASEID",
                     columns: Sequence[str] = BRONZE_COLUMNS) -> DataFrame:
    """Ids held by two or more different rows, with the columns on which they differ.

    Repeated ids are found from the id column alone; only their rows are read whole,
    and exact copies among them count once."""
    others = [c for c in columns if c != id_column]
    repeated = (records.groupBy(id_column).agg(F.count(F.lit(1)).alias("__rows"))
                .where(F.col("__rows") >= 2).select(id_column))
    rows = records.select(*columns).join(repeated, id_column, "left_semi").dropDuplicates()
    grouped = (rows.groupBy(id_column)
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.count_distinct("YEAR").alias("years"),
                    *[F.coalesce(_differs(c), F.lit(False)).alias(f"__d_{c}") for c in others])
               .where(F.col("versions") >= 2))
    names = F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in others])
    return grouped.select(id_column, "versions", "years",
                          F.filter(names, lambda x: x.isNotNull()).alias("differing_columns"))


def code_domain_violations(df: DataFrame, codebook: Codebook) -> DataFrame:
    """Non-NULL codes of each codebook column that the codebook does not list."""
    columns = [c for c in codebook.columns if c in df.columns]
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, code int, records long")
    listed = F.create_map(*[x for c in columns for x in (
        F.lit(c), F.array(*[F.lit(k) for k in sorted(codebook.entries[c])]).cast("array<int>"))])
    long_form = (df.select(*[F.col(c).cast("int").alias(c) for c in columns])
                 .unpivot([], columns, "column_name", "code")
                 .where(F.col("code").isNotNull()))
    unknown = ~F.array_contains(F.element_at(listed, F.col("column_name")), F.col("code"))
    return (long_form.where(unknown).groupBy("column_name", "code")
            .agg(F.count(F.lit(1)).alias("records")))


def nummhs_consistency(bronze: DataFrame) -> DataFrame:
    """Rows whose NUMMHS differs from the number of filled diagnosis slots."""
    filled = sum_int([F.when(F.col(c) != MISSING_CODE, 1).otherwise(0) for c in DIAGNOSIS_COLUMNS])
    checked = bronze.where(F.col("NUMMHS").isNotNull()
                           & F.col("MH1").isNotNull() & F.col("MH2").isNotNull()
                           & F.col("MH3").isNotNull())
    return (checked.select("CASEID", "MH1", "MH2", "MH3", "NUMMHS", filled.cast("int").alias("filled"))
            .where(F.col("NUMMHS") != F.col("filled")))


def sum_int(parts: Sequence[Column]) -> Column:
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def duplicate_row_report(df: DataFrame) -> DataFrame:
    """Every distinct row occurring two or more times, with its copy count."""
    return (dealt_by_row(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def geography_consistency(bronze: DataFrame) -> DataFrame:
    """States whose rows carry more than one (DIVISION, REGION) pair."""
    pairs = (bronze.where(F.col("STATEFIP").isNotNull())
             .groupBy("STATEFIP", "DIVISION", "REGION")
             .agg(F.count(F.lit(1)).alias("records")))
    multi = (pairs.groupBy("STATEFIP").agg(F.count(F.lit(1)).alias("__pairs"))
             .where(F.col("__pairs") > 1).select("STATEFIP"))
    return pairs.join(multi, "STATEFIP", "left_semi")


def cross_split_caseid_overlap(silver: DataFrame, id_column: str = "CASEID",
                               split_column: str = "split") -> DataFrame:
    """Ids whose rows fall in more than one split (a training/evaluation leak)."""
    return (silver.where(F.col(id_column).isNotNull()).groupBy(id_column)
            .agg(F.array_sort(F.collect_set(split_column)).alias("splits"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("splits") > 1))
