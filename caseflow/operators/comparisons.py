"""Comparisons of groups: code distributions from year to year, and factors of employment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.schema import BRONZE_COLUMNS, FLAG_COLUMNS, SERVICE_COLUMNS

#: Columns that say where and when a record was made, or whose it is, rather than what it says.
CONTEXT_COLUMNS = ("YEAR", "STATEFIP", "DIVISION", "REGION", "CASEID")
CODED_COLUMNS = tuple(c for c in BRONZE_COLUMNS if c not in CONTEXT_COLUMNS)


def yearly_code_drift(records: DataFrame, columns: Sequence[str] = CODED_COLUMNS) -> DataFrame:
    """How far each column's values are spread differently than in the state's previous year.

    One row per STATEFIP, YEAR with records in the year before, and column: ``records`` and
    ``prev_records``; ``shift``, half the sum of absolute differences between the shares of every value;
    ``chi_square`` and ``degrees`` of the table of the two years by values. NULL and -9 are values like
    others. Records without STATEFIP or YEAR are left out.

    One pass counts all columns. Each count then stands once for its own year and once for the next."""
    counts = (records.where("STATEFIP is not null and YEAR is not null")
              .select("STATEFIP", F.col("YEAR").cast("bigint").alias("YEAR"), *columns)
              .unpivot(["STATEFIP", "YEAR"], list(columns), "column_name", "value")
              .groupBy("STATEFIP", "YEAR", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    both = F.explode(F.array(F.struct(F.col("YEAR").alias("year"), F.col("rows").alias("now"), F.lit(0).cast("bigint").alias("before")),
                             F.struct((F.col("YEAR") + 1).alias("year"), F.lit(0).cast("bigint").alias("now"), F.col("rows").alias("before"))))
    table = (counts.select("STATEFIP", "column_name", "value", both.alias("x"))
             .groupBy("STATEFIP", F.col("x.year").alias("YEAR"), "column_name", "value")
             .agg(F.sum("x.now").cast("double").alias("now"), F.sum("x.before").cast("double").alias("before")))
    group = Window.partitionBy("STATEFIP", "YEAR", "column_name")
    table = (table.withColumn("records", F.sum("now").over(group)).withColumn("prev_records", F.sum("before").over(group))
             .where("records > 0 and prev_records > 0"))
    gap = F.col("now") / F.col("records") - F.col("before") / F.col("prev_records")
    weight = F.col("records") * F.col("prev_records") / (F.col("now") + F.col("before"))
    return (table.groupBy("STATEFIP", F.col("YEAR").cast("int").alias("YEAR"), "column_name")
            .agg(F.first("records").cast("bigint").alias("records"), F.first("prev_records").cast("bigint").alias("prev_records"),
                 (F.sum(F.abs(gap)) / 2).alias("shift"), F.sum(gap * gap * weight).alias("chi_square"),
                 (F.count(F.lit(1)) - 1).cast("int").alias("degrees")))


#: Codes of EMPLOY with a known status, and those that mean employed.
KNOWN_EMPLOYMENT, EMPLOYED = (1, 2, 3, 4, 5), (1, 2, 3)


def _ratio(above: Column, below: Column) -> Column:
    return F.when(below != 0, above / below)


def employment_factors(records: DataFrame, factors: Sequence[str] = (*FLAG_COLUMNS, *SERVICE_COLUMNS),
                       strata: Sequence[str] = ("AGE", "GENDER")) -> DataFrame:
    """Odds of being employed with each factor against without it, plain and after allowing for ``strata``.

    Only records with a known employment status count, and for each factor only those where it is 0 or 1.
    ``adjusted_odds_ratio`` is the Mantel-Haenszel estimate over the strata, in which NULL and -9 are values
    like others. A ratio whose divisor is 0 is NULL. Every factor has a row."""
    employed = F.col("EMPLOY").isin(*EMPLOYED)
    known = records.where(F.col("EMPLOY").isin(*KNOWN_EMPLOYMENT)).select(employed.alias("employed"), *strata, *factors)
    long = known.unpivot(["employed", *strata], list(factors), "factor", "value").where("value in (0, 1)")
    cells = {"a": (1, True), "b": (1, False), "c": (0, True), "d": (0, False)}
    table = long.groupBy("factor", *strata).agg(
        *[F.count_if((F.col("value") == v) & (F.col("employed") == e)).alias(name) for name, (v, e) in cells.items()])
    a, b, c, d = (F.col(x).cast("double") for x in cells)
    n = a + b + c + d
    sums = table.groupBy("factor").agg(*[F.sum(x).alias(x) for x in cells], F.sum(a * d / n).alias("for"), F.sum(b * c / n).alias("against"))
    every = records.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    zero = {name: 0 for name in cells}
    return every.join(sums, "factor", "left").fillna(zero).select(
        "factor", (F.col("a") + F.col("b")).alias("exposed"), F.col("a").alias("exposed_employed"),
        (F.col("c") + F.col("d")).alias("unexposed"), F.col("c").alias("unexposed_employed"),
        _ratio(a * d, b * c).alias("odds_ratio"), _ratio(F.col("for"), F.col("against")).alias("adjusted_odds_ratio"))


def state_adjusted_rates(records: DataFrame, measures: Sequence[str] = (*FLAG_COLUMNS, *SERVICE_COLUMNS),
                         strata: Sequence[str] = ("AGE", "GENDER")) -> DataFrame:
    """Rates of each state against those its clients' ``strata`` would lead one to expect (indirect standardisation).

    For each measure only records where it is 0 or 1 count. ``expected`` adds up, over a state's records, the share of 1
    that all states together have in the record's stratum. ``ratio`` is observed / expected, and ``adjusted_rate`` that
    times the share of 1 over all states; both are NULL where nothing is expected. NULL and -9 are strata like others,
    and a NULL STATEFIP is a state of its own.

    One aggregate counts states by strata; what follows works on these counts."""
    counts = (records.select("STATEFIP", *strata, *measures)
              .unpivot(["STATEFIP", *strata], list(measures), "measure", "value").where("value in (0, 1)")
              .groupBy("STATEFIP", "measure", *strata).agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("value") == 1).alias("observed")))
    stratum, measure = Window.partitionBy("measure", *strata), Window.partitionBy("measure")
    share = F.sum("observed").over(stratum) / F.sum("records").over(stratum)
    states = (counts.withColumn("expected", F.col("records") * share).groupBy("STATEFIP", "measure")
              .agg(*[F.sum(c).alias(c) for c in ("records", "observed", "expected")])
              .withColumn("overall", F.sum("observed").over(measure) / F.sum("records").over(measure))
              .withColumn("ratio", _ratio(F.col("observed"), F.col("expected"))))
    return states.select("STATEFIP", "measure", "records", "observed", "expected", "ratio",
                         (F.col("ratio") * F.col("overall")).alias("adjusted_rate"))
