"""Analytical reports over cleaned (and, where labelled, decoded) records.

Reports that give one row per (group, measure) aggregate once per group with
conditional counts -- a pivot computed in a single pass with map-side partial
aggregation -- and only then turn the measures into rows. Shares divide by a
total taken from the already aggregated (small) result, never by a second
scan of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.schema import FLAG_COLUMNS, MISSING_CODE, SERVICE_COLUMNS, STRATA_COLUMNS


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _long_form(grouped: DataFrame, keys: Sequence[str], label: str,
               measures: dict[str, dict[str, str]]) -> DataFrame:
    """Turn ``measures[label_value][field] = column`` of a wide aggregate into
    one row per label value."""
    structs = [F.struct(F.lit(name).alias(label),
                        *[F.col(src).alias(field) for field, src in fields.items()])
               for name, fields in measures.items()]
    return grouped.select(*keys, F.inline(F.array(*structs)))


def service_rates(bronze: DataFrame, by: str = "STATEFIP",
                  services: Sequence[str] = SERVICE_COLUMNS,
                  with_missing: bool = False) -> DataFrame:
    """Per group of ``by`` and service: records, users (code 1), known (0 or
    1) and rate = users / known; with ``with_missing`` also the share of
    records coded -9. One aggregate per group, then one row per service."""
    aggs = [F.count(F.lit(1)).alias("records")]
    for s in services:
        aggs += [F.count_if(F.col(s) == 1).alias(f"{s}__users"),
                 F.count_if(F.col(s).isin(0, 1)).alias(f"{s}__known"),
                 F.count_if(F.col(s) == MISSING_CODE).alias(f"{s}__missing")]
    grouped = bronze.groupBy(by).agg(*aggs)
    long = _long_form(grouped, [by, "records"], "service",
                      {s: {"users": f"{s}__users", "known": f"{s}__known",
                           "missing": f"{s}__missing"} for s in services})
    out = [by, "service", "records", "users", "known",
           _ratio(F.col("users"), F.col("known")).alias("rate")]
    if with_missing:
        out.append(_ratio(F.col("missing"), F.col("records")).alias("missing_share"))
    return long.select(*out)


def state_service_rates(bronze: DataFrame, services: Sequence[str] = SERVICE_COLUMNS) -> DataFrame:
    """Per state and service: records, users (code 1), known (0 or 1), rate."""
    return service_rates(bronze, "STATEFIP", services)


def service_use_by_age_group(bronze: DataFrame,
                             services: Sequence[str] = SERVICE_COLUMNS) -> DataFrame:
    """Per age-group code and service: records, users, known answers, rate,
    and the share of records whose answer is the missing code -9."""
    return service_rates(bronze, "AGE", services, with_missing=True)


def diagnosis_prevalence(silver: DataFrame, flags: Sequence[str] = FLAG_COLUMNS,
                         by: Sequence[str] = ("GENDER", "RACE")) -> DataFrame:
    """Per group of ``by`` and flag: records, flagged (flag = 1), rate."""
    grouped = silver.groupBy(*by).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(f) == 1).alias(f"{f}__flagged") for f in flags])
    long = _long_form(grouped, [*by, "records"], "diagnosis",
                      {f: {"flagged": f"{f}__flagged"} for f in flags})
    return long.select(*by, "diagnosis", "records", "flagged",
                       _ratio(F.col("flagged"), F.col("records")).alias("rate"))


def comorbidity_pairs(bronze: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Every pair of flags (in column order): single and joint counts, and the
    share of flag_a rows that also carry flag_b. One aggregate, one scan."""
    flags = list(flags)
    singles = [F.count_if(F.col(f) == 1).alias(f"{f}__n") for f in flags]
    pairs = list(combinations(flags, 2))
    joint = [F.count_if((F.col(a) == 1) & (F.col(b) == 1)).alias(f"{a}__{b}") for a, b in pairs]
    row = bronze.agg(*singles, *joint)
    structs = [F.struct(F.lit(a).alias("flag_a"), F.lit(b).alias("flag_b"),
                        F.col(f"{a}__n").alias("a_count"), F.col(f"{b}__n").alias("b_count"),
                        F.col(f"{a}__{b}").alias("both_count")) for a, b in pairs]
    long = row.select(F.inline(F.array(*structs)))
    return long.withColumn("share_of_a", _ratio(F.col("both_count"), F.col("a_count")))


def top_primary_diagnoses(bronze: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent MH1 codes per state (ties by smaller code),
    with counts and shares of the state's counted rows."""
    counted = bronze.where(F.col("STATEFIP").isNotNull() & F.col("MH1").isNotNull()
                           & (F.col("MH1") != MISSING_CODE))
    per_code = counted.groupBy("STATEFIP", "MH1").agg(F.count(F.lit(1)).alias("records"))
    # Windows run over the aggregate: at most (states x codes) rows.
    state = Window.partitionBy("STATEFIP")
    ranked = (per_code
              .withColumn("rank", F.row_number().over(
                  state.orderBy(F.col("records").desc(), F.col("MH1").asc())).cast("int"))
              .withColumn("__state_rows", F.sum("records").over(state)))
    return (ranked.where(F.col("rank") <= k)
            .select("STATEFIP", "rank", "MH1", "records",
                    _ratio(F.col("records"), F.col("__state_rows")).alias("share")))


def yearly_state_trend(bronze: DataFrame) -> DataFrame:
    """Distinct clients per (state, year) and the change from the previous year."""
    clients = (bronze.where(F.col("STATEFIP").isNotNull() & F.col("YEAR").isNotNull()
                            & F.col("CASEID").isNotNull())
               .groupBy("STATEFIP", "YEAR").agg(F.count_distinct("CASEID").alias("clients")))
    prev = clients.select("STATEFIP", (F.col("YEAR") + 1).alias("YEAR"),
                          F.col("clients").alias("prev_clients"))
    joined = clients.join(prev, ["STATEFIP", "YEAR"], "left")
    change = F.col("clients") - F.col("prev_clients")
    return joined.select("STATEFIP", "YEAR", "clients", "prev_clients",
                         change.alias("change"),
                         _ratio(change, F.col("prev_clients")).alias("pct_change"))


def regional_rollup(bronze: DataFrame) -> DataFrame:
    """Records, distinct clients and service users at state, division, region
    and national level, in one grouping-sets aggregate."""
    any_service = F.greatest(*[F.when(F.col(s) == 1, 1).otherwise(0) for s in SERVICE_COLUMNS])
    g = F.grouping_id("REGION", "DIVISION", "STATEFIP")
    level = (F.when(g == 0, 3).when(g == 1, 2).when(g == 3, 1).otherwise(0)).cast("int")
    return (bronze.withColumn("__user", any_service)
            .rollup("REGION", "DIVISION", "STATEFIP")
            .agg(level.alias("level"),
                 F.count(F.lit(1)).alias("records"),
                 F.count_distinct("CASEID").alias("clients"),
                 F.sum("__user").cast("long").alias("service_users"))
            .select("level", "REGION", "DIVISION", "STATEFIP", "records", "clients",
                    "service_users"))


def service_summary(bronze: DataFrame) -> DataFrame:
    """Per year and state: non-NULL SPHSERVICE and CMPSERVICE counts with their
    tags, and distinct clients."""
    return (bronze.groupBy("YEAR", "STATEFIP")
            .agg(F.lit("SPHSERVICE").alias("SPH_SERVICE_TYPE"),
                 F.count("SPHSERVICE").alias("SPH_TOTAL_SERVICES"),
                 F.lit("CMPSERVICE").alias("CMP_SERVICE_TYPE"),
                 F.count("CMPSERVICE").alias("CMP_TOTAL_SERVICES"),
                 F.count_distinct("CASEID").alias("UNIQUE_PATIENTS")))


def with_share(grouped: DataFrame, count_column: str, name: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` over an aggregated result.

    Only for results bounded by code domains (strata, code combinations): the
    total is a window over those few rows, not over the data.
    """
    total = F.sum(count_column).over(Window.partitionBy())
    return grouped.withColumn(name, F.col(count_column).cast("double") / total.cast("double"))


def service_combination_counts(bronze: DataFrame,
                               services: Sequence[str] = SERVICE_COLUMNS) -> DataFrame:
    """Records per combination of the service values, and each one's share."""
    grouped = bronze.groupBy(*services).agg(F.count(F.lit(1)).alias("records"))
    return with_share(grouped, "records")


def demographic_crosstab(decoded_race: DataFrame) -> DataFrame:
    """Decoded RACE against GENDER codes: male (1), female (2), everything else."""
    g = F.col("GENDER")
    return decoded_race.groupBy("RACE").agg(
        F.count_if(g == 1).alias("male"),
        F.count_if(g == 2).alias("female"),
        F.count_if(g.isNull() | ~g.isin(1, 2)).alias("other_or_missing"),
        F.count(F.lit(1)).alias("total"))


def missing_code_rates(bronze: DataFrame, columns: Sequence[str] | None = None,
                       missing_code: int = MISSING_CODE) -> DataFrame:
    """Per state and column: rows, rows NULL or coded missing, and the rate."""
    columns = list(columns or [c for c in bronze.columns if c not in ("STATEFIP", "CASEID")])
    grouped = bronze.groupBy("STATEFIP").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(c).isNull() | (F.col(c) == missing_code)).alias(f"{c}__m")
          for c in columns])
    long = _long_form(grouped, ["STATEFIP", "records"], "column_name",
                      {c: {"missing": f"{c}__m"} for c in columns})
    return long.select("STATEFIP", "column_name", "records", "missing",
                       _ratio(F.col("missing"), F.col("records")).alias("rate"))


def stratum_shares(silver: DataFrame, strata: Sequence[str] = STRATA_COLUMNS) -> DataFrame:
    """Rows per stratum (NULL a value) and each stratum's share of all rows."""
    grouped = silver.groupBy(*strata).agg(F.count(F.lit(1)).alias("count"))
    return with_share(grouped, "count")


def substance_by_primary_diagnosis(bronze: DataFrame) -> DataFrame:
    """Per primary diagnosis (MH1) and substance-use code (SUB), NULL and -9
    as values of their own: records and their share of the diagnosis's rows.
    One aggregate; the per-diagnosis total is a window over that aggregate
    (at most codes x codes rows)."""
    grouped = bronze.groupBy("MH1", "SUB").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("MH1"))
    return grouped.withColumn("share", F.col("records").cast("double") / total.cast("double"))


def repeat_clients_across_years(bronze: DataFrame) -> DataFrame:
    """Per state: distinct clients, clients seen in two or more reporting
    years, their share, and the mean span (last year - first year) of the
    repeat clients. Rows with NULL STATEFIP, YEAR or CASEID are left out.

    Two aggregates: per (state, client) -- partial aggregation keeps one row
    per client per task -- then per state.
    """
    per_client = (bronze.where(F.col("STATEFIP").isNotNull() & F.col("YEAR").isNotNull()
                               & F.col("CASEID").isNotNull())
                  .groupBy("STATEFIP", "CASEID")
                  .agg(F.min("YEAR").alias("__first"), F.max("YEAR").alias("__last")))
    repeat = F.col("__last") > F.col("__first")
    span = (F.col("__last") - F.col("__first")).cast("double")
    out = per_client.groupBy("STATEFIP").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(repeat).alias("repeat_clients"),
        F.avg(F.when(repeat, span)).alias("mean_span_years"))
    return out.select("STATEFIP", "clients", "repeat_clients",
                      _ratio(F.col("repeat_clients"), F.col("clients")).alias("repeat_share"),
                      "mean_span_years")
