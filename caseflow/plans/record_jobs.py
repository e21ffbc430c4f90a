"""Jobs over the client records: cleaning steps, transforms, sampling, marts,
profiles, quality checks, reports and estimates.

Each job reads the whole ``case_records`` table (and the codebook or contract
where it needs them) from the folder ``root`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import approx, balance, marts, profile, quality, reports, transforms
from caseflow.operators.cleaning import clean
from caseflow.operators.cleaning import drop_duplicate_rows as dedup_rows
from caseflow.operators.cleaning import drop_empty_rows as drop_empty
from caseflow.operators.sampling import (
    except_distinct as subtract_rows, stratified_sample as sample_rows,
    stratified_split_exact as split_exact, stratum_fractions as fractions_of,
)
from caseflow.plans.inputs import Inputs
from caseflow.schema import SPLITS, STRATA_COLUMNS
from caseflow.session import work_path
from caseflow.sources.contracts import load_contracts
from caseflow.sources.layers import write_partitioned


# ---------------------------------------------------------------- cleaning

def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records with at least one non-NULL column (copies kept)."""
    return drop_empty(Inputs(spark, root).records())


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct record (NULLs equal)."""
    return dedup_rows(Inputs(spark, root).records())


# -------------------------------------------------------------- transforms

def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    """Records with the five demographic codes replaced by labels."""
    src = Inputs(spark, root)
    return transforms.decode_codes(src.records(), src.codebook)


def stratum_key(spark: SparkSession, root: str) -> DataFrame:
    """Per record: id, the five decoded columns and their joined key."""
    src = Inputs(spark, root)
    decoded = transforms.decode_codes(src.records(), src.codebook)
    return decoded.select("CASEID", *STRATA_COLUMNS,
                          transforms.stratum_key(STRATA_COLUMNS).alias("stratum_key"))


def encode_binary(spark: SparkSession, root: str) -> DataFrame:
    """Per record: id, GENDER (0 = Female) and VETERAN (0 = No) indicators."""
    src = Inputs(spark, root)
    encoded = transforms.encode_binary(
        src.records(), {"GENDER": marts.GENDER_ZERO_LABEL, "VETERAN": marts.VETERAN_ZERO_LABEL},
        src.codebook)
    return encoded.select("CASEID", "GENDER", "VETERAN")


def sum_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per record: id and TOTAL_SERVICES, the raw sum of the service codes."""
    return transforms.sum_flags(Inputs(spark, root).records()).select("CASEID", "TOTAL_SERVICES")


def min_max_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Per record: id, AGE and AGE_NORMALIZED with the table's own bounds."""
    records = Inputs(spark, root).records().select("CASEID", "AGE")
    return transforms.min_max_normalize(records, "AGE", "AGE_NORMALIZED")


def lowercase_columns(spark: SparkSession, root: str) -> DataFrame:
    """Records with lower-case column names."""
    return transforms.lowercase_columns(Inputs(spark, root).records())


def cast_to_float(spark: SparkSession, root: str) -> DataFrame:
    """Records with every int column cast to double (CASEID stays bigint)."""
    return transforms.cast_to_float(Inputs(spark, root).records())


def normalize_and_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Per record: min-max and z-scaled AGE and NUMMHS over the whole table."""
    records = Inputs(spark, root).records().select("CASEID", "AGE", "NUMMHS")
    return transforms.normalize_and_standardize(records, ["AGE", "NUMMHS"])


# ---------------------------------------------------------------- sampling

def stratum_fractions(spark: SparkSession, root: str) -> DataFrame:
    """Every stratum of the cleaned, decoded records with its fraction 0.8."""
    src = Inputs(spark, root)
    return fractions_of(src.decoded(drop_empty(src.records())), STRATA_COLUMNS, 0.8)


def stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 0.8 sample of the cleaned, decoded records."""
    src = Inputs(spark, root)
    bronze = src.bronze()
    kept = sample_rows(bronze, 0.8, src.seed, key_columns=src.bronze_contract.names)
    return src.decoded(kept)


def except_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct 2021 records that equal no record with GENDER code 2."""
    records = Inputs(spark, root).records()
    return subtract_rows(records.where(F.col("YEAR") == 2021),
                         records.where(F.col("GENDER") == 2))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, decoded records tagged training / testing / validation
    (seeded per-row draws, 72 / 20 / 8), as silver is built."""
    return Inputs(spark, root).silver()


def client_grouped_split(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, decoded records split by client: all rows of one CASEID share
    a split (72 / 20 / 8 over clients), so no client leaks across splits."""
    src = Inputs(spark, root)
    from caseflow.operators.sampling import grouped_split

    tagged = grouped_split(src.bronze(), ["CASEID"], src.seed)
    return src.decoded(tagged)


def stratified_split_exact(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, decoded records split with exact per-stratum quotas."""
    src = Inputs(spark, root)
    decoded = src.decoded()
    return split_exact(decoded, STRATA_COLUMNS, src.seed,
                       key_columns=src.bronze_contract.names)


# ------------------------------------------------------------------- marts

def gold_demographics(spark: SparkSession, root: str) -> DataFrame:
    """The demographics mart, written partitioned by STATEFIP and read back."""
    src = Inputs(spark, root)
    mart = marts.demographics(src.decoded(), src.codebook)
    path = work_path(spark, "demographics")
    write_partitioned(mart, path, ["STATEFIP"])
    return spark.read.schema(mart.schema).parquet(path).select(*mart.columns)


def gold_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return marts.diagnosis(Inputs(spark, root).decoded())


def gold_service_utilization(spark: SparkSession, root: str) -> DataFrame:
    return marts.service_utilization(Inputs(spark, root).decoded())


def gold_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return marts.outcomes(Inputs(spark, root).decoded())


# ---------------------------------------------------------------- profiles

def column_bounds(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_bounds(Inputs(spark, root).records())


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(Inputs(spark, root).records())


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_cardinality(Inputs(spark, root).records())


def group_size_skew(spark: SparkSession, root: str) -> DataFrame:
    return profile.group_size_skew(Inputs(spark, root).records())


def partition_advisor(spark: SparkSession, root: str) -> DataFrame:
    return profile.partition_advisor(Inputs(spark, root).records())


def partition_scores(spark: SparkSession, root: str) -> DataFrame:
    return profile.partition_scores(Inputs(spark, root).records())


def bronze_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.bronze_profile(Inputs(spark, root).bronze())


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of bronze and of each silver split, empty ones included, from one aggregate."""
    silver = Inputs(spark, root).silver()
    counts = silver.agg(F.count(F.lit(1)).alias("all"),
                        *[F.count_if(F.col("split") == s).alias(s) for s in SPLITS])
    rows = [F.struct(F.lit("bronze").alias("dataset"), F.lit(None).cast("string").alias("split"),
                     F.col("all").alias("rows"))]
    rows += [F.struct(F.lit("silver").alias("dataset"), F.lit(s).alias("split"),
                      F.col(s).alias("rows")) for s in SPLITS]
    return counts.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def stratum_shares(spark: SparkSession, root: str) -> DataFrame:
    return reports.stratum_shares(Inputs(spark, root).decoded())


# ----------------------------------------------------------------- quality

def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every layer contract by the ``case_records`` schema."""
    src = Inputs(spark, root)
    contracts = load_contracts(src.table("layer_fields"))
    return quality.schema_diff(spark, src.table("case_records").schema, list(contracts.values()))


def layer_gate(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records, passed only when they match the bronze contract."""
    src = Inputs(spark, root)
    return quality.layer_gate(clean(src.table("case_records")), src.bronze_contract)


def null_gate(spark: SparkSession, root: str) -> DataFrame:
    """Non-nullable bronze columns holding NULLs (no rows = the gate passes)."""
    src = Inputs(spark, root)
    return quality.null_gate_report(src.table("case_records"), src.bronze_contract)


def caseid_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.caseid_conflicts(Inputs(spark, root).records())


def code_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    return quality.code_domain_violations(src.records(), src.codebook)


def nummhs_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.nummhs_consistency(Inputs(spark, root).bronze())


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_row_report(Inputs(spark, root).records())


def cross_split_caseid_overlap(spark: SparkSession, root: str) -> DataFrame:
    return quality.cross_split_caseid_overlap(Inputs(spark, root).silver())


def geography_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.geography_consistency(Inputs(spark, root).bronze())


# ----------------------------------------------------------------- reports

def state_service_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_service_rates(Inputs(spark, root).bronze())


def diagnosis_prevalence_by_demographics(spark: SparkSession, root: str) -> DataFrame:
    return reports.diagnosis_prevalence(Inputs(spark, root).decoded())


def comorbidity_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.comorbidity_pairs(Inputs(spark, root).bronze())


def top_primary_diagnoses_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_primary_diagnoses(Inputs(spark, root).bronze())


def service_use_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Service-use rates per age-group code, with the share coded missing."""
    return reports.service_use_by_age_group(Inputs(spark, root).bronze())


def substance_by_primary_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Substance-use codes per primary diagnosis code over cleaned records."""
    return reports.substance_by_primary_diagnosis(Inputs(spark, root).bronze())


def repeat_clients_across_years(spark: SparkSession, root: str) -> DataFrame:
    """Clients per state seen in more than one reporting year."""
    return reports.repeat_clients_across_years(drop_empty(Inputs(spark, root).records()))


def yearly_state_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_state_trend(drop_empty(Inputs(spark, root).records()))


def regional_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.regional_rollup(Inputs(spark, root).bronze())


def service_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.service_summary(Inputs(spark, root).bronze())


def service_combination_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.service_combination_counts(Inputs(spark, root).bronze())


def demographic_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Decoded RACE against GENDER codes over the cleaned records."""
    src = Inputs(spark, root)
    bronze = src.bronze()
    return reports.demographic_crosstab(transforms.decode_codes(bronze, src.codebook, ["RACE"]))


def missing_code_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_code_rates(Inputs(spark, root).bronze())


# ---------------------------------------------------------------- balance

def split_balance(spark: SparkSession, root: str) -> DataFrame:
    return balance.split_balance(Inputs(spark, root).silver())


def source_split_balance(spark: SparkSession, root: str) -> DataFrame:
    return balance.source_split_balance(Inputs(spark, root).silver())


def top_strata(spark: SparkSession, root: str) -> DataFrame:
    return balance.top_strata(balance.split_balance(Inputs(spark, root).silver()))


# --------------------------------------------------------------- estimates

def approx_distinct_clients_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_by(drop_empty(Inputs(spark, root).records()), "STATEFIP", "CASEID")


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_quantiles_by(Inputs(spark, root).bronze(), "REGION", "AGE")


def approx_top_strata(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_strata_counts(Inputs(spark, root).decoded(), 10)


# ------------------------------------------------------- expected results
#
# DuckDB SQL over the input tables (registered as views under their names)
# stating what the exact jobs above return; the tests compare each job with
# its statement.

CLEAN_RECORDS_CTE = r"""
bronze AS (
  SELECT DISTINCT * FROM case_records
  WHERE COALESCE(YEAR, AGE, EDUC, ETHNIC, RACE, GENDER, SPHSERVICE, CMPSERVICE, OPISERVICE,
                 RTCSERVICE, IJSSERVICE, MH1, MH2, MH3, SUB, MARSTAT, SMISED, SAP, EMPLOY,
                 DETNLF, VETERAN, LIVARAG, NUMMHS, TRAUSTREFLG, ANXIETYFLG, ADHDFLG,
                 CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG,
                 SCHIZOFLG, ALCSUBFLG, OTHERDISFLG, STATEFIP, DIVISION, REGION, CASEID) IS NOT NULL
)"""

LABELS_CTE = r"""
labels AS (SELECT DISTINCT column_name, code, label FROM code_labels)"""

DECODED_CTE = CLEAN_RECORDS_CTE + "," + LABELS_CTE + r""",
decoded AS (
  SELECT YEAR, AGE, EDUC,
    COALESCE((SELECT label FROM labels WHERE column_name = 'ETHNIC' AND code = b.ETHNIC), CAST(b.ETHNIC AS VARCHAR)) AS ETHNIC,
    COALESCE((SELECT label FROM labels WHERE column_name = 'RACE' AND code = b.RACE), CAST(b.RACE AS VARCHAR)) AS RACE,
    COALESCE((SELECT label FROM labels WHERE column_name = 'GENDER' AND code = b.GENDER), CAST(b.GENDER AS VARCHAR)) AS GENDER,
    SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE, MH1, MH2, MH3, SUB,
    COALESCE((SELECT label FROM labels WHERE column_name = 'MARSTAT' AND code = b.MARSTAT), CAST(b.MARSTAT AS VARCHAR)) AS MARSTAT,
    SMISED, SAP,
    COALESCE((SELECT label FROM labels WHERE column_name = 'EMPLOY' AND code = b.EMPLOY), CAST(b.EMPLOY AS VARCHAR)) AS EMPLOY,
    DETNLF, VETERAN, LIVARAG, NUMMHS, TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG,
    DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG, SCHIZOFLG, ALCSUBFLG,
    OTHERDISFLG, STATEFIP, DIVISION, REGION, CASEID
  FROM bronze b
)"""

CLEANED_RECORDS_SQL = "WITH " + CLEAN_RECORDS_CTE + " SELECT * FROM bronze"

RECORDS_WITHOUT_EMPTY_ROWS_SQL = r"""
SELECT * FROM case_records
WHERE COALESCE(YEAR, AGE, EDUC, ETHNIC, RACE, GENDER, SPHSERVICE, CMPSERVICE, OPISERVICE,
               RTCSERVICE, IJSSERVICE, MH1, MH2, MH3, SUB, MARSTAT, SMISED, SAP, EMPLOY,
               DETNLF, VETERAN, LIVARAG, NUMMHS, TRAUSTREFLG, ANXIETYFLG, ADHDFLG,
               CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG,
               SCHIZOFLG, ALCSUBFLG, OTHERDISFLG, STATEFIP, DIVISION, REGION, CASEID) IS NOT NULL
"""

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM case_records"

DECODED_RECORDS_SQL = (
    "WITH " + LABELS_CTE + r""",
b AS (SELECT * FROM case_records)
SELECT YEAR, AGE, EDUC,
  COALESCE((SELECT label FROM labels WHERE column_name = 'ETHNIC' AND code = b.ETHNIC), CAST(b.ETHNIC AS VARCHAR)) AS ETHNIC,
  COALESCE((SELECT label FROM labels WHERE column_name = 'RACE' AND code = b.RACE), CAST(b.RACE AS VARCHAR)) AS RACE,
  COALESCE((SELECT label FROM labels WHERE column_name = 'GENDER' AND code = b.GENDER), CAST(b.GENDER AS VARCHAR)) AS GENDER,
  SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE, MH1, MH2, MH3, SUB,
  COALESCE((SELECT label FROM labels WHERE column_name = 'MARSTAT' AND code = b.MARSTAT), CAST(b.MARSTAT AS VARCHAR)) AS MARSTAT,
  SMISED, SAP,
  COALESCE((SELECT label FROM labels WHERE column_name = 'EMPLOY' AND code = b.EMPLOY), CAST(b.EMPLOY AS VARCHAR)) AS EMPLOY,
  DETNLF, VETERAN, LIVARAG, NUMMHS, TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG,
  DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG, SCHIZOFLG, ALCSUBFLG,
  OTHERDISFLG, STATEFIP, DIVISION, REGION, CASEID
FROM b""")

STRATUM_KEYS_SQL = (
    "WITH d AS (" + DECODED_RECORDS_SQL + r""")
SELECT CASEID, GENDER, RACE, ETHNIC, MARSTAT, EMPLOY,
       concat_ws('_', GENDER, RACE, ETHNIC, MARSTAT, EMPLOY) AS stratum_key
FROM d""")

BINARY_INDICATORS_SQL = r"""
SELECT CASEID,
  CASE WHEN GENDER IN (SELECT code FROM code_labels WHERE column_name = 'GENDER' AND label = 'Female') THEN 0 ELSE 1 END AS GENDER,
  CASE WHEN VETERAN IN (SELECT code FROM code_labels WHERE column_name = 'VETERAN' AND label = 'No') THEN 0 ELSE 1 END AS VETERAN
FROM case_records
"""

SERVICE_TOTALS_SQL = r"""
SELECT CASEID, CAST(CMPSERVICE + IJSSERVICE + OPISERVICE + RTCSERVICE + SPHSERVICE AS INTEGER) AS TOTAL_SERVICES
FROM case_records
"""

AGE_MIN_MAX_SQL = r"""
WITH bounds AS (SELECT MIN(AGE) AS lo, MAX(AGE) AS hi FROM case_records)
SELECT CASEID, AGE,
  CASE WHEN hi <> lo THEN CAST(AGE - lo AS DOUBLE) / (hi - lo) END AS AGE_NORMALIZED
FROM case_records, bounds
"""

LOWERCASE_RECORDS_SQL = r"""
SELECT YEAR AS year, AGE AS age, EDUC AS educ, ETHNIC AS ethnic, RACE AS race, GENDER AS gender,
  SPHSERVICE AS sphservice, CMPSERVICE AS cmpservice, OPISERVICE AS opiservice,
  RTCSERVICE AS rtcservice, IJSSERVICE AS ijsservice, MH1 AS mh1, MH2 AS mh2, MH3 AS mh3,
  SUB AS sub, MARSTAT AS marstat, SMISED AS smised, SAP AS sap, EMPLOY AS employ,
  DETNLF AS detnlf, VETERAN AS veteran, LIVARAG AS livarag, NUMMHS AS nummhs,
  TRAUSTREFLG AS traustreflg, ANXIETYFLG AS anxietyflg, ADHDFLG AS adhdflg,
  CONDUCTFLG AS conductflg, DELIRDEMFLG AS delirdemflg, BIPOLARFLG AS bipolarflg,
  DEPRESSFLG AS depressflg, ODDFLG AS oddflg, PDDFLG AS pddflg, PERSONFLG AS personflg,
  SCHIZOFLG AS schizoflg, ALCSUBFLG AS alcsubflg, OTHERDISFLG AS otherdisflg,
  STATEFIP AS statefip, DIVISION AS division, REGION AS region, CASEID AS caseid
FROM case_records
"""

FLOAT_RECORDS_SQL = r"""
SELECT CAST(YEAR AS DOUBLE) AS YEAR, CAST(AGE AS DOUBLE) AS AGE, CAST(EDUC AS DOUBLE) AS EDUC,
  CAST(ETHNIC AS DOUBLE) AS ETHNIC, CAST(RACE AS DOUBLE) AS RACE, CAST(GENDER AS DOUBLE) AS GENDER,
  CAST(SPHSERVICE AS DOUBLE) AS SPHSERVICE, CAST(CMPSERVICE AS DOUBLE) AS CMPSERVICE,
  CAST(OPISERVICE AS DOUBLE) AS OPISERVICE, CAST(RTCSERVICE AS DOUBLE) AS RTCSERVICE,
  CAST(IJSSERVICE AS DOUBLE) AS IJSSERVICE, CAST(MH1 AS DOUBLE) AS MH1, CAST(MH2 AS DOUBLE) AS MH2,
  CAST(MH3 AS DOUBLE) AS MH3, CAST(SUB AS DOUBLE) AS SUB, CAST(MARSTAT AS DOUBLE) AS MARSTAT,
  CAST(SMISED AS DOUBLE) AS SMISED, CAST(SAP AS DOUBLE) AS SAP, CAST(EMPLOY AS DOUBLE) AS EMPLOY,
  CAST(DETNLF AS DOUBLE) AS DETNLF, CAST(VETERAN AS DOUBLE) AS VETERAN,
  CAST(LIVARAG AS DOUBLE) AS LIVARAG, CAST(NUMMHS AS DOUBLE) AS NUMMHS,
  CAST(TRAUSTREFLG AS DOUBLE) AS TRAUSTREFLG, CAST(ANXIETYFLG AS DOUBLE) AS ANXIETYFLG,
  CAST(ADHDFLG AS DOUBLE) AS ADHDFLG, CAST(CONDUCTFLG AS DOUBLE) AS CONDUCTFLG,
  CAST(DELIRDEMFLG AS DOUBLE) AS DELIRDEMFLG, CAST(BIPOLARFLG AS DOUBLE) AS BIPOLARFLG,
  CAST(DEPRESSFLG AS DOUBLE) AS DEPRESSFLG, CAST(ODDFLG AS DOUBLE) AS ODDFLG,
  CAST(PDDFLG AS DOUBLE) AS PDDFLG, CAST(PERSONFLG AS DOUBLE) AS PERSONFLG,
  CAST(SCHIZOFLG AS DOUBLE) AS SCHIZOFLG, CAST(ALCSUBFLG AS DOUBLE) AS ALCSUBFLG,
  CAST(OTHERDISFLG AS DOUBLE) AS OTHERDISFLG, CAST(STATEFIP AS DOUBLE) AS STATEFIP,
  CAST(DIVISION AS DOUBLE) AS DIVISION, CAST(REGION AS DOUBLE) AS REGION, CASEID
FROM case_records
"""

AGE_NUMMHS_SCALED_SQL = r"""
WITH s AS (
  SELECT MIN(AGE) AS alo, MAX(AGE) AS ahi, AVG(AGE) AS am, STDDEV_SAMP(AGE) AS asd,
         MIN(NUMMHS) AS nlo, MAX(NUMMHS) AS nhi, AVG(NUMMHS) AS nm, STDDEV_SAMP(NUMMHS) AS nsd
  FROM case_records)
SELECT CASEID, AGE, NUMMHS,
  CASE WHEN ahi - alo <> 0 THEN (AGE - alo) / CAST(ahi - alo AS DOUBLE) END AS AGE_normalized,
  CASE WHEN asd <> 0 THEN (AGE - am) / asd END AS AGE_standardized,
  CASE WHEN nhi - nlo <> 0 THEN (NUMMHS - nlo) / CAST(nhi - nlo AS DOUBLE) END AS NUMMHS_normalized,
  CASE WHEN nsd <> 0 THEN (NUMMHS - nm) / nsd END AS NUMMHS_standardized
FROM case_records, s
"""

STRATA_WITH_FRACTION_SQL = (
    "WITH " + DECODED_CTE + r"""
SELECT DISTINCT GENDER, RACE, ETHNIC, MARSTAT, EMPLOY, 0.8::DOUBLE AS fraction FROM decoded""")

YEAR_2021_NOT_GENDER_2_SQL = r"""
SELECT * FROM case_records WHERE YEAR = 2021
EXCEPT
SELECT * FROM case_records WHERE GENDER = 2
"""

DEMOGRAPHICS_MART_SQL = (
    "WITH " + DECODED_CTE + r"""
SELECT CASEID, AGE, CASE WHEN GENDER = 'Female' THEN 0 ELSE 1 END AS GENDER, RACE, ETHNIC,
  MARSTAT, EDUC,
  CASE WHEN VETERAN IN (SELECT code FROM labels WHERE column_name = 'VETERAN' AND label = 'No') THEN 0 ELSE 1 END AS VETERAN,
  STATEFIP, REGION, DIVISION
FROM decoded""")

DIAGNOSIS_MART_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT CASEID, MH1, MH2, MH3, NUMMHS, SCHIZOFLG, DEPRESSFLG, BIPOLARFLG, ANXIETYFLG, ADHDFLG,
  CONDUCTFLG, ODDFLG, DELIRDEMFLG, PERSONFLG, PDDFLG, TRAUSTREFLG, OTHERDISFLG
FROM bronze""")

SERVICE_MART_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT CASEID, CMPSERVICE, IJSSERVICE, OPISERVICE, RTCSERVICE, SPHSERVICE,
  CAST(CMPSERVICE + IJSSERVICE + OPISERVICE + RTCSERVICE + SPHSERVICE AS INTEGER) AS TOTAL_SERVICES
FROM bronze""")

OUTCOME_MART_SQL = (
    "WITH " + DECODED_CTE + r""",
bounds AS (SELECT MIN(AGE) AS lo, MAX(AGE) AS hi FROM decoded)
SELECT CASEID, EMPLOY, LIVARAG, DETNLF, SMISED, VETERAN, AGE,
  CASE WHEN hi <> lo THEN CAST(AGE - lo AS DOUBLE) / (hi - lo) END AS AGE_NORMALIZED
FROM decoded, bounds""")

STATE_SERVICE_RATES_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r""",
long AS (
  SELECT * FROM (SELECT STATEFIP, SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE,
                  row_number() OVER () AS rid FROM bronze) UNPIVOT INCLUDE NULLS (v FOR service IN (SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE)))
SELECT STATEFIP, service, COUNT(*) AS records,
  COUNT(*) FILTER (WHERE v = 1) AS users,
  COUNT(*) FILTER (WHERE v IN (0, 1)) AS known,
  CASE WHEN COUNT(*) FILTER (WHERE v IN (0, 1)) > 0
       THEN COUNT(*) FILTER (WHERE v = 1) / CAST(COUNT(*) FILTER (WHERE v IN (0, 1)) AS DOUBLE) END AS rate
FROM long GROUP BY STATEFIP, service""")

DIAGNOSIS_PREVALENCE_SQL = (
    "WITH " + DECODED_CTE + r""",
long AS (
  SELECT * FROM (SELECT GENDER, RACE, TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG, DELIRDEMFLG,
                  BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG, SCHIZOFLG, ALCSUBFLG,
                  OTHERDISFLG, row_number() OVER () AS rid FROM decoded) UNPIVOT INCLUDE NULLS (v FOR diagnosis IN (TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG,
     ODDFLG, PDDFLG, PERSONFLG, SCHIZOFLG, ALCSUBFLG, OTHERDISFLG)))
SELECT GENDER, RACE, diagnosis, COUNT(*) AS records, COUNT(*) FILTER (WHERE v = 1) AS flagged,
  COUNT(*) FILTER (WHERE v = 1) / CAST(COUNT(*) AS DOUBLE) AS rate
FROM long GROUP BY GENDER, RACE, diagnosis""")

COMORBIDITY_PAIRS_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r""",
long AS (
  SELECT * FROM (SELECT row_number() OVER () AS rid, TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG,
                  DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG, SCHIZOFLG,
                  ALCSUBFLG, OTHERDISFLG FROM bronze) UNPIVOT INCLUDE NULLS (v FOR flag IN (TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG,
     ODDFLG, PDDFLG, PERSONFLG, SCHIZOFLG, ALCSUBFLG, OTHERDISFLG))),
flags AS (SELECT * FROM (VALUES ('TRAUSTREFLG', 0), ('ANXIETYFLG', 1), ('ADHDFLG', 2),
  ('CONDUCTFLG', 3), ('DELIRDEMFLG', 4), ('BIPOLARFLG', 5), ('DEPRESSFLG', 6), ('ODDFLG', 7),
  ('PDDFLG', 8), ('PERSONFLG', 9), ('SCHIZOFLG', 10), ('ALCSUBFLG', 11), ('OTHERDISFLG', 12))
  AS t(flag, pos)),
singles AS (SELECT f.flag, f.pos, COUNT(l.rid) AS n
            FROM flags f LEFT JOIN long l ON l.flag = f.flag AND l.v = 1 GROUP BY f.flag, f.pos),
pairs AS (SELECT a.flag AS flag_a, b.flag AS flag_b, a.n AS a_count, b.n AS b_count
          FROM singles a JOIN singles b ON a.pos < b.pos),
joint AS (SELECT x.flag AS flag_a, y.flag AS flag_b, COUNT(*) AS both_count
          FROM long x JOIN long y ON x.rid = y.rid AND x.v = 1 AND y.v = 1
          JOIN flags fx ON fx.flag = x.flag JOIN flags fy ON fy.flag = y.flag
          WHERE fx.pos < fy.pos GROUP BY x.flag, y.flag)
SELECT p.flag_a, p.flag_b, p.a_count, p.b_count, COALESCE(j.both_count, 0) AS both_count,
  CASE WHEN p.a_count > 0 THEN COALESCE(j.both_count, 0) / CAST(p.a_count AS DOUBLE) END AS share_of_a
FROM pairs p LEFT JOIN joint j ON p.flag_a = j.flag_a AND p.flag_b = j.flag_b""")

TOP_PRIMARY_DIAGNOSES_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r""",
c AS (SELECT STATEFIP, MH1, COUNT(*) AS records FROM bronze
      WHERE STATEFIP IS NOT NULL AND MH1 IS NOT NULL AND MH1 <> -9 GROUP BY STATEFIP, MH1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY STATEFIP ORDER BY records DESC, MH1) AS INTEGER) AS rank,
             SUM(records) OVER (PARTITION BY STATEFIP) AS total FROM c)
SELECT STATEFIP, rank, MH1, records, records / CAST(total AS DOUBLE) AS share FROM r WHERE rank <= 3""")

YEARLY_STATE_TREND_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r""",
c AS (SELECT STATEFIP, YEAR, COUNT(DISTINCT CASEID) AS clients FROM bronze
      WHERE STATEFIP IS NOT NULL AND YEAR IS NOT NULL AND CASEID IS NOT NULL GROUP BY STATEFIP, YEAR)
SELECT c.STATEFIP, c.YEAR, c.clients, p.clients AS prev_clients, c.clients - p.clients AS change,
  (c.clients - p.clients) / CAST(p.clients AS DOUBLE) AS pct_change
FROM c LEFT JOIN c p ON p.STATEFIP = c.STATEFIP AND p.YEAR = c.YEAR - 1""")

REGIONAL_ROLLUP_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT CAST(3 - GROUPING(STATEFIP) - GROUPING(DIVISION) - GROUPING(REGION) AS INTEGER) AS level,
  REGION, DIVISION, STATEFIP, COUNT(*) AS records, COUNT(DISTINCT CASEID) AS clients,
  COUNT(*) FILTER (WHERE SPHSERVICE = 1 OR CMPSERVICE = 1 OR OPISERVICE = 1 OR RTCSERVICE = 1
                   OR IJSSERVICE = 1) AS service_users
FROM bronze GROUP BY ROLLUP (REGION, DIVISION, STATEFIP)""")

SERVICES_BY_YEAR_STATE_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT YEAR, STATEFIP, 'SPHSERVICE' AS SPH_SERVICE_TYPE, COUNT(SPHSERVICE) AS SPH_TOTAL_SERVICES,
  'CMPSERVICE' AS CMP_SERVICE_TYPE, COUNT(CMPSERVICE) AS CMP_TOTAL_SERVICES,
  COUNT(DISTINCT CASEID) AS UNIQUE_PATIENTS
FROM bronze GROUP BY YEAR, STATEFIP""")

SERVICE_COMBINATIONS_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE, COUNT(*) AS records,
  COUNT(*) / CAST(SUM(COUNT(*)) OVER () AS DOUBLE) AS share
FROM bronze GROUP BY SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE""")

RACE_BY_GENDER_SQL = (
    "WITH " + DECODED_CTE.replace("SELECT YEAR, AGE, EDUC,", "SELECT YEAR, AGE, EDUC, b.GENDER AS GENDER_CODE,") + r"""
SELECT RACE, COUNT(*) FILTER (WHERE GENDER_CODE = 1) AS male,
  COUNT(*) FILTER (WHERE GENDER_CODE = 2) AS female,
  COUNT(*) FILTER (WHERE GENDER_CODE IS NULL OR GENDER_CODE NOT IN (1, 2)) AS other_or_missing,
  COUNT(*) AS total
FROM decoded GROUP BY RACE""")

MISSING_CODE_RATES_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r""",
long AS (
  SELECT * FROM (SELECT row_number() OVER () AS rid, * EXCLUDE (CASEID) FROM bronze) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid, STATEFIP)))))
SELECT STATEFIP, column_name, COUNT(*) AS records,
  COUNT(*) FILTER (WHERE v IS NULL OR v = -9) AS missing,
  COUNT(*) FILTER (WHERE v IS NULL OR v = -9) / CAST(COUNT(*) AS DOUBLE) AS rate
FROM long GROUP BY STATEFIP, column_name""")

STRATUM_SHARES_SQL = (
    "WITH " + DECODED_CTE + r"""
SELECT GENDER, RACE, ETHNIC, MARSTAT, EMPLOY, COUNT(*) AS count,
  COUNT(*) / CAST(SUM(COUNT(*)) OVER () AS DOUBLE) AS share
FROM decoded GROUP BY GENDER, RACE, ETHNIC, MARSTAT, EMPLOY""")

GEOGRAPHY_CONFLICTS_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r""",
p AS (SELECT STATEFIP, DIVISION, REGION, COUNT(*) AS records FROM bronze
      WHERE STATEFIP IS NOT NULL GROUP BY STATEFIP, DIVISION, REGION)
SELECT * FROM p WHERE STATEFIP IN (SELECT STATEFIP FROM p GROUP BY STATEFIP HAVING COUNT(*) > 1)""")

NUMMHS_MISMATCHES_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT CASEID, MH1, MH2, MH3, NUMMHS, filled FROM (
  SELECT *, CAST((MH1 <> -9)::INT + (MH2 <> -9)::INT + (MH3 <> -9)::INT AS INTEGER) AS filled
  FROM bronze WHERE NUMMHS IS NOT NULL AND MH1 IS NOT NULL AND MH2 IS NOT NULL AND MH3 IS NOT NULL)
WHERE NUMMHS <> filled""")

REPEATED_ROWS_SQL = r"""
SELECT *, COUNT(*) AS copies FROM case_records GROUP BY ALL HAVING COUNT(*) >= 2
"""

UNLISTED_CODES_SQL = r"""
WITH long AS (
  SELECT * FROM (SELECT GENDER, RACE, ETHNIC, MARSTAT, EMPLOY, VETERAN FROM case_records) UNPIVOT INCLUDE NULLS (code FOR column_name IN (GENDER, RACE, ETHNIC, MARSTAT, EMPLOY, VETERAN)))
SELECT column_name, CAST(code AS INTEGER) AS code, COUNT(*) AS records FROM long l
WHERE column_name IN (SELECT column_name FROM code_labels) AND code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_labels c WHERE c.column_name = l.column_name AND c.code = l.code)
GROUP BY column_name, code
"""

CASEID_CONFLICTS_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r""",
g AS (
  SELECT CASEID, COUNT(*) AS versions, COUNT(DISTINCT YEAR) AS years,
    [CASE WHEN COUNT(DISTINCT YEAR) + MAX(CASE WHEN YEAR IS NULL THEN 1 ELSE 0 END) > 1 THEN 'YEAR' END,
     CASE WHEN COUNT(DISTINCT AGE) + MAX(CASE WHEN AGE IS NULL THEN 1 ELSE 0 END) > 1 THEN 'AGE' END,
     CASE WHEN COUNT(DISTINCT EDUC) + MAX(CASE WHEN EDUC IS NULL THEN 1 ELSE 0 END) > 1 THEN 'EDUC' END,
     CASE WHEN COUNT(DISTINCT ETHNIC) + MAX(CASE WHEN ETHNIC IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ETHNIC' END,
     CASE WHEN COUNT(DISTINCT RACE) + MAX(CASE WHEN RACE IS NULL THEN 1 ELSE 0 END) > 1 THEN 'RACE' END,
     CASE WHEN COUNT(DISTINCT GENDER) + MAX(CASE WHEN GENDER IS NULL THEN 1 ELSE 0 END) > 1 THEN 'GENDER' END,
     CASE WHEN COUNT(DISTINCT SPHSERVICE) + MAX(CASE WHEN SPHSERVICE IS NULL THEN 1 ELSE 0 END) > 1 THEN 'SPHSERVICE' END,
     CASE WHEN COUNT(DISTINCT CMPSERVICE) + MAX(CASE WHEN CMPSERVICE IS NULL THEN 1 ELSE 0 END) > 1 THEN 'CMPSERVICE' END,
     CASE WHEN COUNT(DISTINCT OPISERVICE) + MAX(CASE WHEN OPISERVICE IS NULL THEN 1 ELSE 0 END) > 1 THEN 'OPISERVICE' END,
     CASE WHEN COUNT(DISTINCT RTCSERVICE) + MAX(CASE WHEN RTCSERVICE IS NULL THEN 1 ELSE 0 END) > 1 THEN 'RTCSERVICE' END,
     CASE WHEN COUNT(DISTINCT IJSSERVICE) + MAX(CASE WHEN IJSSERVICE IS NULL THEN 1 ELSE 0 END) > 1 THEN 'IJSSERVICE' END,
     CASE WHEN COUNT(DISTINCT MH1) + MAX(CASE WHEN MH1 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'MH1' END,
     CASE WHEN COUNT(DISTINCT MH2) + MAX(CASE WHEN MH2 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'MH2' END,
     CASE WHEN COUNT(DISTINCT MH3) + MAX(CASE WHEN MH3 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'MH3' END,
     CASE WHEN COUNT(DISTINCT SUB) + MAX(CASE WHEN SUB IS NULL THEN 1 ELSE 0 END) > 1 THEN 'SUB' END,
     CASE WHEN COUNT(DISTINCT MARSTAT) + MAX(CASE WHEN MARSTAT IS NULL THEN 1 ELSE 0 END) > 1 THEN 'MARSTAT' END,
     CASE WHEN COUNT(DISTINCT SMISED) + MAX(CASE WHEN SMISED IS NULL THEN 1 ELSE 0 END) > 1 THEN 'SMISED' END,
     CASE WHEN COUNT(DISTINCT SAP) + MAX(CASE WHEN SAP IS NULL THEN 1 ELSE 0 END) > 1 THEN 'SAP' END,
     CASE WHEN COUNT(DISTINCT EMPLOY) + MAX(CASE WHEN EMPLOY IS NULL THEN 1 ELSE 0 END) > 1 THEN 'EMPLOY' END,
     CASE WHEN COUNT(DISTINCT DETNLF) + MAX(CASE WHEN DETNLF IS NULL THEN 1 ELSE 0 END) > 1 THEN 'DETNLF' END,
     CASE WHEN COUNT(DISTINCT VETERAN) + MAX(CASE WHEN VETERAN IS NULL THEN 1 ELSE 0 END) > 1 THEN 'VETERAN' END,
     CASE WHEN COUNT(DISTINCT LIVARAG) + MAX(CASE WHEN LIVARAG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'LIVARAG' END,
     CASE WHEN COUNT(DISTINCT NUMMHS) + MAX(CASE WHEN NUMMHS IS NULL THEN 1 ELSE 0 END) > 1 THEN 'NUMMHS' END,
     CASE WHEN COUNT(DISTINCT TRAUSTREFLG) + MAX(CASE WHEN TRAUSTREFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'TRAUSTREFLG' END,
     CASE WHEN COUNT(DISTINCT ANXIETYFLG) + MAX(CASE WHEN ANXIETYFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ANXIETYFLG' END,
     CASE WHEN COUNT(DISTINCT ADHDFLG) + MAX(CASE WHEN ADHDFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ADHDFLG' END,
     CASE WHEN COUNT(DISTINCT CONDUCTFLG) + MAX(CASE WHEN CONDUCTFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'CONDUCTFLG' END,
     CASE WHEN COUNT(DISTINCT DELIRDEMFLG) + MAX(CASE WHEN DELIRDEMFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'DELIRDEMFLG' END,
     CASE WHEN COUNT(DISTINCT BIPOLARFLG) + MAX(CASE WHEN BIPOLARFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'BIPOLARFLG' END,
     CASE WHEN COUNT(DISTINCT DEPRESSFLG) + MAX(CASE WHEN DEPRESSFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'DEPRESSFLG' END,
     CASE WHEN COUNT(DISTINCT ODDFLG) + MAX(CASE WHEN ODDFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ODDFLG' END,
     CASE WHEN COUNT(DISTINCT PDDFLG) + MAX(CASE WHEN PDDFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PDDFLG' END,
     CASE WHEN COUNT(DISTINCT PERSONFLG) + MAX(CASE WHEN PERSONFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'PERSONFLG' END,
     CASE WHEN COUNT(DISTINCT SCHIZOFLG) + MAX(CASE WHEN SCHIZOFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'SCHIZOFLG' END,
     CASE WHEN COUNT(DISTINCT ALCSUBFLG) + MAX(CASE WHEN ALCSUBFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'ALCSUBFLG' END,
     CASE WHEN COUNT(DISTINCT OTHERDISFLG) + MAX(CASE WHEN OTHERDISFLG IS NULL THEN 1 ELSE 0 END) > 1 THEN 'OTHERDISFLG' END,
     CASE WHEN COUNT(DISTINCT STATEFIP) + MAX(CASE WHEN STATEFIP IS NULL THEN 1 ELSE 0 END) > 1 THEN 'STATEFIP' END,
     CASE WHEN COUNT(DISTINCT DIVISION) + MAX(CASE WHEN DIVISION IS NULL THEN 1 ELSE 0 END) > 1 THEN 'DIVISION' END,
     CASE WHEN COUNT(DISTINCT REGION) + MAX(CASE WHEN REGION IS NULL THEN 1 ELSE 0 END) > 1 THEN 'REGION' END
    ] AS cols
  FROM bronze WHERE CASEID IS NOT NULL GROUP BY CASEID HAVING COUNT(*) >= 2)
SELECT CASEID, versions, years, list_filter(cols, lambda x: x IS NOT NULL) AS differing_columns FROM g""")

COLUMN_VALUE_COUNTS_CTE = r"""
long AS (
  SELECT * FROM (SELECT row_number() OVER () AS rid, * FROM case_records) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid))))),
positions AS (SELECT column_name, CAST(position AS INTEGER) AS position FROM layer_fields WHERE layer = 'bronze'),
vc AS (SELECT column_name, v, COUNT(*) AS n FROM long GROUP BY column_name, v),
per_column AS (
  SELECT column_name, COUNT(*) AS groups, SUM(n) AS total, AVG(n) AS mean_size,
         COALESCE(STDDEV_SAMP(n), 0) AS stddev_size
  FROM vc GROUP BY column_name)"""

COLUMN_CARDINALITY_SQL = (
    "WITH " + COLUMN_VALUE_COUNTS_CTE + r"""
SELECT c.column_name, p.position, c.groups AS distinct_count, c.groups / CAST(c.total AS DOUBLE) AS ratio
FROM per_column c JOIN positions p USING (column_name)""")

GROUP_SIZE_SKEW_SQL = (
    "WITH " + COLUMN_VALUE_COUNTS_CTE + r"""
SELECT column_name, groups, mean_size, stddev_size, stddev_size / mean_size AS cv
FROM per_column WHERE groups / CAST(total AS DOUBLE) <= 0.5""")

PARTITION_SCORES_SQL = (
    "WITH " + COLUMN_VALUE_COUNTS_CTE + r""",
s AS (SELECT c.column_name, p.position, c.groups AS distinct_count, c.stddev_size / c.mean_size AS cv,
             0.5 * c.groups + 0.5 / (1 + c.stddev_size / c.mean_size) AS score
      FROM per_column c JOIN positions p USING (column_name)
      WHERE c.groups / CAST(c.total AS DOUBLE) <= 0.5)
SELECT *, CAST(row_number() OVER (ORDER BY score DESC, position) AS INTEGER) AS rank FROM s""")

PARTITION_PICK_SQL = (
    "WITH " + COLUMN_VALUE_COUNTS_CTE + r""",
s AS (SELECT c.column_name, p.position, 0.5 * c.groups + 0.5 / (1 + c.stddev_size / c.mean_size) AS score
      FROM per_column c JOIN positions p USING (column_name)
      WHERE c.groups / CAST(c.total AS DOUBLE) <= 0.5),
best AS (SELECT column_name AS partition_column, score FROM s ORDER BY score DESC, position LIMIT 1)
SELECT * FROM best UNION ALL
SELECT NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM best)""")

BRONZE_PROFILE_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r""",
long AS (
  SELECT * FROM (SELECT row_number() OVER () AS rid, * FROM bronze) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid))))),
positions AS (SELECT column_name, CAST(position AS INTEGER) AS position FROM layer_fields WHERE layer = 'bronze')
SELECT column_name, p.position, COUNT(*) FILTER (WHERE v IS NULL) AS null_count,
  COUNT(*) FILTER (WHERE v = -9) AS missing_count, COUNT(DISTINCT v) AS distinct_count,
  CAST(MIN(v) AS BIGINT) AS min_value, CAST(MAX(v) AS BIGINT) AS max_value
FROM long JOIN positions p USING (column_name) GROUP BY column_name, p.position""")

COLUMN_BOUNDS_SQL = r"""
WITH long AS (
  SELECT * FROM (SELECT row_number() OVER () AS rid, * FROM case_records) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid)))))
SELECT column_name, CAST(MIN(v) AS BIGINT) AS min_value, CAST(MAX(v) AS BIGINT) AS max_value
FROM long GROUP BY column_name
"""

NULL_COUNTS_SQL = r"""
SELECT COUNT(*) - COUNT(YEAR) AS YEAR, COUNT(*) - COUNT(AGE) AS AGE, COUNT(*) - COUNT(EDUC) AS EDUC,
  COUNT(*) - COUNT(ETHNIC) AS ETHNIC, COUNT(*) - COUNT(RACE) AS RACE, COUNT(*) - COUNT(GENDER) AS GENDER,
  COUNT(*) - COUNT(SPHSERVICE) AS SPHSERVICE, COUNT(*) - COUNT(CMPSERVICE) AS CMPSERVICE,
  COUNT(*) - COUNT(OPISERVICE) AS OPISERVICE, COUNT(*) - COUNT(RTCSERVICE) AS RTCSERVICE,
  COUNT(*) - COUNT(IJSSERVICE) AS IJSSERVICE, COUNT(*) - COUNT(MH1) AS MH1, COUNT(*) - COUNT(MH2) AS MH2,
  COUNT(*) - COUNT(MH3) AS MH3, COUNT(*) - COUNT(SUB) AS SUB, COUNT(*) - COUNT(MARSTAT) AS MARSTAT,
  COUNT(*) - COUNT(SMISED) AS SMISED, COUNT(*) - COUNT(SAP) AS SAP, COUNT(*) - COUNT(EMPLOY) AS EMPLOY,
  COUNT(*) - COUNT(DETNLF) AS DETNLF, COUNT(*) - COUNT(VETERAN) AS VETERAN,
  COUNT(*) - COUNT(LIVARAG) AS LIVARAG, COUNT(*) - COUNT(NUMMHS) AS NUMMHS,
  COUNT(*) - COUNT(TRAUSTREFLG) AS TRAUSTREFLG, COUNT(*) - COUNT(ANXIETYFLG) AS ANXIETYFLG,
  COUNT(*) - COUNT(ADHDFLG) AS ADHDFLG, COUNT(*) - COUNT(CONDUCTFLG) AS CONDUCTFLG,
  COUNT(*) - COUNT(DELIRDEMFLG) AS DELIRDEMFLG, COUNT(*) - COUNT(BIPOLARFLG) AS BIPOLARFLG,
  COUNT(*) - COUNT(DEPRESSFLG) AS DEPRESSFLG, COUNT(*) - COUNT(ODDFLG) AS ODDFLG,
  COUNT(*) - COUNT(PDDFLG) AS PDDFLG, COUNT(*) - COUNT(PERSONFLG) AS PERSONFLG,
  COUNT(*) - COUNT(SCHIZOFLG) AS SCHIZOFLG, COUNT(*) - COUNT(ALCSUBFLG) AS ALCSUBFLG,
  COUNT(*) - COUNT(OTHERDISFLG) AS OTHERDISFLG, COUNT(*) - COUNT(STATEFIP) AS STATEFIP,
  COUNT(*) - COUNT(DIVISION) AS DIVISION, COUNT(*) - COUNT(REGION) AS REGION,
  COUNT(*) - COUNT(CASEID) AS CASEID
FROM case_records
"""

REQUIRED_COLUMN_NULLS_SQL = r"""
WITH long AS (
  SELECT * FROM (SELECT row_number() OVER () AS rid, * FROM case_records) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid)))))
SELECT column_name, COUNT(*) FILTER (WHERE v IS NULL) AS null_count FROM long
WHERE column_name IN (SELECT column_name FROM layer_fields WHERE layer = 'bronze' AND NOT nullable)
GROUP BY column_name HAVING COUNT(*) FILTER (WHERE v IS NULL) > 0
"""

SERVICE_USE_BY_AGE_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r""",
long AS (
  SELECT * FROM (SELECT AGE, SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE,
                  row_number() OVER () AS rid FROM bronze)
  UNPIVOT INCLUDE NULLS (v FOR service IN (SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE)))
SELECT AGE, service, COUNT(*) AS records,
  COUNT(*) FILTER (WHERE v = 1) AS users,
  COUNT(*) FILTER (WHERE v IN (0, 1)) AS known,
  CASE WHEN COUNT(*) FILTER (WHERE v IN (0, 1)) > 0
       THEN COUNT(*) FILTER (WHERE v = 1) / CAST(COUNT(*) FILTER (WHERE v IN (0, 1)) AS DOUBLE) END AS rate,
  COUNT(*) FILTER (WHERE v = -9) / CAST(COUNT(*) AS DOUBLE) AS missing_share
FROM long GROUP BY AGE, service""")

PARTITION_ROWS_BY_STATE_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT 'STATEFIP' AS partition_column, CAST(STATEFIP AS VARCHAR) AS partition_value,
       COUNT(*) AS rows
FROM bronze GROUP BY STATEFIP""")

SUBSTANCE_BY_DIAGNOSIS_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r"""
SELECT MH1, SUB, COUNT(*) AS records,
  COUNT(*) / CAST(SUM(COUNT(*)) OVER (PARTITION BY MH1) AS DOUBLE) AS share
FROM bronze GROUP BY MH1, SUB""")

REPEAT_CLIENTS_SQL = (
    "WITH " + CLEAN_RECORDS_CTE + r""",
c AS (SELECT STATEFIP, CASEID, MIN(YEAR) AS first_year, MAX(YEAR) AS last_year FROM bronze
      WHERE STATEFIP IS NOT NULL AND YEAR IS NOT NULL AND CASEID IS NOT NULL
      GROUP BY STATEFIP, CASEID)
SELECT STATEFIP, COUNT(*) AS clients, COUNT(*) FILTER (WHERE last_year > first_year) AS repeat_clients,
  COUNT(*) FILTER (WHERE last_year > first_year) / CAST(COUNT(*) AS DOUBLE) AS repeat_share,
  AVG(CASE WHEN last_year > first_year THEN CAST(last_year - first_year AS DOUBLE) END) AS mean_span_years
FROM c GROUP BY STATEFIP""")
