"""Jobs for audits, releases and studies of client records.

Each takes the Spark session and the folder that holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import clients, comparisons, history, lineage, release, segments
from caseflow.plans.inputs import Inputs
from caseflow.plans.intake_jobs import LANDED_FIELDS_CTE
from caseflow.plans.record_jobs import CLEAN_RECORDS_CTE, DECODED_CTE, gold_demographics
from caseflow.session import work_path
from caseflow.sources.layers import read_with_schema, write_partitioned

PROFILE_COLUMNS = ("AGE", "GENDER", "RACE", "ETHNIC", "MARSTAT", "EDUC", "VETERAN")


def bronze_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the landed records with the period it was valid."""
    src = Inputs(spark, root)
    return history.record_history(src.lines(), src.bronze_contract)


def deidentified_release(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records without ids in groups of at least ten clients, written as a table of their own."""
    released = release.deidentified_release(Inputs(spark, root).bronze())
    path = out or work_path(spark, "release")
    write_partitioned(released, path)
    return read_with_schema(spark, path, released.schema)


def client_segments(spark: SparkSession, root: str) -> DataFrame:
    """Eight typical demographic profiles."""
    return segments.segment_profiles(gold_demographics(spark, root), PROFILE_COLUMNS, 8)


def yearly_code_drift(spark: SparkSession, root: str) -> DataFrame:
    """How the codes of every state and column have moved since the year before."""
    return comparisons.yearly_code_drift(Inputs(spark, root).bronze())


def employment_factors(spark: SparkSession, root: str) -> DataFrame:
    """Odds ratios of employment for disorders and services, plain and adjusted for age and gender."""
    return comparisons.employment_factors(Inputs(spark, root).bronze())


def state_adjusted_rates(spark: SparkSession, root: str) -> DataFrame:
    """Disorders and service use of every state, allowing for its clients' age and gender."""
    return comparisons.state_adjusted_rates(Inputs(spark, root).bronze())


def bronze_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Which bronze row every landed line became, or why it became none."""
    src = Inputs(spark, root)
    return lineage.line_fates(src.lines(), src.bronze_contract)


def client_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per client with the columns of all four marts, written as a table of its own.

    The chosen records are written first, because both the bounds of AGE and the profiles need them."""
    src = Inputs(spark, root)
    chosen = clients.latest_records(src.bronze())
    path = work_path(spark, "client-records")
    write_partitioned(chosen, path)
    profiles = clients.client_profiles(src.decoded(read_with_schema(spark, path, chosen.schema)), src.codebook)
    path = out or work_path(spark, "client-profiles")
    write_partitioned(profiles, path)
    return read_with_schema(spark, path, profiles.schema)


# ------------------------------------------------------- expected results
#
# DuckDB SQL over the input tables stating what the exact jobs above return.

_COLUMNS = ("YEAR, AGE, EDUC, ETHNIC, RACE, GENDER, SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE, MH1, MH2, "
            "MH3, SUB, MARSTAT, SMISED, SAP, EMPLOY, DETNLF, VETERAN, LIVARAG, NUMMHS, TRAUSTREFLG, ANXIETYFLG, ADHDFLG, "
            "CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG, SCHIZOFLG, ALCSUBFLG, OTHERDISFLG, "
            "STATEFIP, DIVISION, REGION, CASEID")

_RUNS_SQL = f"""
WITH {LANDED_FIELDS_CTE},
deliveries AS (
  SELECT file_path, received_at, row_number() OVER w AS n, lead(received_at) OVER w AS next_at
  FROM (SELECT DISTINCT file_path, received_at FROM case_lines WHERE file_path LIKE '%.csv')
  WINDOW w AS (PARTITION BY file_path ORDER BY received_at)),
held AS (
  SELECT DISTINCT file_path, {_COLUMNS}, n, received_at, next_at
  FROM parsed JOIN deliveries USING (file_path, received_at) WHERE coalesce({_COLUMNS}) IS NOT NULL),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY file_path, {_COLUMNS} ORDER BY n) AS run FROM held)
SELECT file_path, {_COLUMNS}, min(received_at) AS valid_from, arg_max(COALESCE(next_at, TIMESTAMPTZ 'infinity'), n) AS valid_to
FROM runs GROUP BY file_path, {_COLUMNS}, run
"""
RECORD_PERIODS_SQL = f"SELECT * REPLACE (CASE WHEN isfinite(valid_to) THEN valid_to END AS valid_to) FROM ({_RUNS_SQL})"

RELEASE_IN_GROUPS_OF_TEN_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
numbered AS (SELECT *, row_number() OVER () AS id FROM bronze),
s AS (SELECT id FROM numbered JOIN (
  SELECT STATEFIP g, YEAR y, AGE a, GENDER d, RACE r, ETHNIC e FROM numbered GROUP BY ALL HAVING count(DISTINCT CASEID) >= 10)
  ON STATEFIP IS NOT DISTINCT FROM g AND YEAR IS NOT DISTINCT FROM y AND AGE IS NOT DISTINCT FROM a
  AND GENDER IS NOT DISTINCT FROM d AND RACE IS NOT DISTINCT FROM r AND ETHNIC IS NOT DISTINCT FROM e),
left1 AS (SELECT * FROM numbered WHERE id NOT IN (FROM s)),
v AS (SELECT id FROM left1 JOIN (
  SELECT DIVISION g, YEAR y, AGE a, GENDER d, RACE r, ETHNIC e FROM left1 GROUP BY ALL HAVING count(DISTINCT CASEID) >= 10)
  ON DIVISION IS NOT DISTINCT FROM g AND YEAR IS NOT DISTINCT FROM y AND AGE IS NOT DISTINCT FROM a
  AND GENDER IS NOT DISTINCT FROM d AND RACE IS NOT DISTINCT FROM r AND ETHNIC IS NOT DISTINCT FROM e),
left2 AS (SELECT * FROM left1 WHERE id NOT IN (FROM v)),
n AS (SELECT id FROM left2 JOIN (
  SELECT REGION g, YEAR y, AGE a, GENDER d, RACE r, ETHNIC e FROM left2 GROUP BY ALL HAVING count(DISTINCT CASEID) >= 10)
  ON REGION IS NOT DISTINCT FROM g AND YEAR IS NOT DISTINCT FROM y AND AGE IS NOT DISTINCT FROM a
  AND GENDER IS NOT DISTINCT FROM d AND RACE IS NOT DISTINCT FROM r AND ETHNIC IS NOT DISTINCT FROM e),
left3 AS (SELECT * FROM left2 WHERE id NOT IN (FROM n)),
w AS (SELECT id FROM left3 JOIN (
  SELECT YEAR y, AGE a, GENDER d, RACE r, ETHNIC e FROM left3 GROUP BY ALL HAVING count(DISTINCT CASEID) >= 10)
  ON YEAR IS NOT DISTINCT FROM y AND AGE IS NOT DISTINCT FROM a
  AND GENDER IS NOT DISTINCT FROM d AND RACE IS NOT DISTINCT FROM r AND ETHNIC IS NOT DISTINCT FROM e),
levels AS (SELECT id, 'state' AS geo_level FROM s UNION ALL SELECT id, 'division' FROM v
           UNION ALL SELECT id, 'region' FROM n UNION ALL SELECT id, 'nation' FROM w)
SELECT geo_level, CASE geo_level WHEN 'state' THEN STATEFIP WHEN 'division' THEN DIVISION WHEN 'region' THEN REGION END AS geo_code,
  YEAR, AGE, GENDER, RACE, ETHNIC, MH1, MH2, MH3, SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE
FROM numbered JOIN levels USING (id)
"""

CODE_DRIFT_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
long AS (
  SELECT STATEFIP, YEAR, column_name, value, count(*) AS n
  FROM (SELECT * EXCLUDE (DIVISION, REGION, CASEID) FROM bronze WHERE STATEFIP IS NOT NULL AND YEAR IS NOT NULL)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (STATEFIP, YEAR)))) GROUP BY ALL),
years AS (SELECT STATEFIP, YEAR, count(*) AS n FROM bronze WHERE STATEFIP IS NOT NULL AND YEAR IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a.STATEFIP, a.YEAR, a.n AS records, b.n AS prev_records FROM years a JOIN years b
          ON a.STATEFIP = b.STATEFIP AND a.YEAR = b.YEAR + 1),
cells AS (
  SELECT STATEFIP, YEAR, column_name, value, sum(o) AS o, sum(q) AS q FROM (
    SELECT STATEFIP, YEAR, column_name, value, n AS o, 0 AS q FROM long
    UNION ALL SELECT STATEFIP, YEAR + 1, column_name, value, 0, n FROM long) GROUP BY ALL),
shares AS (
  SELECT *, o / records - q / prev_records AS gap, records::DOUBLE * prev_records / (o + q) AS weight
  FROM cells JOIN pairs USING (STATEFIP, YEAR))
SELECT STATEFIP, YEAR, column_name, records, prev_records, sum(abs(gap)) / 2 AS shift,
  sum(gap * gap * weight) AS chi_square, count(*) - 1 AS degrees
FROM shares GROUP BY STATEFIP, YEAR, column_name, records, prev_records
"""

EMPLOYMENT_ODDS_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
long AS (
  SELECT factor, value, EMPLOY <= 3 AS employed, AGE, GENDER
  FROM (FROM bronze WHERE EMPLOY BETWEEN 1 AND 5) UNPIVOT INCLUDE NULLS (value FOR factor IN (
    TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG,
    SCHIZOFLG, ALCSUBFLG, OTHERDISFLG, SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE))),
strata AS (
  SELECT factor, AGE, GENDER, count(*) FILTER (value = 1 AND employed) AS a, count(*) FILTER (value = 1 AND NOT employed) AS b,
    count(*) FILTER (value = 0 AND employed) AS c, count(*) FILTER (value = 0 AND NOT employed) AS d
  FROM long GROUP BY ALL),
sums AS (
  SELECT factor, sum(a) AS a, sum(b) AS b, sum(c) AS c, sum(d) AS d,
    sum(CASE WHEN a + b + c + d > 0 THEN a * d / (a + b + c + d) END) AS x,
    sum(CASE WHEN a + b + c + d > 0 THEN b * c / (a + b + c + d) END) AS y
  FROM strata GROUP BY factor)
SELECT factor, a + b AS exposed, a AS exposed_employed, c + d AS unexposed, c AS unexposed_employed,
  CASE WHEN b * c <> 0 THEN a * d / (b * c) END AS odds_ratio, CASE WHEN y <> 0 THEN x / y END AS adjusted_odds_ratio
FROM sums
"""

STATE_ADJUSTED_RATES_SQL = f"""
WITH {CLEAN_RECORDS_CTE},
long AS (
  SELECT STATEFIP, measure, AGE, GENDER, value FROM bronze UNPIVOT (value FOR measure IN (
    TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG,
    SCHIZOFLG, ALCSUBFLG, OTHERDISFLG, SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE)) WHERE value IN (0, 1)),
shares AS (SELECT *, avg(value) OVER (PARTITION BY measure, AGE, GENDER) AS share, avg(value) OVER (PARTITION BY measure) AS overall FROM long),
states AS (
  SELECT STATEFIP, measure, count(*) AS records, sum(value)::BIGINT AS observed, sum(share) AS expected, any_value(overall) AS overall
  FROM shares GROUP BY ALL)
SELECT STATEFIP, measure, records, observed, expected, CASE WHEN expected > 0 THEN observed / expected END AS ratio,
  CASE WHEN expected > 0 THEN observed / expected * overall END AS adjusted_rate
FROM states
"""

LINE_FATES_SQL = f"""
WITH {LANDED_FIELDS_CTE},
latest AS (SELECT file_path, max(received_at) AS latest FROM case_lines GROUP BY file_path),
records AS (
  SELECT line_id, min(line_id) OVER (PARTITION BY {_COLUMNS}) AS first_id
  FROM parsed JOIN latest USING (file_path) WHERE received_at = latest AND coalesce({_COLUMNS}) IS NOT NULL)
SELECT line_id, CASE WHEN file_path NOT LIKE '%.csv' THEN 'not_csv' WHEN received_at < latest THEN 'superseded'
    WHEN line_no = 1 THEN 'header' WHEN regexp_replace(line, '\\r$', '') = '' THEN 'blank' WHEN first_id IS NULL THEN 'all_null'
    WHEN first_id < line_id THEN 'duplicate' ELSE 'bronze' END AS fate, first_id AS bronze_line_id
FROM case_lines JOIN latest USING (file_path) LEFT JOIN records USING (line_id)
"""

CLIENT_PROFILES_SQL = f"""
WITH {DECODED_CTE.replace("FROM bronze b", "FROM chosen b").replace("decoded AS (", f"""
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY CASEID) AS records, row_number() OVER (
    PARTITION BY CASEID ORDER BY YEAR DESC NULLS LAST, len(list_filter([{_COLUMNS}], lambda x: x IS NULL OR x = -9)), {_COLUMNS}) AS place
  FROM bronze WHERE CASEID IS NOT NULL),
chosen AS (SELECT * FROM ranked WHERE place = 1),
decoded AS (""")},
bounds AS (SELECT min(AGE) AS lo, max(AGE) AS hi FROM decoded)
SELECT CASEID, records, AGE, CASE WHEN GENDER = 'Female' THEN 0 ELSE 1 END AS GENDER, RACE, ETHNIC, MARSTAT, EDUC,
  CASE WHEN VETERAN IN (SELECT code FROM labels WHERE column_name = 'VETERAN' AND label = 'No') THEN 0 ELSE 1 END AS VETERAN,
  STATEFIP, REGION, DIVISION, MH1, MH2, MH3, NUMMHS, SCHIZOFLG, DEPRESSFLG, BIPOLARFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG, ODDFLG,
  DELIRDEMFLG, PERSONFLG, PDDFLG, TRAUSTREFLG, OTHERDISFLG, CMPSERVICE, IJSSERVICE, OPISERVICE, RTCSERVICE, SPHSERVICE,
  CMPSERVICE + IJSSERVICE + OPISERVICE + RTCSERVICE + SPHSERVICE AS TOTAL_SERVICES, EMPLOY, LIVARAG, DETNLF, SMISED,
  CASE WHEN hi <> lo THEN (AGE - lo)::DOUBLE / (hi - lo) END AS AGE_NORMALIZED
FROM decoded JOIN (SELECT CASEID, records FROM chosen) USING (CASEID), bounds
"""
