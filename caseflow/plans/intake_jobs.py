"""Intake jobs over landed files: typed scans, quarantine, delivery reports,
redeliveries, ZIP bundles, and the exploratory inferred-type read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.fields import is_empty_line, strip_trailing_cr
from caseflow.operators import intake
from caseflow.plans.inputs import LANDING_ARCHIVES, Inputs
from caseflow.session import work_path
from caseflow.sources.bundles import archive_lines
from caseflow.sources.landed import csv_data_lines, is_csv_path, parse_lines
from caseflow.sources.layers import write_partitioned


def csv_scan_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every delivery, typed under the bronze contract;
    nothing dropped or merged."""
    src = Inputs(spark, root)
    return parse_lines(csv_data_lines(src.lines()), src.bronze_contract,
                       ["file_path", "received_at", "line_no"])


def quarantine_bad_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bad data lines with their reason, written to their own table."""
    src = Inputs(spark, root)
    path = out or work_path(spark, "quarantine")
    write_partitioned(intake.quarantine_bad_lines(src.lines(), src.bronze_contract), path)
    return spark.read.parquet(path).select(*intake.QUARANTINE_COLUMNS)


def file_intake_report(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    return intake.file_intake_report(src.lines(), src.bronze_contract)


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    return intake.redelivered_files(Inputs(spark, root).lines())


def late_delivery_impact(spark: SparkSession, root: str) -> DataFrame:
    """Rows and clients per data year and state that arrived late: the latest
    delivery of each ``.csv`` path, parsed, all-NULL rows dropped."""
    from caseflow.operators.cleaning import all_null
    from caseflow.sources.landed import latest_delivery_lines

    src = Inputs(spark, root)
    contract = src.bronze_contract
    rows = parse_lines(csv_data_lines(latest_delivery_lines(src.lines())), contract,
                       ["file_path", "received_at"]).where(~all_null(contract.names))
    return intake.late_delivery_impact(rows)


def zip_bundle_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every CSV member line (header and empty lines skipped)."""
    src = Inputs(spark, root)
    lines = archive_lines(src.table(LANDING_ARCHIVES))
    data = lines.where((F.col("line_no") != 1) & ~is_empty_line(F.col("line")))
    return parse_lines(data, src.bronze_contract, ["archive_id", "member", "line_no"])


def csv_scan_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV with names voted from the header lines and types inferred from the data.

    The table is as wide as most data lines; longer lines lose their extra fields and shorter
    ones end in NULLs. A column is int or bigint if every value that is not empty is one, else
    double, else string.
    """
    src = Inputs(spark, root)
    lines = src.lines().where(is_csv_path(F.col("file_path")))
    contract = src.bronze_contract.names
    data = csv_data_lines(lines).select(strip_trailing_cr(F.col("line")).alias("line"))
    most = (data.groupBy(F.size(F.split("line", ",")).alias("width")).count()
            .orderBy(F.desc("count"), F.desc(F.col("width") == len(contract)), "width").first())
    width = most["width"] if most else len(contract)
    names = intake.voted_names(lines.where(F.col("line_no") == 1), contract, width)

    # The reader's own rules for quotes, with a fixed number of text columns.
    fields = ", ".join(f"f{i} string" for i in range(width))
    rows = data.select(F.from_csv("line", F.lit(fields)).alias("x")).select("x.*")
    misfits = {(i, kind): F.count_if(F.col(f"f{i}").isNotNull() & F.col(f"f{i}").try_cast(kind).isNull())
               for i in range(width) for kind in ("int", "bigint", "double")}
    counts = rows.agg(*misfits.values()).first()
    fits = {key for key, n in zip(misfits, counts) if n == 0}
    types = [next((k for k in ("int", "bigint", "double") if (i, k) in fits), "string")
             for i in range(width)]
    return rows.select(*[F.col(f"f{i}").try_cast(t).alias(n) for i, (t, n) in enumerate(zip(types, names))])


# ------------------------------------------------------- expected results
#
# DuckDB SQL over the input tables stating what the exact jobs above return.
# Only full-width digits are mapped here, the Unicode digits the landed files
# carry; the jobs map every Unicode decimal digit.

LANDED_FIELDS_CTE = r"""
fields AS (
  SELECT line_id, file_path, received_at, line_no, line,
    list_transform(string_split(translate(regexp_replace(line, '\r$', ''),
                                          '０１２３４５６７８９', '0123456789'), ','),
                   lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                  THEN x[2:-2] ELSE x END) AS f
  FROM case_lines
  WHERE file_path LIKE '%.csv' AND line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''
),
parsed AS (
SELECT line_id, file_path, received_at, line_no, f,
  CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS YEAR,
  CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS AGE,
  CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS EDUC,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS ETHNIC,
  CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS RACE,
  CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS GENDER,
  CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS SPHSERVICE,
  CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS CMPSERVICE,
  CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS OPISERVICE,
  CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS RTCSERVICE,
  CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS IJSSERVICE,
  CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS INTEGER) END AS MH1,
  CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS MH2,
  CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+') THEN TRY_CAST(f[14] AS INTEGER) END AS MH3,
  CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END AS SUB,
  CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER) END AS MARSTAT,
  CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') THEN TRY_CAST(f[17] AS INTEGER) END AS SMISED,
  CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS INTEGER) END AS SAP,
  CASE WHEN regexp_full_match(f[19], '[+-]?[0-9]+') THEN TRY_CAST(f[19] AS INTEGER) END AS EMPLOY,
  CASE WHEN regexp_full_match(f[20], '[+-]?[0-9]+') THEN TRY_CAST(f[20] AS INTEGER) END AS DETNLF,
  CASE WHEN regexp_full_match(f[21], '[+-]?[0-9]+') THEN TRY_CAST(f[21] AS INTEGER) END AS VETERAN,
  CASE WHEN regexp_full_match(f[22], '[+-]?[0-9]+') THEN TRY_CAST(f[22] AS INTEGER) END AS LIVARAG,
  CASE WHEN regexp_full_match(f[23], '[+-]?[0-9]+') THEN TRY_CAST(f[23] AS INTEGER) END AS NUMMHS,
  CASE WHEN regexp_full_match(f[24], '[+-]?[0-9]+') THEN TRY_CAST(f[24] AS INTEGER) END AS TRAUSTREFLG,
  CASE WHEN regexp_full_match(f[25], '[+-]?[0-9]+') THEN TRY_CAST(f[25] AS INTEGER) END AS ANXIETYFLG,
  CASE WHEN regexp_full_match(f[26], '[+-]?[0-9]+') THEN TRY_CAST(f[26] AS INTEGER) END AS ADHDFLG,
  CASE WHEN regexp_full_match(f[27], '[+-]?[0-9]+') THEN TRY_CAST(f[27] AS INTEGER) END AS CONDUCTFLG,
  CASE WHEN regexp_full_match(f[28], '[+-]?[0-9]+') THEN TRY_CAST(f[28] AS INTEGER) END AS DELIRDEMFLG,
  CASE WHEN regexp_full_match(f[29], '[+-]?[0-9]+') THEN TRY_CAST(f[29] AS INTEGER) END AS BIPOLARFLG,
  CASE WHEN regexp_full_match(f[30], '[+-]?[0-9]+') THEN TRY_CAST(f[30] AS INTEGER) END AS DEPRESSFLG,
  CASE WHEN regexp_full_match(f[31], '[+-]?[0-9]+') THEN TRY_CAST(f[31] AS INTEGER) END AS ODDFLG,
  CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN TRY_CAST(f[32] AS INTEGER) END AS PDDFLG,
  CASE WHEN regexp_full_match(f[33], '[+-]?[0-9]+') THEN TRY_CAST(f[33] AS INTEGER) END AS PERSONFLG,
  CASE WHEN regexp_full_match(f[34], '[+-]?[0-9]+') THEN TRY_CAST(f[34] AS INTEGER) END AS SCHIZOFLG,
  CASE WHEN regexp_full_match(f[35], '[+-]?[0-9]+') THEN TRY_CAST(f[35] AS INTEGER) END AS ALCSUBFLG,
  CASE WHEN regexp_full_match(f[36], '[+-]?[0-9]+') THEN TRY_CAST(f[36] AS INTEGER) END AS OTHERDISFLG,
  CASE WHEN regexp_full_match(f[37], '[+-]?[0-9]+') THEN TRY_CAST(f[37] AS INTEGER) END AS STATEFIP,
  CASE WHEN regexp_full_match(f[38], '[+-]?[0-9]+') THEN TRY_CAST(f[38] AS INTEGER) END AS DIVISION,
  CASE WHEN regexp_full_match(f[39], '[+-]?[0-9]+') THEN TRY_CAST(f[39] AS INTEGER) END AS REGION,
  CASE WHEN regexp_full_match(f[40], '[+-]?[0-9]+') THEN TRY_CAST(f[40] AS BIGINT) END AS CASEID
FROM fields
)"""

TYPED_LANDED_ROWS_SQL = "WITH " + LANDED_FIELDS_CTE + r"""
SELECT file_path, received_at, line_no, YEAR, AGE, EDUC, ETHNIC, RACE, GENDER, SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE, MH1, MH2, MH3, SUB, MARSTAT, SMISED, SAP, EMPLOY, DETNLF, VETERAN, LIVARAG, NUMMHS, TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG, SCHIZOFLG, ALCSUBFLG, OTHERDISFLG, STATEFIP, DIVISION, REGION, CASEID
FROM parsed"""

LINE_VERDICTS_CTE = LANDED_FIELDS_CTE + r""",
verdicts AS (
  SELECT line_id, file_path, line_no, received_at,
    CASE WHEN len(f) <> 40 THEN 'field_count'
         WHEN list_aggregate(list_transform(f, lambda x: x = ''), 'bool_and') THEN 'all_empty'
         WHEN (f[1] <> '' AND YEAR IS NULL)
    OR (f[2] <> '' AND AGE IS NULL)
    OR (f[3] <> '' AND EDUC IS NULL)
    OR (f[4] <> '' AND ETHNIC IS NULL)
    OR (f[5] <> '' AND RACE IS NULL)
    OR (f[6] <> '' AND GENDER IS NULL)
    OR (f[7] <> '' AND SPHSERVICE IS NULL)
    OR (f[8] <> '' AND CMPSERVICE IS NULL)
    OR (f[9] <> '' AND OPISERVICE IS NULL)
    OR (f[10] <> '' AND RTCSERVICE IS NULL)
    OR (f[11] <> '' AND IJSSERVICE IS NULL)
    OR (f[12] <> '' AND MH1 IS NULL)
    OR (f[13] <> '' AND MH2 IS NULL)
    OR (f[14] <> '' AND MH3 IS NULL)
    OR (f[15] <> '' AND SUB IS NULL)
    OR (f[16] <> '' AND MARSTAT IS NULL)
    OR (f[17] <> '' AND SMISED IS NULL)
    OR (f[18] <> '' AND SAP IS NULL)
    OR (f[19] <> '' AND EMPLOY IS NULL)
    OR (f[20] <> '' AND DETNLF IS NULL)
    OR (f[21] <> '' AND VETERAN IS NULL)
    OR (f[22] <> '' AND LIVARAG IS NULL)
    OR (f[23] <> '' AND NUMMHS IS NULL)
    OR (f[24] <> '' AND TRAUSTREFLG IS NULL)
    OR (f[25] <> '' AND ANXIETYFLG IS NULL)
    OR (f[26] <> '' AND ADHDFLG IS NULL)
    OR (f[27] <> '' AND CONDUCTFLG IS NULL)
    OR (f[28] <> '' AND DELIRDEMFLG IS NULL)
    OR (f[29] <> '' AND BIPOLARFLG IS NULL)
    OR (f[30] <> '' AND DEPRESSFLG IS NULL)
    OR (f[31] <> '' AND ODDFLG IS NULL)
    OR (f[32] <> '' AND PDDFLG IS NULL)
    OR (f[33] <> '' AND PERSONFLG IS NULL)
    OR (f[34] <> '' AND SCHIZOFLG IS NULL)
    OR (f[35] <> '' AND ALCSUBFLG IS NULL)
    OR (f[36] <> '' AND OTHERDISFLG IS NULL)
    OR (f[37] <> '' AND STATEFIP IS NULL)
    OR (f[38] <> '' AND DIVISION IS NULL)
    OR (f[39] <> '' AND REGION IS NULL)
    OR (f[40] <> '' AND CASEID IS NULL) THEN 'bad_value' END AS reason
  FROM parsed
)"""

QUARANTINED_LINES_SQL = "WITH " + LINE_VERDICTS_CTE + r"""
SELECT line_id, file_path, line_no, received_at, reason FROM verdicts WHERE reason IS NOT NULL"""

DELIVERY_REPORT_SQL = "WITH " + LINE_VERDICTS_CTE + r""",
header AS (SELECT string_agg(column_name, ',' ORDER BY position) AS h
           FROM layer_fields WHERE layer = 'bronze'),
lines AS (
  SELECT c.file_path, c.received_at, c.line_no, c.line, v.line_id IS NOT NULL AS is_data,
         v.reason
  FROM case_lines c LEFT JOIN (SELECT p.line_id, v.reason FROM parsed p
                               JOIN verdicts v USING (line_id)) v USING (line_id)),
g AS (
  SELECT file_path, received_at, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE is_data) AS data_lines,
    COUNT(*) FILTER (WHERE is_data AND reason IS NOT NULL) AS bad_lines,
    COALESCE(BOOL_OR(line_no = 1 AND regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
                     = (SELECT h FROM header)), false) AS header_ok
  FROM lines GROUP BY file_path, received_at)
SELECT file_path, received_at, file_path LIKE '%.csv' AS is_csv, lines,
  CASE WHEN file_path LIKE '%.csv' THEN data_lines END AS data_lines,
  CASE WHEN file_path LIKE '%.csv' THEN bad_lines END AS bad_lines,
  CASE WHEN file_path LIKE '%.csv' THEN header_ok END AS header_ok,
  TRY_CAST(NULLIF(regexp_extract(file_path, 'landing/(\d{4})/', 1), '') AS INTEGER) AS data_year,
  received_at >= make_timestamptz(
    TRY_CAST(NULLIF(regexp_extract(file_path, 'landing/(\d{4})/', 1), '') AS INTEGER) + 2,
    1, 1, 0, 0, 0, 'UTC') AS late
FROM g"""

REDELIVERY_CHANGES_SQL = r"""
WITH d AS (SELECT DISTINCT file_path, received_at FROM case_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC) AS rk,
             COUNT(*) OVER (PARTITION BY file_path) AS n,
             MIN(received_at) OVER (PARTITION BY file_path) AS first_received,
             MAX(received_at) OVER (PARTITION BY file_path) AS last_received FROM d),
new AS (SELECT c.file_path, c.line_no, c.line FROM case_lines c JOIN r
        ON c.file_path = r.file_path AND c.received_at = r.received_at WHERE r.rk = 1 AND r.n >= 2),
old AS (SELECT c.file_path, c.line_no, c.line FROM case_lines c JOIN r
        ON c.file_path = r.file_path AND c.received_at = r.received_at WHERE r.rk = 2),
ch AS (SELECT COALESCE(new.file_path, old.file_path) AS fp, COUNT(*) AS c
       FROM new FULL JOIN old ON new.file_path = old.file_path AND new.line_no = old.line_no
       WHERE new.line IS DISTINCT FROM old.line GROUP BY 1)
SELECT r.file_path, r.n AS deliveries, r.first_received, r.last_received,
  COALESCE(ch.c, 0) AS changed_lines, COALESCE(ch.c, 0) = 0 AS identical
FROM r LEFT JOIN ch ON ch.fp = r.file_path WHERE r.rk = 1 AND r.n >= 2
"""

LATEST_DELIVERY_ROWS_SQL = "WITH " + LANDED_FIELDS_CTE + r""",
latest AS (SELECT file_path, MAX(received_at) AS received_at FROM case_lines GROUP BY file_path)
SELECT DISTINCT YEAR, AGE, EDUC, ETHNIC, RACE, GENDER, SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE, MH1, MH2, MH3, SUB, MARSTAT, SMISED, SAP, EMPLOY, DETNLF, VETERAN, LIVARAG, NUMMHS, TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG, SCHIZOFLG, ALCSUBFLG, OTHERDISFLG, STATEFIP, DIVISION, REGION, CASEID
FROM parsed JOIN latest USING (file_path, received_at)
WHERE COALESCE(YEAR, AGE, EDUC, ETHNIC, RACE, GENDER, SPHSERVICE, CMPSERVICE, OPISERVICE, RTCSERVICE, IJSSERVICE, MH1, MH2, MH3, SUB, MARSTAT, SMISED, SAP, EMPLOY, DETNLF, VETERAN, LIVARAG, NUMMHS, TRAUSTREFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG, SCHIZOFLG, ALCSUBFLG, OTHERDISFLG, STATEFIP, DIVISION, REGION, CASEID) IS NOT NULL"""

LATE_DELIVERY_IMPACT_SQL = "WITH " + LANDED_FIELDS_CTE + r""",
latest AS (SELECT file_path, MAX(received_at) AS received_at FROM case_lines GROUP BY file_path),
r AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(file_path, 'landing/(\d{4})/', 1), '') AS INTEGER) AS data_year,
         STATEFIP, CASEID, received_at
  FROM parsed JOIN latest USING (file_path, received_at)
  WHERE COALESCE(YEAR, AGE, EDUC, ETHNIC, RACE, GENDER, SPHSERVICE, CMPSERVICE, OPISERVICE,
                 RTCSERVICE, IJSSERVICE, MH1, MH2, MH3, SUB, MARSTAT, SMISED, SAP, EMPLOY,
                 DETNLF, VETERAN, LIVARAG, NUMMHS, TRAUSTREFLG, ANXIETYFLG, ADHDFLG,
                 CONDUCTFLG, DELIRDEMFLG, BIPOLARFLG, DEPRESSFLG, ODDFLG, PDDFLG, PERSONFLG,
                 SCHIZOFLG, ALCSUBFLG, OTHERDISFLG, STATEFIP, DIVISION, REGION, CASEID) IS NOT NULL),
t AS (SELECT *, COALESCE(received_at >= make_timestamptz(data_year + 2, 1, 1, 0, 0, 0, 'UTC'),
                         false) AS late FROM r)
SELECT data_year, STATEFIP, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
  COUNT(DISTINCT CASEID) AS clients,
  COUNT(DISTINCT CASE WHEN NOT late THEN CASEID END) AS on_time_clients
FROM t GROUP BY data_year, STATEFIP"""
