"""Gold marts: one row per silver row, projected and derived per subject.

Each builder takes decoded (silver) rows and returns a DataFrame; writing is
left to :mod:`caseflow.sources.layers`. None of them filters or groups.
``by`` names columns (such as ``split``) that are carried through, and over
which :func:`outcomes` scales age separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.transforms import binary_indicator, min_max_normalize, sum_columns
from caseflow.schema import SERVICE_COLUMNS
from caseflow.sources.contracts import Codebook

# Gold table names, in the order the layer is built.
DEMOGRAPHICS = "patient_demographics"
DIAGNOSIS = "mental_health_diagnosis"
SERVICES = "service_utilization"
OUTCOMES = "outcome_and_label"
GOLD_TABLES: tuple[str, ...] = (DEMOGRAPHICS, DIAGNOSIS, SERVICES, OUTCOMES)

# Column lists of the marts.
DEMOGRAPHICS_COLUMNS = ("CASEID", "AGE", "GENDER", "RACE", "ETHNIC", "MARSTAT", "EDUC",
                        "VETERAN", "STATEFIP", "REGION", "DIVISION")
DIAGNOSIS_COLUMNS = ("CASEID", "MH1", "MH2", "MH3", "NUMMHS", "SCHIZOFLG", "DEPRESSFLG",
                     "BIPOLARFLG", "ANXIETYFLG", "ADHDFLG", "CONDUCTFLG", "ODDFLG",
                     "DELIRDEMFLG", "PERSONFLG", "PDDFLG", "TRAUSTREFLG", "OTHERDISFLG")
SERVICE_MART_COLUMNS = ("CASEID", "CMPSERVICE", "IJSSERVICE", "OPISERVICE", "RTCSERVICE",
                        "SPHSERVICE")
OUTCOME_COLUMNS = ("CASEID", "EMPLOY", "LIVARAG", "DETNLF", "SMISED", "VETERAN", "AGE")

# Labels that encode to 0 in the demographics mart.
GENDER_ZERO_LABEL = "Female"
VETERAN_ZERO_LABEL = "No"


def demographics(silver: DataFrame, codebook: Codebook, by: Sequence[str] = ()) -> DataFrame:
    """Profile per record; GENDER 0 for 'Female' (decoded), VETERAN 0 where
    its code's label is 'No', both 1 otherwise, NULL included."""
    types = {f.name: f.dataType for f in silver.schema.fields}
    exprs = []
    for c in DEMOGRAPHICS_COLUMNS:
        if c == "GENDER":
            exprs.append(binary_indicator(c, GENDER_ZERO_LABEL, codebook, types[c]).alias(c))
        elif c == "VETERAN":
            exprs.append(binary_indicator(c, VETERAN_ZERO_LABEL, codebook, types[c]).alias(c))
        else:
            exprs.append(F.col(c))
    return silver.select(*exprs, *by)


def diagnosis(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Diagnoses, their count and twelve disorder flags (ALCSUBFLG left out)."""
    return silver.select(*DIAGNOSIS_COLUMNS, *by)


def service_utilization(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The five service columns and TOTAL_SERVICES, their raw sum."""
    total = sum_columns(list(SERVICE_COLUMNS)).cast("int").alias("TOTAL_SERVICES")
    return silver.select(*SERVICE_MART_COLUMNS, total, *by)


def outcomes(silver: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Outcome columns plus AGE_NORMALIZED, scaled within each group of ``by``
    (few groups, such as splits; the whole frame when ``by`` is empty)."""
    projected = silver.select(*OUTCOME_COLUMNS, *by)
    return min_max_normalize(projected, "AGE", "AGE_NORMALIZED", by=list(by) or None, few_groups=True)


def build(table: str, silver: DataFrame, codebook: Codebook,
          by: Sequence[str] = ()) -> DataFrame:
    """One gold table by name."""
    if table == DEMOGRAPHICS:
        return demographics(silver, codebook, by)
    if table == DIAGNOSIS:
        return diagnosis(silver, by)
    if table == SERVICES:
        return service_utilization(silver, by)
    if table == OUTCOMES:
        return outcomes(silver, by)
    raise ValueError(f"unknown gold table {table!r}; expected one of {GOLD_TABLES}")


def column_order(table: str) -> list[str]:
    """Column names of a gold table, in order (without carried columns)."""
    if table == DEMOGRAPHICS:
        return list(DEMOGRAPHICS_COLUMNS)
    if table == DIAGNOSIS:
        return list(DIAGNOSIS_COLUMNS)
    if table == SERVICES:
        return [*SERVICE_MART_COLUMNS, "TOTAL_SERVICES"]
    if table == OUTCOMES:
        return [*OUTCOME_COLUMNS, "AGE_NORMALIZED"]
    raise ValueError(f"unknown gold table {table!r}; expected one of {GOLD_TABLES}")
