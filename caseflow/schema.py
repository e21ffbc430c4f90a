"""Column groups of the case-record table.

The authoritative layer contracts live in the ``layer_fields`` table and are
loaded with :func:`caseflow.sources.contracts.load_contract`; the names below
are the bronze column order that the contracts describe, grouped by meaning so
that operators can address "the service columns" or "the diagnosis flags".
"""

from __future__ import annotations

# The 40 bronze columns, in contract order.
BRONZE_COLUMNS: tuple[str, ...] = (
    "YEAR", "AGE", "EDUC", "ETHNIC", "RACE", "GENDER",
    "SPHSERVICE", "CMPSERVICE", "OPISERVICE", "RTCSERVICE", "IJSSERVICE",
    "MH1", "MH2", "MH3", "SUB",
    "MARSTAT", "SMISED", "SAP", "EMPLOY", "DETNLF", "VETERAN", "LIVARAG", "NUMMHS",
    "TRAUSTREFLG", "ANXIETYFLG", "ADHDFLG", "CONDUCTFLG", "DELIRDEMFLG", "BIPOLARFLG",
    "DEPRESSFLG", "ODDFLG", "PDDFLG", "PERSONFLG", "SCHIZOFLG", "ALCSUBFLG", "OTHERDISFLG",
    "STATEFIP", "DIVISION", "REGION", "CASEID",
)

# Columns decoded to labels in silver; also the stratification key, in the
# order GENDER, RACE, ETHNIC, MARSTAT, EMPLOY.
STRATA_COLUMNS: tuple[str, ...] = ("GENDER", "RACE", "ETHNIC", "MARSTAT", "EMPLOY")

# Decoded columns in bronze order (the order decode_codes reports them).
DECODED_COLUMNS: tuple[str, ...] = ("ETHNIC", "RACE", "GENDER", "MARSTAT", "EMPLOY")

# Service-use columns in bronze order.
SERVICE_COLUMNS: tuple[str, ...] = (
    "SPHSERVICE", "CMPSERVICE", "OPISERVICE", "RTCSERVICE", "IJSSERVICE",
)

# The 13 diagnosis flags, in bronze order.
FLAG_COLUMNS: tuple[str, ...] = (
    "TRAUSTREFLG", "ANXIETYFLG", "ADHDFLG", "CONDUCTFLG", "DELIRDEMFLG", "BIPOLARFLG",
    "DEPRESSFLG", "ODDFLG", "PDDFLG", "PERSONFLG", "SCHIZOFLG", "ALCSUBFLG", "OTHERDISFLG",
)

# Diagnosis slots.
DIAGNOSIS_COLUMNS: tuple[str, ...] = ("MH1", "MH2", "MH3")

# The value every coded column uses for "missing or not collected".
MISSING_CODE = -9

# Split names and their shares under the default fractions (0.8 pool, of which
# 0.1 validation): training 0.72, testing 0.20, validation 0.08.
SPLITS: tuple[str, ...] = ("training", "testing", "validation")
