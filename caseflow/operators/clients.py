"""One record and one profile per client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators import marts
from caseflow.operators.transforms import min_max_normalize, sum_columns
from caseflow.schema import MISSING_CODE, SERVICE_COLUMNS
from caseflow.sources.contracts import Codebook

#: Stands for NULL where records are compared. It is above every integer code.
_LAST = 1 << 40


def latest_records(records: DataFrame) -> DataFrame:
    """One whole record for each CASEID, and ``records``, how many the client has.

    The record of the latest YEAR is kept (NULL is earliest); of several, the one with the fewest columns that are
    NULL or -9; of these, the smallest, column by column, NULL last. Records without CASEID are left out.

    The choice is a minimum, so a client with very many records is reduced in every task before the shuffle."""
    values = [f for f in records.schema.fields if f.name != "CASEID"]
    gaps = sum((F.col(f.name).isNull() | (F.col(f.name) == MISSING_CODE)).cast("int") for f in values)
    rank = F.struct(F.coalesce(-F.col("YEAR").cast("bigint"), F.lit(_LAST)).alias("_age"), gaps.alias("_gaps"),
                    *(F.coalesce(F.col(f.name).cast("bigint"), F.lit(_LAST)).alias(f.name) for f in values))
    best = records.where("CASEID is not null").groupBy("CASEID").agg(F.count(F.lit(1)).alias("records"), F.min(rank).alias("best"))
    return best.select(*("CASEID" if c == "CASEID" else F.nullif(F.col("best")[c], F.lit(_LAST)).cast(records.schema[c].dataType).alias(c)
                         for c in records.columns), "records")


def client_profiles(silver: DataFrame, codebook: Codebook) -> DataFrame:
    """The columns of all four marts side by side, each name once, for decoded records of one per client.

    VETERAN is the 0/1 indicator of the demographics mart. All values of a row come from one record, without a join."""
    rows = min_max_normalize(silver, "AGE", "AGE_NORMALIZED").withColumn("TOTAL_SERVICES", sum_columns(list(SERVICE_COLUMNS)).cast("int"))
    names = list(dict.fromkeys(c for table in marts.GOLD_TABLES for c in marts.column_order(table)))
    others = [c for c in names if c not in marts.DEMOGRAPHICS_COLUMNS]
    return marts.demographics(rows, codebook, ["records", *others]).select("CASEID", "records", *names[1:])
