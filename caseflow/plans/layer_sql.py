"""SQL over layers that earlier runs have written. Nothing is built here."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.marts import DIAGNOSIS, GOLD_TABLES, SERVICES
from caseflow.schema import SPLITS
from caseflow.sources.layers import BRONZE, GOLD, SILVER, SPLIT, exists, layer_path

DATASETS = (BRONZE, SILVER, *GOLD_TABLES)

#: For each of twelve disorders and five services: clients with the disorder, and how many of them
#: use the service, be it in the same record or another.
SERVICE_USE_BY_DISORDER_SQL = """
WITH disorders AS (
  SELECT DISTINCT disorder, CASEID, flag = 1 AS has
  FROM mental_health_diagnosis UNPIVOT INCLUDE NULLS (flag FOR disorder IN (
    SCHIZOFLG, DEPRESSFLG, BIPOLARFLG, ANXIETYFLG, ADHDFLG, CONDUCTFLG, ODDFLG, DELIRDEMFLG, PERSONFLG,
    PDDFLG, TRAUSTREFLG, OTHERDISFLG))),
services AS (
  SELECT DISTINCT service, CASEID
  FROM service_utilization UNPIVOT (used FOR service IN (
    CMPSERVICE, IJSSERVICE, OPISERVICE, RTCSERVICE, SPHSERVICE)) WHERE used = 1),
clients AS (
  SELECT disorder, count(DISTINCT CASEID) AS clients FROM disorders WHERE has GROUP BY disorder),
users AS (
  SELECT disorder, service, count(*) AS users
  FROM disorders JOIN services USING (CASEID) WHERE has GROUP BY disorder, service),
pairs AS (
  SELECT explode(array('SCHIZOFLG', 'DEPRESSFLG', 'BIPOLARFLG', 'ANXIETYFLG', 'ADHDFLG', 'CONDUCTFLG', 'ODDFLG',
                       'DELIRDEMFLG', 'PERSONFLG', 'PDDFLG', 'TRAUSTREFLG', 'OTHERDISFLG')) AS disorder,
         array('CMPSERVICE', 'IJSSERVICE', 'OPISERVICE', 'RTCSERVICE', 'SPHSERVICE') AS services)
SELECT disorder, service, coalesce(clients, 0) AS clients, coalesce(users, 0) AS users,
       CASE WHEN clients > 0 THEN coalesce(users, 0) / clients END AS rate
FROM (SELECT disorder, explode(services) AS service FROM pairs)
LEFT JOIN clients USING (disorder) LEFT JOIN users USING (disorder, service)
"""


def open_dataset(spark: SparkSession, layers: str, name: str, split: str | None = None) -> DataFrame:
    """A written dataset: ``bronze``, ``silver`` or a gold table, all splits or one.

    Fails, naming it, if there is no such dataset, or no run has written it."""
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; known: {', '.join(DATASETS)}")
    if split is not None and (split not in SPLITS or name == BRONZE):
        raise ValueError(f"dataset {name!r} has no split {split!r}; known: {', '.join(SPLITS)}")
    path = layer_path(layers, GOLD, name) if name in GOLD_TABLES else layer_path(layers, name)
    # Layers that are updated part by part are complete once a run has noted its deliveries.
    if not exists(spark, f"{path}/_SUCCESS") and not exists(spark, f"{layers}/applied/_SUCCESS"):
        raise FileNotFoundError(f"dataset {name!r} is not written under {layers}")
    df = spark.read.parquet(path)
    return df if split is None else df.where(F.col(SPLIT) == split)


def sql_on_layers(spark: SparkSession, layers: str, sql: str, datasets: Sequence[str],
                  split: str | None = None) -> DataFrame:
    """Run SQL on written datasets, each a view under its name; one that is opened alone is also called ``table``."""
    for name in datasets:
        df = open_dataset(spark, layers, name, split)
        df.createOrReplaceTempView(name)
        if len(datasets) == 1:
            df.createOrReplaceTempView("table")
    return spark.sql(sql)


def service_use_by_disorder(spark: SparkSession, layers: str) -> DataFrame:
    """Which services clients with each disorder use, from the written gold tables."""
    return sql_on_layers(spark, layers, SERVICE_USE_BY_DISORDER_SQL, (DIAGNOSIS, SERVICES))
