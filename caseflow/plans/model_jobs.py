"""Outcome model: predict serious mental illness / emotional disturbance
status from the demographics and diagnosis marts.

The label is SMISED codes 1 or 2 (SMI or SED) against code 3 (neither);
missing and unknown codes are left out. Features are the demographics mart
(age group, education, the 0/1 gender and veteran indicators, one-hot race,
ethnicity and marital status) and the diagnosis mart (diagnosis count and the
twelve flags). Both marts are built from the same silver rows side by side,
so no join on the (non-unique) client id is needed.

Training uses Spark ML's distributed logistic regression on the training
split; the result reports area under the ROC curve, accuracy and row counts
for every split, so over-fitting shows as a gap between training and the
held-out splits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import marts
from caseflow.operators.sampling import TESTING, TRAINING, VALIDATION
from caseflow.plans.inputs import Inputs
from caseflow.session import shared_dir

NUMERIC_FEATURES = ("AGE", "EDUC", "GENDER", "VETERAN", "NUMMHS", "SCHIZOFLG", "DEPRESSFLG",
                    "BIPOLARFLG", "ANXIETYFLG", "ADHDFLG", "CONDUCTFLG", "ODDFLG",
                    "DELIRDEMFLG", "PERSONFLG", "PDDFLG", "TRAUSTREFLG", "OTHERDISFLG")
CATEGORICAL_FEATURES = ("RACE", "ETHNIC", "MARSTAT")
MODEL_RESULT_SCHEMA = "split string, rows long, positives long, auc double, accuracy double"


def model_frame(silver: DataFrame, codebook) -> DataFrame:
    """Label and mart features per silver row (rows without a label dropped)."""
    diagnosis = [c for c in marts.DIAGNOSIS_COLUMNS if c not in ("CASEID", "MH1", "MH2", "MH3")]
    demo = marts.demographics(silver, codebook, by=["SMISED", "split", *diagnosis])
    label = (F.when(F.col("SMISED").isin(1, 2), 1.0)
             .when(F.col("SMISED") == 3, 0.0))
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    categorical = [F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in CATEGORICAL_FEATURES]
    return (demo.select(label.alias("label"), "split", *numeric, *categorical)
            .where(F.col("label").isNotNull()))


def build_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed,
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=list(NUMERIC_FEATURES) + encoded, outputCol="features"),
        LogisticRegression(maxIter=25, regParam=0.01, elasticNetParam=0.0),
    ])


def evaluate(model, frame: DataFrame, spark: SparkSession) -> DataFrame:
    """AUC, accuracy, rows and positives per split."""
    scored = model.transform(frame)
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    rows = []
    counts = {r["split"]: r for r in scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").cast("long").alias("positives"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    ).collect()}
    for split in (TRAINING, TESTING, VALIDATION):
        if split not in counts:
            continue
        part = scored.where(F.col("split") == split)
        positives = counts[split]["positives"] or 0
        auc = (evaluator.evaluate(part)
               if 0 < positives < counts[split]["rows"] else None)
        rows.append((split, counts[split]["rows"], positives, auc, counts[split]["accuracy"]))
    return spark.createDataFrame(rows, MODEL_RESULT_SCHEMA)


def outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on the training split of silver and report metrics per split."""
    src = Inputs(spark, root)
    # The frame is read by every training iteration and every evaluation:
    # materialise it once in the shared checkpoint folder.
    shared_dir(spark)
    shared = model_frame(src.silver(), src.codebook).checkpoint(eager=True)
    model = build_pipeline().fit(shared.where(F.col("split") == TRAINING))
    return evaluate(model, shared, spark)
