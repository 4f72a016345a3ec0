"""Denial propensity: the chance that a claim line is denied, learned from the fact.

A logistic regression (Spark ML) over hashed categorical features (procedure
and diagnosis codes, provider specialty, payer, product type, claim type,
place of service, coverage flag) and numeric ones (units, billed amount).
It trains on lines served before a cut-off date and scores every line, so
the later lines, and those without a service date, are an honest hold-out.  Feature hashing keeps the model
size fixed however many codes appear; training is distributed by Spark ML.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.measures import denied_by_status_or_code

CATEGORICAL = ("cpt_code", "icd_code", "provider_specialty", "payer_id", "product_type", "claim_type",
               "pos_code", "in_coverage")
NUMERIC = ("units", "billed")
CUTOFF = _dt.date(2024, 7, 1)


def denial_features(fact: DataFrame) -> DataFrame:
    """Model input per line: label (denied by status or code), features, split by service date."""
    return fact.select(
        "claim_id", "line_num", "service_from",
        *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c) for c in CATEGORICAL if c != "in_coverage"],
        F.col("in_coverage_at_service").cast("string").alias("in_coverage"),
        F.coalesce(F.col("units").cast("double"), F.lit(0.0)).alias("units"),
        F.log1p(F.greatest(F.coalesce(F.col("billed_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("billed"),
        denied_by_status_or_code().cast("double").alias("label"))


def denial_propensity_model(fact: DataFrame, cutoff: _dt.date = CUTOFF, num_features: int = 1 << 14,
                            max_iter: int = 30) -> DataFrame:
    """Train on lines served before ``cutoff`` and score all lines.

    Returns claim_id, line_num, service_from, split ('train' or 'holdout'),
    denied (0/1) and denial_probability.
    """
    data = denial_features(fact).withColumn(
        "split", F.when(F.to_date("service_from") < F.lit(cutoff), "train").otherwise("holdout"))
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, *NUMERIC], outputCol="features", numFeatures=num_features,
                           categoricalCols=list(CATEGORICAL))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01)
    model = Pipeline(stages=[hasher, lr]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select("claim_id", "line_num", "service_from", "split", F.col("label").cast("int").alias("denied"),
                         vector_to_array("probability")[1].alias("denial_probability"))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the hold-out lines."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="denial_probability", labelCol="denied",
                                       metricName="areaUnderROC")
    held = scored.where(F.col("split") == "holdout").select(
        F.col("denial_probability"), F.col("denied").cast("double").alias("denied"))
    return ev.evaluate(held)
