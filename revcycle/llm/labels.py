"""Labelled documents for training, and the logistic regression that two operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(folds: int = FOLDS):
    """True for documents that no model may learn from: the CRC-32 of the id as text is divisible by `folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def training_rows(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, text, label) of up to `limit` labelled documents outside the held-out fold.

    Rows are taken in the order of a hash of the id, so the choice depends on no
    other column and stays the same from run to run.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("double").alias("label"))
    chosen = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_logistic(features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights, the intercept last, by Newton's method; `ridge` pulls them towards `prior`."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = prior.astype(float).copy()
    pull = np.full(len(weights), ridge)
    pull[-1] = 1e-3
    for _ in range(30):
        chance = probability(x @ weights)
        slope = x.T @ (chance - labels) + pull * (weights - prior)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(pull)
        step = np.linalg.solve(curve, slope)
        weights -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))
