"""Bounded samples of labelled documents, and a small classifier fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on, about.
MOST_LABELLED = 40_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column | None = None, most: int = MOST_LABELLED) -> DataFrame:
    """About ``most`` documents with a label, or all if there are fewer: doc_id, text, label (0 or 1), fold (0 to 3).

    A hash of the id decides, so reruns agree, and the ids are few enough to be
    sent to every machine. ``allowed`` limits which ids may be used.
    Of equal texts one counts; null labels and null texts don't.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    if allowed is not None:
        known = known.where(allowed)
    share = most / max(most, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["doc_id"])
    return (
        docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
        .withColumn("_same", F.sha1("text")).dropDuplicates(["_same"])
        .select("doc_id", "text", "label", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)).alias("fold"))
    )


def fit_logistic(features: np.ndarray, label: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant first; zeros without rows."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (label - chance) - penalty @ weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + penalty
        step = np.linalg.solve(bend + 1e-9 * np.eye(len(bend)), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights
