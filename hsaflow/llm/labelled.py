"""Small classifiers for documents, fitted on a bounded sample of labelled rows.

A fifth of all documents, chosen by a checksum of their id, is never learned
from, so that every model can be measured on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from learning; one without an id always is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_documents(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """The texts of at most `limit` labelled documents with their ``label`` (0 or 1), chosen by a hash of the id.

    An id labelled several times counts once, with its largest label; ids that
    several documents share give one row each.
    """
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).groupBy("doc_id")
              .agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, safe for large values."""
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_logistic(features: np.ndarray, label: np.ndarray, decay: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by accelerated gradient steps over all rows."""
    weights, bias = np.zeros(features.shape[1], np.float32), 0.0
    if not len(label):
        return weights, bias
    before, before_bias = weights, bias
    rate = 4.0 / (float(np.einsum("ij,ij->", features, features)) / len(label) + 1)
    for step in range(steps):
        ahead = step / (step + 3)
        look, look_bias = weights + ahead * (weights - before), bias + ahead * (bias - before_bias)
        error = (sigmoid(features @ look + look_bias) - label).astype(np.float32)
        before, before_bias = weights, bias
        weights = look - rate * (features.T @ error / len(label) + decay * look)
        bias = look_bias - rate * float(error.mean())
    return weights, bias


def calibrated(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn a raw score into a probability (Platt scaling)."""
    if len(set(label.tolist())) < 2:
        return 1.0, 0.0
    centre, spread = float(score.mean()), float(score.std()) + 1e-9
    slope, bias = fit_logistic(((score - centre) / spread)[:, None].astype(np.float32), label, 1e-4, 500)
    return float(slope[0]) / spread, bias - float(slope[0]) * centre / spread
