"""Labelled training samples and the small logistic model that turns evidence into a probability."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, folds: int) -> Column:
    """crc32 of the document id's text, modulo ``folds``: a split that every run repeats."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents, drawn by a hash of the id.

    Rows with a NULL id or label are left out; a document labelled twice takes
    the smaller label. The drawn ids are bounded by ``most``, so they are sent to
    the documents instead of moving the documents' texts.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    drawn = known.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float = 1.0, counts: np.ndarray | None = None) -> np.ndarray:
    """Weights (the last is the intercept) of a logistic regression drawn towards ``prior``.

    Newton's method with a ridge penalty on the distance from ``prior``; without
    rows the prior is returned. The intercept is penalised only slightly. ``counts``
    says how often each row occurs (once without it).
    """
    x = np.c_[x, np.ones(len(x))].astype(float)
    n = np.ones(len(x)) if counts is None else counts.astype(float)
    penalty = np.full(x.shape[1], strength)
    penalty[-1] = 1e-3
    w = prior.astype(float).copy()
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (n * (p - y)) + penalty * (w - prior)
        step = np.linalg.solve((x.T * (n * (p * (1 - p) + 1e-6))) @ x + np.diag(penalty), gradient)
        w -= step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w
