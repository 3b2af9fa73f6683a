"""Shared classifier utilities: bounded sampling of labelled documents and logistic loss minimization."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import sql, vectors
from tamiz.runtime import materialize_lookup, union_all

# Maximum number of labelled documents per class used to fit a classifier.
ROWS_PER_CLASS = 20_000


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) row per document.

    Drops null ids, labels other than 0 and 1, and documents with conflicting labels.
    """
    valid_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
    valid_labels = valid_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *sql.columns(label="IF(min(label) = max(label), min(label), NULL)")
    )
    return doc_labels.where("label IS NOT NULL")


def sample_labels(labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """Sample up to `rows_per_class` rows per class (0 and 1) from the full output of `clean_labels`, by id hash."""
    cleaned_labels = clean_labels(labels)
    ordered_classes = (
        cleaned_labels.where(f"label = {label}").orderBy(F.xxhash64("doc_id"), "doc_id")
        for label in (0, 1)
    )
    return materialize_lookup(
        union_all(rows.limit(rows_per_class) for rows in ordered_classes)
    )


def minimize_logistic_loss(rows: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Find the w that minimizes sum(log(1 + exp(-row . w))) + l2_penalty / 2 * |w|^2, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(rows @ weights)).sum()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(rows.shape[1])
    for _ in range(100):
        error_probs = vectors.sigmoid(-(rows @ weights))
        gradient = l2_penalty * weights - error_probs @ rows
        hessian = (
            rows.T * (error_probs * (1 - error_probs))
        ) @ rows + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
