"""Bounded, balanced samples of labelled rows, and calibration of classifier scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(id_col: Column) -> Column:
    """Fold 0 to 4 of a row by the CRC-32 of its id as text; fold 0 is held out of all training."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % FOLDS


def sample_by_label(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of their id; all rows of a rarer label.

    The expected size is bounded whatever the size of ``rows``.  The choice
    doesn't depend on partitioning, so a lost task chooses the same rows again.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return rows
    share = F.coalesce(*[
        F.when(F.col(label_col) == F.lit(label), F.lit(min(1.0, per_label / count)))
        for label, count in counts.items() if label is not None
    ], F.lit(0.0))
    return rows.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))


def temperature(logits: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> float:
    """The factor on the logits under which the true labels of held-back rows are most likely.

    With ``counts``, each line stands for that many rows.
    """
    factors = np.geomspace(0.05, 20, 60)
    if not len(labels):
        return 1.0
    loss = [-np.average(log_softmax(logits * f)[np.arange(len(labels)), labels], weights=counts) for f in factors]
    return float(factors[int(np.argmin(loss))])


def log_softmax(logits: np.ndarray) -> np.ndarray:
    top = logits.max(axis=1, keepdims=True)
    return logits - top - np.log(np.exp(logits - top).sum(axis=1, keepdims=True))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
