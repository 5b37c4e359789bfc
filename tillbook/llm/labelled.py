"""Bounded samples of labelled texts, and a small logistic regression that turns features into scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_BYTES = 50_000


def fold(id_col: str, folds: int) -> Column:
    """The fold of an id: the CRC-32 of its decimal text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int], folds: int, held_out: int) -> dict[int, list[str]]:
    """Up to ``most[v]`` texts of each label value v, in a fixed random order, from all folds but one.

    Only texts of up to 50,000 bytes are drawn, so the sample fits the driver at any table size.
    """
    known = labels.where(fold("doc_id", folds) != held_out).select(F.col("doc_id").alias("labelled_id"), label)
    texts = docs.where(F.octet_length("text") <= LONGEST_BYTES).select("doc_id", "text")
    drawn = {}
    for value, count in most.items():
        order = F.xxhash64(F.lit(11), F.col("labelled_id"))
        chosen = known.where(F.col(label) == value).distinct().orderBy(order, "labelled_id").limit(count)
        rows = chosen.join(texts, F.col("labelled_id") == F.col("doc_id")).select("doc_id", "text").collect()
        drawn[value] = [r.text for r in sorted(rows, key=lambda r: (r.doc_id * 2654435761 % 2**32, r.text))]
    return drawn


@dataclass
class Logistic:
    """Probability of label 1 from standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, ridge: float = 0.3) -> Logistic:
        mean, spread = features.mean(0), features.std(0)
        spread = np.where(spread > 1e-9, spread, np.inf)  # a constant feature says nothing
        inputs = np.column_stack([(features - mean) / spread, np.ones(len(features))])
        weights = np.zeros(inputs.shape[1])
        penalty = np.full(len(weights), ridge)
        penalty[-1] = 1e-3
        for _ in range(40):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (chance - labels) + penalty * weights
            bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(penalty)
            weights = weights - np.linalg.solve(bend, slope)
        return cls(mean, spread, weights)

    def score(self, features: np.ndarray) -> np.ndarray:
        inputs = (np.asarray(features, float) - self.mean) / self.spread
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights[:-1] + self.weights[-1], -30, 30)))
