"""Labelled samples to learn from, and what the classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: every fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[str], np.ndarray, list[str | None]]:
    """Whole texts, labels and languages of up to `most` documents per label value, chosen by a hash of their id.

    Only documents outside the held-out part are drawn. `docs` has doc_id, text
    and lang, `labels` doc_id and `label`; unlabelled rows and null texts are left out.
    Of an id that is there several times, one row counts. No labelled rows give empty lists.
    """
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min(F.col(label).cast("int")).alias("label"))
    order = F.xxhash64("doc_id", F.lit(label))
    drawn = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(most) for value in (0, 1)]
    # at most 2 * most rows of two numbers
    drawn = F.broadcast(drawn[0].union(drawn[1]).dropDuplicates(["doc_id"]))
    rows = docs.join(drawn, "doc_id").where(F.col("text").isNotNull())
    rows = rows.groupBy("doc_id").agg(F.min(F.struct("text", "lang", "label")).alias("row")).select("doc_id", "row.*").toPandas()
    rows = rows.sort_values("doc_id")
    return rows.text.tolist(), rows.label.to_numpy("float64"), rows.lang.tolist()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Adam:
    """Adam steps on a dictionary of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self._weights, self._rate, self._steps = weights, rate, 0
        self._mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self._square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            mean, square = self._mean[name], self._square[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            scale = np.sqrt(square / (1 - 0.999**self._steps)) + 1e-8
            self._weights[name] -= self._rate * mean / (1 - 0.9**self._steps) / scale
