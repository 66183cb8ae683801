"""A quality classifier that weighs a document's passages.

Only whole documents have labels, yet a document is often spoilt in parts. So
each passage is encoded on its own, a gated attention learnt from the document
labels says how much each one tells, and the weighted sum is scored
(multiple-instance learning). Training is numpy on a bounded sample; scoring
covers every passage of every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit.llm.labelled import Adam, labelled_sample, sigmoid
from closekit.llm.words import word_hashes

#: Documents per label that the model learns from, at most.
SAMPLE = 1_200
#: Words and signs in a passage; buckets that they are hashed to; size of a passage's code.
PASSAGE, BUCKETS, CODE = 64, 512, 16
#: Documents scored at once.
GROUP = 256
#: Documents with a lower score are rejected.
THRESHOLD = 0.3

Weights = dict[str, np.ndarray]


def passages(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of a text's words in order, and per passage how varied and repetitive it is."""
    words = word_hashes(text, signs=True)
    if not len(words):
        return np.zeros(1, "int64"), np.zeros((1, 3), "float32")
    starts = np.arange(0, len(words), PASSAGE)
    length = np.diff(np.r_[starts, len(words)])
    repeats = np.r_[0, words[1:] == words[:-1]]
    again = np.r_[np.zeros(min(2, len(words))), words[2:] == words[:-2]]
    marks = [np.add.reduceat(repeats, starts) / length, np.add.reduceat(again, starts) / length, np.log1p(length) / 4]
    return (words >> np.uint64(64 - 9)).astype("int64"), np.array(marks, "float32").T


def _forward(w: Weights, code: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Codes of passages to scores of the documents that begin at `starts`."""
    of = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(code)]))
    look, gate = np.tanh(code @ w["look"]), sigmoid(code @ w["gate"])
    weight = np.exp(np.clip((look * gate) @ w["attend"], -30, 30))
    weight /= np.add.reduceat(weight, starts)[of]
    whole = np.add.reduceat(weight[:, None] * code, starts)
    return {"of": of, "look": look, "gate": gate, "weight": weight, "whole": whole, "score": sigmoid(whole @ w["out"] + w["bias"])}


def train(texts: list[str], labels: np.ndarray, epochs: int = 30, batch: int = 64) -> Weights:
    """Learn the weights; both labels count alike, then the scores are set to the labels' share of 1/2.

    Without texts there is nothing to learn, and every document scores 1/2.
    """
    random = np.random.default_rng(5)
    counted, marks, sizes = [], [], []
    for text in texts:
        buckets, mark = passages(text)
        row = np.arange(len(buckets)) // PASSAGE
        count = np.bincount(row * BUCKETS + buckets, minlength=len(mark) * BUCKETS).reshape(len(mark), BUCKETS)
        counted.append((count / count.sum(axis=1, keepdims=True)).astype("float32"))
        marks.append(mark)
        sizes.append(len(mark))
    w = {
        "encode": random.normal(0, 0.3, (BUCKETS + 3, CODE)),
        "shift": np.zeros(CODE),
        "look": random.normal(0, 0.3, (CODE, CODE)),
        "gate": random.normal(0, 0.3, (CODE, CODE)),
        "attend": np.zeros(CODE),
        "out": random.normal(0, 0.3, CODE),
        "bias": np.zeros(1),
    }
    if not texts:
        w["out"][:] = 0
        return {name: value.astype("float32") for name, value in w.items()}
    first = np.cumsum([0, *sizes])
    x = np.c_[np.concatenate(counted), np.concatenate(marks)]
    adam = Adam(w, 0.01)
    share = np.clip(labels.mean(), 0.01, 0.99)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    for _ in range(epochs):
        for some in np.array_split(random.permutation(len(texts)), -(-len(texts) // batch)):
            rows = np.concatenate([np.arange(first[n], first[n + 1]) for n in some])
            starts = np.cumsum([0, *(sizes[n] for n in some[:-1])])
            code = np.tanh(x[rows] @ w["encode"] + w["shift"])
            f = _forward(w, code, starts)
            wrong = (f["score"] - labels[some]) * importance[some] / len(some)
            to_code = f["weight"][:, None] * (wrong[:, None] * w["out"])[f["of"]]
            pull = (code * (wrong[:, None] * w["out"])[f["of"]]).sum(axis=1)
            pull = f["weight"] * (pull - np.add.reduceat(f["weight"] * pull, starts)[f["of"]])
            to_look = pull[:, None] * w["attend"] * f["gate"] * (1 - f["look"] ** 2)
            to_gate = pull[:, None] * w["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
            to_code = (to_code + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - code**2)
            adam.step(
                {
                    "encode": x[rows].T @ to_code + 1e-5 * w["encode"],
                    "shift": to_code.sum(axis=0),
                    "look": code.T @ to_look,
                    "gate": code.T @ to_gate,
                    "attend": pull @ (f["look"] * f["gate"]),
                    "out": wrong @ f["whole"],
                    "bias": wrong.sum(keepdims=True),
                }
            )
    return {name: value.astype("float32") for name, value in w.items()}


def scores(weights: Weights, texts: list[str | None]) -> np.ndarray:
    """The score of each whole text, from 0 to 1."""
    codes, starts, at = [], [], 0
    for text in texts:
        buckets, marks = passages(text)
        first = np.arange(0, len(buckets), PASSAGE)
        length = np.diff(np.r_[first, len(buckets)])[:, None]
        summed = np.add.reduceat(weights["encode"][buckets], first) / length
        codes.append(np.tanh(summed + marks @ weights["encode"][BUCKETS:] + weights["shift"]))
        starts.append(at)
        at += len(first)
    return _forward(weights, np.concatenate(codes), np.array(starts))["score"]


def quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Weights:
    """Weights learnt from `labels.quality` outside the held-out part, on at most `sample` documents per label."""
    texts, marks, _ = labelled_sample(docs, labels, "quality", sample)
    return train(texts, marks)


def quality_score(docs: DataFrame, weights: Weights, text: str = "text") -> Column:
    """A column with the score of each whole text of `docs`; null and empty texts get one as well."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [scores(shared.value, batch[n : n + GROUP].tolist()) for n in range(0, len(batch), GROUP)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(F.col(text))
