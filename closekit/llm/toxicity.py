"""A convolutional text classifier for toxic documents.

Words are hashed and embedded, each as itself and by how it starts, filters of several widths slide over the whole
text, and each passes on its strongest response. A single insult in a long text
thus counts as much as in a short one. Training is numpy on a bounded sample.
Thresholds are calibrated for each language on documents that the filters
did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit.llm.labelled import labelled_sample, sigmoid
from closekit.llm.words import word_hashes

#: Documents per label that the model learns from, at most.
SAMPLE = 4_000
#: Texts that a word or a start of words must be in to have an embedding; others have none.
TEXTS = 5
#: Bytes that a word starts with: forms of one stem share them.
START = 4
#: Size of an embedding; filters of each width.
SIZE, WIDTHS, FILTERS = 8, (1, 2, 3), 6
#: Toxic documents that a language needs for a threshold of its own.
CALIBRATION = 20
#: Words convolved at once.
STRETCH = 65_536

Model = dict[str, Any]


def features(text: str | None) -> np.ndarray:
    """Two hashes per word in order: the word's and its start's."""
    text = (text or "").lower()
    return np.stack([word_hashes(text), ~word_hashes(text, first=START)])


def embedded(model: Model, text: str | None) -> np.ndarray:
    """The two rows of each word's embedding; 0 stands for rare ones and for the space around a text."""
    known, found = model["words"], features(text)
    place = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return np.pad(np.where(known[place] == found, place + 1, 0).astype("int32"), ((0, 0), (1, max(WIDTHS) - 1)))


def responses(model: Model, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response to a text, and where it is."""
    best, where = [], []
    for width in WIDTHS:
        top, at = np.full(FILTERS, -np.inf, "float32"), np.zeros(FILTERS, "int64")
        for start in range(0, rows.shape[1] - width + 1, STRETCH):
            x = model["embedding"][rows[:, start : start + STRETCH + width - 1]].sum(axis=0)
            filters = model[f"filter{width}"]
            response = sum(x[n : len(x) - width + 1 + n] @ filters[n] for n in range(width))
            place = response.argmax(axis=0)
            value = response[place, np.arange(FILTERS)]
            at, top = np.where(value > top, place + start, at), np.maximum(top, value)
        best.append(top)
        where.append(at)
    return np.concatenate(best), np.concatenate(where)


def _logit(model: Model, text: str | None) -> float:
    return float(np.tanh(responses(model, embedded(model, text))[0]) @ model["out"] + model["bias"][0])


def _model(words: np.ndarray, random: np.random.Generator | None = None) -> Model:
    """A model of these words that has learnt nothing yet."""
    random = random or np.random.default_rng(10)
    model = {
        "words": words,
        "embedding": random.normal(0, 0.1, (len(words) + 1, SIZE)).astype("float32"),
        **{f"filter{w}": random.normal(0, 0.5 / w, (w, SIZE, FILTERS)).astype("float32") for w in WIDTHS},
        "out": random.normal(0, 0.5, FILTERS * len(WIDTHS)).astype("float32"),
        "bias": np.zeros(1, "float32"),
    }
    model["embedding"][0] = 0
    return model


def train(texts: list[str], labels: np.ndarray, languages: list[str | None], epochs: int = 12, rate: float = 0.1) -> Model:
    """Learn filters on four fifths of the texts, and calibrate thresholds on the rest.

    `middle` is the logit that a score of one half stands for. Without texts
    nothing is known to be toxic, and every document scores near 0.
    """
    if not texts:
        return _model(np.zeros(1, "uint64")) | {"middle": 40.0, "thresholds": {}}
    random = np.random.default_rng(10)
    order = random.permutation(len(texts))
    learn, check = order[len(order) // 5 :], order[: len(order) // 5]
    seen, count = np.unique(np.concatenate([np.unique(features(texts[n])) for n in learn]), return_counts=True)
    words = seen[count >= TEXTS] if (count >= TEXTS).any() else np.zeros(1, "uint64")
    model = _model(words, random)
    rows = {n: embedded(model, texts[n]) for n in learn}
    # Adagrad: words and filters that moved much move less
    moved = {name: np.full(value.shape, 1e-2, "float32") for name, value in model.items() if name != "words"}

    def move(name: str, at, gradient: np.ndarray) -> None:
        moved[name][at] += gradient**2
        model[name][at] -= rate * gradient / np.sqrt(moved[name][at])

    for _ in range(epochs):
        for n in random.permutation(learn):
            response, where = responses(model, rows[n])
            active = np.tanh(response)
            wrong = np.float32(sigmoid(active @ model["out"] + model["bias"][0]) - labels[n])
            if abs(wrong) < 0.01:
                continue
            back = wrong * model["out"] * (1 - active**2)
            move("out", slice(None), wrong * active + 1e-4 * model["out"])
            move("bias", slice(None), np.array([wrong]))
            for m, width in enumerate(WIDTHS):
                some = slice(m * FILTERS, (m + 1) * FILTERS)
                for step in range(width):
                    at = rows[n][:, where[some] + step]
                    x = model["embedding"][at].sum(axis=0)
                    to_words = model[f"filter{width}"][step].T * back[some][:, None]
                    move(f"filter{width}", step, x.T * back[some])
                    for word in np.unique(at[at > 0]):
                        move("embedding", word, (at == word).any(axis=0) @ to_words)
    logits = np.array([_logit(model, text) for text in texts])
    model["middle"] = best_threshold(logits, labels) if 0 < labels.sum() < len(labels) else 0.0
    model["thresholds"] = calibrated(logits[check] - model["middle"], labels[check], [languages[n] for n in check])
    return model


def best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The threshold between two scores with the highest F1, in the middle of the gap."""
    order = np.argsort(-logits)
    ranked, hits = logits[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(1, labels.sum()))
    n = int(f1.argmax())
    return float((ranked[n] + ranked[min(n + 1, len(order) - 1)]) / 2)


def calibrated(logits: np.ndarray, labels: np.ndarray, languages: list[str | None]) -> dict[str, float]:
    """The score from which each language's documents are toxic, where enough toxic ones are known."""
    thresholds = {}
    for language in {x for x in languages if x}:
        own = np.array([x == language for x in languages])
        if CALIBRATION <= labels[own].sum() < own.sum():
            thresholds[language] = float(sigmoid(best_threshold(logits[own], labels[own])))
    return thresholds


def toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model learnt from `labels.toxic` outside the held-out part, on at most `sample` documents per label."""
    return train(*labelled_sample(docs, labels, "toxic", sample))


def toxicity_score(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """A column with the score of each whole text of `docs`; null and empty texts get one as well."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            logits = np.array([_logit(shared.value, text) for text in batch], "float64")
            yield pd.Series(sigmoid(logits - shared.value["middle"]))

    return score(F.col(text))


def threshold(model: Model, language: Column) -> Column:
    """The score from which a document of a language is toxic: one half where none was calibrated."""
    known = [x for item in model["thresholds"].items() for x in map(F.lit, item)]
    return F.coalesce(F.element_at(F.create_map(*known), language), F.lit(0.5)) if known else F.lit(0.5)
