"""Language identification by sparse logistic regression on character n-grams.

A text is described by the TF-IDF of its hashed n-grams of one to three
characters.  A multinomial logistic regression is trained on them with the
follow-the-regularised-leader rule under an elastic-net penalty, which sets
most weights to exactly 0, and its scores are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.llm.text import arrow_column, struct_array
from quotaflow.llm.training import fold, log_softmax, sample_by_label, temperature

ORDERS = (1, 2, 3)
HASH_BITS = 14
FEATURES = len(ORDERS) << HASH_BITS
# Shares of n-grams are small numbers; this brings them to the range the learning rate is meant for.
SCALE = 30.0
UNKNOWN = "und"
FEATURE_ROW = T.StructType([
    T.StructField("feature", T.ArrayType(T.IntegerType())), T.StructField("share", T.ArrayType(T.FloatType()))])
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def _ngrams(text: str) -> Iterator[np.ndarray]:
    """For each order, the hashed n-grams of a lower-cased text with a space at either end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = np.zeros(len(codes), np.uint64)
    for i, order in enumerate(ORDERS):
        mixed = mixed[:len(codes) - order + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[order - 1:] + np.uint64(1)
        spread = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        yield (spread >> np.uint64(64 - HASH_BITS)).astype(np.int64) + (i << HASH_BITS)


def _counts(text: str | None, block: int = 1 << 20) -> np.ndarray:
    """How often each feature occurs; a very long text is counted in blocks."""
    text, total = text or "", np.zeros(FEATURES, np.int64)
    for at in range(0, len(text), block):
        for grams in _ngrams(text[at:at + block]):
            total += np.bincount(grams, minlength=FEATURES)
    return total


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[int, np.ndarray]:
    """Number of documents, and in how many of them each n-gram feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0).to_pylist():
                found += _counts(text) > 0
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-1, used].astype(np.int32)), pa.array(np.r_[rows, found[used]])], names=["feature", "docs"])

    sums = docs.select(text_col).mapInArrow(count, "feature int, docs long").groupBy("feature").agg(
        F.sum("docs").alias("docs")).toArrow()
    found = np.zeros(FEATURES + 1, np.int64)
    found[np.asarray(sums["feature"])] = np.asarray(sums["docs"])
    return int(found[-1]), found[:-1]


def _feature_rows(text: Column) -> Column:
    def emit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            features, shares = [], []
            for row in column.to_pylist():
                counts = _counts(row)
                used = np.flatnonzero(counts)
                features.append(used.astype(np.int32))
                shares.append((counts[used] / max(1, counts.sum())).astype(np.float32))
            yield struct_array({"feature": features, "share": shares}, FEATURE_ROW)

    return arrow_column(emit, FEATURE_ROW, text)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 3,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights per feature and class, and class biases, by follow-the-regularised-leader steps.

    The weights minimise the linearised loss of all steps so far plus an
    elastic net; a weight is 0 until its summed gradients exceed ``l1``.
    """
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def leader(i):
        return np.where(
            np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for row in order.permutation(len(labels)):
            features, values = rows[row]
            features, values = np.r_[features, FEATURES], np.r_[values, 1.0]
            weights = leader(features)
            error = np.exp(log_softmax((values @ weights)[None]))[0]
            error[labels[row]] -= 1
            gradient = values[:, None] * error
            before = n[features]
            n[features] = before + gradient ** 2
            z[features] += gradient - (np.sqrt(n[features]) - np.sqrt(before)) / alpha * weights
    final = leader(np.arange(FEATURES + 1))
    return final[:-1], final[-1]


def train_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 600
) -> LanguageModel:
    """Learn the languages that ``lang_col`` names, from documents outside fold 0.

    The weights are fitted on about ``per_language`` documents of each language
    (all of a rarer one); the n-grams' document frequencies are counted over
    all of them.  A fifth of the sample sets the temperature.
    """
    known = docs.where((fold(F.col(id_col)) != 0) & F.col(lang_col).isNotNull())
    total, found = document_frequencies(known, text_col)
    idf = np.log((1 + total) / (1 + found)) + 0.1
    sample = sample_by_label(known, lang_col, id_col, per_language).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), _feature_rows(F.col(text_col)).alias("x")
    ).select("id", "lang", "x.*").toArrow().sort_by([("id", "ascending")])
    names = sample["lang"].to_pylist()
    languages = sorted(set(names))
    labels = np.array([languages.index(n) for n in names], np.int64)
    rows = [
        (f, np.asarray(s.values) * idf[f] * SCALE)
        for f, s in ((np.asarray(f.values), s) for f, s in zip(sample["feature"], sample["share"]))
    ]
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0))
    held_back = np.arange(len(labels)) % 5 == 4
    weights, bias = fit_ftrl(
        [r for r, h in zip(rows, held_back) if not h], labels[~held_back], len(languages))
    logits = np.array([rows[i][1] @ weights[rows[i][0]] + bias for i in np.flatnonzero(held_back)])
    scale = temperature(logits, labels[held_back])
    return LanguageModel(languages, (weights * idf[:, None] * SCALE * scale).astype(np.float32), bias * scale)


def detect_language(text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` (the calibrated probability) of each text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        letter = regex.compile(r"\p{L}")
        for column in batches:
            languages, scores = [], []
            for row in column.to_pylist():
                if not row or not model.languages or not letter.search(row):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                counts = _counts(row)
                likely = np.exp(log_softmax((counts @ model.weights / counts.sum() + model.bias)[None]))[0]
                languages.append(model.languages[int(likely.argmax())])
                scores.append(min(1.0, float(likely.max())))
            yield struct_array({"lang": languages, "score": scores}, PREDICTION)

    return arrow_column(predict, PREDICTION, text)
