"""Toxicity scores from a factorization machine over hashed words.

Besides a weight per word the machine learns a vector per word; the product of
two vectors is the weight of the words occurring together, so an insult next
to a mention of a group can count for more than the two apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.llm.text import arrow_column, row_sums, utf8, word_codes
from quotaflow.llm.training import fold, sample_by_label, sigmoid, temperature

HASH_BITS = 20
FACTORS = 8
# Besides whole words, their first bytes are terms, so that endings matter less.
STEMS = (4, 6)


class FactorizationMachine(NamedTuple):
    """``place`` maps a hashed word to its line in ``weights`` and ``factors`` (-1: not learned)."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, terms: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """Scores of ``count`` rows from the distinct learned terms of each."""
        linear = row_sums(self.weights[terms], rows, count)
        together = row_sums(self.factors[terms], rows, count) ** 2 - row_sums(self.factors[terms] ** 2, rows, count)
        return self.bias + linear + together.sum(axis=1) / 2


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word stems of each text, and their rows."""
    data, offsets = utf8(column)
    keys = []
    for longest in (None, *STEMS):
        codes, rows, _, _ = word_codes(data, offsets, longest=longest)
        keys.append(rows << HASH_BITS | (codes >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return keys & ((1 << HASH_BITS) - 1), keys >> HASH_BITS


def hashed_terms(text: Column) -> Column:
    """The distinct hashed terms of a text."""

    def emit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            terms, rows = _terms(column)
            ends = np.searchsorted(rows, np.arange(len(column) + 1))
            yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(terms.astype(np.int32)))

    return arrow_column(emit, T.ArrayType(T.IntegerType()), text)


def fit(
    term_lists: list[np.ndarray], labels: np.ndarray, min_docs: int = 5, kept: int = 1500, epochs: int = 20, **settings: float
) -> FactorizationMachine:
    """Learn the words that tell most about the label, alone or together with others.

    A few passes over all words in at least ``min_docs`` documents give each a
    first weight and vector.  The ``kept`` words with the largest are then
    learned anew, so that the many others don't blur the result.
    """
    docs = np.bincount(np.concatenate([np.zeros(0, np.int64), *term_lists]), minlength=1 << HASH_BITS)
    common = np.flatnonzero(docs >= min_docs)
    first = _descend(term_lists, labels, common, 3, **settings)
    telling = np.abs(first.weights) + (first.factors ** 2).sum(axis=1)
    chosen = np.sort(common[np.argsort(-telling, kind="stable")[:kept]])
    return _descend(term_lists, labels, chosen, epochs, **settings)


def _descend(
    term_lists: list[np.ndarray], labels: np.ndarray, chosen: np.ndarray, epochs: int, rate: float = 0.1,
    weight_decay: float = 1e-3, factor_decay: float = 1e-2, seed: int = 7,
) -> FactorizationMachine:
    """Fit the ``chosen`` words by AdaGrad steps on the log loss."""
    place = np.full(1 << HASH_BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    rng = np.random.default_rng(seed)
    own_terms = [place[t] for t in term_lists]
    own_terms = [t[t >= 0] for t in own_terms]
    terms = np.concatenate([np.zeros(0, np.int32), *own_terms])
    ends = np.cumsum([0, *map(len, own_terms)])

    weights, factors, bias = np.zeros(len(chosen)), rng.normal(0, 0.01, (len(chosen), FACTORS)), 0.0
    sum_w, sum_v, sum_b = np.full(len(chosen), 1e-3), np.full((len(chosen), FACTORS), 1e-3), 1e-3
    for _ in range(epochs if len(chosen) else 0):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            own = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in batch])
            row = np.repeat(np.arange(len(batch)), ends[batch + 1] - ends[batch])
            used, term = np.unique(terms[own], return_inverse=True)
            machine = FactorizationMachine(place, bias, weights[used], factors[used])
            error = (sigmoid(machine.logits(term, row, len(batch))) - labels[batch]) / len(batch)
            grad_w = np.bincount(term, error[row], len(used)) + weight_decay * weights[used] / len(batch)
            sums = row_sums(factors[used][term], row, len(batch))
            pull = error[row, None] * (sums[row] - factors[used][term])
            grad_v = np.stack([np.bincount(term, pull[:, f], len(used)) for f in range(FACTORS)], 1)
            grad_v += factor_decay * factors[used] / len(batch)
            sum_w[used] += grad_w ** 2
            sum_v[used] += grad_v ** 2
            sum_b += error.sum() ** 2
            weights[used] -= rate * grad_w / np.sqrt(sum_w[used])
            factors[used] -= rate / 4 * grad_v / np.sqrt(sum_v[used])
            bias -= rate * error.sum() / np.sqrt(sum_b)
    return FactorizationMachine(place, bias, weights.astype(np.float32), factors.astype(np.float32))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    per_label: int = 3000,
) -> FactorizationMachine:
    """Learn from about ``per_label`` labelled documents of each class (fewer if there are fewer).

    Documents of fold 0 are never learned from.  Three quarters of the sample
    fit a first machine, whose scores for the rest set the scale of the final one.
    """
    chosen = sample_by_label(
        labels.where((fold(F.col(id_col)) != 0) & F.col(label_col).isin(0, 1)).select(id_col, label_col),
        label_col, id_col, per_label)
    # The sample's bound is that of its parameter, so it may be broadcast.
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), hashed_terms(F.col(text_col)).alias("terms"))
    rows = sample.toArrow().sort_by([("id", "ascending")])
    target = np.asarray(rows["label"], np.int64)
    terms = [np.asarray(t.values, np.int64) for t in rows["terms"]]
    held_back = np.arange(len(target)) % 4 == 3
    machine = fit([t for t, h in zip(terms, held_back) if not h], target[~held_back])
    logits = np.zeros((int(held_back.sum()), 2))
    for i, row in enumerate(np.flatnonzero(held_back)):
        own = machine.place[terms[row]]
        own = own[own >= 0]
        logits[i, 1] = machine.logits(own, np.zeros(len(own), np.int64), 1)[0]
    scale = temperature(logits, target[held_back])
    machine = fit(terms, target)
    return machine._replace(
        bias=machine.bias * scale, weights=machine.weights * np.float32(scale),
        factors=machine.factors * np.float32(scale ** 0.5))


def toxicity_score(text: Column, machine: FactorizationMachine) -> Column:
    """Probability that a text is toxic.  Null and empty texts get the score of a text without known words."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            terms, rows = _terms(column)
            terms = machine.place[terms]
            known = terms >= 0
            yield pa.array(sigmoid(machine.logits(terms[known], rows[known], len(column))))

    return arrow_column(score, T.DoubleType(), text)
