"""Text quality scored by a sparse set of rules over text statistics.

Small decision trees propose rules such as "under 40 % of the words are
distinct, and over 5 % of the characters are symbols".  A logistic regression
with a lasso penalty gives most of them no weight.  Those left become Spark
expressions, so whole corpora are scored without Python.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.quality import SPACE
from quotaflow.llm.training import fold, sample_by_label, sigmoid

# Statistics that are counted with a pattern, as shares of the characters.
CHARACTER_SHARES = {"capitals": "[A-Z]", "digits": "[0-9]", "symbols": r"[#*$%&|<>{}\\^~@=_]", "marks": "[!?.,;:]"}


class Condition(NamedTuple):
    """``statistic > threshold``, or at most ``threshold`` if not ``above``."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


class RuleEnsemble(NamedTuple):
    """Rules, each a conjunction of conditions, with the weight each adds to ``bias`` where it holds."""

    bias: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def score(self) -> Column:
        """Probability of label 1, over the columns of ``with_statistics``."""
        logit = F.lit(float(self.bias))
        for weight, conditions in self.rules:
            holds = conditions[0].column()
            for condition in conditions[1:]:
                holds = holds & condition.column()
            logit = logit + F.when(holds, float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def with_statistics(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """``docs`` with its text replaced by statistics of it, and their names.

    A null text has the statistics of an empty one, which are all 0.
    """
    others = [c for c in docs.columns if c != text_col]
    text, n = F.col("text"), F.greatest(F.char_length("text"), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")
    parts = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "row", F.array_remove(F.split(text, SPACE), "").alias("words"), lines.alias("lines"),
        F.char_length(text).alias("characters"),
        *[(F.regexp_count(text, F.lit(pattern)) / n).alias(name) for name, pattern in CHARACTER_SHARES.items()])
    n_words, n_lines = F.greatest(F.size("words"), F.lit(1)), F.greatest(F.size("lines"), F.lit(1))
    found = {
        "words": F.size("words").cast("double"),
        "word_length": F.col("characters") / n_words,
        "distinct_words": F.size(F.array_distinct("words")) / n_words,
        "distinct_lines": F.size(F.array_distinct("lines")) / n_lines,
        **{name: F.col(name) for name in CHARACTER_SHARES},
    }
    return parts.select("row.*", *[c.alias(f"stat_{name}") for name, c in found.items()]), [f"stat_{name}" for name in found]


def grow(
    x: np.ndarray, y: np.ndarray, rows: np.ndarray, columns: np.ndarray, depth: int, min_rows: int, path: tuple = ()
) -> list[tuple]:
    """The paths to all nodes of a regression tree, each a tuple of ``(column, above, threshold)``."""
    best = (1e-9, None)
    target = y[rows] - y[rows].mean()
    for column in columns if depth else ():
        order = np.argsort(x[rows, column], kind="stable")
        value, left = x[rows, column][order], np.cumsum(target[order])[:-1]
        n_left = np.arange(1, len(rows))
        # Reduction of squared error when the rows up to each place go left; equal values can't be parted.
        gain = left ** 2 / n_left + left ** 2 / (len(rows) - n_left)
        gain[(np.diff(value) == 0) | (np.minimum(n_left, len(rows) - n_left) < min_rows)] = 0
        if len(gain) and gain.max() > best[0]:
            at = int(gain.argmax())
            best = (gain[at], (column, (value[at] + value[at + 1]) / 2))
    if best[1] is None:
        return []
    column, threshold = best[1]
    above = x[rows, column] > threshold
    paths = []
    for side in (False, True):
        step = (*path, (int(column), side, float(threshold)))
        paths += [step, *grow(x, y, rows[above == side], columns, depth - 1, min_rows, step)]
    return paths


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 2000) -> tuple[float, np.ndarray]:
    """Bias and weights that minimise the mean log loss plus ``penalty`` times the absolute weights."""
    n = max(len(y), 1)
    design = np.column_stack([np.ones(len(y)), x])
    rate = 4 * n / max(np.linalg.norm(design, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(design.shape[1])
    momentum = 1.0
    for _ in range(steps):
        moved = ahead - rate * design.T @ (sigmoid(design @ ahead) - y) / n
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        following = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        if np.abs(moved - weights).max() < 1e-7:
            break
        weights, momentum = moved, following
    return float(moved[0]), moved[1:]


def fit_rules(
    x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 40, depth: int = 3, penalty: float = 1e-3, seed: int = 5
) -> RuleEnsemble:
    """Rules from trees that each see half of the rows and half of the statistics, weighted by the lasso.

    If all rows have one label, there are no rules and the bias says which.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    if len(y) < 2 or y.min() == y.max():
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    rng = np.random.default_rng(seed)
    paths = {}
    for _ in range(trees):
        rows = rng.choice(len(y), max(len(y) // 2, 2), replace=False)
        columns = rng.choice(len(names), (len(names) + 1) // 2, replace=False)
        for path in grow(x, y, rows, np.sort(columns), depth, max(len(y) // 200, 1)):
            holds = np.logical_and.reduce([(x[:, c] > t) == above for c, above, t in path])
            # Of rules that hold for the same rows, the shortest is enough.
            key = holds.tobytes()
            if key not in paths or len(path) < len(paths[key]):
                paths[key] = path
    holds = np.column_stack([np.frombuffer(key, bool) for key in paths]) if paths else np.zeros((len(y), 0))
    bias, weights = lasso_logistic(holds.astype(float), y, penalty)
    return RuleEnsemble(bias, [
        (float(weight), tuple(Condition(names[c], above, t) for c, above, t in path))
        for weight, path in zip(weights, paths.values()) if weight])


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    per_label: int = 3000,
) -> RuleEnsemble:
    """Learn from about ``per_label`` labelled documents of each class (fewer if there are fewer).

    Documents of fold 0 are never learned from.  Without any labels every text scores 0.5.
    """
    chosen = sample_by_label(
        labels.where((fold(F.col(id_col)) != 0) & F.col(label_col).isin(0, 1)).select(id_col, label_col),
        label_col, id_col, per_label)
    # The sample's bound is that of its parameter, so it may be broadcast.
    sample, names = with_statistics(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col)
    rows = sample.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"), *names).toPandas()
    rows = rows.sort_values(["id", "label", *names])
    return fit_rules(rows[names].to_numpy(float), rows["label"].to_numpy(float), names)


def quality_scores(docs: DataFrame, ensemble: RuleEnsemble, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``score``, the probability of good quality.  Null texts score like empty ones."""
    measured, _ = with_statistics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    return measured.select(F.col("id").alias(id_col), ensemble.score().alias("score"))
