"""Search for secrets such as passwords, access keys and tokens.

Patterns find secrets of known form. Every other long token, and every shorter
value in quotes or after a colon or equals sign, is a candidate for a small
character-level convolutional network, which reads the candidate with the text
around it. The network is trained on all candidates of the corpus, those that
the patterns match being the secrets, partly with the telltale text around them
blanked, so it also learns what a secret itself looks like.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quotaflow.llm.text import arrow_column
from quotaflow.llm.training import sigmoid, temperature
from quotaflow.session import drop_materialized, materialize

PATTERNS = (
    ("assign", re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
LEARNED = "learned"
CANDIDATE = re.compile(r"(?<![\w+/-])[A-Za-z0-9+/_-]{16,}(?!\w)")
# Values are shorter and have other characters too: whole words in quotes, or after ":" or "=". What ends a sentence or a
# bracket doesn't end a value. Nothing is tried twice, so long runs of such characters take no longer than other text.
VALUE = re.compile(
    r"""(?:[:=][\x20\t]*+)?(["'`])((?:(?!\1)\S){6,}+)\1
    |(?<![:=])[:=]++[\x20\t]*+["'`]?((?:[.:)\]}]{0,8}+[^\s"'`,;&<>.:)\]}]++)++)""", re.X)
SHORTEST_VALUE = 6
# What stands before a value that is a secret by its name, whatever its characters.
NAMED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?\Z""", re.I | re.A)

BEFORE, INSIDE, AFTER = 20, 40, 4
WIDTH, EMBEDDING, FILTERS = 5, 8, 24
SYMBOLS = 97
SHAPES = ((SYMBOLS, EMBEDDING), (WIDTH * EMBEDDING, FILTERS), (FILTERS,), (FILTERS,), (1,))
# Windows that one task learns from before the tasks' networks are averaged, and how often all windows are gone through.
SHARE, PASSES = 16_000, 12
# Scores of held-back windows are counted in steps this fine, so however many there are, their counts stay few.
LOGIT_STEPS = 256

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("score", T.DoubleType()),
]))


class Network(NamedTuple):
    """Embedding of characters, one layer of filters with their strongest response, and a logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits of windows, the strongest response of each filter, and where it is."""
        places = codes.shape[1] - WIDTH + 1
        # What a character adds to each filter, by its place under the filter.
        tables = (self.embedding @ self.filters.reshape(WIDTH, EMBEDDING, FILTERS)).astype(np.float32)
        response = np.take(tables[0] + self.shift.astype(np.float32), codes[:, :places], axis=0)
        for k in range(1, WIDTH):
            response += np.take(tables[k], codes[:, k:k + places], axis=0)
        best = response.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0], 0)
        return pooled @ self.output + self.bias[0], pooled, best

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self.forward(codes[i:i + 128])[0] for i in range(0, len(codes), 128))])


class SecretModel(NamedTuple):
    network: Network
    scale: float
    threshold: float
    recall: float

    def scores(self, codes: np.ndarray) -> np.ndarray:
        return sigmoid(self.network.logits(codes) * self.scale)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, pattern, end)`` of all matches of the patterns that are long enough, in order."""
    return sorted(
        (m.start(), k, m.end()) for k, (_, pattern, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text) if m.end(1) - m.start(1) >= least)


def candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """``(start, end, matched)`` of every long token and every value, and whether a pattern matched in it."""
    at = 0
    spans = {m.span() for m in CANDIDATE.finditer(text)} | {m.span(2 if m[1] else 3) for m in VALUE.finditer(text)}
    for start, end in sorted(s for s in spans if s[1] - s[0] >= SHORTEST_VALUE):
        while at < len(known) and known[at][2] <= start:
            at += 1
        yield start, end, at < len(known) and known[at][0] < end


def _codes(text: str, start: int, end: int) -> np.ndarray:
    """Windows over a candidate with the text around it, as numbers for printable ASCII (0: blank, 96: other)."""
    padded = text[max(0, start - BEFORE):start].rjust(BEFORE) + text[start:end]
    padded += " " * (-(end - start) % INSIDE) + text[end:end + AFTER].ljust(AFTER)
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 32, 0, np.minimum(codes - 32, SYMBOLS - 1)).astype(np.int64)
    return np.lib.stride_tricks.sliding_window_view(codes, BEFORE + INSIDE + AFTER)[::INSIDE]


def _network(numbers: np.ndarray) -> Network:
    """The network made of these numbers, whose memory it shares."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES])
    return Network(*(part.reshape(shape) for part, shape in zip(np.split(numbers, ends[:-1]), SHAPES)))


def _untrained(seed: int = 11) -> np.ndarray:
    """The numbers of a new network, and the running means of their gradients and of the squares of these."""
    rng = np.random.default_rng(seed)
    scales = (0.5, 0.2, 0, 0.2, 0)
    state = np.zeros((3, sum(int(np.prod(shape)) for shape in SHAPES)))
    state[0] = np.concatenate([rng.normal(0, scale, shape).ravel() for scale, shape in zip(scales, SHAPES)])
    return state


def _learn(
    state: np.ndarray, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray, number: int, seed: int, rate: float = 0.01
) -> np.ndarray:
    """The state after pass ``number`` over these windows, by Adam steps on the log loss; ``weights`` are those of the labels."""
    rng = np.random.default_rng([seed, number])
    state = state.copy()
    net = _network(state[0])
    batches = np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64))
    for step, batch in enumerate(batches, number * len(batches) + 1):
        # Half of the time the context is blanked or another's, so that the token has to speak for itself.
        own, chance = codes[batch].copy(), rng.random(len(batch))
        own[chance < 0.5, :BEFORE] = codes[rng.permutation(batch)][chance < 0.5, :BEFORE]
        own[chance < 0.25, :BEFORE] = 0
        logit, pooled, best = net.forward(own)
        error = (sigmoid(logit) - labels[batch]) * weights[labels[batch]] / len(batch)
        back = error[:, None] * net.output * (pooled > 0)
        # Only the characters under a filter's strongest response matter; their errors are summed by place and character.
        under = np.arange(WIDTH)[:, None, None]
        cells = (under * SYMBOLS + own[np.arange(len(batch))[:, None], best + under]) * FILTERS + np.arange(FILTERS)
        table = np.bincount(cells.ravel(), np.tile(back.ravel(), WIDTH), WIDTH * SYMBOLS * FILTERS).reshape(WIDTH, SYMBOLS, FILTERS)
        by_place = net.filters.reshape(WIDTH, EMBEDDING, FILTERS)
        gradient = np.concatenate([
            (table @ by_place.transpose(0, 2, 1)).sum(0).ravel(), (net.embedding.T @ table).ravel(), back.sum(0),
            pooled.T @ error, error.sum(keepdims=True)])
        state[1] += 0.1 * (gradient - state[1])
        state[2] += 0.001 * (gradient * gradient - state[2])
        state[0] -= rate * (state[1] / (1 - 0.9 ** step)) / (np.sqrt(state[2] / (1 - 0.999 ** step)) + 1e-8)
    return state


def _windows(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), BEFORE + INSIDE + AFTER).astype(np.int64)


def train_network(found: DataFrame) -> Network:
    """Learn from all windows in ``found`` (``place``, ``codes``, ``label``), both labels weighing the same.

    The windows are dealt out in shares.  In each pass every share trains the
    network on its own, and the results are averaged for the next pass.  A rare
    label's windows are repeated up to a fifth of all, so that no share lacks
    them.
    """
    counts = np.zeros(2)
    for label, count in found.groupBy("label").count().collect():
        counts[label] = count
    rare = int(counts.argmin())
    repeats = max(1, int(counts[1 - rare] // (4 * max(1, counts[rare]))))
    counts[rare] *= repeats
    weights = counts.sum() / 2 / np.maximum(counts, 1)
    dealt = found.select(
        F.struct("codes", "label").alias("row"), F.xxhash64("place", "codes").alias("hash"),
        F.explode(F.sequence(F.lit(0), F.when(F.col("label") == rare, repeats - 1).otherwise(0))).alias("copy"))
    # Sorted, so that a share is the same whichever task wrote its rows first.
    shares = materialize(dealt.groupBy(
        F.pmod(F.col("hash") + F.col("copy"), F.lit(int(-(-counts.sum() // SHARE)))).alias("share")
    ).agg(F.sort_array(F.collect_list("row")).alias("rows")), "secret-shares")

    state = _untrained()
    for number in range(PASSES):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for share, rows in zip(batch.column("share").to_pylist(), batch.column("rows")):
                    labels = np.asarray(rows.values.field("label"), np.int64)
                    learned = _learn(state, _windows(rows.values.field("codes")), labels, weights, number, share)
                    yield pa.RecordBatch.from_pydict({
                        "share": pa.array([share], pa.int64()), "size": pa.array([len(labels)], pa.int64()),
                        "state": pa.array([learned.astype(np.float32).tobytes()], pa.binary())})

        parts = sorted(shares.mapInArrow(learn, "share long, size long, state binary").collect())
        state = np.average(
            [np.frombuffer(p.state, np.float32).reshape(state.shape) for p in parts], axis=0, weights=[p.size for p in parts]
        ).astype(np.float64)
    drop_materialized(shares)
    return _network(state[0])


def _judge(network: Network, found: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many windows have each label and logit, with their context and with it blanked (``bare``)."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _windows(batch.column("codes"))
            for bare in (False, True):
                codes[:, :BEFORE] *= not bare
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), pa.array(np.full(len(codes), bare)), pa.array(np.clip(network.logits(codes), -40, 40))],
                    names=["label", "bare", "logit"])

    counted = found.select("codes", "label").mapInArrow(judge, "label int, bare boolean, logit double").groupBy(
        "label", "bare", F.floor(F.col("logit") * LOGIT_STEPS).alias("logit")).count().toArrow().sort_by(
        [("logit", "ascending"), ("label", "ascending"), ("bare", "ascending")])
    return (np.asarray(counted["label"], np.int64), np.asarray(counted["bare"], bool),
            np.asarray(counted["logit"], np.float64) / LOGIT_STEPS, np.asarray(counted["count"], np.int64))


def train_secret_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_recall: float = 0.95, min_labelled: int = 20,
) -> SecretModel | None:
    """Train on the candidates of all documents.

    A candidate is a secret if a pattern matches in it or its name says so; a
    long one gives several windows.  Three quarters of the windows train the
    network.  On all others scores are calibrated, and the threshold is the
    highest that still finds ``min_recall`` of the secrets, be their context
    known or blanked, 0.5 at least.  The model has the ``recall`` that this
    leaves; a lower one than asked for gives a warning.  With fewer than
    ``min_labelled`` windows of either label there is no model; pass one trained
    elsewhere to the scan.
    """

    def findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (f"{doc_id}:{start}", window.astype(np.uint8).tobytes(),
                 int(matched or bool(NAMED.search(text, max(0, start - BEFORE), start))))
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if text
                for start, end, matched in candidates(text, known_secrets(text)) for window in _codes(text, start, end)
            ]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int32())],
                names=["place", "codes", "label"])

    # The texts are read once.
    found = materialize(docs.select(F.col(id_col).cast("string"), text_col).mapInArrow(
        findings, "place string, codes binary, label int"), "secret-candidates")
    totals = dict(found.groupBy("label").count().collect())
    if min(totals.get(0, 0), totals.get(1, 0)) < min_labelled:
        drop_materialized(found)
        return None
    held_back = F.pmod(F.xxhash64("place", "codes", F.lit("held back")), F.lit(4)) == 3
    network = train_network(found.where(~held_back))
    # Judged with and without context, since new kinds of secrets lack the context that the patterns need.
    labels, bare, logits, counts = _judge(network, found.where(held_back))
    drop_materialized(found)
    scale = temperature(np.stack([np.zeros_like(logits), logits], 1), labels, counts)
    # Either kind has to reach the recall.
    secrets = [(logits[own], np.cumsum(counts[own])) for own in ((labels == 1) & (bare == kind) for kind in (False, True)) if own.any()]
    lowest = min((own[np.searchsorted(upto, int((1 - min_recall) * upto[-1]), "right")] for own, upto in secrets), default=0.0)
    threshold = max(0.5, float(sigmoid(lowest * scale)))
    recall = min((float((np.diff(upto, prepend=0) * (sigmoid(own * scale) >= threshold)).sum() / upto[-1]) for own, upto in secrets),
                 default=0.0)
    if recall < min_recall:
        warnings.warn(f"The network finds {recall:.0%} of the held-back secrets, less than {min_recall:.0%}.", stacklevel=2)
    return SecretModel(network, scale, threshold, recall)


def _spans(texts: list[str | None], model: SecretModel | None) -> list[list[dict]]:
    found, windows, owners = [], [], []
    for text in texts:
        text = text or ""
        known = known_secrets(text)
        rows = [{"kind": PATTERNS[k][0], "start": start, "end": end, "score": 1.0} for start, k, end in known]
        found.append(rows)
        if model:
            for start, end, matched in candidates(text, known):
                if not matched:
                    rows.append({"kind": LEARNED, "start": start, "end": end, "score": 0.0})
                    own = _codes(text, start, end)
                    windows.append(own)
                    owners += [rows[-1]] * len(own)
    if windows:
        for row, score in zip(owners, model.scores(np.concatenate(windows)).tolist()):
            row["score"] = max(row["score"], score)
    order = {kind: k for k, (kind, _, _) in enumerate(PATTERNS)}
    return [
        sorted((r for r in rows if r["kind"] != LEARNED or r["score"] >= model.threshold),
               key=lambda r: (r["start"], order.get(r["kind"], len(order))))
        for rows in found
    ]


def scan_secrets(text: Column, model: SecretModel | None = None) -> Column:
    """The secrets in each text: ``kind``, ``start`` and ``end`` in characters, ``score``; by start.

    Matches of the patterns have score 1 and are always reported, those of the
    same kind never overlap.  With a ``model``, other candidates above its
    threshold follow as ``learned``.  Null and empty texts have none.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(_spans(column.to_pylist(), model), to_arrow_type(SPANS))

    return arrow_column(scan, SPANS, text)


def mask_secrets(text: Column, model: SecretModel | None = None, mask: str = "[secret]") -> Column:
    """Each text with every secret replaced by ``mask``; overlapping ones by a single mask.  Null stays null."""

    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts = column.to_pylist()
            for i, spans in enumerate(_spans(texts, model)):
                if spans:
                    parts, at = [], 0
                    for span in spans:
                        if span["start"] >= at:
                            parts += [texts[i][at:span["start"]], mask]
                        at = max(at, span["end"])
                    texts[i] = "".join(parts) + texts[i][at:]
            yield pa.array(texts, pa.string())

    return arrow_column(replace, T.StringType(), text)
