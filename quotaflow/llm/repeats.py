"""Exact removal of long byte strings that occur more than once in a corpus.

Suffixes are ordered only as far as the threshold length, by radix passes from
the most significant digit, and a suffix leaves as soon as no other shares its
digits.  Suffixes that are still together after the last digit start with the
same ``length`` bytes: these groups are exactly the repeated windows.

* First digit: every window is represented by an anchor, the ``DIGIT`` bytes in
  it with the smallest hash.  Equal windows have equal anchors at equal places,
  so sorting one anchor per run of windows sorts them all.  Runs that agree in
  all their bytes, as in copied texts, are settled here.
* Second digit: the bytes common to ``GROUP`` neighbouring windows of a run.
* Last digit: the few bytes by which those windows differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.llm.text import RollingHash, arrow_column, struct_array, utf8
from quotaflow.session import materialize

DIGIT = 32
# Windows worked on at once; a longer text is taken in several blocks.
BLOCK = 1 << 19

# Neighbouring windows sorted together by their common bytes.
GROUP = 16

RUNS = "doc_id long, start int, windows int, place int, anchor long, context long"
CORES = "core long, edge binary, doc_id long, start int, least int, most int, known boolean"
REMOVAL = T.StructType([
    T.StructField("n_bytes", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("n_spans", T.LongType()),
    T.StructField("kept", T.BinaryType()),
])


def _least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` values, the position of the smallest (the last of equals)."""
    count = len(values) - width + 1
    bits = np.uint64(len(values).bit_length())
    place = np.arange(len(values), 0, -1, dtype=np.uint64)
    ranked = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    ranked[:len(values)] = (values >> bits << bits) | place
    table = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[width - 1:width - 1 + count])
    return len(values) - (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with a common anchor: first window, number, the anchor's place in it and hash, the run's hash."""
    digit = min(DIGIT, length)
    edge = np.zeros(len(data) + 1, np.int32)
    long_enough = np.diff(offsets) >= length
    np.add.at(edge, offsets[:-1][long_enough], 1)
    np.add.at(edge, offsets[1:][long_enough] - length + 1, -1)
    inside = np.cumsum(edge[:-1]) > 0
    for lo in range(0, len(data) - length + 1, BLOCK):
        block = data[lo:lo + BLOCK + length - 1]
        starts = np.flatnonzero(inside[lo:lo + len(block) - length + 1])
        if not len(starts):
            continue
        rolling = RollingHash(block)
        digits = rolling.every(digit)
        anchors = _least_positions(digits, length - digit + 1)[starts]
        fresh = np.flatnonzero(np.r_[True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)])
        first, windows = starts[fresh], np.diff(np.r_[fresh, len(starts)])
        yield first + lo, windows, anchors[fresh] - first, digits[anchors[fresh]], rolling.windows(first, first + windows + length - 1)


def _anchored_runs(docs: DataFrame, length: int) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids = batch.column("doc_id")
            for first, windows, place, anchor, context in _runs(data, offsets, length):
                row = np.searchsorted(offsets, first, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(row)), pa.array((first - offsets[row]).astype(np.int32)),
                    pa.array(windows.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(anchor.view(np.int64)),
                    pa.array(context.view(np.int64)),
                ], names=["doc_id", "start", "windows", "place", "anchor", "context"])

    return docs.mapInArrow(emit, RUNS)


def _cores(texts: DataFrame, length: int) -> DataFrame:
    """The windows of the listed ``runs`` of each text in groups of neighbours, aligned to their anchor.

    The windows of a group start at ``start - j`` for ``least <= j <= most``.
    They share the bytes behind ``core``; ``edge`` holds those before and after.
    """
    group = min(GROUP, length)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, runs in zip(batch.column("doc_id"), batch.column("text"), batch.column("runs")):
                raw = text.as_py().encode()
                first, windows, place, known = (x.to_numpy(zero_copy_only=False) for x in runs.values.flatten())
                first, windows = first.astype(np.int64), windows.astype(np.int64)
                anchor = first + place
                # A window's group is told by its distance to the anchor.
                low, high = (anchor - first - windows + 1) // group, (anchor - first) // group
                run = np.repeat(np.arange(len(first)), high - low + 1)
                start = anchor[run] - group * (
                    low[run] + np.arange(len(run)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1))
                least = np.maximum(0, start - first[run] - windows[run] + 1)
                most = np.minimum(group - 1, start - first[run])
                core = np.zeros(len(run), np.uint64)
                data = np.frombuffer(raw, np.uint8)
                order = np.argsort(start, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(start[order] // BLOCK)) + 1):
                    lo = start[part[0]]
                    hashes = RollingHash(data[lo:start[part[-1]] + length])
                    core[part] = hashes.windows(start[part] - lo, start[part] - lo + length - group + 1)
                edges = [
                    raw[max(0, s - group + 1):s].rjust(group - 1, b" ")
                    + raw[s + length - group + 1:s + length].ljust(group - 1, b" ")
                    for s in start.tolist()
                ]
                yield pa.RecordBatch.from_arrays([
                    pa.array(core.view(np.int64)), pa.array(edges, pa.binary()),
                    pa.array(np.full(len(run), doc_id.as_py(), np.int64)), pa.array(start.astype(np.int32)),
                    pa.array(least.astype(np.int32)), pa.array(most.astype(np.int32)), pa.array(known[run]),
                ], names=["core", "edge", "doc_id", "start", "least", "most", "known"])

    return texts.mapInArrow(emit, CORES)


def _sorted_by(rows: DataFrame, digit: str, rest: F.Column) -> DataFrame:
    """One radix pass: the rows that share their digit with another; ``alike`` if all of those agree in the rest."""
    shared = rows.groupBy(digit).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(rest).alias("_low"), F.max(rest).alias("_high"),
    ).where("_rows > 1").select(digit, (F.col("_low") == F.col("_high")).alias("alike"))
    return _joined(rows, shared, [digit])


def _joined(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with the values of their group.

    The groups are written first: Spark splits a hot key only if both sides of
    the join come straight from a shuffle, not from an aggregation.
    """
    return rows.join(materialize(groups, "groups"), keys)


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of byte ranges covered by repeated windows of ``length`` bytes.

    ``docs`` has ``text`` and a ``doc_id`` that no two different texts share.
    Ranges may overlap and touch.
    """
    group = min(GROUP, length)
    docs = docs.where(F.octet_length("text") >= length)
    runs = materialize(_sorted_by(_anchored_runs(docs, length), "anchor", F.col("context")), "shared-runs")

    # Where an anchor's runs differ, equal ones are settled but for one, which stands for them in the next pass.
    mixed_runs = runs.where(~F.col("alike"))
    contexts = mixed_runs.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start")).alias("one"))
    counted = _joined(mixed_runs, contexts, ["anchor", "context"])
    open_runs = counted.where((F.col("copies") == 1) | (F.struct("doc_id", "start") == F.col("one"))).groupBy(
        "doc_id").agg(F.collect_list(
            F.struct("start", "windows", "place", (F.col("copies") > 1).alias("known"))).alias("runs"))
    texts = docs.join(open_runs.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "runs")
    cores = materialize(_cores(texts, length), "window-groups")

    cores = materialize(
        _sorted_by(cores, "core", F.struct("least", "most", "edge")), "shared-window-groups")
    j = F.col("j")
    single = cores.where(~F.col("alike")).select(
        "core", "edge", "doc_id", "start", "known", F.explode(F.sequence("least", "most")).alias("j")
    ).withColumn("digit", F.substring(F.col("edge"), F.lit(group) - j, F.lit(group - 1)))
    repeated = single.groupBy("core", "j", "digit").agg(F.count(F.lit(1)).alias("_windows")).where("_windows > 1")
    last = _joined(single.where(~F.col("known")), repeated, ["core", "j", "digit"])

    def spans(rows: DataFrame, first: F.Column, windows: F.Column) -> DataFrame:
        return rows.select("doc_id", first.alias("start"), (first + windows + F.lit(length - 1)).alias("end"))

    whole = runs.where("alike").select("doc_id", "start", "windows").union(
        counted.where("copies > 1").select("doc_id", "start", "windows"))
    return spans(whole, F.col("start"), F.col("windows")).union(
        spans(cores.where("alike AND NOT known"), F.col("start") - F.col("most"),
              F.col("most") - F.col("least") + 1)
    ).union(spans(last, F.col("start") - j, F.lit(1)))


def _remove_spans(text, spans):
    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            rows: dict[str, list] = {name: [] for name in REMOVAL.names}
            data, offsets = utf8(texts)
            for i, listed in enumerate(ranges):
                own = data[offsets[i]:offsets[i + 1]]
                covered = np.zeros(len(own) + 1, np.int32)
                if listed.is_valid:
                    start, end = listed.values.flatten()
                    np.add.at(covered, np.asarray(start), 1)
                    np.add.at(covered, np.asarray(end), -1)
                gone = np.cumsum(covered[:-1]) > 0
                rows["n_bytes"].append(len(own))
                rows["n_removed"].append(int(gone.sum()))
                rows["n_spans"].append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(own) else 0)
                rows["kept"].append(own[~gone].tobytes())
            yield struct_array(rows, REMOVAL)

    return arrow_column(cut, REMOVAL, text, spans)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each document without the bytes covered by a ``length``-byte string that also starts elsewhere.

    Texts are UTF-8 bytes (null: empty), a string counts wherever it starts
    again, in the same document too, and is judged on the input.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    ranges) and ``kept`` (the remaining bytes).  Ids may be null or shared:
    rows are told apart by a hash of id and text, and rows that repeat whole
    count as copies of each other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text", "doc_id").alias("_row"))
    spans = repeated_spans(docs.select(F.col("_row").alias("doc_id"), "text"), length).distinct().groupBy(
        F.col("doc_id").alias("_row")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.join(spans.hint("shuffle_hash"), "_row", "left")
    return joined.select("doc_id", _remove_spans(F.col("text"), F.col("spans")).alias("r")).select("doc_id", "r.*")
