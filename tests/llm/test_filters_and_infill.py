"""Filter audit, rearranged texts and the quality rules against plain computations."""

import hashlib
import itertools
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotaflow.llm import jobs
from quotaflow.llm.filter_audit import audit_filters, failed_filters
from quotaflow.llm.infill import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, fill_in_middle, restore
from quotaflow.llm.rule_ensemble import fit_rules, quality_scores, train_quality

LONG = " ".join(f"word{i}" for i in range(60))
ODD_TEXTS = [
    None, "", None, LONG, LONG, LONG + "\n", LONG.upper(), "a b " * 40, LONG + " #", "\n\n\n", "é\nß ü\n" * 30, "no break",
    "line\nlast", "has <P> inside\nof it", LONG + "\n" + LONG, "\x0b \t", LONG,
]


def odd_documents(spark):
    """Odd texts twice, some under one id or none, with columns named like those the operators add."""
    rows = [(i, t, ("a", "b", None, "")[i % 4], 0) for i, t in enumerate(ODD_TEXTS * 2)] + [(3, LONG, "a", 0), (None, LONG, "b", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mask int").withColumns(
        {c: F.lit("x") for c in ("id", "part", "n", "form", "A", "words", "row", "digest", "h")})


def plain_failures(docs):
    smallest = {}
    for r in docs:
        if r.doc_id is not None:
            smallest[r.text or ""] = min(r.doc_id, smallest.get(r.text or "", r.doc_id))
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield r.source or "", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)), r.doc_id is not None and smallest[text] < r.doc_id)


def test_filter_audit_equals_plain_counts(spark):
    docs = odd_documents(spark)
    parts = defaultdict(list)
    for part, failures in plain_failures(docs.collect()):
        parts[part].append(dict(zip("ABCDE", failures)))
    expected = {}
    for part, rows in parts.items():
        shapley = defaultdict(int)
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                gone = [any(r[c] for c in order[:step - 1]) for r in rows]
                removed = sum(r[letter] and not g for r, g in zip(rows, gone))
                shapley[letter] += removed
                expected[part, order, step] = (
                    sum(not g and not r[letter] for r, g in zip(rows, gone)), removed,
                    sum(r[letter] and g for r, g in zip(rows, gone)), sum(r[letter] and sum(r.values()) == 1 for r in rows))
        for part_, order, step in list(expected):
            if part_ == part:
                expected[part, order, step] += (shapley[order[step - 1]],)
    found = audit_filters(failed_filters(docs), "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in found} == expected
    assert len(found) == len(expected) == 600 * len(parts)


def test_filter_audit_takes_other_filters_and_tallies(spark):
    failed = spark.createDataFrame(
        [("s", True, True, True), ("s", False, True, None), ("s", None, False, True)], "part string, x boolean, y boolean, good boolean")
    found = {(r.filter_order, r.step): (r.kept, r.removed, r.good_lost) for r in audit_filters(failed, "xy", tallies=["good"]).collect()}
    assert found == {("xy", 1): (2, 1, 1), ("xy", 2): (1, 1, 0), ("yx", 1): (1, 2, 1), ("yx", 2): (1, 0, 0)}
    assert audit_filters(failed.limit(0), "xy").count() == 0
    for letters in ("", "xx", "abcdefg"):
        with pytest.raises(ValueError):
            audit_filters(failed, letters)


@pytest.mark.parametrize("positions,kinds", [
    (range(1, 200_000, 97), {ArrayContainer}),
    (range(5, 70_000), {RunContainer}),
    ([i for i in range(150_000) if i % 7 in (0, 2, 3)], {BitmapContainer}),
    ([0, 65_535, 65_536, 10**9, 5 * 10**9], {ArrayContainer, RunContainer}),
    ([*range(0, 60_000, 2), *range(70_000, 130_000), 300_000], None),
    ([], set()),
])
def test_boundary_set_selects_every_position(positions, kinds):
    positions = list(positions)
    found = BoundarySet(np.array(positions, np.int64))
    assert len(found) == len(positions)
    assert kinds is None or {type(c) for c in found.containers} <= kinds
    ranks = range(len(positions)) if len(positions) < 1000 else [0, 1, len(positions) - 1, *range(3, len(positions), 331)]
    assert [found.select(k) for k in ranks] == [positions[k] for k in ranks]


def plain_infill(doc_id, text, percent):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 60])
def test_rearranged_texts_equal_plain_ones_and_can_be_restored(spark, percent):
    docs = odd_documents(spark)
    moved = fill_in_middle(docs, percent=percent).withColumn("restored", restore(F.col("output"), F.col("form")))
    found = [tuple(r) for r in moved.collect()]
    expected = [(r.doc_id, *plain_infill(r.doc_id, r.text or "", percent), r.text or "") for r in docs.collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_rules_learn_what_single_statistics_do_not_tell():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] > 0.4)).astype(float)
    ensemble = fit_rules(x[:3000], y[:3000], ["a", "b", "c", "d"])
    logit = np.full(1000, ensemble.bias)
    for weight, conditions in ensemble.rules:
        logit += weight * np.logical_and.reduce([(x[3000:, "abcd".index(c.statistic)] > c.threshold) == c.above for c in conditions])
    assert ((logit > 0) == y[3000:]).mean() > 0.97
    assert len(ensemble.rules) < 60


def test_quality_scores_of_held_out_documents(spark, sf01):
    found = jobs.quality_predictions(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    right = found.where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).cast("int"))
    assert right.agg(F.avg(right.columns[0])).first()[0] > 0.95
    assert found.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()


def test_quality_rules_without_labels_and_with_odd_texts(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 0), (7, 1), (None, 1), (8, None)], "doc_id long, quality int")
    for some in (labels, labels.where("quality = 1"), labels.limit(0)):
        scores = [r.score for r in quality_scores(docs, train_quality(docs, some)).collect()]
        assert len(scores) == docs.count() and all(0 < s < 1 for s in scores)
    assert quality_scores(docs.limit(0), train_quality(docs, labels)).count() == 0
