"""Approximate jobs stay within their stated error."""

import math
import os

import pytest
from pyspark.sql import functions as F
from quotaflow.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_score_percentiles_rank_error(spark, folder):
    from quotaflow.plans import leads

    ranked = leads.prioritize_prospects(read_table(spark, folder, "prospects"))
    scores = {}
    for r in ranked.where(F.col("Territory").isNotNull()).select("Territory", "Priority_Score").collect():
        scores.setdefault(r.Territory, []).append(r.Priority_Score)
    rows = leads.lead_score_percentiles(ranked).collect()
    assert len(rows) == len(scores)
    for r in rows:
        values = sorted(scores[r.Territory])
        n = len(values)
        assert r.N == n
        for q, got in ((0.1, r.P10), (0.25, r.P25), (0.5, r.P50), (0.75, r.P75), (0.9, r.P90)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= max(1, 0.01 * n)
