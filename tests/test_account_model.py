"""The account model: counts against a plain computation, laws of its probabilities."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quotaflow.plans.account_model import account_conversion_scores, account_months
from quotaflow.plans.win_model import area_under_curve
from quotaflow.sources.tables import read_table

AS_OF = "2025-12-01"


def tables(spark, folder):
    return [read_table(spark, folder, name) for name in ("accounts", "activities", "call_log")]


def test_counts_equal_plain_counts(spark, sf01):
    accounts, activities, call_log = tables(spark, sf01)
    calls = defaultdict(list)
    for r in call_log.select("Account_ID", "Date", "Logged_At", "Outcome").where("Date IS NOT NULL AND Logged_At IS NOT NULL").collect():
        calls[r.Account_ID].append(r)
    # Back 2 is October, known are calls of the three months before that were logged by its start.
    first, start, end, as_of = (datetime(2025, m, 1) for m in (7, 10, 11, 12))
    rows = account_months(accounts, activities, call_log, AS_OF).where("back = 2").collect()
    for r in rows:
        own = calls[r.Account_ID]
        known = [c for c in own if first <= c.Date < start and c.Logged_At < start]
        won = [c for c in own if start <= c.Date < end and c.Logged_At < as_of and c.Outcome == "Converted"]
        assert (round(2.718281828459045 ** r.calls_3) - 1, r.label) == (len(known), float(bool(won)))
    assert sorted(r.Account_ID for r in rows) == sorted(
        r[0] for r in accounts.select("Account_ID").distinct().collect() if r[0] is not None)


def test_scores_rank_accounts_and_ignore_what_came_later(spark, data_root):
    accounts, activities, call_log = tables(spark, f"{data_root}/sf0.1")
    scores = account_conversion_scores(accounts, activities, call_log, AS_OF)
    won = call_log.where("Outcome = 'Converted' AND Date >= '2025-12-01' AND Date < '2026-01-01'").select(
        "Account_ID", F.lit(1.0).alias("label")).distinct()
    judged = scores.join(won, "Account_ID", "left").fillna(0.0, ["label"])
    mean, share = judged.agg(F.avg("Conversion_Probability"), F.avg("label")).first()
    assert share / 2 < mean < 1.5 * share
    assert area_under_curve(judged, "Conversion_Probability") >= 0.75
    before = account_conversion_scores(
        accounts, activities.where("Activity_Date < '2025-12-01'"), call_log.where("Logged_At < '2025-12-01'"), AS_OF)
    assert {tuple(r) for r in before.collect()} == {tuple(r) for r in scores.collect()}


@pytest.mark.parametrize("rows", [0, 3])
def test_few_accounts_and_no_calls(spark, sf01, rows):
    accounts, activities, call_log = tables(spark, sf01)
    scores = account_conversion_scores(accounts.where("Account_ID IS NOT NULL").limit(rows), activities.limit(0), call_log.limit(0), AS_OF)
    assert all(0 <= r.Conversion_Probability <= 1 for r in scores.collect())
