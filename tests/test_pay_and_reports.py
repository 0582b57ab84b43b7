"""Commission pay and the daily, weekly and monthly reports."""

import datetime as dt
from decimal import Decimal

import pytest

from quotaflow.plans import compensation as comp

LOG = ("Call_ID bigint, Date timestamp_ntz, Logged_At timestamp_ntz, Rep_Name string, Territory string, "
       "Account_ID bigint, Campaign_Type string, Outcome string, Revenue_Type string, Revenue decimal(18,2)")
PLAN = ("Territory string, retention_weight double, acquisition_weight double, retention_goal double, "
        "acquisition_goal double, base_rate double")


# Made-up dialer rows for the tests.
def _call(i, when, rep="R1", terr="East", outcome="Converted", kind="Retention", revenue="0", camp="Referral"):
    return (i, when, when, rep, terr, 1, camp, outcome, kind, Decimal(revenue) if revenue is not None else None)


@pytest.fixture()
def plan(spark):
    return spark.createDataFrame([
        ("East", 0.6, 0.4, 50000.0, 30000.0, 0.08), ("West", 0.6, 0.4, 45000.0, 28000.0, 0.08),
        ("Zero", 0.5, 0.5, None, 0.0, 0.10),
    ], PLAN)


def test_worked_commissions(spark, plan):
    t = dt.datetime(2025, 6, 3, 10)
    rows = [_call(1, t, "Ann", "East", kind="Retention", revenue="48000"),
            _call(2, t, "Ann", "East", kind="Acquisition", revenue="25000"),
            _call(3, t, "Ben", "West", kind="Retention", revenue="52000"),
            _call(4, t, "Ben", "West", kind="Acquisition", revenue="28000"),
            _call(5, t, "Cy", "Zero", kind="Other", revenue="900"),
            _call(6, t, "Di", "North", kind="Retention", revenue="1000"),
            _call(7, dt.datetime(2025, 7, 1), "Ann", "East", kind="Retention", revenue="1000")]
    out = {(r.Rep_Name, r.Territory): r for r in comp.compensation(spark.createDataFrame(rows, LOG), plan,
                                                                   "2025-06").collect()}
    ann, ben, cy, di = out[("Ann", "East")], out[("Ben", "West")], out[("Cy", "Zero")], out[("Di", "North")]
    assert (ann.Retention_Commission, ann.Acquisition_Commission, ann.Total_Commission) == (2304.0, 800.0, 3104.0)
    assert (ann.Retention_Goal_Pct, ann.Acquisition_Goal_Pct) == (96.0, 83.3)
    assert (ben.Total_Commission, ben.Retention_Goal_Pct, ben.Acquisition_Goal_Pct) == (3392.0, 115.6, 100.0)
    assert (cy.Total_Commission, cy.Retention_Goal_Pct, cy.Acquisition_Goal_Pct) == (0.0, 0.0, 0.0)
    assert di.Total_Commission == 48.0  # fallback rule: 1000 * 0.08 * 0.6
    assert len(out) == 4


def test_rule_without_rate_is_rejected(spark):
    bad = spark.createDataFrame([("East", 0.6, 0.4, 1.0, 1.0, None)], PLAN)
    rows = [_call(1, dt.datetime(2025, 6, 3), revenue="10")]
    with pytest.raises(Exception, match="lacks base_rate"):
        comp.compensation(spark.createDataFrame(rows, LOG), bad, "2025-06").collect()


def test_comp_rules_fallback_and_exact_names(spark, plan):
    rows = [_call(1, dt.datetime(2025, 6, 3), terr="east"), _call(2, dt.datetime(2025, 6, 3), terr=None)]
    rules = {r.Territory: r for r in comp.comp_rules(plan, spark.createDataFrame(rows, LOG)).collect()}
    assert set(rules) == {"East", "West", "Zero", "east"}
    assert rules["east"].Has_Rule is False and rules["east"].base_rate == 0.08
    assert rules["Zero"].retention_goal is None


def test_commission_total_and_empty_month(spark, plan):
    rows = [_call(1, dt.datetime(2025, 6, 3), revenue="100.05")]
    stmts = comp.compensation(spark.createDataFrame(rows, LOG), plan, "2025-05")
    assert stmts.count() == 0
    total = comp.commission_total(stmts, "2025-05").first()
    assert (total.Statements, total.Total_Commission) == (0, 0.0)


def test_month_filter_reaches_the_scan(spark, sf01):
    from quotaflow import jobs

    plan = jobs.compensation(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Date)" in plan and "GreaterThanOrEqual(Date" in plan
