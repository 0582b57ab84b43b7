"""Plan shape (no Python UDFs, no whole-table single-task windows) and the win model."""

import pytest

from quotaflow import jobs
from quotaflow.plans import win_model
from quotaflow.sources.tables import read_table

BATCH_JOBS = [
    "build_master", "call_sheet", "prioritize_leads", "prioritize_prospects", "compensation_all_months",
    "daily_report_all_days", "rolling_week_trend", "activity_call_reconciliation", "top_accounts_by_revenue",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf01, name):
    plan = getattr(jobs, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rank_has_no_unpartitioned_window_over_rows(spark, sf01):
    plan = jobs.prioritize_prospects(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    # The only unpartitioned window runs over per-bucket counts, after an aggregate.
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line and "_offset" not in line:
            assert "windowspecdefinition(_bucket" in line


def test_win_model_is_deterministic_and_learns(spark, data_root):
    folder = f"{data_root}/sf0.1"
    opps, accounts = read_table(spark, folder, "opportunities"), read_table(spark, folder, "accounts")
    _, auc = win_model.train_and_score(opps, accounts)
    assert auc >= 0.60
    first = {r.Opportunity_ID: r.Win_Probability for r in win_model.conversion_likelihood(opps, accounts).collect()}
    again = {r.Opportunity_ID: r.Win_Probability for r in win_model.conversion_likelihood(opps, accounts).collect()}
    assert first.keys() == {r[0] for r in opps.select("Opportunity_ID").collect()}
    assert all(0.0 <= p <= 1.0 for p in first.values())
    assert max(abs(first[k] - again[k]) for k in first) < 1e-9


@pytest.mark.parametrize("name", ["daily_report", "daily_kpis", "weekly_trend", "weakest_reps", "projected_pay"])
def test_time_cuts_reach_the_scan(spark, sf01, name):
    plan = getattr(jobs, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "call_log.parquet" in line]
    assert scans and all("GreaterThanOrEqual(Date" in s or "LessThan(Date" in s for s in scans), scans


def test_scans_read_only_needed_columns(spark, sf01):
    plan = jobs.daily_kpis(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "Notes" not in schema and "Duration_Sec" not in schema and "Call_ID" not in schema
