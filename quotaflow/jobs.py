"""Runnable jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` is a folder holding the exports as Parquet tables named
``accounts``, ``contacts``, ``activities``, ``prospects``, ``call_log``,
``opportunities``, ``sales_reps`` and ``comp_plan``, or as CSV files of these
names.  Jobs for a day or month take it as ``day`` (scores are then as of its
midnight) or ``month``; the functions in ``quotaflow.plans`` have more parameters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quotaflow.plans import account_model
from quotaflow.plans import businesses as biz
from quotaflow.plans import call_patterns as pat
from quotaflow.plans import call_sheet as cs
from quotaflow.plans import compensation as comp
from quotaflow.plans import crm_checks as crm
from quotaflow.plans import estimates as est
from quotaflow.plans import leads as ld
from quotaflow.plans import master as ms
from quotaflow.plans import opportunities as opp
from quotaflow.plans import reach
from quotaflow.plans import reporting as rp
from quotaflow.plans import win_model
from quotaflow.session import checkpoint_dir
from quotaflow.sources import loaders
from quotaflow.sources.tables import read_optional, read_table, table_path
from quotaflow.streaming import follow_ups, live
from quotaflow.streaming.schemas import ACTIVITY_SCHEMA, CALL_LOG_SCHEMA
from quotaflow.streaming.sources import table_stream

RUN_DATE = "2026-01-01"
REPORT_DAY = "2025-06-16"
PAY_PERIOD = "2025-06"
SCORED_MONTH = "2025-12"
HISTORY_FIRST = "2025-12-01"
HISTORY_LAST = "2025-12-31"
CAPACITY = 25


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _midnight(day: str) -> str:
    return f"{day} 00:00:00"


# Account master and data quality.

def load_accounts(spark, data_dir):
    """Account export cleaned: earliest record per account key, date columns parsed."""
    return loaders.load_accounts(_t(spark, data_dir, "accounts"))


def load_contacts(spark, data_dir):
    """Contact export cleaned: earliest record per contact key, phone and email always present."""
    return loaders.load_contacts(_t(spark, data_dir, "contacts"))


def load_activities(spark, data_dir):
    """Activity export with parsed dates; every row kept, repeats included."""
    return loaders.load_activities(_t(spark, data_dir, "activities"))


def activity_summary(spark, data_dir):
    """Per account: activity counts by kind and first and last activity date."""
    return ms.activity_summary(_t(spark, data_dir, "activities"))


def primary_contact(spark, data_dir):
    """Each account's primary contact: its lowest contact id after deduplication."""
    return ms.primary_contact(_t(spark, data_dir, "contacts"))


def build_master(spark, data_dir):
    """The account master: one cleaned row per account with primary contact and activity counts."""
    return ms.build_master(
        _t(spark, data_dir, "accounts"),
        read_optional(spark, data_dir, "contacts"),
        read_optional(spark, data_dir, "activities"),
    )


def duplicate_count(spark, data_dir):
    """Rows, distinct keys and removable duplicates of the account and contact exports."""
    return ms.duplicate_count(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "contacts"))


def invalid_date_count(spark, data_dir):
    """Per date column, present values and those that fail to parse."""
    return ms.invalid_date_count(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "activities"))


def quality_report(spark, data_dir):
    """Findings of the master build: duplicate keys removed and dates that failed to parse."""
    return ms.quality_report(
        _t(spark, data_dir, "accounts"),
        read_optional(spark, data_dir, "contacts"),
        read_optional(spark, data_dir, "activities"),
    )


def contact_coverage(spark, data_dir):
    """Per territory, accounts without any contact or activity: gaps in CRM coverage."""
    return ms.contact_coverage(
        _t(spark, data_dir, "accounts"), _t(spark, data_dir, "contacts"), _t(spark, data_dir, "activities"))


def orphan_records(spark, data_dir):
    """Per child export, rows without an account reference or naming no exported account."""
    children = {name: _t(spark, data_dir, name)
                for name in ("contacts", "activities", "prospects", "call_log", "opportunities")}
    return ms.orphan_records(_t(spark, data_dir, "accounts"), children)


# Call sheets.

def load_prospects(spark, data_dir):
    """Prospect list ready for scoring: contact date parsed, scoring numbers zero-filled."""
    return loaders.load_prospects(_t(spark, data_dir, "prospects"))


def score_prospects(spark, data_dir, day=RUN_DATE):
    """Call-sheet scores and tier of every prospect, before the per-rep cap."""
    return cs.score_prospects(_t(spark, data_dir, "prospects"), _midnight(day))


def call_sheet(spark, data_dir, day=RUN_DATE):
    """Whom each rep should call: scored prospects, at most 25 per rep, best first."""
    return cs.call_sheet(_t(spark, data_dir, "prospects"), _midnight(day), CAPACITY)


def tier_breakdown(spark, data_dir, day=RUN_DATE):
    """Size of the call sheet and its rows per priority tier."""
    return cs.tier_breakdown(call_sheet(spark, data_dir, day))


def rep_distribution(spark, data_dir, day=RUN_DATE):
    """Call-sheet rows per rep, largest first."""
    return cs.rep_distribution(call_sheet(spark, data_dir, day))


def master_call_sheet(spark, data_dir, day=RUN_DATE):
    """The call sheet built from the account master, so reps call their own accounts."""
    return cs.master_call_sheet(
        _t(spark, data_dir, "accounts"),
        read_optional(spark, data_dir, "contacts"),
        read_optional(spark, data_dir, "activities"),
        _midnight(day), CAPACITY,
    )


def call_sheet_history(spark, data_dir):
    """One call sheet per day of December 2025, each scored as of its own date, for audit."""
    return cs.call_sheet_history(_t(spark, data_dir, "prospects"), HISTORY_FIRST, HISTORY_LAST, CAPACITY)


def call_sheet_by_roster_capacity(spark, data_dir, day=RUN_DATE):
    """Call sheet capped by each rep's roster capacity instead of one cap."""
    return cs.call_sheet_by_roster_capacity(
        _t(spark, data_dir, "prospects"), _t(spark, data_dir, "sales_reps"), _midnight(day), CAPACITY)


def rep_capacity_utilization(spark, data_dir, day=RUN_DATE):
    """Per roster rep: how full the call sheet is and how many listings wait."""
    return cs.rep_capacity_utilization(
        _t(spark, data_dir, "prospects"), _t(spark, data_dir, "sales_reps"), _midnight(day), CAPACITY)


def assign_calls_by_roster(spark, data_dir, day=RUN_DATE):
    """Each territory's best prospects dealt round-robin to its active reps up to capacity."""
    return cs.assign_calls_by_roster(
        _t(spark, data_dir, "prospects"), _t(spark, data_dir, "sales_reps"), _midnight(day), CAPACITY)


# Lead ranking.

def prioritize_leads(spark, data_dir, day=RUN_DATE):
    """Lead ranking of the account master: scores, dense priority rank and next action."""
    return ld.prioritize_leads(
        _t(spark, data_dir, "accounts"),
        read_optional(spark, data_dir, "contacts"),
        read_optional(spark, data_dir, "activities"),
        _midnight(day),
    )


def prioritize_prospects(spark, data_dir, day=RUN_DATE):
    """Lead ranking of the prospect export as it is: scores, dense rank and next action."""
    return ld.prioritize_prospects(_t(spark, data_dir, "prospects"), _midnight(day))


def top_leads(spark, data_dir, day=RUN_DATE):
    """The ten best-ranked prospect rows with name, score and next action."""
    return ld.top_leads(ld.score_prospects_as_leads(_t(spark, data_dir, "prospects"), _midnight(day)), "Prospect_ID")


def lead_summary(spark, data_dir, day=RUN_DATE):
    """Headline figures of a ranking: leads scored, mean score and number of distinct scores."""
    return ld.lead_summary(ld.score_prospects_as_leads(_t(spark, data_dir, "prospects"), _midnight(day)))


def next_action_mix(spark, data_dir, day=RUN_DATE):
    """How many prospects of each rep fall under each suggested next action."""
    return ld.next_action_mix(ld.score_prospects_as_leads(_t(spark, data_dir, "prospects"), _midnight(day)))


def lead_score_percentiles(spark, data_dir, day=RUN_DATE):
    """Approximate priority-score percentiles per territory, to set thresholds."""
    return ld.lead_score_percentiles(ld.score_prospects_as_leads(_t(spark, data_dir, "prospects"), _midnight(day)))


def fit_by_industry(spark, data_dir):
    """Account fit that also rewards target industries and company sizes."""
    return ld.fit_by_industry(_t(spark, data_dir, "accounts"))


def prospect_duplicates(spark, data_dir):
    """Prospect names listed more than once, so no business is called twice."""
    return ld.prospect_duplicates(_t(spark, data_dir, "prospects"))


def inactive_rep_book(spark, data_dir):
    """Prospects and accounts still owned by inactive reps, to reassign them."""
    return ld.inactive_rep_book(
        _t(spark, data_dir, "sales_reps"), _t(spark, data_dir, "prospects"), _t(spark, data_dir, "accounts"))


# Compensation.

def comp_rules(spark, data_dir):
    """The pay rule in force for every territory, with the fallback rule filled in."""
    return comp.comp_rules(_t(spark, data_dir, "comp_plan"), _t(spark, data_dir, "call_log"))


def load_call_log(spark, data_dir):
    """The sales log with day and month keys, as the pay and report jobs read it."""
    return loaders.load_call_log(_t(spark, data_dir, "call_log"))


def revenue_split(spark, data_dir):
    """Retention and acquisition revenue per month, rep and territory: the base of pay."""
    return comp.revenue_split(_t(spark, data_dir, "call_log"))


def compensation(spark, data_dir, month=PAY_PERIOD):
    """Commission statements of a month per rep and territory."""
    return comp.compensation(_t(spark, data_dir, "call_log"), _t(spark, data_dir, "comp_plan"), month)


def commission_total(spark, data_dir, month=PAY_PERIOD):
    """Total commission payable for a month."""
    return comp.commission_total(compensation(spark, data_dir, month), month)


def compensation_all_months(spark, data_dir):
    """Commission statements of every month in the log, for payroll backfill."""
    return comp.compensation_all_months(_t(spark, data_dir, "call_log"), _t(spark, data_dir, "comp_plan"))


def ytd_commission(spark, data_dir):
    """Year-to-date commission per rep and territory after each month."""
    return comp.ytd_commission(compensation_all_months(spark, data_dir))


def projected_pay(spark, data_dir, day=REPORT_DAY):
    """Commission from the start of the month up to a day, and its projection to month end."""
    return comp.projected_pay(_t(spark, data_dir, "call_log"), _t(spark, data_dir, "comp_plan"), day[:7],
                              _midnight(day))


def territory_commission_summary(spark, data_dir):
    """Statements, revenue and commission per month and territory."""
    return comp.territory_commission_summary(compensation_all_months(spark, data_dir))


def rep_month_scorecard(spark, data_dir):
    """One monthly line per rep: calls, conversions, revenue and commission earned."""
    return comp.rep_month_scorecard(_t(spark, data_dir, "call_log"), compensation_all_months(spark, data_dir))


# Reports.

def daily_kpis(spark, data_dir, day=REPORT_DAY):
    """Headline call KPIs of a day."""
    return rp.daily_kpis(_t(spark, data_dir, "call_log"), day)


def rep_breakdown(spark, data_dir, day=REPORT_DAY):
    """Per rep on a day: calls with an outcome, conversions and revenue."""
    return rp.rep_breakdown(_t(spark, data_dir, "call_log"), day)


def campaign_breakdown(spark, data_dir, day=REPORT_DAY):
    """Per campaign on a day: calls, conversions and conversion rate."""
    return rp.campaign_breakdown(_t(spark, data_dir, "call_log"), day)


def rep_leaderboard(spark, data_dir, day=REPORT_DAY):
    """The reps of a day ranked by conversions."""
    return rp.rep_leaderboard(_t(spark, data_dir, "call_log"), day)


def daily_report(spark, data_dir, day=REPORT_DAY):
    """The daily report of a day: KPIs with nested rep and campaign breakdowns."""
    return rp.daily_report(_t(spark, data_dir, "call_log"), day)


def daily_report_text(spark, data_dir):
    """The daily report of every logged day as fixed-width text."""
    return rp.render_report(rp.daily_report_all_days(_t(spark, data_dir, "call_log")))


def weekly_trend(spark, data_dir, day=REPORT_DAY):
    """Calls, conversions and rate per day over the week ending on a day."""
    return rp.weekly_trend(_t(spark, data_dir, "call_log"), day)


def daily_report_all_days(spark, data_dir):
    """The daily report of every day in the log, for history and dashboards."""
    return rp.daily_report_all_days(_t(spark, data_dir, "call_log"))


def rolling_week_trend(spark, data_dir):
    """For every day, trailing seven-day calls, conversions and rate."""
    return rp.rolling_week_trend(_t(spark, data_dir, "call_log"))


def monthly_trend(spark, data_dir):
    """Monthly calls, conversions, rate and revenue with the change in calls."""
    return rp.monthly_trend(_t(spark, data_dir, "call_log"))


def territory_daily_kpis(spark, data_dir):
    """Daily KPIs per territory, to compare territories."""
    return rp.territory_daily_kpis(_t(spark, data_dir, "call_log"))


def weakest_reps(spark, data_dir, month=PAY_PERIOD):
    """Per territory, the three reps with the lowest conversion rate of a month, for coaching."""
    return rp.weakest_reps(_t(spark, data_dir, "call_log"), month)


def late_call_report(spark, data_dir):
    """Per call day, calls logged late and the worst delay."""
    return rp.late_call_report(_t(spark, data_dir, "call_log"))


def approx_accounts_reached(spark, data_dir):
    """Distinct accounts each rep called per month (counted exactly)."""
    return rp.approx_accounts_reached(_t(spark, data_dir, "call_log"))


def approx_revenue_quantiles(spark, data_dir):
    """Approximate median and 90th percentile sale value per territory and month."""
    return rp.approx_revenue_quantiles(_t(spark, data_dir, "call_log"))


def top_accounts_by_revenue(spark, data_dir):
    """Per month, the ten accounts that brought the most revenue."""
    return rp.top_accounts_by_revenue(_t(spark, data_dir, "call_log"), _t(spark, data_dir, "accounts"))


def campaign_month_breakdown(spark, data_dir):
    """Calls, conversions, rate and revenue per month and campaign."""
    return rp.campaign_month_breakdown(_t(spark, data_dir, "call_log"))


# Cross-export checks.

def suspicious_values(spark, data_dir, day=RUN_DATE):
    """Counts of implausible values in the exports, to review before scoring and pay."""
    return crm.suspicious_values(
        _t(spark, data_dir, "accounts"), _t(spark, data_dir, "prospects"), _t(spark, data_dir, "call_log"),
        _t(spark, data_dir, "activities"), _midnight(day))


def call_log_duplicates(spark, data_dir):
    """Calls the dialer posted more than once, with copies and distinct versions."""
    return crm.call_log_duplicates(_t(spark, data_dir, "call_log"))


def unknown_reps(spark, data_dir):
    """Rep names in the exports missing from the roster, with the name they probably mean."""
    return crm.unknown_reps(
        _t(spark, data_dir, "sales_reps"), _t(spark, data_dir, "prospects"), _t(spark, data_dir, "accounts"),
        _t(spark, data_dir, "call_log"), _t(spark, data_dir, "activities"))


def account_call_summary(spark, data_dir):
    """Per account: calls, conversions, revenue and first and last call from the log."""
    return crm.account_call_summary(_t(spark, data_dir, "call_log"))


def off_territory_calls(spark, data_dir):
    """Per rep and month, calls logged outside the rep's home territory."""
    return crm.off_territory_calls(_t(spark, data_dir, "call_log"), _t(spark, data_dir, "sales_reps"))


def linked_account_groups(spark, data_dir):
    """Accounts linked through shared contact emails: probable duplicate businesses."""
    return crm.linked_account_groups(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "contacts"))


def activity_call_reconciliation(spark, data_dir):
    """Per account and month of 2025, CRM call activities against dialer calls."""
    return crm.activity_call_reconciliation(_t(spark, data_dir, "activities"), _t(spark, data_dir, "call_log"))


# Opportunities.

def account_opportunity_summary(spark, data_dir):
    """Per account, open, won and lost opportunity counts and amounts."""
    return opp.account_opportunity_summary(_t(spark, data_dir, "accounts"), _t(spark, data_dir, "opportunities"))


def deal_velocity(spark, data_dir):
    """Per rep: closed deals, win rate and days to close won deals."""
    return opp.deal_velocity(_t(spark, data_dir, "opportunities"))


def conversion_likelihood(spark, data_dir):
    """Learned probability that each opportunity closes won."""
    return win_model.conversion_likelihood(_t(spark, data_dir, "opportunities"), _t(spark, data_dir, "accounts"))


def account_conversion_scores(spark, data_dir, month=SCORED_MONTH):
    """Learned probability that each account converts in a month, from what was logged before it."""
    return account_model.account_conversion_scores(
        _t(spark, data_dir, "accounts"), _t(spark, data_dir, "activities"), _t(spark, data_dir, "call_log"), f"{month}-01")


# Streaming jobs: each run streams the export folder into fresh output and
# checkpoint folders under the shared checkpoint folder, then returns the
# final table.

def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def _call_stream(spark, data_dir):
    return table_stream(spark, table_path(data_dir, "call_log"), CALL_LOG_SCHEMA)


def ingest_call_log(spark, data_dir):
    """Stream the dialer log into a clean call table, each call once, undated posts quarantined."""
    base = _run_folder(spark, "ingest_call_log")
    live.ingest_call_log(_call_stream(spark, data_dir), f"{base}/calls", f"{base}/quarantine", f"{base}/checkpoint")
    return live.read_ingested(spark, f"{base}/calls")


def live_daily_kpis(spark, data_dir):
    """Daily KPIs kept current as calls stream in, late posts included."""
    base = _run_folder(spark, "live_daily_kpis")
    table = live.run_live_daily_kpis(_call_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return live.live_daily_kpis(spark, table)


def live_rep_breakdown(spark, data_dir):
    """Per day and rep, calls, conversions and revenue kept current as calls stream in."""
    base = _run_folder(spark, "live_rep_breakdown")
    table = live.run_live_rep_breakdown(_call_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return live.live_rep_breakdown(spark, table)


def streaming_activity_summary(spark, data_dir):
    """Per-account activity summary kept current as activities stream in."""
    base = _run_folder(spark, "streaming_activity_summary")
    stream = table_stream(spark, table_path(data_dir, "activities"), ACTIVITY_SCHEMA)
    table = live.run_streaming_activity_summary(stream, f"{base}/table", f"{base}/checkpoint")
    return live.streaming_activity_summary(spark, table)


def streaming_compensation(spark, data_dir):
    """Monthly commission statements kept current as calls stream in."""
    base = _run_folder(spark, "streaming_compensation")
    table = live.run_streaming_compensation(_call_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    return live.streaming_compensation(spark, table, _t(spark, data_dir, "comp_plan"))


# Further jobs.

def stale_accounts(spark, data_dir, day=RUN_DATE):
    """Master accounts idle for more than 90 days, or never contacted, per owner."""
    return ms.stale_accounts(
        _t(spark, data_dir, "accounts"),
        read_optional(spark, data_dir, "contacts"),
        read_optional(spark, data_dir, "activities"),
        _midnight(day),
    )


def rep_outcome_mix(spark, data_dir):
    """Per month and rep, calls of each outcome and their share."""
    return rp.rep_outcome_mix(_t(spark, data_dir, "call_log"))


def territory_weekly_kpis(spark, data_dir):
    """Weekly KPIs per territory, for trend charts."""
    return rp.territory_weekly_kpis(_t(spark, data_dir, "call_log"))


def weakest_reps_trend(spark, data_dir):
    """Whether each month's three weakest reps per territory improve in the next."""
    return rp.weakest_reps_trend(_t(spark, data_dir, "call_log"))


def best_call_hours(spark, data_dir):
    """Per territory, weekday and hour, how often calls reach a person, to plan dialing."""
    return rp.best_call_hours(_t(spark, data_dir, "call_log"))


def outdated_master_records(spark, data_dir):
    """Accounts whose latest export disagrees with the record the master keeps."""
    return ms.outdated_master_records(_t(spark, data_dir, "accounts"))


def stage_velocity(spark, data_dir):
    """How long deals stay in each pipeline stage, and how many that reached it were won."""
    return opp.stage_velocity(_t(spark, data_dir, "stage_history"), _t(spark, data_dir, "opportunities"))


def missed_follow_ups(spark, data_dir):
    """Qualified calls whose account was not contacted again within 14 days."""
    return crm.missed_follow_ups(_t(spark, data_dir, "call_log"), _t(spark, data_dir, "activities"))


def touches_to_conversion(spark, data_dir):
    """Per converted account, the calls, activities and days up to its first conversion."""
    return crm.touches_to_conversion(_t(spark, data_dir, "call_log"), _t(spark, data_dir, "activities"))


def compensation_dated_plan(spark, data_dir):
    """Statements of every month under the pay rule in force that month."""
    return comp.compensation_dated_plan(_t(spark, data_dir, "call_log"), _t(spark, data_dir, "comp_plan_history"))


def suspicious_values_detail(spark, data_dir, day=RUN_DATE):
    """The rows behind each suspicious-value count, as review lists."""
    return crm.suspicious_values_detail(
        _t(spark, data_dir, "accounts"), _t(spark, data_dir, "prospects"), _t(spark, data_dir, "call_log"),
        _t(spark, data_dir, "activities"), _midnight(day))


def late_pay_adjustments(spark, data_dir):
    """Commission still owed or to be reclaimed because calls reached the log after their month closed."""
    return comp.late_pay_adjustments(_t(spark, data_dir, "call_log"), _t(spark, data_dir, "comp_plan"))


def stalled_opportunities(spark, data_dir, day=RUN_DATE):
    """Open deals that have been in their stage for longer than usual, for reps to chase."""
    return opp.stalled_opportunities(_t(spark, data_dir, "stage_history"), _t(spark, data_dir, "opportunities"), _midnight(day))


def open_deal_forecast(spark, data_dir):
    """Expected revenue of open deals per rep and closing month."""
    return opp.open_deal_forecast(_t(spark, data_dir, "stage_history"), _t(spark, data_dir, "opportunities"))


def reassign_inactive_book(spark, data_dir):
    """A new owner for every prospect and account of inactive reps, evenly within each territory."""
    return ld.reassign_inactive_book(
        _t(spark, data_dir, "sales_reps"), _t(spark, data_dir, "prospects"), _t(spark, data_dir, "accounts"))


def priority_score_backtest(spark, data_dir):
    """Whether accounts with high priority scores converted in the month after scoring."""
    return ld.priority_score_backtest(
        _t(spark, data_dir, "accounts"), _t(spark, data_dir, "activities"), _t(spark, data_dir, "call_log"))


def misspelled_account_duplicates(spark, data_dir):
    """Account names that differ only by a typing error or two: probable duplicates to review."""
    return biz.misspelled_account_duplicates(_t(spark, data_dir, "accounts"))


def match_prospects_to_accounts(spark, data_dir):
    """The account behind each prospect listing that names none, by name, phone or email."""
    return biz.match_prospects_to_accounts(*[_t(spark, data_dir, name) for name in ("prospects", "accounts", "contacts")])


def business_master(spark, data_dir):
    """The account master with one row per business, so that two reps don't work the same one."""
    return biz.business_master(*[_t(spark, data_dir, name) for name in ("accounts", "contacts", "activities")])


def rep_call_sessions(spark, data_dir):
    """Each rep's blocks of uninterrupted calling, with talk time and results."""
    return pat.rep_call_sessions(_t(spark, data_dir, "call_log"))


def winning_call_sequences(spark, data_dir):
    """How often the next call converts after each sequence of up to three outcomes."""
    return pat.winning_call_sequences(_t(spark, data_dir, "call_log"))


def campaign_attribution(spark, data_dir):
    """Conversions divided among the campaigns that led to them, to divide the budget."""
    return pat.campaign_attribution(_t(spark, data_dir, "call_log"))


def rep_conversion_shifts(spark, data_dir):
    """The week in which each rep's conversion rate changed most, and whether by more than chance."""
    return pat.rep_conversion_shifts(_t(spark, data_dir, "call_log"))


def deal_survival(spark, data_dir, day=RUN_DATE):
    """Share of deals still open and already won by days since creation, per campaign."""
    return opp.deal_survival(_t(spark, data_dir, "opportunities"), day)


def call_log_drift(spark, data_dir):
    """Months in which a column of the log looks unlike the month before, to catch broken exports."""
    return rp.call_log_drift(_t(spark, data_dir, "call_log"))


def payroll_ledger(spark, data_dir):
    """What each monthly pay run pays or reclaims, corrections of earlier months included."""
    return comp.payroll_ledger(_t(spark, data_dir, "call_log"), _t(spark, data_dir, "comp_plan"))


def live_missed_follow_ups(spark, data_dir, day=RUN_DATE):
    """Alerts for qualified calls without a follow-up, raised and withdrawn while calls stream in."""
    base = _run_folder(spark, "live_missed_follow_ups")
    table = follow_ups.run_follow_up_alerts(
        _call_stream(spark, data_dir), _t(spark, data_dir, "activities"), f"{base}/table", f"{base}/checkpoint")
    return table.current(spark, day)


def accounts_reached_any_range(spark, data_dir):
    """Accounts called per territory in every range of whole months of 2025, from stored daily summaries."""
    path = f"{_run_folder(spark, 'accounts_reached')}/daily"
    reach.store_daily_reach(_t(spark, data_dir, "call_log"), path)
    return reach.accounts_reached(spark, path, reach.month_ranges(2025))


def call_volume_forecast(spark, data_dir, day=RUN_DATE):
    """Expected calls per territory for the next 28 days, with a backtest on the last 28."""
    return est.call_volume_forecast(_t(spark, data_dir, "call_log"), day)


def campaign_lift_intervals(spark, data_dir):
    """How much better each campaign converts than the others, with a 95 % interval."""
    return est.campaign_lift_intervals(_t(spark, data_dir, "call_log"))
