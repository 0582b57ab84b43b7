"""Write job results together with the summaries derived from what was written.

Each ``publish_*`` function writes its main output, reads it back, and
derives the summaries from the written rows, so the summaries describe
exactly the published data even if the inputs change between steps.  Outputs
keyed by date or month replace only the keys written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.money import exact_sum
from quotaflow.plans.call_sheet import rep_distribution, tier_breakdown
from quotaflow.plans.compensation import commission_total
from quotaflow.plans.leads import lead_summary, top_leads
from quotaflow.plans.reporting import render_report
from quotaflow.session import materialize
from quotaflow.sources.sinks import write_by_key, write_one_key, write_table, write_text_by_key


def publish_master(master: DataFrame, findings: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Replace ``path/master`` and ``path/quality_report``; return both as read back.

    Pass the pair from ``plans.master.master_build``, which deduplicates each export once for both.
    """
    spark = master.sparkSession
    write_table(master, f"{path}/master")
    write_table(findings, f"{path}/quality_report")
    return spark.read.parquet(f"{path}/master"), spark.read.parquet(f"{path}/quality_report")


def publish_call_sheet(sheet: DataFrame, path: str, run_date) -> dict[str, DataFrame]:
    """Write the sheet and its tier and rep summaries under ``Run_Date=run_date`` only."""
    written = write_one_key(sheet, f"{path}/sheet", "Run_Date", run_date)
    return {
        "sheet": written,
        "tier_breakdown": write_one_key(tier_breakdown(written), f"{path}/tier_breakdown", "Run_Date", run_date),
        "rep_distribution": write_one_key(rep_distribution(written), f"{path}/rep_distribution", "Run_Date", run_date),
    }


def publish_lead_ranking(ranked: DataFrame, path: str, id_col: str) -> dict[str, DataFrame]:
    """Replace the ranking at ``path/ranking``; write its top ten and summary beside it."""
    spark = ranked.sparkSession
    write_table(ranked, f"{path}/ranking")
    written = spark.read.parquet(f"{path}/ranking")
    write_table(top_leads(written, id_col), f"{path}/top_leads")
    write_table(lead_summary(written), f"{path}/lead_summary")
    return {name: spark.read.parquet(f"{path}/{name}") for name in ("ranking", "top_leads", "lead_summary")}


def publish_statements(statements: DataFrame, path: str, period: str) -> DataFrame:
    """Write a month's statements under ``Period=period``; nothing for an empty month.

    Returns the commission total of the statements that this call wrote (0 when none).
    """
    if statements.isEmpty():
        written = statements
    else:
        written = write_one_key(statements, f"{path}/statements", "Period", period)
    return write_one_key(
        commission_total(written, period), f"{path}/commission_total", "Period", period
    ).withColumn("Period", F.lit(period)).select("Period", "Statements", "Total_Commission")


def publish_daily_reports(report: DataFrame, path: str) -> None:
    """Write one fixed-width text report per date under ``path/date=<day>``."""
    write_text_by_key(render_report(report), path, "date", "report")


def publish_call_sheet_history(history: DataFrame, path: str, first: str, last: str) -> None:
    """Write the sheets of the days ``first`` to ``last``, one folder per ``Run_Date``; other days stay."""
    start, end = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    write_by_key(history, path, "Run_Date", covered=[start + dt.timedelta(i) for i in range((end - start).days + 1)])


def publish_statement_months(statements: DataFrame, path: str, months: tuple[str, ...] = ()) -> None:
    """Write the statements of several months, one folder per ``Period``; other months stay.

    Months that the run was made for are emptied if they have no statements.
    """
    write_by_key(statements, path, "Period", covered=months)


def publish_report_history(reports: DataFrame, path: str, days: tuple[str, ...] = ()) -> None:
    """Write daily reports, one folder per ``date``, and empty those of ``days`` without calls; other days stay."""
    write_by_key(reports, path, "date", covered=days)


def publish_review_lists(details: DataFrame, path: str) -> None:
    """Replace the review lists by those of ``suspicious_values_detail``, one folder per dataset and check."""
    details.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dataset", "check").parquet(path)


def publish_payments(ledger: DataFrame, path: str, months: tuple[str, ...] = ()) -> DataFrame:
    """Write a payment list per ``Pay_Month`` and return the total amount of each month written.

    Other months stay; those of ``months`` are emptied if they have no payments.
    """
    total = materialize(ledger, "payments")
    write_by_key(total, path, "Pay_Month", covered=months)
    return total.groupBy("Pay_Month").agg(exact_sum(F.col("Amount")).alias("Amount"))
