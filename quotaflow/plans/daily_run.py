"""From a folder of delivered CSV exports to the published tables of one day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.money import exact_sum
from quotaflow.plans import call_sheet as cs
from quotaflow.plans import publish
from quotaflow.plans.compensation import compensation
from quotaflow.plans.leads import LEAD_COLUMNS, add_lead_scores
from quotaflow.plans.master import CONTACT_COLUMNS, build_master, master_build
from quotaflow.plans.reporting import daily_report
from quotaflow.sources import loaders
from quotaflow.sources.csv import read_export
from quotaflow.sources.sinks import write_table

# The exports that a day's delivery holds.
DELIVERED = ("accounts", "contacts", "activities", "prospects", "call_log")


def master_from_csv(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write the account master of a folder of CSV exports to ``path``, replacing the previous one.

    A column that accounts and contacts both have is kept twice: ``_x`` is the
    account's own value, ``_y`` that of its primary contact.
    """
    master = build_master(*[read_export(spark, folder, name) for name in ("accounts", "contacts", "activities")])
    twice = [c for c in CONTACT_COLUMNS if f"Account_{c}" in master.columns]
    names = {f"Account_{c}": f"{c}_x" for c in twice} | {c: f"{c}_y" for c in twice}
    write_table(master.withColumnsRenamed(names), path)
    return spark.read.parquet(path)


def daily_run(spark: SparkSession, folder: str, plan: DataFrame, path: str, day: str) -> tuple[DataFrame, DataFrame]:
    """Publish a day's master, lead ranking, call sheet, pay statements and report under ``path``.

    The master and the ranking replace the previous ones; the call sheet and
    the report replace those of ``day``, the statements those of its month.
    All exports are checked for their columns before anything is written.
    Returns control totals of what was written, one row per output, and the
    quality findings of the master.
    """
    exports = {name: read_export(spark, folder, name) for name in DELIVERED}
    midnight, period = f"{day} 00:00:00", day[:7]
    master, findings = publish.publish_master(
        *master_build(exports["accounts"], exports["contacts"], exports["activities"]), path)
    ranked = add_lead_scores(master, F.col("Last_Contact"), midnight).select(*master.columns, *LEAD_COLUMNS)
    leads = publish.publish_lead_ranking(ranked, f"{path}/leads", "Account_ID")["ranking"]
    sheet = publish.publish_call_sheet(cs.call_sheet(exports["prospects"], midnight), f"{path}/call_sheets", day)["sheet"]
    log = loaders.load_call_log(exports["call_log"])
    pay = publish.publish_statements(compensation(log, plan, period), f"{path}/pay", period)
    report = daily_report(log, day)
    publish.publish_daily_reports(report, f"{path}/reports")

    def totals(output: str, rows: DataFrame, total: Column, count: Column | None = None) -> DataFrame:
        count = F.count(F.lit(1)) if count is None else count
        return rows.agg(count.alias("Rows"), F.coalesce(total.cast("double"), F.lit(0.0)).alias("Total")).select(
            F.lit(output).alias("Output"), "Rows", "Total")

    written = [
        totals("account_master", master, F.sum("Total_Interactions")),
        totals("ranked_leads", leads, exact_sum(F.col("Priority_Score"))),
        totals("call_sheet", sheet, exact_sum(F.col("Combined_Score"))),
        totals("statements", pay, F.sum("Total_Commission"), F.sum("Statements")),
        totals("daily_report", report, F.sum("revenue")),
    ]
    return reduce(DataFrame.unionByName, written), findings
