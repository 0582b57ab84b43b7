"""Run one job from the command line and write its result.

    spark-submit quotaflow/cli.py JOB DATA_DIR OUTPUT [--day DAY | --month MONTH] [--format parquet|csv|json]

``JOB`` is a function name of ``quotaflow.jobs`` (``call_sheet``,
``compensation``, ``daily_report_all_days``, ...), or ``daily_run``, which
publishes all tables of a day under ``OUTPUT``.  ``DATA_DIR`` holds the exports
as Parquet or CSV.  The result replaces ``OUTPUT``.  The session is created
with the recommended settings unless one is already running.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from quotaflow import jobs
from quotaflow.plans.daily_run import daily_run
from quotaflow.session import build_session
from quotaflow.sources.comp_plan import read_plan_json
from quotaflow.sources.sinks import write_table
from quotaflow.sources.tables import read_table

DAILY_RUN = "daily_run"


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _day(text: str) -> str:
    return dt.date.fromisoformat(text).isoformat()


def _month(text: str) -> str:
    return dt.datetime.strptime(text, "%Y-%m").strftime("%Y-%m")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a quotaflow job and write its result.")
    parser.add_argument("job", choices=[*job_names(), DAILY_RUN])
    parser.add_argument("data_dir", help="folder holding the exports as <table>.parquet or <table>.csv")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    parser.add_argument("--day", type=_day, help="day to report or to score for, yyyy-mm-dd")
    parser.add_argument("--month", type=_month, help="month to pay or to report, yyyy-mm")
    parser.add_argument("--plan", help="pay plan as a JSON document, for a daily run without a comp_plan table")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    chosen = {name: value for name, value in (("day", args.day), ("month", args.month)) if value}
    takes = {"day"} if args.job == DAILY_RUN else inspect.signature(getattr(jobs, args.job)).parameters
    for name in chosen:
        if name not in takes:
            parser.error(f"{args.job} takes no --{name}")
    if args.job == DAILY_RUN and not args.day:
        parser.error("daily_run needs --day")
    spark = build_session()
    if args.job == DAILY_RUN:
        plan = read_plan_json(spark, args.plan) if args.plan else read_table(spark, args.data_dir, "comp_plan")
        totals, findings = daily_run(spark, args.data_dir, plan, args.output, args.day)
        totals.show(truncate=False)
        findings.show(truncate=False)
    else:
        write_table(getattr(jobs, args.job)(spark, args.data_dir, **chosen), args.output, args.format)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
