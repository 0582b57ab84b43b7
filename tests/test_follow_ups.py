"""Follow-up alerts come while calls stream in, and end as the batch job says."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotaflow.plans.crm_checks import missed_follow_ups
from quotaflow.sources.tables import read_table
from quotaflow.streaming.follow_ups import FollowUpAlerts, run_follow_up_alerts
from quotaflow.streaming.schemas import CALL_LOG_SCHEMA
from quotaflow.streaming.sources import export_stream
from tests.compare import assert_same


@pytest.mark.parametrize("in_order", [True, False])
def test_alerts_over_several_stops_equal_the_batch_job(spark, sf01, tmp_path, in_order):
    log, activities = read_table(spark, sf01, "call_log").where("Date >= '2025-09-01' OR Date IS NULL"), read_table(spark, sf01, "activities")
    parts = log.withColumn("part", F.ntile(4).over(Window.orderBy("Logged_At"))).persist()
    inbox, output = tmp_path / "inbox", str(tmp_path / "alerts")
    seen = []
    for part in ([1, 2, 3, 4] if in_order else [2, 1, 4, 3]):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(inbox))
        table = run_follow_up_alerts(export_stream(spark, str(inbox), CALL_LOG_SCHEMA), activities, output, str(tmp_path / "checkpoint"))
        seen.append({r.Call_ID: r.First_Known for r in table.alerts.current(spark).collect()})
    found = table.current(spark, "2026-01-01")
    open_alerts = found.where("Withdrawn_At IS NULL").select("Call_ID", "Call_Day", "Account_ID").collect()
    assert_same(open_alerts, missed_follow_ups(log, activities).select("Call_ID", "Call_Day", "Account_ID").collect(), "alerts")
    whole = run_follow_up_alerts(
        export_stream(spark, str(inbox), CALL_LOG_SCHEMA), activities, str(tmp_path / "once"), str(tmp_path / "once-checkpoint"))
    assert_same(found.collect(), whole.current(spark, "2026-01-01").collect(), "one batch")
    if in_order:
        assert 0 < len(seen[0]) < len(seen[1]) < len(seen[3])


def test_a_late_post_withdraws_an_alert_raised_before(spark, sf01, tmp_path):
    inbox, activities = tmp_path / "inbox", read_table(spark, sf01, "activities").limit(0)
    empty = spark.createDataFrame([], CALL_LOG_SCHEMA)
    day = lambda n: dt.datetime(2025, 3, n, 12)
    posts = [
        [(1, day(1), day(1), 7, "Qualified"), (2, day(1), day(1), 8, "Qualified")],
        [(3, day(20), day(20), 9, "Busy")],
        [(4, day(5), day(21), 7, "Busy"), (4, day(5), day(21), 7, "Busy"), (5, day(2), day(22), 9, "Qualified")],
    ]
    alerts = []
    for rows in posts:
        new = spark.createDataFrame(rows, "Call_ID long, Date timestamp_ntz, Logged_At timestamp_ntz, Account_ID long, Outcome string")
        empty.unionByName(new, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(str(inbox))
        table = run_follow_up_alerts(export_stream(spark, str(inbox), CALL_LOG_SCHEMA), activities, str(tmp_path / "alerts"), str(tmp_path / "c"))
        alerts.append({r.Call_ID: r.First_Known for r in table.alerts.current(spark).collect()})
    assert alerts == [{}, {1: None, 2: None}, {1: day(21), 2: None, 5: None}]
    found = {r.Call_ID: (r.Alert_At, r.Withdrawn_At) for r in table.current(spark, "2026-01-01").collect()}
    assert found == {1: (dt.datetime(2025, 3, 16), day(21)), 2: (dt.datetime(2025, 3, 16), None), 5: (day(22), None)}


def test_alerts_of_an_empty_log(spark, sf01, tmp_path):
    (tmp_path / "inbox").mkdir()
    table = run_follow_up_alerts(export_stream(spark, str(tmp_path / "inbox"), CALL_LOG_SCHEMA), read_table(spark, sf01, "activities"),
                                 str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    assert table.current(spark, "2026-01-01").count() == 0


def test_follow_ups_are_found_on_each_allowed_day_without_copies_per_day(spark, tmp_path):
    table = FollowUpAlerts(str(tmp_path / "alerts"), days=14)
    first = dt.date(2025, 3, 1)
    days = [first + dt.timedelta(n) for n in range(60)]
    calls = spark.createDataFrame([(n, 7, day) for n, day in enumerate(days[:30])], "Call_ID long, Account_ID long, Call_Day date")
    contacts = spark.createDataFrame([(7, day) for day in days] + [(8, first)], "Account_ID long, Contact_Day date")
    found = {(r.Call_ID, r.Contact_Day) for r in table._follow_ups(calls, contacts).collect()}
    assert found == {(n, days[n + after]) for n in range(30) for after in range(1, 15)}
    assert max(r["count"] for r in table._asked(calls).groupBy("Call_ID").count().collect()) == 2
