"""Streaming jobs resume without loss or double counting and end equal to the batch jobs."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotaflow import jobs
from quotaflow.plans import compensation as comp
from quotaflow.plans import master as ms
from quotaflow.sources.tables import read_table
from quotaflow.streaming import live
from quotaflow.streaming.changelog import ChangelogTable
from quotaflow.streaming.schemas import ACTIVITY_SCHEMA, CALL_LOG_SCHEMA
from quotaflow.streaming.sources import export_stream, table_stream
from tests.compare import assert_same


def _split(df, folder, parts, order):
    """Write ``df`` in ``parts`` files in ``order`` order (arrival order), one subfolder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _drop_in(src, inbox, i):
    """Move one prepared file into the watched folder (simulates a new arrival)."""
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(inbox, f"call_log-{i:03d}.parquet"))


@pytest.fixture()
def arrivals(spark, sf01, tmp_path):
    log = read_table(spark, sf01, "call_log")
    parts = _split(log, str(tmp_path / "prepared"), 3, F.col("Logged_At"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    return log, parts, str(inbox)


def test_streaming_compensation_matches_batch(spark, sf01, arrivals, tmp_path):
    log, parts, inbox = arrivals
    plan = read_table(spark, sf01, "comp_plan")
    out, ckpt = str(tmp_path / "pay"), str(tmp_path / "pay_ckpt")
    _drop_in(parts[0], inbox, 0)
    live.run_streaming_compensation(export_stream(spark, inbox, CALL_LOG_SCHEMA, "call_log-*.parquet"), out, ckpt)
    _drop_in(parts[1], inbox, 1)
    _drop_in(parts[2], inbox, 2)
    table = live.run_streaming_compensation(export_stream(spark, inbox, CALL_LOG_SCHEMA, "call_log-*.parquet"), out,
                                            ckpt)
    got = live.streaming_compensation(spark, table, plan)
    assert_same([tuple(r) for r in got.collect()],
                [tuple(r) for r in comp.compensation_all_months(log, plan).collect()], "streamed pay")


def test_ingest_accepts_each_call_once(spark, arrivals, tmp_path):
    log, parts, inbox = arrivals
    base = str(tmp_path / "ingest")
    _drop_in(parts[0], inbox, 0)
    stream = export_stream(spark, inbox, CALL_LOG_SCHEMA, "call_log-*.parquet")
    live.ingest_call_log(stream, f"{base}/calls", f"{base}/quarantine", f"{base}/ckpt")
    _drop_in(parts[1], inbox, 1)
    _drop_in(parts[2], inbox, 2)
    stream = export_stream(spark, inbox, CALL_LOG_SCHEMA, "call_log-*.parquet")
    live.ingest_call_log(stream, f"{base}/calls", f"{base}/quarantine", f"{base}/ckpt")
    calls = live.read_ingested(spark, f"{base}/calls")
    expected = log.where(F.col("Date").isNotNull()).dropDuplicates(["Call_ID"])
    assert calls.count() == calls.select("Call_ID").distinct().count() == expected.count()
    assert_same([tuple(r) for r in calls.collect()], [tuple(r) for r in expected.collect()], "accepted calls")
    quarantine = live.read_ingested(spark, f"{base}/quarantine")
    assert quarantine.count() == log.where(F.col("Date").isNull()).select("Call_ID").distinct().count()


def test_streaming_activity_summary_matches_batch(spark, sf01, tmp_path):
    acts = read_table(spark, sf01, "activities")
    inbox = tmp_path / "acts"
    inbox.mkdir()
    acts.coalesce(1).write.parquet(str(tmp_path / "prep"))
    _drop_in(str(tmp_path / "prep"), str(inbox), 0)
    stream = export_stream(spark, str(inbox), ACTIVITY_SCHEMA, "call_log-*.parquet")
    table = live.run_streaming_activity_summary(stream, str(tmp_path / "o"), str(tmp_path / "c"))
    got = live.streaming_activity_summary(spark, table)
    assert_same([tuple(r) for r in got.collect()], [tuple(r) for r in ms.activity_summary(acts).collect()],
                "streamed activity summary")


def test_ingest_drops_reposts_however_late(spark, tmp_path):
    import datetime as dt

    def post(call_id, logged, date="keep"):
        when = dt.datetime(2025, 6, 1) + dt.timedelta(days=logged)
        call_time = when - dt.timedelta(hours=1) if date == "keep" else None
        return (call_id, call_time, when, "R", "East", 1, "c", "Converted", "Retention", None, None, None)

    batches = [
        [post(1, 0), post(2, 0), post(9, 0, date=None)],
        [post(3, 2), post(1, 0)],            # re-post of call 1
        [post(4, 30), post(9, 0, date=None)],  
        [post(2, 0), post(5, 31)],           # re-post of call 2 after a month
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    base = str(tmp_path / "out")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, CALL_LOG_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"b{i}"))
        _drop_in(str(tmp_path / f"b{i}"), str(inbox), i)
        live.ingest_call_log(export_stream(spark, str(inbox), CALL_LOG_SCHEMA, "call_log-*.parquet"),
                             f"{base}/calls", f"{base}/quarantine", f"{base}/ckpt")
    calls = sorted(r.Call_ID for r in live.read_ingested(spark, f"{base}/calls").collect())
    assert calls == [1, 2, 3, 4, 5]
    assert [r.Call_ID for r in live.read_ingested(spark, f"{base}/quarantine").collect()] == [9]


def test_ingest_in_any_file_order_and_replayed(spark, sf01, tmp_path):
    log = read_table(spark, sf01, "call_log")
    table, base = str(tmp_path / "call_log.parquet"), str(tmp_path / "ingest")
    log.repartition(5, "Call_ID").write.parquet(table)
    for attempt in ("a", "b"):
        # The second checkpoint starts anew and so replays batch 0 over the first one's output.
        live.ingest_call_log(table_stream(spark, table, CALL_LOG_SCHEMA), f"{base}/calls", f"{base}/quarantine", f"{base}/{attempt}")
        calls = live.read_ingested(spark, f"{base}/calls")
        expected = log.where(F.col("Date").isNotNull()).dropDuplicates(["Call_ID"])
        assert_same([tuple(r) for r in calls.collect()], [tuple(r) for r in expected.collect()], "accepted calls")


@pytest.mark.parametrize("job", ["ingest_call_log", "live_daily_kpis", "streaming_activity_summary"])
def test_streamed_tables_may_be_folders(spark, sf01, tmp_path, job):
    for name in ("call_log", "activities"):
        read_table(spark, sf01, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    run = getattr(jobs, job)
    assert_same([tuple(r) for r in run(spark, str(tmp_path)).collect()], [tuple(r) for r in run(spark, sf01).collect()], job)


def test_changelog_reads_from_its_last_snapshot(spark, tmp_path):
    table = ChangelogTable(str(tmp_path / "t"), ["k"], snapshot_every=3)
    for batch in range(8):
        table.write_batch(spark.createDataFrame([(batch % 4, batch), (9, -batch)], "k int, v int"), batch)
    table.write_batch(spark.createDataFrame([(3, 7), (9, -7)], "k int, v int"), 7)
    assert {tuple(r) for r in table.current(spark).collect()} == {(0, 4), (1, 5), (2, 6), (3, 7), (9, -7)}
    assert len(table.current(spark).inputFiles()) < 8


@pytest.mark.parametrize("batches", [1, 2])
def test_ingest_accepts_a_call_first_posted_without_its_time(spark, tmp_path, batches):
    row = "cast({} as bigint) Call_ID, cast({} as timestamp_ntz) Date, timestamp_ntz'2025-06-02 {}:00:00' Logged_At"
    posts = [row.format(1, "null", 10), row.format(1, "'2025-06-02 09:00:00'", 11), row.format(2, "null", 11)]
    names = [c.split()[0] for c in CALL_LOG_SCHEMA.split(", ")]
    inbox, base = tmp_path / "inbox", str(tmp_path / "out")
    inbox.mkdir()
    for i, part in enumerate([posts] if batches == 1 else [posts[:1], posts[1:]]):
        rows = spark.sql(" union all ".join(f"select {p}" for p in part))
        rows.select(*[c if c in rows.columns else F.lit(None).alias(c) for c in names]).to(
            spark.createDataFrame([], CALL_LOG_SCHEMA).schema).coalesce(1).write.parquet(str(tmp_path / f"b{i}"))
        _drop_in(str(tmp_path / f"b{i}"), str(inbox), i)
        live.ingest_call_log(export_stream(spark, str(inbox), CALL_LOG_SCHEMA, "call_log-*.parquet"),
                             f"{base}/calls", f"{base}/quarantine", f"{base}/ckpt")
    assert [(r.Call_ID, r.Date.hour) for r in live.read_ingested(spark, f"{base}/calls").collect()] == [(1, 9)]
    assert sorted(r.Call_ID for r in live.read_ingested(spark, f"{base}/quarantine").collect()) == [1, 2]
