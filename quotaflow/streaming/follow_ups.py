"""Alerts for qualified calls that nobody followed up, while calls stream in.

An alert is due when the days allowed for a follow-up have passed.  The time
that counts is that of the stream: the latest arrival time seen.  A follow-up
posted late withdraws the alert.  Contacts and qualified calls are stored by
week, and a batch reads only the weeks that it can change, so neither a busy
account nor a long history slows it down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.dates import crm_timestamp
from quotaflow.sources.files import HadoopPath
from quotaflow.streaming.changelog import BATCH, ChangelogTable
from quotaflow.streaming.live import run_stream

WEEK = "_week"
CONTACTS = "Account_ID bigint, Contact_Day date, Known_At timestamp_ntz"
CALLS = "Call_ID bigint, Call_Day date, Account_ID bigint, Rep_Name string, Territory string, Alert_At timestamp_ntz"
# Batch id of the contacts known before the stream starts.
BEFORE = -1


class FollowUpAlerts:
    """Stored contacts, qualified calls and alerts under one folder; ``days`` are allowed for a follow-up."""

    def __init__(self, path: str, days: int = 14):
        self.path, self.days = path.rstrip("/"), days
        self.alerts = ChangelogTable(f"{self.path}/alerts", ["Call_ID"])

    def _store(self, rows: DataFrame, name: str, day: str, batch_id: int) -> None:
        # A batch replayed after a failure writes the same rows to the same place.
        rows.withColumns({WEEK: F.to_date(F.date_trunc("week", day)), BATCH: F.lit(batch_id)}).hint("rebalance", WEEK).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(WEEK, BATCH).parquet(f"{self.path}/{name}")

    def _stored(self, spark: SparkSession, name: str, schema: str, first: dt.date, last: dt.date) -> DataFrame:
        """Rows stored for the days from ``first`` to ``last``."""
        base, since = f"{self.path}/{name}", first - dt.timedelta(6)
        weeks = [f"{base}/{week}" for week in HadoopPath(spark, base).children()
                 if week.startswith(WEEK) and since <= dt.date.fromisoformat(week.split("=")[1]) <= last]
        schema = f"{schema}, {BATCH} int"
        if not weeks:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", base).parquet(*weeks).drop(WEEK)

    def _clock(self, spark: SparkSession, before: int | None = None) -> dt.datetime | None:
        """Latest arrival time seen by the end of the last batch, or of the last one before batch ``before``."""
        batches = [int(b.split("=")[1]) for b in HadoopPath(spark, f"{self.path}/clock").children() if b.startswith(BATCH)]
        last = max((b for b in batches if before is None or b < before), default=None)
        return None if last is None else spark.read.parquet(f"{self.path}/clock/{BATCH}={last}").first()[0]

    def seed(self, activities: DataFrame) -> None:
        """Store the accounts' CRM activities as contacts, each known from its day."""
        day = F.to_date(crm_timestamp("Activity_Date"))
        contacts = activities.select("Account_ID", day.alias("Contact_Day")).dropna().distinct()
        self._store(contacts.withColumn("Known_At", F.col("Contact_Day").cast("timestamp_ntz")), "contacts", "Contact_Day", BEFORE)

    def _block(self, day: Column) -> Column:
        """Number of the block of days, each as long as the time allowed, in which ``day`` lies."""
        return F.floor(F.unix_date(day) / F.lit(max(1, self.days)))

    def _asked(self, calls: DataFrame) -> DataFrame:
        """Each call once per block that the days after it touch: two at most, so no row is copied for every day."""
        return calls.select("Call_ID", "Account_ID", "Call_Day", F.explode(F.sequence(
            self._block(F.date_add("Call_Day", 1)), self._block(F.date_add("Call_Day", self.days)))).alias("_block"))

    def _follow_ups(self, calls: DataFrame, contacts: DataFrame) -> DataFrame:
        """Each call with the contacts of its account on the days allowed."""
        return self._asked(calls).join(contacts.withColumn("_block", self._block(F.col("Contact_Day"))), ["Account_ID", "_block"]).where(
            F.col("Contact_Day").between(F.date_add("Call_Day", 1), F.date_add("Call_Day", self.days)))

    def _first_known(self, calls: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
        """Add ``First_Known``: when the first follow-up of each call became known."""
        contacts = self._stored(calls.sparkSession, "contacts", CONTACTS, first, last + dt.timedelta(self.days))
        known = self._follow_ups(calls, contacts).groupBy("Call_ID").agg(F.min("Known_At").alias("First_Known"))
        return calls.join(known, "Call_ID", "left")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store the batch, raise the alerts now due and withdraw those it shows to be wrong."""
        spark = batch.sparkSession
        posts = batch.where("Date IS NOT NULL AND Account_ID IS NOT NULL").withColumn("Call_Day", F.to_date("Date")).persist()
        try:
            latest, first, last = posts.agg(F.max("Logged_At"), F.min("Call_Day"), F.max("Call_Day")).first()
            before = self._clock(spark, before=batch_id)
            if latest is None:
                return
            clock = max(latest, before or latest)
            contacts = posts.groupBy("Account_ID", F.col("Call_Day").alias("Contact_Day")).agg(F.min("Logged_At").alias("Known_At"))
            self._store(contacts, "contacts", "Contact_Day", batch_id)
            due = F.greatest(F.date_add("Call_Day", self.days + 1).cast("timestamp_ntz"), "Logged_At")
            self._store(posts.where("Outcome = 'Qualified'").select(
                "Call_ID", "Call_Day", "Account_ID", "Rep_Name", "Territory", due.alias("Alert_At")).distinct(), "calls", "Call_Day", batch_id)

            span = dt.timedelta(self.days + 1)
            first = min(first, (before or latest).date()) - span
            last = max(last, clock.date())
            calls = self._stored(spark, "calls", CALLS, first, last).where(
                (F.col("Alert_At") <= F.lit(clock)) & (F.col(BATCH) <= batch_id))
            new = (F.col("Alert_At") > F.lit(before)) | (F.col(BATCH) == batch_id) if before else F.lit(True)
            earlier = calls.where(~new)
            followed = self._follow_ups(earlier, contacts).select("Call_ID")
            changed = calls.where(new).unionByName(earlier.join(followed, "Call_ID", "left_semi").select(calls.columns)).drop(BATCH).distinct()
            self.alerts.write_batch(self._first_known(changed, first, last), batch_id)
            spark.createDataFrame([(clock,)], "clock timestamp_ntz").write.mode("overwrite").parquet(f"{self.path}/clock/{BATCH}={batch_id}")
        finally:
            posts.unpersist()

    def current(self, spark: SparkSession, as_of: str) -> DataFrame:
        """All alerts up to the day ``as_of``, also those due since the last call arrived."""
        clock = self._clock(spark)
        raised = spark.createDataFrame([], f"{CALLS}, First_Known timestamp_ntz")
        if clock is not None:
            first, last = clock.date() - dt.timedelta(self.days + 1), max(clock.date(), dt.date.fromisoformat(as_of))
            waiting = self._stored(spark, "calls", CALLS, first, last).drop(BATCH).where(F.col("Alert_At") > F.lit(clock)).distinct()
            raised = self.alerts.current(spark).unionByName(self._first_known(waiting, first, last))
        valid = F.col("First_Known").isNull() | (F.col("First_Known") >= F.col("Alert_At"))
        return raised.where(valid & (F.date_add("Call_Day", self.days) < F.lit(as_of).cast("date"))).select(
            "Call_ID", "Call_Day", "Account_ID", "Rep_Name", "Territory", "Alert_At", F.col("First_Known").alias("Withdrawn_At"))


def run_follow_up_alerts(
    stream: DataFrame, activities: DataFrame, output: str, checkpoint: str, days: int = 14, every: str | None = None
) -> FollowUpAlerts:
    """Keep the alerts under ``output`` current as calls arrive; read them with ``current``."""
    table = FollowUpAlerts(output, days)
    table.seed(activities)
    run_stream(stream.writeStream.foreachBatch(table.write_batch).option("checkpointLocation", checkpoint), every)
    return table
