"""Streaming jobs over the dialer log and the activity export.

* ``ingest_call_log``: accepts each call once, drops later re-posts however
  late they come and in whatever order files are delivered, and quarantines
  posts without a call time.  A re-post keeps its original's ``Logged_At``, so
  both tables are stored by arrival week and a batch is compared only with the
  call ids of the weeks it contains.  No state grows and nothing is dropped for being late.
* ``live_daily_kpis``, ``live_rep_breakdown``, ``streaming_activity_summary``
  and ``streaming_compensation``: stateful aggregations in update mode whose
  changed rows go to a ``ChangelogTable``.  Late rows are counted in their
  own day or month: no watermark drops them.  The state is one row per day,
  day and rep, account, or month, rep and territory.

Every job takes a checkpoint folder; running it again with the same folder
resumes where it stopped without losing or double counting rows.  By
default a run processes everything that has arrived and stops (available-now
trigger); pass ``every`` (for example ``"1 minute"``) to keep it running,
with the query listed in ``spark.streams.active``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.dates import crm_timestamp, month_key
from quotaflow.functions.money import MONEY
from quotaflow.functions.scoring import percent_rate_exact
from quotaflow.operators.dedup import keep_first
from quotaflow.plans.compensation import STATEMENT_COLUMNS, statements
from quotaflow.sources.comp_plan import validate_plan
from quotaflow.sources.files import HadoopPath
from quotaflow.streaming.changelog import BATCH, ChangelogTable
from quotaflow.streaming.schemas import CALL_LOG_SCHEMA

ARRIVAL_WEEK = "_week"


def _outcome():
    return F.col("Outcome")


def run_stream(writer, every: str | None):
    """Process what has arrived and stop; with ``every`` keep running and return the query."""
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return None


def ingest_call_log(
    stream: DataFrame, accepted_path: str, quarantine_path: str, checkpoint: str, every: str | None = None
):
    """Accept the first post of each call; posts without a call time go to quarantine.

    Posts of one call id are copies.  Rows are written under their arrival week
    and batch id, and a batch is not compared with rows of its own id, so a
    batch replayed after a failure writes the same rows to the same place.
    With ``every`` the query keeps running and is returned.
    """
    columns = stream.columns

    def write_new(posts: DataFrame, path: str, weeks: list, batch_id: int) -> None:
        spark = posts.sparkSession
        folders = set(HadoopPath(spark, path).children())
        known = [f"{path}/{ARRIVAL_WEEK}={week}" for week in weeks if f"{ARRIVAL_WEEK}={week}" in folders]
        if known:
            stored = spark.read.option("basePath", path).parquet(*known).where(F.col(BATCH) != batch_id)
            posts = posts.join(stored.select("Call_ID"), "Call_ID", "left_anti").select(posts.columns)
        posts.withColumn(BATCH, F.lit(batch_id)).hint("rebalance", ARRIVAL_WEEK).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(ARRIVAL_WEEK, BATCH).parquet(path)

    def split_batch(batch: DataFrame, batch_id: int) -> None:
        # A call may be posted without its time first and with it later, so its dated posts are kept apart.
        posts = keep_first(batch.withColumn("_dated", F.col("Date").isNotNull()), ["Call_ID", "_dated"], "Logged_At").select(
            *columns, F.to_date(F.date_trunc("week", "Logged_At")).alias(ARRIVAL_WEEK)).persist()
        try:
            weeks = [r[0] for r in posts.select(ARRIVAL_WEEK).distinct().collect()]
            write_new(posts.where(F.col("Date").isNotNull()), accepted_path, weeks, batch_id)
            write_new(posts.where(F.col("Date").isNull()), quarantine_path, weeks, batch_id)
        finally:
            posts.unpersist()

    writer = stream.writeStream.foreachBatch(split_batch).option("checkpointLocation", checkpoint)
    return run_stream(writer, every)


def read_ingested(spark: SparkSession, path: str, schema: str = CALL_LOG_SCHEMA) -> DataFrame:
    """The rows an ingest wrote to ``path`` (accepted calls or quarantine)."""
    return spark.read.schema(schema).parquet(path).drop(ARRIVAL_WEEK, BATCH)


def _update_to_changelog(aggregated: DataFrame, table: ChangelogTable, checkpoint: str, every: str | None = None):
    """Start the update-mode query; with ``every`` it keeps running and the query is returned."""
    writer = (aggregated.writeStream.outputMode("update").foreachBatch(table.write_batch)
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, every)


def run_live_daily_kpis(
    stream: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> ChangelogTable:
    """Keep per-day KPI counts current as calls arrive."""
    table = ChangelogTable(output, ["date"])
    daily = stream.where(F.col("Date").isNotNull()).groupBy(F.to_date("Date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(_outcome() == "Connected").alias("connects"),
        F.count_if(_outcome() == "Qualified").alias("qualified"),
        F.count_if(_outcome() == "Converted").alias("converted"),
        F.sum(F.col("Revenue").cast(MONEY)).alias("revenue"),
    )
    _update_to_changelog(daily, table, checkpoint, every)
    return table


def live_daily_kpis(spark: SparkSession, table: ChangelogTable) -> DataFrame:
    cur = table.current(spark)
    return cur.select(
        "date", "total_calls", "connects", "qualified", "converted",
        F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).cast("double").alias("revenue"),
        percent_rate_exact(F.col("converted"), F.col("total_calls")).alias("conversion_rate"),
        percent_rate_exact(F.col("connects"), F.col("total_calls")).alias("connect_rate"),
    )


def run_live_rep_breakdown(
    stream: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> ChangelogTable:
    """Keep per-day, per-rep calls, conversions and revenue current as calls arrive."""
    table = ChangelogTable(output, ["date", "Rep_Name"])
    per_rep = stream.where(F.col("Date").isNotNull() & F.col("Rep_Name").isNotNull()).groupBy(
        F.to_date("Date").alias("date"), "Rep_Name").agg(
        F.count("Outcome").alias("Calls"),
        F.count_if(_outcome() == "Converted").alias("Conversions"),
        F.sum(F.col("Revenue").cast(MONEY)).alias("Revenue"),
    )
    _update_to_changelog(per_rep, table, checkpoint, every)
    return table


def live_rep_breakdown(spark: SparkSession, table: ChangelogTable) -> DataFrame:
    cur = table.current(spark)
    return cur.select("date", "Rep_Name", "Calls", "Conversions",
                      F.coalesce(F.col("Revenue"), F.lit(0).cast(MONEY)).cast("double").alias("Revenue"))


def run_streaming_activity_summary(
    stream: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> ChangelogTable:
    """Keep per-account activity counts and first and last contact current as activities arrive."""
    table = ChangelogTable(output, ["Account_ID"])
    kind = F.col("Activity_Type")
    summary = stream.where(F.col("Account_ID").isNotNull()).withColumn(
        "_d", crm_timestamp("Activity_Date")).groupBy("Account_ID").agg(
        F.count("Activity_ID").alias("Total_Interactions"),
        F.max("_d").alias("Last_Contact"),
        F.min("_d").alias("First_Contact"),
        F.count_if(kind == "Call").alias("Calls"),
        F.count_if(kind == "Email").alias("Emails"),
        F.count_if(kind == "Meeting").alias("Meetings"),
    )
    _update_to_changelog(summary, table, checkpoint, every)
    return table


def streaming_activity_summary(spark: SparkSession, table: ChangelogTable) -> DataFrame:
    return table.current(spark).select(
        "Account_ID", "Total_Interactions", F.col("Last_Contact").cast("timestamp_ntz").alias("Last_Contact"),
        F.col("First_Contact").cast("timestamp_ntz").alias("First_Contact"), "Calls", "Emails", "Meetings")


def run_streaming_compensation(
    stream: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> ChangelogTable:
    """Keep the monthly revenue split per rep and territory current as calls arrive."""
    table = ChangelogTable(output, ["Period", "Rep_Name", "Territory"])
    kind = F.col("Revenue_Type")
    revenue = F.col("Revenue").cast(MONEY)
    split = stream.where(
        F.col("Date").isNotNull() & F.col("Rep_Name").isNotNull() & F.col("Territory").isNotNull()
    ).groupBy(month_key(F.col("Date")).alias("Period"), "Rep_Name", "Territory").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.sum(F.when(kind == "Retention", revenue)).alias("_ret"),
        F.sum(F.when(kind == "Acquisition", revenue)).alias("_acq"),
    )
    _update_to_changelog(split, table, checkpoint, every)
    return table


def streaming_compensation(spark: SparkSession, table: ChangelogTable, plan: DataFrame) -> DataFrame:
    """Current statements: the streamed revenue split priced with the pay plan."""
    cur = table.current(spark)
    zero = F.lit(0).cast(MONEY)
    split = cur.select(
        "Period", "Rep_Name", "Territory", "Rows",
        F.coalesce(F.col("_ret"), zero).cast("double").alias("Retention_Revenue"),
        F.coalesce(F.col("_acq"), zero).cast("double").alias("Acquisition_Revenue"),
    )
    out = statements(split, validate_plan(plan))
    return out.select("Period", *[c for c in STATEMENT_COLUMNS if c != "Period"])
