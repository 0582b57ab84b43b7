"""How many accounts were called in any range of days, from stored daily summaries.

Distinct counts of single days can't be added up, since an account may be
called on several.  Each day and territory therefore stores a sketch of its
accounts; the sketches of any range merge into the sketch of the range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.dates import ts_literal
from quotaflow.sources.sinks import write_by_key

# 2^15 registers: a standard error of 0.6 % in at most 32 KB per day and territory; small sets are counted exactly.
SKETCH_SIZE = 15


def store_daily_reach(call_log: DataFrame, path: str, logged_since: str | None = None) -> None:
    """Write rows and an account sketch per day and territory under ``path``.

    With ``logged_since`` only the days are renewed that calls logged from then on belong to.
    """
    rows = call_log.where("Date IS NOT NULL AND Territory IS NOT NULL AND Account_ID IS NOT NULL").select(
        F.to_date("Date").alias("Day"), "Territory", "Account_ID", "Logged_At")
    if logged_since is not None:
        late = rows.where(F.col("Logged_At") >= ts_literal(logged_since)).select("Day").distinct()
        rows = rows.join(late, "Day", "left_semi")
    daily = rows.groupBy("Day", "Territory").agg(
        F.count(F.lit(1)).alias("Call_Rows"), F.hll_sketch_agg("Account_ID", SKETCH_SIZE).alias("Sketch"))
    write_by_key(daily.hint("rebalance", "Day"), path, "Day")


def month_ranges(year: int) -> list[tuple[dt.date, dt.date]]:
    """Every range of whole months within a year."""
    first = [dt.date(year, m, 1) for m in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    return [(first[i], first[j] - dt.timedelta(1)) for i in range(12) for j in range(i + 1, 13)]


def accounts_reached(spark: SparkSession, path: str, ranges: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """Call rows and approximate distinct accounts per range of days (both ends included) and territory."""
    days = spark.createDataFrame(list(ranges), "From_Day date, To_Day date").withColumn(
        "Day", F.explode(F.sequence("From_Day", "To_Day")))
    stored = spark.read.schema("Territory string, Call_Rows bigint, Sketch binary, Day date").parquet(path)
    return stored.join(days, "Day").groupBy("From_Day", "To_Day", "Territory").agg(
        F.sum("Call_Rows").alias("Call_Rows"), F.hll_sketch_estimate(F.hll_union_agg("Sketch")).alias("Accounts"))
