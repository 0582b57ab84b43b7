"""Estimates from the call log: call volumes to expect, and how sure campaign differences are."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.plans.call_patterns import converted, distinct_calls


def call_volume_forecast(
    call_log: DataFrame, start: str = "2026-01-01", days: int = 28, smoothing: float = 0.1
) -> DataFrame:
    """Expected calls per territory for the ``days`` from ``start``, and a backtest on the same number of days before.

    Each weekday is smoothed on its own: a week counts ``1 - smoothing`` times
    as much as the one after it.  Days without calls count as zero.
    """
    daily = distinct_calls(call_log, "Territory", "Date").groupBy("Territory", F.to_date("Date").alias("Day")).agg(
        F.count(F.lit(1)).alias("calls"))
    last = F.lit(start).cast("date")
    origin = F.explode(F.array(F.date_sub(last, days), last)).alias("Origin")
    known = daily.select("Territory", "Day", "calls", origin).where(F.col("Day") < F.col("Origin"))
    ago = F.date_diff("Origin", "Day") - 1
    keep = 1 - smoothing
    weekly = known.withColumn("first", F.min("Day").over(Window.partitionBy("Origin", "Territory"))).groupBy(
        "Origin", "Territory", "first", (ago % 7).alias("slot")).agg(
        F.sum(F.col("calls") * F.pow(F.lit(keep), F.floor(ago / 7))).alias("weighted"))
    # How often the weekday occurred since the territory's first call, in the same weights.
    times = F.floor((F.date_diff("Origin", "first") - 1 - F.col("slot")) / 7) + 1
    level = F.col("weighted") * smoothing / (1 - F.pow(F.lit(keep), times))
    levels = weekly.select("Origin", "Territory", "slot", level.alias("level"))
    ahead = known.select("Origin", "Territory").distinct().select(
        "Origin", "Territory", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    expected = ahead.withColumn("slot", 6 - F.col("ahead") % 7).join(levels, ["Origin", "Territory", "slot"], "left").select(
        "Origin", "Territory", F.date_add("Origin", F.col("ahead")).alias("Day"), F.coalesce("level", F.lit(0.0)).alias("Expected_Calls"))
    return expected.join(daily, ["Territory", "Day"], "left").select(
        "Origin", "Territory", "Day", "Expected_Calls",
        F.when(F.col("Origin") < last, F.coalesce("calls", F.lit(0))).alias("Actual_Calls"))


def redraw_counts(accounts: np.ndarray, draws: int) -> np.ndarray:
    """How often each hashed account counts in each of ``draws`` redraws: Poisson distributed with mean 1."""
    step = np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = accounts.astype(np.uint64)[:, None] + step
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    share = (mixed ^ (mixed >> np.uint64(31))) / 2.0 ** 64
    steps = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
    return np.searchsorted(steps, share, side="right")


def campaign_lift_intervals(call_log: DataFrame, draws: int = 2000) -> DataFrame:
    """Each campaign's conversion rate less that of all others, with a 95 % interval.

    Calls of one account aren't independent, so whole accounts are redrawn.  An
    account's number of draws comes from a hash of its id: one pass over the
    accounts yields all redraws, and the same log gives the same interval.
    """
    per_account = distinct_calls(call_log, "Account_ID", "Campaign_Type", "Outcome").groupBy("Account_ID", "Campaign_Type").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(converted()).alias("won"))

    def redraw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            hashes, names = np.asarray(batch["hash"]).view(np.uint64), np.asarray(batch["Campaign_Type"].to_pylist(), object)
            counts = np.stack([np.asarray(batch["calls"]), np.asarray(batch["won"])]).astype(float)
            for at in range(0, len(hashes), 512):
                part = slice(at, at + 512)
                times = redraw_counts(hashes[part], draws).astype(float)
                for name in set(names[part]):
                    own = names[part] == name
                    sums[name] = sums.get(name, 0) + counts[:, part][:, own] @ times[own]
        for name, (calls, won) in sums.items():
            yield pa.RecordBatch.from_pydict({
                "Campaign_Type": [name] * draws, "draw": np.arange(draws, dtype=np.int32),
                "calls": calls.astype(np.int64), "won": won.astype(np.int64)})

    drawn = per_account.select(F.xxhash64("Account_ID").alias("hash"), "Campaign_Type", "calls", "won").mapInArrow(
        redraw, "Campaign_Type string, draw int, calls bigint, won bigint")
    observed = per_account.select("Campaign_Type", F.lit(-1).alias("draw"), "calls", "won")
    both = observed.unionByName(drawn).groupBy("Campaign_Type", "draw").agg(F.sum("calls").alias("calls"), F.sum("won").alias("won"))
    everyone = Window.partitionBy("draw")
    others, others_won = F.sum("calls").over(everyone) - F.col("calls"), F.sum("won").over(everyone) - F.col("won")
    lifts = both.withColumn("lift", F.try_divide("won", "calls") - F.try_divide(others_won, others))
    own, drawn_lift = F.col("draw") == -1, F.when(F.col("draw") >= 0, F.col("lift"))
    only = lambda c: F.max(F.when(own, F.col(c)))
    return lifts.groupBy("Campaign_Type").agg(
        only("calls").alias("Calls"), only("won").alias("Conversions"), only("lift").alias("Lift"),
        F.percentile(drawn_lift, 0.025).alias("Low"), F.percentile(drawn_lift, 0.975).alias("High")).where("Calls IS NOT NULL")
