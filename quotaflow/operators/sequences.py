"""Order within groups, without sorting a large group in one task.

A busy account or rep may hold a large share of all calls.  Its rows are
therefore ordered day by day, and only the first and last rows of each day are
put in order across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, group: str, time: str, tie: str, value: str, n: int) -> DataFrame:
    """Add ``previous``: the values of up to ``n`` rows before each one in its group, the latest last.

    Rows are ordered by ``time``, then ``tie``.  ``value`` must not be null.
    """
    day, order = F.to_date(time).alias("_day"), [time, tie]
    within = Window.partitionBy(group, "_day").orderBy(*order)
    daily = rows.select("*", day).select(
        "*", F.collect_list(value).over(within.rowsBetween(-n, -1)).alias("previous"),
        F.row_number().over(within).alias("_place"), F.lead(F.lit(1), n).over(within).isNull().alias("_last"))
    # The first n rows of a day also need the last n rows of the days before.
    edges = daily.where((F.col("_place") <= n) | F.col("_last")).withColumn(
        "previous", F.collect_list(value).over(Window.partitionBy(group).orderBy(*order).rowsBetween(-n, -1)))
    return daily.where(F.col("_place") > n).unionByName(edges.where(F.col("_place") <= n)).drop("_day", "_place", "_last")


def merge_blocks(blocks: DataFrame, keys: list[str], gap: str, sums: list[str]) -> DataFrame:
    """Merge blocks of time (``Started_At`` to ``Ended_At``) that follow each other within ``gap``; add up ``sums``."""
    order = Window.partitionBy(*keys).orderBy("Started_At", "Ended_At")
    apart = F.col("Started_At") > F.lag("Ended_At").over(order) + F.expr(f"INTERVAL {gap}")
    numbered = blocks.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "_block", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_block").agg(
        F.min("Started_At").alias("Started_At"), F.max("Ended_At").alias("Ended_At"), *[F.sum(c).alias(c) for c in sums]
    ).drop("_block")
