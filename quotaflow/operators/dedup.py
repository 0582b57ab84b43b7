"""Keep the first record of each key.

Written as an aggregation (``min_by`` over the ordering column) rather than a
window, so that Spark combines map-side: a key that holds a large share of
the rows is reduced to one candidate per input partition before the shuffle,
instead of sending all its rows to one task.  Null keys form one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per distinct ``keys`` value: the row with the smallest ``order``."""
    columns = df.columns
    payload = [c for c in columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in payload])
    first = df.groupBy(*keys).agg(F.min_by(packed, F.col(order)).alias("_first"))
    return first.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in columns])


def duplicate_stats(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct keys (all nulls as one key) and rows a first-record dedup removes."""
    per_key = df.groupBy(key).count()
    return per_key.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("Rows"),
        F.count(F.lit(1)).cast("bigint").alias("Keys"),
    ).withColumn("Duplicates", F.col("Rows") - F.col("Keys"))
