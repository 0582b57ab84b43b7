"""Ranking operators that stay distributed.

``top_n_per_group`` is a ``row_number`` filter; with a literal limit Spark
plans it as a partial per-group limit before the shuffle, so a group with
many rows contributes only ``n`` rows per input partition.

``dense_rank_by_value`` ranks a whole table by one value without an
unpartitioned window (which would send every row to one task).  Only the
distinct values are ranked: they are cut into fixed-width value buckets, each
bucket is ranked on its own, and a bucket's offset is the count of distinct
values in the buckets above it.  For values with a fixed number of decimals
(scores rounded to cents) a bucket holds a bounded number of values, so no
task grows with the data.  The ranks are then joined back on the value,
broadcast after their row count is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.session import materialize


# Spark plans a partial per-group limit only up to this limit
# (spark.sql.optimizer.windowGroupLimitThreshold).
GROUP_LIMIT_THRESHOLD = 1000
SALT_BUCKETS = 64


def top_n_per_group(
    df: DataFrame,
    group_cols,
    order_cols: list[Column],
    n: int,
    position: str | None = None,
    salt_buckets: int = SALT_BUCKETS,
):
    """The first ``n`` rows of each group in ``order_cols`` order; optional 1-based position column.

    ``order_cols`` must order rows totally (end with a unique key).  Up to the
    group-limit threshold Spark keeps ``n`` rows per group in each input
    partition before the shuffle.  Above it, each group is first cut into
    ``salt_buckets`` pieces by a row hash and the top ``n`` of every piece
    kept; the group's top ``n`` lies among those, so the final ranking sees at
    most ``salt_buckets * n`` rows per group however large the group is.
    """
    name = position or "_position"
    if n > GROUP_LIMIT_THRESHOLD:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
        pieces = Window.partitionBy(*group_cols, salt).orderBy(*order_cols)
        df = df.withColumn("_piece_pos", F.row_number().over(pieces)).where(F.col("_piece_pos") <= F.lit(n)).drop(
            "_piece_pos")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n))
    return out if position else out.drop(name)


# Largest number of distinct values whose rank table is broadcast for the join back.
MAX_BROADCAST_VALUES = 2_000_000


def dense_rank_by_value(
    df: DataFrame,
    value: str,
    rank: str,
    descending: bool = True,
    bucket_width: float = 1.0,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Add ``rank``: the dense rank of ``value`` over all rows (1 = highest when descending).

    Equal values share a rank and ranks have no gaps; a null value gets a null rank.
    """
    v = F.col(value)
    # No filter on the computed value and a null-safe join: a null test on a
    # derived column would be pushed down and re-inline its whole expression.
    distinct = df.select(v.alias("_v")).distinct()
    distinct = distinct.withColumn("_bucket", F.floor(F.col("_v") / F.lit(bucket_width)))
    bucket_order = F.col("_bucket").desc_nulls_last() if descending else F.col("_bucket").asc_nulls_last()
    value_order = F.col("_v").desc_nulls_last() if descending else F.col("_v").asc_nulls_last()

    # One row per bucket: the number of buckets is the value range over the width.
    per_bucket = distinct.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")

    local = distinct.withColumn("_local", F.dense_rank().over(Window.partitionBy("_bucket").orderBy(value_order)))
    ranks = local.join(offsets, local["_bucket"].eqNullSafe(offsets["_bucket"])).select(
        local["_v"],
        F.when(local["_v"].isNotNull(), F.col("_offset") + F.col("_local")).cast("bigint").alias(rank),
    )
    # The rank table is small and read twice (its size check, then the join),
    # so it is written once; the full pass over the input happens once.
    ranks = materialize(ranks, "value-ranks")
    # Few distinct values means many rows per value: a shuffle join on the value
    # would put each value's rows in one task, so the rank table is broadcast
    # when its measured size allows, and shuffle-joined (with adaptive skew
    # splitting) beyond that.
    if ranks.count() <= max_broadcast_values:
        ranks = F.broadcast(ranks)
    return df.join(ranks, v.eqNullSafe(F.col("_v")), "left").drop("_v")
