"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.session import drop_materialized, materialize


def _written(least: DataFrame) -> DataFrame:
    """The smallest neighbour of each node as a table: Spark can split a busy node only if no side is an aggregation."""
    return materialize(least, "least")


def _stars(edges: DataFrame) -> DataFrame:
    """One contraction step: every node's neighbours are linked to the smallest of them.

    First the larger neighbours of a node move to the smallest node around it,
    then the smaller ones do.  Components stay the same while paths halve.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = _written(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_least")))
    large = both.join(least, "src").where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("_least").alias("dst"))
    # Edges now point from the larger to the smaller node.
    root = _written(large.groupBy("src").agg(F.min("dst").alias("_least")))
    linked = large.join(root, "src")
    small = linked.where(F.col("dst") != F.col("_least")).select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return small.union(root.select("src", F.col("_least").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with) for every node of an edge.

    ``edges`` has the columns ``src`` and ``dst``, in any direction, repeats
    and loops allowed.  Each round writes its edges to the shared checkpoint
    folder and the loop ends only when a round changes nothing, so a result is
    always complete.  The rounds needed grow with the logarithm of the longest
    path.  No row holds more than one edge, all grouping is by partial
    minimum, and the joins can be split, so a node with very many neighbours is
    no bottleneck.
    """
    larger, smaller = F.greatest("src", "dst"), F.least("src", "dst")
    current = materialize(
        edges.select(larger.alias("src"), smaller.alias("dst")).where("src <> dst").distinct(), "edges")
    mark = _mark(current)
    while True:
        following = materialize(_stars(current), "edges")
        drop_materialized(current)
        current, before = following, mark
        mark = _mark(current)
        if mark == before:
            break
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and two independent sums of hashes."""
    wide = "decimal(38,0)"
    return tuple(edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast(wide)), F.sum(F.xxhash64("dst", "src").cast(wide))
    ).first())
