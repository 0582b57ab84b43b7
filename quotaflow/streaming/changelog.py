"""An exactly-once table for the changed rows of an update-mode aggregation.

Each micro-batch's changed rows are written to their own ``_batch=<id>``
folder with overwrite, so a batch replayed after a failure rewrites the same
folder instead of adding a second copy.  The current table is the latest
version of each key.  Every few batches it is written as a snapshot, and
readers take the last complete snapshot and the batches after it, so reading
doesn't slow down with the number of past batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.sources.files import HadoopPath

BATCH = "_batch"
SNAPSHOT = "_snapshot"


class ChangelogTable:
    def __init__(self, path: str, keys: list[str], snapshot_every: int = 20):
        self.path = path.rstrip("/")
        self.keys = keys
        self.snapshot_every = snapshot_every

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store the batch's changed rows under its id."""
        changed.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={int(batch_id)}")
        if batch_id % self.snapshot_every == self.snapshot_every - 1:
            latest = self._latest(changed.sparkSession, before=batch_id)
            latest.write.mode("overwrite").parquet(f"{self.path}/{SNAPSHOT}={int(batch_id)}")

    def _latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest row of every key, without snapshots of batch ``before`` or later."""
        names = [n.split("=") for n in HadoopPath(spark, self.path).children() if "=" in n]
        snapshots = [
            int(i) for kind, i in names if kind == SNAPSHOT and (before is None or int(i) < before)
            and HadoopPath(spark, f"{self.path}/{SNAPSHOT}={i}/_SUCCESS").exists()
        ]
        last = max(snapshots, default=-1)
        batches = sorted(int(i) for kind, i in names if kind == BATCH and int(i) > last)
        parts = [spark.read.parquet(f"{self.path}/{SNAPSHOT}={last}").withColumn(BATCH, F.lit(last))] if snapshots else []
        if batches:
            parts.append(spark.read.option("basePath", self.path).parquet(*[f"{self.path}/{BATCH}={i}" for i in batches]))
        versions = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        value_cols = [c for c in versions.columns if c not in self.keys and c != BATCH]
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(BATCH)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key across all written batches."""
        return self._latest(spark)
