"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from quotaflow.sources.files import HadoopPath

# Settings every job relies on: ANSI semantics, UTC wall clock, adaptive
# execution (partition coalescing and skew-join splitting at run time), a
# size-checked automatic broadcast for small dimension tables, 256 MB scan
# splits and shuffle partitions sized at run time toward 256 MB, and the
# RocksDB state store so streaming state can exceed executor memory.
RECOMMENDED_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "quotaflow", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there.  On a cluster the setting must name
    a shared file system; only a local-mode session without the setting gets a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="quotaflow-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Folders that this process wrote under the checkpoint folder and has not removed yet.
_written: set[str] = set()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint but computes the plan
    once, and the table survives the loss of any executor.  The table belongs
    to this process: it lasts until ``drop_materialized``,
    ``release_intermediates`` or the end of the process.
    """
    spark = df.sparkSession
    if not _written:
        atexit.register(release_intermediates, spark)
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _written.add(path)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._materialized_at = path
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Remove tables made by ``materialize`` that nothing reads any more."""
    for table in tables:
        _remove(table.sparkSession, table._materialized_at)


def release_intermediates(spark: SparkSession) -> None:
    """Remove all tables that ``materialize`` made in this process.

    Call it once the results that were built on them are written.
    """
    if spark.sparkContext._jsc is None:
        return
    for path in list(_written):
        _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    if path in _written:
        HadoopPath(spark, path).delete()
        _written.discard(path)
