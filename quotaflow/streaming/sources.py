"""File streams over export folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_stream(
    spark: SparkSession, folder: str, schema: str, file_pattern: str = "*.parquet", max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_pattern``, oldest first.

    New files dropped into the folder are picked up by later triggers.  No job
    depends on how the files fall into micro-batches; the limit only bounds
    the size of one.
    """
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def table_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet table that is a single file or a folder of part files."""
    # A pattern that only the path itself matches: unlike a plain path, it may name a file.
    return export_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)
