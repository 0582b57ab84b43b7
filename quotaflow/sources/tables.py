"""Locate and read the export tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaflow.sources.csv import csv_path, read_export
from quotaflow.sources.files import HadoopPath

TABLES = (
    "accounts", "contacts", "activities", "prospects", "call_log",
    "opportunities", "sales_reps", "comp_plan", "comp_plan_history", "stage_history",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export table stored under ``data_dir`` as Parquet or, failing that, as ``<name>.csv``."""
    path = table_path(data_dir, name)
    if not HadoopPath(spark, path).exists() and HadoopPath(spark, csv_path(data_dir, name)).exists():
        return read_export(spark, data_dir, name)
    return spark.read.parquet(path)


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a table that a job can do without; ``None`` when it is not there."""
    there = any(HadoopPath(spark, path(data_dir, name)).exists() for path in (table_path, csv_path))
    return read_table(spark, data_dir, name) if there else None
