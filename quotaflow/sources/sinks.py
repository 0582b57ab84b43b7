"""Writers for job outputs.

* ``write_table`` replaces a whole output (the master, a lead ranking).
* ``write_by_key`` writes one folder per key value (run date, month, day) and
  replaces only the key values present in the data, and those that it is told
  the run covers, so that a day or month left without rows doesn't keep old ones.
* ``write_one_key`` replaces one key value's folder, by nothing if the result is
  empty.
* ``write_text_by_key`` writes one text document per key value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what was there."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.save(path)


def write_by_key(df: DataFrame, path: str, key: str, fmt: str = "parquet", covered: Iterable = ()) -> None:
    """Write one partition per ``key`` value, replacing only the values written.

    Values in ``covered`` (dates, months: a short list) are emptied if ``df``
    has no rows for them.
    """
    written = Observation()
    writer = (
        df.observe(written, F.collect_set(F.col(key).cast("string")).alias("values"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .format(fmt)
    )
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    writer.save(path)
    covered = {str(value) for value in covered}
    for value in covered.difference(written.get["values"]) if covered else ():
        df.drop(key).limit(0).write.mode("overwrite").format(fmt).save(f"{path}/{key}={value}")


def write_one_key(df: DataFrame, path: str, key: str, value) -> DataFrame:
    """Replace the folder of one ``key`` value by ``df``, also if ``df`` is empty; returns what was written."""
    folder = f"{path}/{key}={value}"
    df.drop(key).write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.drop(key).schema).parquet(folder)


def write_text_by_key(df: DataFrame, path: str, key: str, text: str) -> None:
    """One text file per ``key`` value holding the ``text`` column."""
    (
        df.select(key, text)
        .repartition(key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .text(path)
    )
