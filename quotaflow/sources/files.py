"""Files and folders in any store that Spark reads, by path or URI."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved by the session's Hadoop configuration, so no local disk is assumed."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Names in a folder; none if there is no such folder."""
        return [f.getPath().getName() for f in self._fs.listStatus(self._path)] if self.exists() else []

    def delete(self) -> None:
        self._fs.delete(self._path, True)
