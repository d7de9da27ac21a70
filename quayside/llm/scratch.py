"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quayside.session import work_dir


class Scratch:
    """Tables written under one new folder of the session's checkpoint folder.

    Writing a step instead of caching it lets later steps survive lost executors,
    gives the optimizer the true size of each input, and runs costly steps once.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = work_dir(spark, label, create=False)
        self._written: dict[str, str] = {}
        self._held: dict[str, DataFrame] = {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def hold(self, name: str, df: DataFrame) -> DataFrame:
        """Keeps a short step on the executors' disks from its first use until it is dropped.

        This spares the files of a written table, which cost more than the rows of a small one.
        What a lost executor held is computed again, so the step should start from written tables.
        """
        self._held[name] = df.persist(StorageLevel.DISK_ONLY)
        return self._held[name]

    def drop(self, *names: str) -> None:
        """Deletes tables that this object wrote or holds, once nothing reads them any more."""
        for name in names:
            if name in self._held:
                self._held.pop(name).unpersist()
                continue
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
