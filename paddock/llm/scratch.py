"""Intermediate tables in the cluster's shared folder.

A saved table cuts the lineage of what follows: a lost executor re-reads files
instead of repeating earlier stages. Tables go under ``spark.checkpoint.dir``,
which all machines share.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paddock.session import new_run_folder

#: Has Spark delete a query's shuffle files when it ends; else they stay until the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value for the jobs that run inside."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class Scratch:
    """The intermediate tables of one job; ``clear`` removes those that are no longer read."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_folder(spark, label)
        self.saved: list[str] = []

    def save(self, df: DataFrame, name: str, options: Mapping[str, str] = {}) -> DataFrame:
        """Write ``df`` as a Parquet table of this job and read it back; its shuffle files go at once."""
        path = f"{self.root}/{name}"
        with setting(self.spark, SHUFFLE_CLEANUP, "true"):
            df.write.options(**options).parquet(path)
        self.saved.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self, *names: str) -> None:
        """Delete the named tables, all made by this object."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = f"{self.root}/{name}"
            if path in self.saved:
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
                self.saved.remove(path)
