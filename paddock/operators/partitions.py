"""Partition-level table maintenance: replace the partitions a delivery carries.

A table keyed by race is stored in race buckets (``race DIV width``; width 1
gives one folder per race). Replacing a race's rows means rewriting its
bucket: the bucket's other races are kept, the delivery's races take the
delivery's rows, and Spark's dynamic partition overwrite swaps only those
bucket folders. Untouched buckets keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.upsert import bucket_column, partition_filter, path_exists, touched_values, write_partitions

BUCKET = "race_bucket"


def latest_race_rows(deliveries: DataFrame, race_col: str = "raceId", order: str = "file_date") -> DataFrame:
    """What several deliveries leave if each replaces the races it carries: every race as its latest one has it."""
    latest = deliveries.groupBy(F.col(race_col).alias("_race")).agg(F.max(order).alias("_latest"))
    same = F.col(race_col).eqNullSafe(F.col("_race")) & (F.col(order) == F.col("_latest"))
    return deliveries.join(latest, same, "left_semi")


def replace_race_partitions(
    spark: SparkSession, path: str, delivery: DataFrame, race_col: str = "raceId", width: int = 1
) -> None:
    """Drop every stored race the delivery carries (NULL race included), then append the delivery.

    Rerunning a delivery gives the same table; rerunning an older one
    restores its races' old rows. An empty delivery changes nothing.
    """
    incoming = delivery.withColumn(BUCKET, bucket_column(race_col, width)).persist()
    try:
        buckets, null_bucket = touched_values(incoming, BUCKET)
        if not buckets and not null_bucket:
            return
        if not path_exists(spark, path):
            write_partitions(incoming, path, BUCKET, mode="errorifexists")
            return
        races = incoming.select(race_col).distinct()
        stored = spark.read.schema(incoming.schema).parquet(path).where(partition_filter(BUCKET, buckets, null_bucket))
        # Null-safe anti-join: a NULL race is its own partition and is replaced
        # only when the delivery carries NULL-race rows.
        kept = stored.join(races, stored[race_col].eqNullSafe(races[race_col]), "left_anti")
        # The dynamic overwrite swaps bucket folders only at commit, so reading
        # the buckets being replaced is safe, also for retried tasks.
        write_partitions(kept.unionByName(incoming), path, BUCKET)
    finally:
        incoming.unpersist()


def read_race_table(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def initial_race_table(df: DataFrame, path: str, race_col: str = "raceId", width: int = 1) -> None:
    """Store rows as a new race-bucketed table."""
    write_partitions(df.withColumn(BUCKET, bucket_column(race_col, width)), path, BUCKET, mode="errorifexists")
