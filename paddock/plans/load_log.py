"""Outcome of every delivery's load, so that a refused one is never taken for complete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.replay import failing_deliveries, shared_keys
from paddock.operators.upsert import path_exists
from paddock.plans.processed import prepared_deliveries
from paddock.session import save_rows
from paddock.sources.feeds import FEEDS
from paddock.sources.tables import FeedArchive

FACTS = ("results", "qualifying", "pit_stops", "lap_times")


def feed_outcomes(archive: FeedArchive, feed: str, counted: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One row for each delivery of a fact feed, loaded in date order.

    A delivery is refused if two of its rows share a key that an accepted
    earlier delivery stored; it changes nothing, and later ones still load.
    A load that has prepared all deliveries up to some date and counted their
    ``shared_keys`` passes both as ``counted``; outcomes hold up to that date.
    """
    raw, keys = archive.table(feed), list(FEEDS[feed].keys)
    if counted:
        rows, shared = counted[0].select(*keys, "file_date"), counted[1]
    else:
        rows = prepared_deliveries(FEEDS[feed], raw).select(*keys, "file_date")
        if feed == "results":
            rows = save_rows(rows, "prepared")  # several counts read what removing repeated drivers leaves
        shared = shared_keys(rows, keys, "file_date")
    refused = F.col("file_date").isin(failing_deliveries(rows, keys, "file_date", shared))
    stored = shared.where(~refused).groupBy(*keys).agg(F.min("file_date").alias("first"), F.min_by("_n", "file_date").alias("copies"))
    conflicts = (
        shared.where(refused & (F.col("_n") >= 2)).join(stored, keys).where("first < file_date")
        .groupBy("file_date").agg(F.count(F.lit(1)).alias("conflicting_keys"))
    )
    # Rows that share their key with no other are all stored; of a shared key, those of its first delivery.
    offered = rows.where(~refused).groupBy("file_date").agg(F.count(F.lit(1)).alias("offered"))
    sharing = shared.groupBy("file_date").agg(F.sum("_n").alias("sharing"))
    first_copies = stored.groupBy(F.col("first").alias("file_date")).agg(F.sum("copies").alias("first_copies"))
    outcome = raw.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows_received"))
    for facts in (conflicts, offered, sharing.where(~refused), first_copies):
        outcome = outcome.join(facts, "file_date", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long"))
    so_far = Window.partitionBy("feed").orderBy("file_date")  # one row per delivery
    return outcome.withColumn("feed", F.lit(feed)).select(
        "feed", "file_date", "rows_received", count("conflicting_keys").alias("conflicting_keys"),
        F.when(count("conflicting_keys") > 0, "refused").otherwise("loaded").alias("status"),
        F.sum(count("offered") - count("sharing") + count("first_copies")).over(so_far).alias("rows_stored"),
    )


def record_outcomes(
    spark: SparkSession, archive: FeedArchive, log_path: str, until: str | None = None, counted: dict | None = None
) -> DataFrame:
    """Append the outcomes that the stored log lacks, up to delivery ``until``, and return the log.

    ``counted`` holds what a load up to ``until`` has counted of each feed (see :func:`feed_outcomes`).
    """
    outcomes = reduce(DataFrame.unionByName, [feed_outcomes(archive, feed, (counted or {}).get(feed)) for feed in FACTS])
    if until is not None:
        outcomes = outcomes.where(F.col("file_date") <= until)
    if path_exists(spark, log_path):
        outcomes = outcomes.join(spark.read.parquet(log_path).select("feed", "file_date"), ["feed", "file_date"], "left_anti")
    outcomes.coalesce(1).write.mode("append").parquet(log_path)  # a few rows per delivery
    return spark.read.parquet(log_path)
