"""Ingestion: load one delivery's feeds into the processed layer.

Dimensions (circuits, races, constructors, drivers) are full snapshots and
replace their table. Facts (results, pit stops, lap times, qualifying) are
increments, upserted on their merge keys into race-bucketed tables, so a
delivery rewrites only the buckets of the races it carries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.shaping import dedupe_results_in_delivery, require_file_date, shape_feed
from paddock.operators.upsert import merge_into_path
from paddock.plans.processed import fact_final
from paddock.sources.feeds import DIMENSION_FEEDS, FACT_FEEDS, FEEDS, FeedSpec
from paddock.sources.lake import RACE_BUCKET, Lake, count_rows, replace_table, row_count_frame
from paddock.sources.raw_files import scan_dated_batch
from paddock.sources.tables import FeedArchive


def prepare_fact(spec: FeedSpec, raw: DataFrame, file_date, source: str = "", clock=None) -> DataFrame:
    """Shape one delivery of a fact feed; results also lose repeated race-driver rows."""
    if spec.name == "results":
        raw = dedupe_results_in_delivery(raw.withColumn("file_date", F.lit(file_date))).drop("file_date")
    return shape_feed(spec, raw, F.lit(file_date), source, clock)


def load_snapshot(
    spark: SparkSession, lake: Lake, spec: FeedSpec, raw: DataFrame, file_date: str, source: str = "", clock=None
) -> None:
    """Replace a processed dimension with one delivery's snapshot."""
    require_file_date(file_date)
    shaped = shape_feed(spec, raw, F.lit(file_date), source, clock)
    # A snapshot never reads its own table, so a plain overwrite is safe.
    replace_table(shaped, lake.path("processed", spec.name), spec.partition)


def load_increment(
    spark: SparkSession, lake: Lake, spec: FeedSpec, raw: DataFrame, file_date: str, source: str = "", clock=None
) -> None:
    """Upsert one delivery of a fact feed into its race-bucketed processed table."""
    require_file_date(file_date)
    rows = prepare_fact(spec, raw, file_date, source, clock)
    merge_into_path(
        spark, lake.path("processed", spec.name), rows, spec.keys, RACE_BUCKET, lake.bucket("race_id")
    )


def ingest_feed(
    spark: SparkSession, lake: Lake, raw_root: str, feed: str, file_date: str, source: str = "", clock=None
) -> None:
    """Read one feed of delivery ``file_date`` from its raw files and load it."""
    require_file_date(file_date)
    spec = FEEDS[feed]
    raw = scan_dated_batch(spark, raw_root, file_date, spec)
    if spec.is_fact:
        load_increment(spark, lake, spec, raw, file_date, source, clock)
    else:
        load_snapshot(spark, lake, spec, raw, file_date, source, clock)


def load_delivery(
    spark: SparkSession, lake: Lake, rows_of: Callable[[FeedSpec], DataFrame], file_date: str, source: str = "", clock=None
) -> DataFrame:
    """Load all eight feeds of one delivery, dimensions first; rows per stored table after.

    ``rows_of`` gives the delivered rows of a feed. A feed that fails stops the
    load with an error that names it.
    """
    require_file_date(file_date)
    for spec in DIMENSION_FEEDS + FACT_FEEDS:
        load = load_increment if spec.is_fact else load_snapshot
        try:
            load(spark, lake, spec, rows_of(spec), file_date, source, clock)
        except Exception as exc:
            raise RuntimeError(f"loading feed {spec.name} of delivery {file_date} failed: {exc}") from exc
    counts = {
        spec.name: count_rows(spark, lake.path("processed", spec.name)) for spec in DIMENSION_FEEDS + FACT_FEEDS
    }
    return row_count_frame(spark, counts)


def ingest_batch(
    spark: SparkSession, lake: Lake, raw_root: str, file_date: str, source: str = "", clock=None
) -> DataFrame:
    """Load all eight feeds of one delivery from its raw files; rows per stored table after."""
    return load_delivery(spark, lake, lambda spec: scan_dated_batch(spark, raw_root, file_date, spec), file_date, source, clock)


def backfill(lake: Lake, archive: FeedArchive, feed: str, source: str = "", clock=None) -> None:
    """Store a processed fact as every delivery of ``archive`` leaves it, in one pass."""
    lake.store(fact_final(archive, feed, source, clock).select(*FEEDS[feed].columns), "processed", feed)
