"""The processed layer as it stands after every delivery in the archive, in bulk.

Each function here equals loading the deliveries one at a time in date order
with the incremental jobs of :mod:`paddock.plans.ingest`, but reads the
history once and lets Spark shuffle each fact on its merge key a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.replay import final_state, strip_history, upsert_history
from paddock.operators.shaping import dedupe_results_in_delivery, shape_feed
from paddock.sources.feeds import CIRCUITS, CONSTRUCTORS, DRIVERS, FEEDS, RACES, FeedSpec
from paddock.sources.tables import FeedArchive


def snapshot(spec: FeedSpec, raw: DataFrame, file_date: str | None, source: str = "", clock=None) -> DataFrame:
    """A dimension snapshot as stored after loading delivery ``file_date``.

    Jobs that only join the dimensions pass None and get NULL stamps.
    """
    return shape_feed(spec, raw, F.lit(file_date).cast("string"), source, clock)


def dimensions(archive: FeedArchive, file_date: str | None, source: str = "", clock=None) -> dict[str, DataFrame]:
    """The four processed dimensions after delivery ``file_date``."""
    return {
        "circuits": snapshot(CIRCUITS, archive.circuits, file_date, source, clock),
        "races": snapshot(RACES, archive.races, file_date, source, clock),
        "constructors": snapshot(CONSTRUCTORS, archive.constructors, file_date, source, clock),
        "drivers": snapshot(DRIVERS, archive.drivers, file_date, source, clock),
    }


def prepared_deliveries(spec: FeedSpec, raw: DataFrame, source: str = "", clock=None) -> DataFrame:
    """Every delivery of a fact feed shaped as its load would shape it."""
    if spec.name == "results":
        raw = dedupe_results_in_delivery(raw)
    return shape_feed(spec, raw, F.col("file_date"), source, clock)


def fact_history(archive: FeedArchive, feed: str, source: str = "", clock=None) -> DataFrame:
    """Versions of a processed fact table after each delivery (see ``upsert_history``)."""
    spec = FEEDS[feed]
    prepared = prepared_deliveries(spec, archive.table(feed), source, clock)
    return upsert_history(prepared, spec.keys)


def fact_final(archive: FeedArchive, feed: str, source: str = "", clock=None) -> DataFrame:
    """A processed fact table after every delivery was upserted in date order."""
    return strip_history(final_state(fact_history(archive, feed, source, clock)))
