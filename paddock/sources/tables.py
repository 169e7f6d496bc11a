"""Access to the delivered feed tables kept as Parquet, one file or folder each.

A folder holding ``results.parquet``, ``races.parquet`` and so on is the
archive of every delivery received so far: dimension tables are the latest
full snapshot, fact rows carry the ``file_date`` of the delivery that brought
them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_TABLES = ("results", "qualifying", "pit_stops", "lap_times")
DIMENSION_TABLES = ("circuits", "races", "constructors", "drivers")


class FeedArchive:
    """Lazily opened feed tables under one root folder; with ``before``, only fact rows of earlier deliveries."""

    def __init__(self, spark: SparkSession, root: str, before: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.before = before

    def table(self, name: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return rows.where(F.col("file_date") < self.before) if self.before and name in FACT_TABLES else rows

    @cached_property
    def circuits(self) -> DataFrame:
        return self.table("circuits")

    @cached_property
    def races(self) -> DataFrame:
        return self.table("races")

    @cached_property
    def constructors(self) -> DataFrame:
        return self.table("constructors")

    @cached_property
    def drivers(self) -> DataFrame:
        return self.table("drivers")

    @cached_property
    def results(self) -> DataFrame:
        return self.table("results")

    @cached_property
    def qualifying(self) -> DataFrame:
        return self.table("qualifying")

    @cached_property
    def pit_stops(self) -> DataFrame:
        return self.table("pit_stops")

    @cached_property
    def lap_times(self) -> DataFrame:
        return self.table("lap_times")

    def delivery_dates(self, tables: tuple[str, ...] = FACT_TABLES) -> DataFrame:
        """Distinct delivery dates over the given fact tables, one column ``file_date``."""
        frames = [self.table(t).select("file_date") for t in tables]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out.where(F.col("file_date").isNotNull()).distinct()

    def latest_delivery(self, table: str = "results") -> str | None:
        """The newest delivery date of one fact table (a one-row aggregate)."""
        row = self.table(table).agg(F.max("file_date").alias("d")).first()
        return row["d"] if row else None
