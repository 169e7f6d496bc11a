"""Driver and team snapshots over time: their history, and wide results loaded with the snapshot of their day.

Every delivery carries the full driver and team tables, so the same id comes
again each week, mostly unchanged. A version of an id is an unbroken run of
snapshots with the same values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import full_name
from paddock.operators.replay import LAST, final_state, upsert_history
from paddock.plans.marts import RACE_RESULTS_KEYS
from paddock.plans.processed import dimensions, fact_history
from paddock.session import cut_lineage
from paddock.sources.tables import FeedArchive

VALUES = ("name", "number", "nationality")


def snapshot_rows(snapshots: DataFrame, key: str, name: Column, number: Column) -> DataFrame:
    """One row per id and delivery with the values that are tracked.

    If a snapshot repeats an id, the smallest name counts, then the smallest
    number and nationality, NULL last. The choice is combined map-side.
    """
    values = {"name": name, "number": number.cast("int"), "nationality": F.col("nationality")}
    order = [c for v in VALUES for c in (values[v].isNull().alias(f"no_{v}"), values[v].alias(v))]
    picked = snapshots.groupBy(F.col(key).alias("id"), "file_date").agg(F.min(F.struct(*order)).alias("row"))
    return picked.select("id", "file_date", *[f"row.{v}" for v in VALUES])


def driver_rows(archive: FeedArchive) -> DataFrame:
    return snapshot_rows(archive.table("driver_snapshots"), "driverId", full_name(F.col("name")), F.col("number"))


def constructor_rows(archive: FeedArchive) -> DataFrame:
    return snapshot_rows(archive.table("constructor_snapshots"), "constructorId", F.col("name"), F.lit(None))


def versions(rows: DataFrame) -> DataFrame:
    """Runs of successive snapshots that hold an id with equal values, with the dates between which they held.

    ``valid_to`` is the first snapshot after the run, or NULL while the run
    goes on. An id's rows are at most one per snapshot, so its window stays small.
    """
    in_order = Window.orderBy("file_date")  # one row per snapshot
    dates = rows.select("file_date").distinct().select(
        "file_date", F.row_number().over(in_order).alias("n"), F.lead("file_date").over(in_order).alias("next_date")
    )
    of_id = Window.partitionBy("id").orderBy("n")
    same = reduce(lambda a, b: a & b, [F.col(v).eqNullSafe(F.lag(v).over(of_id)) for v in VALUES])
    goes_on = F.coalesce(F.lag("n").over(of_id) == F.col("n") - 1, F.lit(False)) & same
    numbered = rows.join(dates, "file_date").withColumn("begins", (~goes_on).cast("int"))
    return (
        numbered.withColumn("version", F.sum("begins").over(of_id))
        .groupBy("id", "version", *VALUES)
        .agg(F.min("file_date").alias("valid_from"), F.max_by("next_date", "n").alias("valid_to"))
        .select("id", "valid_from", "valid_to", *VALUES)
    )


def dimension_history(archive: FeedArchive) -> DataFrame:
    """Every version of every driver and team."""
    entities = {"driver": driver_rows(archive), "constructor": constructor_rows(archive)}
    return reduce(DataFrame.unionByName, [
        versions(rows).select(F.lit(entity).alias("entity"), "id", "valid_from", "valid_to", *VALUES) for entity, rows in entities.items()
    ])


def newest_at(deliveries: DataFrame, rows: DataFrame, into: str) -> DataFrame:
    """Each of ``deliveries`` (``file_date``) with the newest snapshot of ``rows`` at or before it, as column ``into``.

    Both lists of dates are merged and read once in order; no delivery is
    paired with any other snapshot. Deliveries before the first snapshot are left out.
    """
    dates = deliveries.select("file_date", F.lit(None).cast("string").alias(into)).unionByName(
        rows.select("file_date", F.col("file_date").alias(into)).distinct()
    )
    so_far = Window.orderBy("file_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)  # one row per date
    filled = dates.select("file_date", F.col(into).isNull().alias("asked"), F.max(into).over(so_far).alias(into))
    return filled.where(F.col("asked") & F.col(into).isNotNull()).select("file_date", into)


def _named(results: DataFrame, archive: FeedArchive, drivers: DataFrame, teams: DataFrame, by: Sequence[str]) -> DataFrame:
    """Results with driver and team name, without those that lack a race, circuit, driver or team.

    ``by`` names the columns of ``results`` that say which driver and which team snapshot counts.
    """
    dims = dimensions(archive, None)
    races = dims["races"].join(dims["circuits"], "circuit_id", "left_semi").select("race_id")
    return (
        results.join(races, "race_id")
        .join(drivers.select(F.col("id").alias("driver_id"), F.col("file_date").alias(by[0]), F.col("name").alias("driver_name")), ["driver_id", by[0]])
        .join(teams.select(F.col("id").alias("constructor_id"), F.col("file_date").alias(by[1]), F.col("name").alias("team")), ["constructor_id", by[1]])
    )


def wide_results_drift(archive: FeedArchive) -> DataFrame:
    """Cars whose number of wide rows differs between loading delivery by delivery and a rebuild.

    A wide row keeps the names of the day it was loaded, and a renamed driver
    no longer matches it, so a later correction adds a row under the new name.
    """
    drivers, teams, by = driver_rows(archive), constructor_rows(archive), ["driver_snapshot", "team_snapshot"]
    history = cut_lineage(fact_history(archive, "results").select("race_id", "driver_id", "constructor_id", "file_date", LAST))
    deliveries = history.select("file_date").distinct()
    of_day = newest_at(deliveries, drivers, by[0]).join(newest_at(deliveries, teams, by[1]), "file_date")
    loaded = _named(history.drop(LAST).join(of_day, "file_date"), archive, drivers, teams, by)
    stored = final_state(upsert_history(loaded, RACE_RESULTS_KEYS))

    newest = [rows.agg(F.max("file_date").alias(name)) for rows, name in zip((drivers, teams), by, strict=True)]
    now = final_state(history).drop(LAST).crossJoin(newest[0]).crossJoin(newest[1])  # one row each
    rebuilt = _named(now, archive, drivers, teams, by)

    keys = ["race_id", "driver_name", "team"]
    count = lambda rows, a, b: rows.select(*keys, F.lit(a).alias("incremental"), F.lit(b).alias("rebuild"))
    both = count(stored, 1, 0).unionByName(count(rebuilt, 0, 1)).groupBy(*keys)
    return both.agg(F.sum("incremental").alias("incremental_rows"), F.sum("rebuild").alias("rebuild_rows")).where("incremental_rows != rebuild_rows")
