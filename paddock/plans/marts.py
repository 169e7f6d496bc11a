"""Presentation tables: wide race results, season standings and scored results.

Each builder is a pure DataFrame function. The ``*_after_all`` functions give
the table as it stands after every delivery in the archive was ingested and
refreshed in date order; they use the closed form of the upserts
(:mod:`paddock.operators.replay`) instead of one job per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.scalars import position_points, utc_date_text
from paddock.operators.replay import FIRST, LAST, failing_deliveries, final_state, strip_history, upsert_history
from paddock.operators.shaping import resolve_clock
from paddock.plans.processed import dimensions, fact_history
from paddock.sources.tables import FeedArchive

RACE_RESULTS_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap_time", "race_time",
    "points", "position", "file_date", "created_date",
)
RACE_RESULTS_KEYS = ("race_id", "driver_name")

CALCULATED_COLUMNS = (
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
    "calculated_points", "created_date", "updated_date",
)
CALCULATED_KEYS = ("driver_id", "race_id")


def clock_date(clock, file_date: Column) -> Column:
    """The calendar day (UTC) of a delivery's clock."""
    return F.to_date(utc_date_text(resolve_clock(clock)(file_date)))


def wide_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    clock=None,
) -> DataFrame:
    """Processed results joined to race, the race's circuit, driver and team.

    All joins are inner on ids, so a row lacking any dimension is dropped.
    No side is forced to broadcast: the planner broadcasts a dimension only
    when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
    (AQE re-checks at run time) and otherwise shuffles both sides.
    """
    race_circuits = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"), "race_timestamp", "circuit_id"
    ).join(
        circuits.select("circuit_id", F.col("location").alias("circuit_location")),
        "circuit_id",
    )
    drv = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    res = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap_time",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    joined = res.join(race_circuits, "race_id").join(drv, "driver_id").join(team, "constructor_id")
    return joined.select(
        "race_id", "race_year", "race_name",
        utc_date_text(F.col("race_timestamp")).alias("race_date"),
        "circuit_location", "driver_name", "driver_number", "driver_nationality", "team",
        "grid", "fastest_lap_time", "race_time", "points", "position", "file_date",
        clock_date(clock, F.col("file_date")).alias("created_date"),
    )


def race_results_after_all(archive: FeedArchive, source: str = "", clock=None) -> DataFrame:
    """The wide table after each delivery's results were upserted on (race_id, driver_name)."""
    dims = dimensions(archive, None, source, clock)
    # Each version row is what the processed table held for its key right after
    # its delivery, i.e. exactly what that delivery's refresh selects.
    versions = strip_history(fact_history(archive, "results", source, clock))
    wide = wide_results(versions, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"], clock)
    return strip_history(final_state(upsert_history(wide, RACE_RESULTS_KEYS)))


def rank_within(partition: Sequence[str], *order: Column) -> Column:
    """Competition rank (ties share, the next skips) within a partition."""
    return F.rank().over(Window.partitionBy(*partition).orderBy(*order))


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Per season, driver name and nationality: points, wins and season rank."""
    agg = (
        race_results.where(F.col("race_year").isNotNull())
        .groupBy("race_year", "driver_name", "driver_nationality")
        .agg(
            F.sum(F.col("points").cast("double")).alias("total_points"),
            F.count(F.when(F.col("position") == 1, True)).alias("wins"),
        )
    )
    return agg.withColumn(
        "rank", rank_within(["race_year"], F.desc("total_points"), F.desc("wins"))
    ).select("race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank")


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Per team name and season: points of both cars, wins and season rank."""
    agg = (
        race_results.where(F.col("race_year").isNotNull())
        .groupBy("team", "race_year")
        .agg(
            F.sum(F.col("points").cast("double")).alias("total_points"),
            F.count(F.when(F.col("position") == 1, True)).alias("wins"),
        )
    )
    return agg.withColumn(
        "rank", rank_within(["race_year"], F.desc("total_points"), F.desc("wins"))
    ).select("team", "race_year", "total_points", "wins", "rank")


def affected_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Every stored wide row of the seasons that delivery ``file_date`` touched.

    The touched seasons are a small set; the semi-join lets the planner
    broadcast it without collecting it on the Spark driver.
    """
    touched = (
        race_results.where((F.col("file_date") == F.lit(file_date)) & F.col("race_year").isNotNull())
        .select("race_year")
        .distinct()
    )
    return race_results.join(touched, "race_year", "left_semi").select(*RACE_RESULTS_COLUMNS)


def scored_finishes(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    cutoff: int = 10,
) -> DataFrame:
    """Top-``cutoff`` finishes with the uniform scale, joined to driver, team and race."""
    top = results.where(F.col("position").between(1, cutoff))
    joined = (
        top.select("race_id", "driver_id", "constructor_id", "position", "points", "file_date")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
    )
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"),
        position_points(F.col("position"), cutoff).alias("calculated_points"),
        "file_date",
    )


def selective_upsert_history(
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    clock=None,
    order: str = "file_date",
) -> DataFrame:
    """Closed form of an upsert that updates only ``update_cols`` and stamps audit dates.

    On a match only the update columns change and ``updated_date`` takes the
    delivery's clock; an insert sets ``created_date`` and leaves
    ``updated_date`` NULL. So each stored copy keeps the values it was inserted
    with (first delivery ``F``) apart from the update columns, which come from
    the latest delivery ``L`` carrying the key. Rows are tagged with ``F`` so
    that per-delivery counts can be derived.
    """
    keys = list(keys)
    failed = failing_deliveries(source, keys, order)
    if failed:
        source = source.where(~F.col(order).isin(failed))
    clock_fn = resolve_clock(clock)
    # Per-key aggregates (combined map-side), joined back to the first delivery's rows.
    bounds = source.groupBy(*keys).agg(
        F.min(order).alias(FIRST),
        F.max(order).alias(LAST),
        F.max_by(F.struct(*update_cols), F.col(order)).alias("_latest"),
    )
    out = source.join(bounds, list(keys)).where(F.col(order) == F.col(FIRST))
    updated = F.col(LAST) != F.col(FIRST)
    for c in update_cols:
        out = out.withColumn(c, F.when(updated, F.col(f"_latest.{c}")).otherwise(F.col(c)))
    return (
        out.withColumn("created_date", clock_fn(F.col(FIRST)))
        .withColumn("updated_date", F.when(updated, clock_fn(F.col(LAST))))
        .drop("_latest")
    )


def calculated_race_results_after_all(archive: FeedArchive, source: str = "", clock=None) -> DataFrame:
    """Scored top-ten finishes per driver and race after every delivery's selective upsert."""
    return strip_history(_calculated_history(archive, source, clock)).select(*CALCULATED_COLUMNS)


def calculated_race_results_schema(scored: DataFrame) -> T.StructType:
    """Columns and types of the stored scored results, from those of the scored finishes."""
    stamps = [T.StructField(c, T.TimestampType()) for c in ("created_date", "updated_date")]
    fields = {f.name: f for f in [*scored.schema, *stamps]}
    return T.StructType([fields[c] for c in CALCULATED_COLUMNS])


def _calculated_history(archive: FeedArchive, source: str = "", clock=None) -> DataFrame:
    dims = dimensions(archive, None, source, clock)
    versions = strip_history(fact_history(archive, "results", source, clock))
    scored = scored_finishes(versions, dims["races"], dims["drivers"], dims["constructors"])
    return selective_upsert_history(
        scored, CALCULATED_KEYS, ("position", "points", "calculated_points"), clock
    )


def merge_source_target_counts(archive: FeedArchive, source: str = "", clock=None) -> DataFrame:
    """Per delivery: rows offered to the scored-results upsert and rows stored after it."""
    dims = dimensions(archive, None, source, clock)
    versions = strip_history(fact_history(archive, "results", source, clock))
    scored = scored_finishes(versions, dims["races"], dims["drivers"], dims["constructors"])
    offered = scored.groupBy("file_date").agg(F.count(F.lit(1)).alias("source_rows"))
    history = selective_upsert_history(
        scored, CALCULATED_KEYS, ("position", "points", "calculated_points"), clock
    )
    inserted = history.groupBy(F.col(FIRST).alias("file_date")).agg(F.count(F.lit(1)).alias("inserted"))
    deliveries = (
        versions.select("file_date").distinct()
        .join(offered, "file_date", "left")
        .join(inserted, "file_date", "left")
        .fillna(0, ["source_rows", "inserted"])
    )
    # One row per delivery: a small table, so the unpartitioned running sum is cheap.
    running = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deliveries.select(
        "file_date",
        F.col("source_rows").cast("long").alias("source_rows"),
        F.sum("inserted").over(running).cast("long").alias("target_rows"),
    )


def calculated_team_results(
    results: DataFrame, races: DataFrame, constructors: DataFrame, cutoff: int = 10
) -> DataFrame:
    """One row per stored top-``cutoff`` car finish with a known race and team."""
    top = results.where(F.col("position").between(1, cutoff)).select(
        "race_id", "constructor_id", "position", "points"
    )
    joined = top.join(races.select("race_id", "race_year"), "race_id").join(
        constructors.select("constructor_id", F.col("name").alias("team_name")),
        "constructor_id",
    )
    return joined.select(
        "race_year", "team_name", "position", "points",
        position_points(F.col("position"), cutoff).alias("calculated_points"),
    )


def calculated_team_results_after_all(archive: FeedArchive, source: str = "", clock=None) -> DataFrame:
    dims = dimensions(archive, None, source, clock)
    from paddock.plans.processed import fact_final

    return calculated_team_results(fact_final(archive, "results", source, clock), dims["races"], dims["constructors"])


def full_rebuild_race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    clock_ts=None,
) -> DataFrame:
    """The wide table rebuilt in one pass from final processed tables, no merge by name."""
    wide = wide_results(results, races, circuits, drivers, constructors)
    if clock_ts is not None:
        wide = wide.withColumn("created_date", F.to_date(utc_date_text(F.lit(clock_ts).cast("timestamp"))))
    return wide
