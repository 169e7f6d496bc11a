"""Runnable jobs: each takes a session and the folder of delivered feed tables.

These are the entry points a scheduler or a notebook calls. Every job reads
the whole archive under ``root`` (see :class:`paddock.sources.tables.FeedArchive`)
and returns a DataFrame; jobs that store tables write under the session's
shared checkpoint folder.

Unless a job says otherwise, "after all deliveries" means every delivery in
the archive was ingested and refreshed in date order, each stamped with the
default clock (midnight UTC of its date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.current import dedupe_results
from paddock.operators.partitions import initial_race_table, latest_race_rows, replace_race_partitions
from paddock.operators.upsert import bucket_column, merge_into_path
from paddock.plans import (
    approx, catalog, change_log, drift, effects, fates, graphs, laps, marts, mirror, quality, racecraft, refresh, reports, roundtrip, snapshots,
)
from paddock.plans.ingest import load_delivery
from paddock.plans.load_log import record_outcomes
from paddock.plans.processed import dimensions, fact_final
from paddock.session import new_run_folder
from paddock.sources.lake import RACE_BUCKET, Lake, create_table_as, race_width, replace_table
from paddock.sources.tables import FeedArchive

# Fewest races per partition folder for the lap and pit-stop maintenance jobs.
RACE_WIDTH = 25


def _archive(spark: SparkSession, root: str) -> FeedArchive:
    return FeedArchive(spark, root)


# Presentation tables ---------------------------------------------------------


def race_results(spark: SparkSession, root: str) -> DataFrame:
    """Wide per-car results after every delivery was upserted by race and driver name, stored in race buckets."""
    archive = _archive(spark, root)
    wide = marts.race_results_after_all(archive)
    return _lake(spark, "race-results", archive).store(wide, "presentation", "race_results")


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season driver standings over the final wide results, stored one folder per season."""
    standings = marts.driver_standings(marts.race_results_after_all(_archive(spark, root)))
    return _lake(spark, "driver-standings").store(standings, "presentation", "driver_standings", "race_year")


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season team standings over the final wide results, stored one folder per season."""
    standings = marts.constructor_standings(marts.race_results_after_all(_archive(spark, root)))
    return _lake(spark, "constructor-standings").store(standings, "presentation", "constructor_standings", "race_year")


def affected_seasons(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Wide rows of every season the latest (or given) results delivery touched."""
    archive = _archive(spark, root)
    d = file_date or archive.latest_delivery("results")
    return marts.affected_seasons(marts.race_results_after_all(archive), d)


def calculated_race_results(spark: SparkSession, root: str) -> DataFrame:
    """Scored top-ten finishes per driver and race, with audit stamps, stored in race buckets."""
    archive = _archive(spark, root)
    scored = marts.calculated_race_results_after_all(archive)
    return _lake(spark, "scored-results", archive).store(scored, "presentation", "calculated_race_results")


def calculated_team_results(spark: SparkSession, root: str) -> DataFrame:
    """Scored top-ten car finishes of all deliveries, one row per car; replaces the stored table."""
    path = _lake(spark, "team-results").path("presentation", "calculated_team_results")
    replace_table(marts.calculated_team_results_after_all(_archive(spark, root)), path)
    return spark.read.parquet(path)


def merge_source_target_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows offered to and stored by the scored-results upsert, per delivery."""
    return marts.merge_source_target_counts(_archive(spark, root))


def full_rebuild_race_results(spark: SparkSession, root: str) -> DataFrame:
    """The wide table rebuilt in one pass from the final processed tables, replacing the stored one."""
    archive = _archive(spark, root)
    d = archive.latest_delivery("results")
    dims = dimensions(archive, d)
    wide = marts.full_rebuild_race_results(
        fact_final(archive, "results"), dims["races"], dims["circuits"], dims["drivers"], dims["constructors"]
    )
    return _lake(spark, "full-rebuild", archive).store(wide.withColumn("created_date", F.to_date(F.lit(d))), "presentation", "race_results")


# Reports ---------------------------------------------------------------------


def dominant_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Drivers with at least 50 top-ten finishes, by mean scored points per finish."""
    return reports.dominant_drivers(marts.calculated_race_results_after_all(_archive(spark, root)))


def dominant_drivers_by_era(spark: SparkSession, root: str) -> DataFrame:
    """Dominant drivers within 2011-2020 and 2001-2010, the minimum counted inside each era."""
    calc = marts.calculated_race_results_after_all(_archive(spark, root))
    return reports.dominance_by_era(calc, "driver_name", 50)


def dominant_teams(spark: SparkSession, root: str) -> DataFrame:
    """Teams with at least 100 top-ten car finishes, by mean scored points per finish."""
    return reports.dominant_teams(marts.calculated_team_results_after_all(_archive(spark, root)))


def dominant_teams_by_era(spark: SparkSession, root: str) -> DataFrame:
    """Dominant teams within 2011-2020 and 2001-2010, the minimum counted inside each era."""
    teams = marts.calculated_team_results_after_all(_archive(spark, root))
    return reports.dominance_by_era(teams, "team_name", 100)


def driver_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying drivers ranked by mean scored points (ties share a rank)."""
    return reports.driver_ranking(marts.calculated_race_results_after_all(_archive(spark, root)))


def team_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying teams ranked by mean scored points (ties share a rank)."""
    return reports.team_ranking(marts.calculated_team_results_after_all(_archive(spark, root)))


def top_driver_trend(spark: SparkSession, root: str) -> DataFrame:
    """Season-by-season scored points of the top ten ranked drivers, ties included."""
    return reports.top_driver_trend(marts.calculated_race_results_after_all(_archive(spark, root)))


def top_team_trend(spark: SparkSession, root: str) -> DataFrame:
    """Season-by-season scored points of the top five ranked teams, ties included."""
    return reports.top_team_trend(marts.calculated_team_results_after_all(_archive(spark, root)))


def season_champions(spark: SparkSession, root: str) -> DataFrame:
    """Every driver ranked first in a season's standings."""
    return reports.season_champions(driver_standings(spark, root))


def constructor_champions(spark: SparkSession, root: str) -> DataFrame:
    """Every team ranked first in a season's standings."""
    return reports.constructor_champions(constructor_standings(spark, root))


def driver_career_totals(spark: SparkSession, root: str) -> DataFrame:
    """Starts, wins, podiums, points and first and last season per driver name."""
    return reports.driver_career_totals(race_results(spark, root))


def circuit_winners(spark: SparkSession, root: str) -> DataFrame:
    """Wins per driver at each circuit location, with the latest winning season."""
    return reports.circuit_winners(race_results(spark, root))


def race_classification(
    spark: SparkSession, root: str, race_name: str | None = None, race_year: int | None = None
) -> DataFrame:
    """One race's wide rows, highest points first; defaults to the latest race delivered."""
    wide = race_results(spark, root)
    if race_name is None or race_year is None:
        pick = (
            wide.where(F.col("race_name").isNotNull() & F.col("race_year").isNotNull())
            .orderBy(F.desc("file_date"), F.desc("race_id"))
            .select("race_name", "race_year")
            .first()
        )
        if pick is None:
            return wide.limit(0)
        race_name, race_year = pick["race_name"], pick["race_year"]
    return reports.race_classification(wide, race_name, race_year)


def season_snapshot(spark: SparkSession, root: str, race_year: int | None = None) -> DataFrame:
    """One season of the driver standings in rank order; defaults to the latest season."""
    standings = driver_standings(spark, root)
    if race_year is None:
        race_year = standings.agg(F.max("race_year")).first()[0]
    return reports.season_snapshot(standings, race_year)


def rows_per_race(spark: SparkSession, root: str) -> DataFrame:
    """Rows per race in the processed results and the wide table, a load check."""
    archive = _archive(spark, root)
    return reports.rows_per_race(fact_final(archive, "results"), marts.race_results_after_all(archive))


def driver_standings_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Season standings keyed by driver id, so namesakes are never pooled."""
    archive = _archive(spark, root)
    dims = dimensions(archive, archive.latest_delivery("results"))
    return reports.driver_standings_by_id(fact_final(archive, "results"), dims["races"], dims["drivers"])


def standings_progression(spark: SparkSession, root: str) -> DataFrame:
    """Running season points of every driver after each race entered."""
    archive = _archive(spark, root)
    races = archive.races.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("date").alias("race_date")
    )
    return reports.standings_progression(fact_final(archive, "results"), races)


# Lap, pit-stop and result analytics -------------------------------------------


def fastest_laps(spark: SparkSession, root: str) -> DataFrame:
    """The fastest lap of every race, all laps tying the record kept."""
    return laps.fastest_laps(_archive(spark, root).lap_times)


def lap_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Running race time and gap to the leader of every car after every lap."""
    return laps.lap_gaps(_archive(spark, root).lap_times)


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Positions gained from each car's first to its last recorded lap."""
    return laps.position_changes(_archive(spark, root).lap_times)


def lap_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread, best and worst lap per car and race."""
    return laps.lap_consistency(_archive(spark, root).lap_times)


def slow_lap_flags(spark: SparkSession, root: str) -> DataFrame:
    """Laps more than 1.2 times slower than the car's median lap in the race."""
    return laps.slow_lap_flags(_archive(spark, root).lap_times)


def lap_overtakes(spark: SparkSession, root: str) -> DataFrame:
    """On-track position gains and losses per car and race."""
    return laps.lap_overtakes(_archive(spark, root).lap_times)


def laps_led(spark: SparkSession, root: str) -> DataFrame:
    """Laps and races led per driver and season."""
    archive = _archive(spark, root)
    return laps.laps_led(archive.lap_times, archive.races)


def circuit_pace_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean and best lap per circuit and season."""
    archive = _archive(spark, root)
    return laps.circuit_pace_trend(archive.lap_times, archive.races)


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    """The all-time fastest race lap at every circuit, with who set it and when."""
    archive = _archive(spark, root)
    return laps.circuit_lap_records(archive.lap_times, archive.races, archive.circuits)


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stops, total and longest stop time and stop laps per car and race."""
    return laps.pit_stop_summary(_archive(spark, root).pit_stops)


def stint_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Each car's race split into stints between pit stops."""
    archive = _archive(spark, root)
    return laps.stint_lengths(archive.lap_times, archive.pit_stops)


def team_pit_stop_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked per season by mean pit-stop time under a minute."""
    archive = _archive(spark, root)
    return laps.team_pit_stop_ranking(archive.pit_stops, archive.results, archive.races)


def qualifying_best_times(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying session times in milliseconds and each car's best."""
    return racecraft.qualifying_best_times(_archive(spark, root).qualifying)


def qualifying_vs_finish(spark: SparkSession, root: str) -> DataFrame:
    """Places gained between the best qualifying position and the finish."""
    archive = _archive(spark, root)
    return racecraft.qualifying_vs_finish(archive.results, archive.qualifying)


def retirement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of unclassified finishes per team and season."""
    archive = _archive(spark, root)
    return racecraft.retirement_rates(archive.results, archive.races)


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """How often each of two team-mates finished ahead, per season and team."""
    archive = _archive(spark, root)
    return racecraft.teammate_head_to_head(archive.results, archive.races)


def winning_margins(spark: SparkSession, root: str) -> DataFrame:
    """The winner's margin over the runner-up in every race."""
    return racecraft.winning_margins(_archive(spark, root).results)


def grid_effect_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the least-squares line of finishing order on grid slot."""
    archive = _archive(spark, root)
    return racecraft.grid_effect_regression(archive.results, archive.races)


def dedupe_results_by_race_driver(spark: SparkSession, root: str) -> DataFrame:
    """One results row per race and driver over the whole history, lowest result id first."""
    return dedupe_results(_archive(spark, root).results)


# Feed checks -------------------------------------------------------------------


def _facts(archive: FeedArchive) -> dict[str, DataFrame]:
    return {t: archive.table(t) for t in quality.FACT_FEEDS}


def feed_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations per feed: NULL keys, repeats, unknown references, bad times."""
    archive = _archive(spark, root)
    return quality.feed_quality_checks(_facts(archive), archive.races, archive.drivers)


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and late rows per fact feed and delivery."""
    archive = _archive(spark, root)
    first = archive.delivery_dates().agg(F.min("file_date")).first()[0]
    return quality.delivery_reconciliation(_facts(archive), archive.races, first)


def quarantine_bad_results(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined results rows in a table of their own; all other rows are stored for the load."""
    archive = _archive(spark, root)
    clean, quarantined = quality.quarantine_split(
        archive.results, archive.races, archive.drivers, archive.constructors
    )
    folder = new_run_folder(spark, "quarantine")
    create_table_as(clean, f"{folder}/results")
    create_table_as(quarantined, f"{folder}/results_quarantine")
    return spark.read.schema(quarantined.schema).parquet(f"{folder}/results_quarantine")


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, stddev, min and max of every circuits column, as text."""
    return quality.profile_columns(_archive(spark, root).circuits)


# Sketches and graphs -------------------------------------------------------------


def approx_distinct_drivers_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct drivers per season (HyperLogLog++, 1% rsd)."""
    archive = _archive(spark, root)
    return approx.approx_distinct_drivers_per_season(archive.results, archive.races)


def approx_lap_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile lap time of every race."""
    return approx.approx_lap_time_percentiles(_archive(spark, root).lap_times)


def approx_heavy_lap_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Drivers holding at least 1% of all lap rows, found without counting every driver."""
    return approx.approx_heavy_lap_drivers(_archive(spark, root).lap_times)


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    """Families of drivers linked by having been team-mates, directly or through others."""
    return graphs.teammate_components(_archive(spark, root).results)


def driver_beat_rank(spark: SparkSession, root: str) -> DataFrame:
    """Random-walk score of drivers over who finished ahead of whom."""
    return graphs.driver_beat_rank(_archive(spark, root).results)


# Ingestion, refresh and table maintenance ------------------------------------------


def _lake(spark: SparkSession, label: str, archive: FeedArchive | None = None) -> Lake:
    """A new lake; tables in race buckets need the archive, which tells how many races a bucket takes."""
    folder = new_run_folder(spark, label)
    return Lake(folder, race_width(archive.races)) if archive else Lake(folder)


def _latest_delivery(archive: FeedArchive) -> str:
    return archive.delivery_dates().agg(F.max("file_date")).first()[0]


def _lake_before(
    spark: SparkSession, archive: FeedArchive, label: str, file_date: str, presentation: bool = True
) -> tuple[str, Lake | None]:
    """A lake holding every delivery before ``file_date``, replayed in order."""
    root = new_run_folder(spark, label)
    earlier = [r[0] for r in archive.delivery_dates().where(F.col("file_date") < file_date).collect()]
    if earlier:
        refresh.replay_deliveries(spark, archive, root, until=max(earlier), presentation=presentation)
    return root, refresh.committed_lake(spark, root)


def _load_delivery(spark: SparkSession, archive: FeedArchive, lake: Lake, file_date: str) -> DataFrame:
    """Load one archived delivery: full dimension snapshots, then that day's fact rows."""
    def rows_of(spec):
        rows = archive.table(spec.name)
        return rows.where(F.col("file_date") == file_date).drop("file_date") if spec.is_fact else rows

    return load_delivery(spark, lake, rows_of, file_date)


def ingest_batch(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Load all eight feeds of the latest (or given) delivery on top of every earlier one."""
    archive = _archive(spark, root)
    d = file_date or _latest_delivery(archive)
    lake_root, lake = _lake_before(spark, archive, "ingest-batch", d, presentation=False)
    lake = lake or Lake(f"{lake_root}/first", race_width(archive.races))
    return _load_delivery(spark, archive, lake, d)


def refresh_delivery(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Ingest and refresh the latest (or given) delivery on top of every earlier one."""
    archive = _archive(spark, root)
    d = file_date or _latest_delivery(archive)
    lake_root, lake = _lake_before(spark, archive, "refresh", d)
    lake = lake or Lake(f"{lake_root}/first", race_width(archive.races))
    _load_delivery(spark, archive, lake, d)
    return refresh.refresh_delivery(spark, lake, d)


def replay_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Replay the archive with a stop half-way and a restart; fact rows per delivery."""
    archive = _archive(spark, root)
    dates = sorted(r[0] for r in archive.delivery_dates().collect())
    lake_root = new_run_folder(spark, "replay")
    if dates:
        refresh.replay_deliveries(spark, archive, lake_root, until=dates[len(dates) // 2])
    return refresh.replay_deliveries(spark, archive, lake_root)


def upsert_all_columns(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Merge the latest lap-time delivery into the table of every earlier lap."""
    archive = _archive(spark, root)
    laps = archive.lap_times
    d = file_date or laps.agg(F.max("file_date")).first()[0]
    path, width = new_run_folder(spark, "upsert-laps") + "/lap_times", race_width(archive.races, RACE_WIDTH)
    initial_race_table(laps.where(F.col("file_date") < d), path, width=width)
    merge_into_path(
        spark, path, laps.where(F.col("file_date") == d), ["raceId", "driverId", "lap"],
        RACE_BUCKET, bucket_column("raceId", width),
    )
    return spark.read.parquet(path).select(*laps.columns)


def overwrite_partitions(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Replace the race partitions the latest lap-time delivery touches."""
    archive = _archive(spark, root)
    laps = archive.lap_times
    d = file_date or laps.agg(F.max("file_date")).first()[0]
    path, width = new_run_folder(spark, "overwrite-laps") + "/lap_times", race_width(archive.races, RACE_WIDTH)
    initial_race_table(laps.where(F.col("file_date") < d), path, width=width)
    replace_race_partitions(spark, path, laps.where(F.col("file_date") == d), width=width)
    return spark.read.parquet(path).select(*laps.columns)


def rerunnable_partition_append(spark: SparkSession, root: str) -> DataFrame:
    """Every pit-stop delivery applied, each replacing the races it carries.

    All deliveries but the newest are applied at once; the newest then replaces its races in the stored table.
    """
    archive = _archive(spark, root)
    stops, newest = archive.pit_stops, archive.latest_delivery("pit_stops")
    path, width = new_run_folder(spark, "append-stops") + "/pit_stops", race_width(archive.races, RACE_WIDTH)
    for deliveries in (F.col("file_date") < newest, F.col("file_date") == newest):
        replace_race_partitions(spark, path, latest_race_rows(stops.where(deliveries)), width=width)
    return spark.read.parquet(path).select(*stops.columns)


def raw_feed_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Every feed written in its delivered format and read back, with differences counted."""
    archive = _archive(spark, root)
    return roundtrip.raw_feed_roundtrip(spark, archive, new_run_folder(spark, "roundtrip") + "/raw", _latest_delivery(archive))


def championship_clinch_round(spark: SparkSession, root: str) -> DataFrame:
    """The race at which each season's champion became uncatchable on points."""
    archive = _archive(spark, root)
    races = archive.races.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("date").alias("race_date")
    )
    return reports.championship_clinch_round(fact_final(archive, "results"), races)


def delivery_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Whether each delivery of each fact feed was loaded or refused, from a stored log."""
    return record_outcomes(spark, _archive(spark, root), f"{new_run_folder(spark, 'load-log')}/load_log")


# History and causes ---------------------------------------------------------------


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Which values every driver and team had from when to when."""
    return snapshots.dimension_history(_archive(spark, root))


def wide_results_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where wide results loaded with each day's driver and team names differ from a rebuild."""
    return snapshots.wide_results_drift(_archive(spark, root))


def standings_change_log(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery changed in the driver standings, with the values before and after it."""
    return change_log.standings_change_log(_archive(spark, root))


def driver_car_effects(spark: SparkSession, root: str) -> DataFrame:
    """How much of each finishing record is due to the driver and how much to the team's season."""
    archive = _archive(spark, root)
    return effects.driver_car_effects(archive.results, archive.races)


def undercut_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Stops made before the car right ahead stopped, and whether they gained the place."""
    archive = _archive(spark, root)
    return laps.undercut_outcomes(archive.lap_times, archive.pit_stops)


def all_time_drives(spark: SparkSession, root: str) -> DataFrame:
    """Every race drive ranked over all of history by its pace against the field."""
    return laps.all_time_drives(_archive(spark, root).lap_times)


def layer_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Both layers stored under their names after every delivery, and what each of their columns holds."""
    archive = _archive(spark, root)
    lake_root = new_run_folder(spark, "named-layers")
    refresh.replay_deliveries(spark, archive, lake_root)
    catalog.name_layers(spark, refresh.committed_lake(spark, lake_root), archive)
    return catalog.layer_data_dictionary(spark)


def close_battles(spark: SparkSession, root: str) -> DataFrame:
    """Two cars running within a second for laps on end, and who came out ahead."""
    return laps.close_battles(_archive(spark, root).lap_times)


# Watching the loads ----------------------------------------------------------------


def mirror_processed_facts(spark: SparkSession, root: str) -> DataFrame:
    """A second copy of the processed facts, and the races in which each delivery changed it."""
    archive = _archive(spark, root)
    return mirror.mirror_processed_facts(archive, _lake(spark, "mirror", archive))


def delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each delivery's values depart from everything delivered before.

    The stored profile is built up to the newest delivery first, which is then
    added without reading the earlier ones again.
    """
    archive, path = _archive(spark, root), f"{new_run_folder(spark, 'drift')}/profiles"
    earlier = archive.delivery_dates().where(F.col("file_date") < _latest_delivery(archive)).agg(F.max("file_date")).first()[0]
    if earlier is not None:
        drift.add_profiles(spark, archive, path, until=earlier)
    return drift.delivery_drift(drift.add_profiles(spark, archive, path))


def results_row_fates(spark: SparkSession, root: str) -> DataFrame:
    """At which stage of the load each delivered results row was lost or replaced, or that reports show it."""
    return fates.results_row_fates(_archive(spark, root))
