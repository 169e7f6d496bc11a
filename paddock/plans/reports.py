"""Reports over the presentation tables: dominance, rankings, trends and checks.

Reports aggregate first and rank afterwards; all-time rankings are taken in
ranges of the ranked value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ordering import global_rank
from paddock.session import cut_lineage

DEFAULT_ERAS = ((2011, 2020), (2001, 2010))


def dominance(scored: DataFrame, entity: str, min_races: int) -> DataFrame:
    """Per entity: summed scored points, number of scored finishes and their mean."""
    agg = scored.groupBy(entity).agg(
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.count(F.lit(1)).alias("total_races"),
    )
    return (
        agg.where(F.col("total_races") >= min_races)
        .withColumn("avg_points_per_race", F.col("total_points") / F.col("total_races"))
        .orderBy(F.desc("avg_points_per_race"))
    )


def dominant_drivers(calculated: DataFrame, min_races: int = 50) -> DataFrame:
    return dominance(calculated, "driver_name", min_races).select(
        "driver_name", "total_points", "total_races", "avg_points_per_race"
    )


def dominant_teams(team_results: DataFrame, min_races: int = 100) -> DataFrame:
    return dominance(team_results, "team_name", min_races).select(
        "team_name", "total_points", "total_races", "avg_points_per_race"
    )


def dominance_by_era(
    scored: DataFrame,
    entity: str,
    min_races: int,
    eras: Sequence[tuple[int, int]] = DEFAULT_ERAS,
) -> DataFrame:
    """Dominance within each inclusive season range, the minimum counted inside the era.

    Each row names the eras its season lies in, so every era is computed in
    the same aggregation, without a join.
    """
    known = F.array(*[F.struct(F.lit(a).alias("era_start"), F.lit(b).alias("era_end")) for a, b in eras])
    mine = F.filter(known, lambda era: F.col("race_year").between(era["era_start"], era["era_end"]))
    in_era = scored.select(entity, "calculated_points", F.inline(mine))
    agg = in_era.groupBy("era_start", "era_end", entity).agg(
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.count(F.lit(1)).alias("total_races"),
    )
    return (
        agg.where(F.col("total_races") >= min_races)
        .withColumn("avg_points_per_race", F.col("total_points") / F.col("total_races"))
        .select("era_start", "era_end", entity, "total_points", "total_races", "avg_points_per_race")
        .orderBy(F.desc("era_start"), F.desc("avg_points_per_race"))
    )


def ranking(scored: DataFrame, entity: str, min_races: int, rank_name: str) -> DataFrame:
    """Entities with enough scored finishes, ranked by mean scored points.

    The rank is taken in ranges of the mean, so no task has to hold all entities.
    """
    agg = scored.groupBy(entity).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )
    kept = agg.where(F.col("total_races") >= min_races)
    return global_rank(cut_lineage(kept), "avg_points", rank_name, descending=True).withColumn(rank_name, F.col(rank_name).cast("int")).orderBy(
        F.desc("avg_points")
    )


def driver_ranking(calculated: DataFrame, min_races: int = 50) -> DataFrame:
    return ranking(calculated, "driver_name", min_races, "driver_rank").select(
        "driver_name", "total_races", "total_points", "avg_points", "driver_rank"
    )


def team_ranking(team_results: DataFrame, min_races: int = 100) -> DataFrame:
    return ranking(team_results, "team_name", min_races, "team_rank").select(
        "team_name", "total_points", "total_races", "avg_points", "team_rank"
    )


def trend(scored: DataFrame, ranked: DataFrame, entity: str, rank_name: str, top: int) -> DataFrame:
    """Season-by-season totals of the entities ranked within ``top`` (ties included)."""
    chosen = ranked.where((F.col(rank_name) <= top) & F.col(entity).isNotNull()).select(entity)
    agg = scored.join(chosen, entity, "left_semi").groupBy("race_year", entity).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )
    return agg.select("race_year", entity, "total_races", "total_points", "avg_points").orderBy(
        F.asc("race_year"), F.desc("avg_points")
    )


def top_driver_trend(calculated: DataFrame, top: int = 10, min_races: int = 50) -> DataFrame:
    return trend(calculated, driver_ranking(calculated, min_races), "driver_name", "driver_rank", top)


def top_team_trend(team_results: DataFrame, top: int = 5, min_races: int = 100) -> DataFrame:
    return trend(team_results, team_ranking(team_results, min_races), "team_name", "team_rank", top)


def season_champions(standings: DataFrame) -> DataFrame:
    return standings.where(F.col("rank") == 1).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins"
    )


def constructor_champions(standings: DataFrame) -> DataFrame:
    return standings.where(F.col("rank") == 1).select("race_year", "team", "total_points", "wins")


def driver_career_totals(race_results: DataFrame) -> DataFrame:
    return race_results.groupBy("driver_name").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), True)).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )


def circuit_winners(race_results: DataFrame) -> DataFrame:
    return (
        race_results.where(F.col("position") == 1)
        .groupBy("circuit_location", "driver_name")
        .agg(F.count(F.lit(1)).alias("wins"), F.max("race_year").alias("last_win_year"))
        .orderBy(F.asc("circuit_location"), F.desc("wins"))
    )


def race_classification(race_results: DataFrame, race_name: str, race_year: int) -> DataFrame:
    return race_results.where(
        (F.col("race_name") == F.lit(race_name)) & (F.col("race_year") == F.lit(race_year))
    ).orderBy(F.desc_nulls_last("points"))


def season_snapshot(standings: DataFrame, race_year: int) -> DataFrame:
    return standings.where(F.col("race_year") == F.lit(race_year)).orderBy("rank")


def rows_per_race(processed_results: DataFrame, race_results: DataFrame) -> DataFrame:
    """Stored rows per race in the processed and wide tables (a load check)."""
    processed = processed_results.groupBy("race_id").agg(F.count(F.lit(1)).alias("processed_rows"))
    wide = race_results.groupBy("race_id").agg(F.count(F.lit(1)).alias("wide_rows"))
    # NULL race ids must meet their own group, so join null-safely.
    joined = processed.join(wide, processed["race_id"].eqNullSafe(wide["race_id"]), "full")
    return joined.select(
        F.coalesce(processed["race_id"], wide["race_id"]).alias("race_id"),
        F.coalesce("processed_rows", F.lit(0)).cast("long").alias("processed_rows"),
        F.coalesce("wide_rows", F.lit(0)).cast("long").alias("wide_rows"),
    ).orderBy(F.desc_nulls_last("race_id"))


def driver_standings_by_id(processed_results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Season standings keyed by driver id, so namesakes stay apart."""
    joined = (
        processed_results.select("race_id", "driver_id", "points", "position")
        .join(races.select("race_id", "race_year").where(F.col("race_year").isNotNull()), "race_id")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
    )
    agg = joined.groupBy("race_year", "driver_id", "driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )
    w = Window.partitionBy("race_year").orderBy(F.desc("total_points"), F.desc("wins"))
    return agg.withColumn("rank", F.rank().over(w)).select(
        "race_year", "driver_id", "driver_name", "total_points", "wins", "rank"
    )


def standings_progression(processed_results: DataFrame, races: DataFrame) -> DataFrame:
    """Running season points of each driver after every race entered, in calendar order.

    ``races`` carries ``race_id``, ``race_year`` and the raw ``race_date``.

    The window is per (season, driver): bounded by one driver's races in a
    season, so a long-serving driver cannot skew a task.
    """
    joined = processed_results.select("race_id", "driver_id", "points").join(
        races.select("race_id", "race_year", "race_date").where(
            F.col("race_year").isNotNull() & F.col("race_date").isNotNull()
        ),
        "race_id",
    )
    # A range frame on two order keys is not allowed, so rank the races first.
    ordered = joined.withColumn(
        "_race_order",
        F.dense_rank().over(Window.partitionBy("race_year", "driver_id").orderBy("race_date", "race_id")),
    )
    w = (
        Window.partitionBy("race_year", "driver_id")
        .orderBy("_race_order")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ordered.select(
        "race_year", "race_id", "driver_id", "points",
        F.sum(F.col("points").cast("double")).over(w).alias("cumulative_points"),
        F.count(F.lit(1)).over(w).alias("race_count"),
    )


def championship_clinch_round(processed_results: DataFrame, races: DataFrame) -> DataFrame:
    """For every season, the first race after which the champion could no longer be caught.

    The champion is the season's unique leader on points (by driver id). After
    each race of a season (in calendar order), the champion's running total is
    compared with the best running total of any rival and with the most
    points still available: the sum, over the remaining races, of the best
    score any car took in that race. The season is clinched at the first race
    where the lead exceeds what remains. Running totals are per (season,
    driver) windows; the race-level running maxima see one row per race.
    ``races`` carries ``race_id``, ``race_year`` and the raw ``race_date``.
    """
    events = processed_results.select("race_id", "driver_id", F.col("points").cast("double").alias("pts")).join(
        races.where(F.col("race_year").isNotNull() & F.col("race_date").isNotNull()), "race_id"
    ).where(F.col("driver_id").isNotNull())
    season_order = Window.partitionBy("race_year").orderBy("race_date", "race_id")
    race_rows = events.groupBy("race_year", "race_id", "race_date").agg(
        F.coalesce(F.max("pts"), F.lit(0.0)).alias("race_max")
    )
    race_rows = race_rows.withColumn("round_no", F.row_number().over(season_order)).withColumn(
        "remaining_max",
        F.coalesce(
            F.sum("race_max").over(season_order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0)
        ),
    ).withColumn("season_races", F.count(F.lit(1)).over(Window.partitionBy("race_year")))
    per_race = (
        events.join(race_rows.select("race_year", "race_id", "round_no"), ["race_year", "race_id"])
        .groupBy("race_year", "driver_id", "round_no")
        .agg(F.sum("pts").alias("pts"))
    )
    running = Window.partitionBy("race_year", "driver_id").orderBy("round_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_race = per_race.withColumn("cum", F.sum("pts").over(running))
    totals = per_race.groupBy("race_year", "driver_id").agg(F.sum("pts").alias("total"))
    leaders = totals.withColumn("_r", F.rank().over(Window.partitionBy("race_year").orderBy(F.desc("total")))).where(
        F.col("_r") == 1
    )
    champions = (
        leaders.groupBy("race_year")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("driver_id").alias("champion_id"))
        .where(F.col("_n") == 1)
        .select("race_year", "champion_id")
    )
    flagged = per_race.join(champions, "race_year").withColumn("_champ", F.col("driver_id") == F.col("champion_id"))
    per_round = flagged.groupBy("race_year", "round_no").agg(
        F.max(F.when(F.col("_champ"), F.col("cum"))).alias("_champ_cum"),
        F.max(F.when(~F.col("_champ"), F.col("cum"))).alias("_rival_cum"),
    )
    so_far = Window.partitionBy("race_year").orderBy("round_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rounds = (
        race_rows.join(champions, "race_year")
        .join(per_round, ["race_year", "round_no"], "left")
        .withColumn("champion_points", F.coalesce(F.max("_champ_cum").over(so_far), F.lit(0.0)))
        .withColumn("rival_points", F.coalesce(F.max("_rival_cum").over(so_far), F.lit(0.0)))
        .withColumn("lead", F.col("champion_points") - F.col("rival_points"))
        .where(F.col("lead") > F.col("remaining_max"))
    )
    first = Window.partitionBy("race_year").orderBy("round_no")
    clinch = rounds.withColumn("_k", F.row_number().over(first)).where(F.col("_k") == 1)
    return champions.join(clinch.drop("champion_id"), "race_year", "left").select(
        "race_year",
        F.col("champion_id").alias("driver_id"),
        F.col("race_id").alias("clinch_race_id"),
        F.col("round_no").cast("int").alias("clinch_round"),
        "season_races",
        "lead",
        F.col("remaining_max").alias("points_remaining"),
    )
