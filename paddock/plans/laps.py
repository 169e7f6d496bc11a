"""Lap-time and pit-stop analytics over the current versions of the feeds.

Per-car work (a driver in one race) is grouped by (raceId, driverId), which is
bounded by a race distance, so a driver holding a tenth of all laps is spread
over as many groups as the races that driver entered. Per-race and per-circuit extremes are
taken with a partial aggregate joined back, never by sorting a whole circuit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.current import (
    CURRENT_LAPS_SQL,
    CURRENT_STOPS_SQL,
    DEDUPED_RESULTS_SQL,
    current_laps,
    current_stops,
    dedupe_results,
)
from paddock.operators.ordering import global_rank
from paddock.session import cut_lineage

CAR = ["raceId", "driverId"]

# Reference SQL (DuckDB) for the fastest laps of every race, ties kept.
FASTEST_LAPS_SQL = f"""
WITH cur AS ({CURRENT_LAPS_SQL}),
best AS (SELECT raceId, min(milliseconds) AS milliseconds FROM cur GROUP BY raceId)
SELECT c.raceId, c.driverId, c.lap, c.milliseconds, c.time
FROM cur c JOIN best b ON c.raceId = b.raceId AND c.milliseconds = b.milliseconds
"""

# Reference SQL for per-car lap statistics.
LAP_CONSISTENCY_SQL = f"""
WITH cur AS ({CURRENT_LAPS_SQL})
SELECT raceId, driverId, count(*) AS laps, avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms,
       min(milliseconds) AS best_ms, max(milliseconds) AS worst_ms
FROM cur WHERE milliseconds IS NOT NULL GROUP BY raceId, driverId
"""

# Reference SQL for first and last recorded positions per car.
POSITION_CHANGES_SQL = f"""
WITH cur AS ({CURRENT_LAPS_SQL})
SELECT raceId, driverId, min(lap) AS first_lap, max(lap) AS last_lap,
       arg_min(position, lap) AS first_position, arg_max(position, lap) AS last_position,
       count(*) AS laps_recorded,
       arg_min(position, lap) - arg_max(position, lap) AS positions_gained
FROM cur GROUP BY raceId, driverId
"""

# Reference SQL for laps led per driver and season.
LAPS_LED_SQL = f"""
WITH cur AS ({CURRENT_LAPS_SQL})
SELECT r.year AS race_year, c.driverId, count(*) AS laps_led, count(DISTINCT c.raceId) AS races_led
FROM cur c JOIN races r ON c.raceId = r.raceId
WHERE c.position = 1 AND r.year IS NOT NULL
GROUP BY r.year, c.driverId
"""

# Reference SQL for stops per car and race.
PIT_STOP_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_STOPS_SQL})
SELECT raceId, driverId, count(*) AS stops, sum(milliseconds) AS total_stop_ms, max(milliseconds) AS longest_stop_ms,
       min(lap) AS first_stop_lap, max(lap) AS last_stop_lap
FROM cur GROUP BY raceId, driverId
"""


# Reference SQL for running race time and gap to the leader after every lap.
LAP_GAPS_SQL = f"""
WITH cur AS ({CURRENT_LAPS_SQL}),
e AS (SELECT raceId, driverId, lap,
             sum(coalesce(milliseconds, 0)) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS elapsed_ms
      FROM cur)
SELECT raceId, driverId, lap, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS gap_ms
FROM e
"""

# Reference SQL for laps slower than 1.2 times the car's lower-median lap.
SLOW_LAP_FLAGS_SQL = f"""
WITH cur AS ({CURRENT_LAPS_SQL}),
t AS (SELECT * FROM cur WHERE milliseconds IS NOT NULL),
m AS (SELECT raceId, driverId, quantile_disc(milliseconds, 0.5) AS median_ms FROM t GROUP BY raceId, driverId)
SELECT t.raceId, t.driverId, t.lap, t.milliseconds, m.median_ms, t.milliseconds / m.median_ms AS ratio
FROM t JOIN m USING (raceId, driverId)
WHERE t.milliseconds > 1.2 * m.median_ms
"""

# Reference SQL for drives ranked by their pace against the field.
ALL_TIME_DRIVES_SQL = f"""
WITH cur AS (SELECT * FROM ({CURRENT_LAPS_SQL}) WHERE milliseconds IS NOT NULL),
f AS (SELECT raceId, quantile_disc(milliseconds, 0.5) AS field FROM cur GROUP BY raceId),
c AS (SELECT raceId, driverId, count(*) AS laps, quantile_disc(milliseconds, 0.5) AS own,
             max(count(*)) OVER (PARTITION BY raceId) AS longest FROM cur GROUP BY raceId, driverId),
d AS (SELECT raceId, driverId, laps, own / field AS pace FROM c JOIN f USING (raceId) WHERE 2 * laps >= longest AND field > 0)
SELECT *, rank() OVER (ORDER BY pace) AS drive_rank, rank() OVER (ORDER BY pace) / count(*) OVER () AS top_share FROM d
"""

# Reference SQL for on-track gains and losses per car.
LAP_OVERTAKES_SQL = f"""
WITH cur AS ({CURRENT_LAPS_SQL}),
c AS (SELECT raceId, driverId,
             CASE WHEN lag(lap) OVER w = lap - 1 AND lag(position) OVER w IS NOT NULL AND position IS NOT NULL
                  THEN lag(position) OVER w - position END AS change
      FROM cur WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap))
SELECT raceId, driverId, count(*) FILTER (WHERE change > 0) AS gains, count(*) FILTER (WHERE change < 0) AS losses,
       coalesce(sum(change), 0) AS net_change
FROM c GROUP BY raceId, driverId
"""

# Reference SQL for mean and best lap per circuit and season.
CIRCUIT_PACE_TREND_SQL = f"""
WITH cur AS ({CURRENT_LAPS_SQL})
SELECT r.circuitId, r.year AS race_year, count(DISTINCT c.raceId) AS races, count(*) AS laps,
       avg(c.milliseconds) AS mean_lap_ms, min(c.milliseconds) AS best_lap_ms
FROM cur c JOIN races r ON c.raceId = r.raceId
WHERE c.milliseconds IS NOT NULL AND r.year IS NOT NULL AND r.circuitId IS NOT NULL
GROUP BY r.circuitId, r.year
"""

# Reference SQL for the all-time fastest lap at every circuit, ties kept.
CIRCUIT_LAP_RECORDS_SQL = f"""
WITH cur AS ({CURRENT_LAPS_SQL}),
l AS (SELECT r.circuitId, ci.name AS circuit_name, c.raceId, r.year AS race_year, c.driverId, c.lap, c.milliseconds
      FROM cur c JOIN races r ON c.raceId = r.raceId JOIN circuits ci ON r.circuitId = ci.circuitId
      WHERE c.milliseconds IS NOT NULL)
SELECT * FROM l WHERE milliseconds = (SELECT min(milliseconds) FROM l l2 WHERE l2.circuitId = l.circuitId)
"""

# Reference SQL for teams ranked per season by mean stop time under a minute.
TEAM_PIT_STOP_RANKING_SQL = f"""
WITH s AS ({CURRENT_STOPS_SQL}),
d AS ({DEDUPED_RESULTS_SQL}),
a AS (SELECT r.year AS race_year, d.constructorId, count(*) AS stops, avg(s.milliseconds) AS mean_stop_ms
      FROM s JOIN d ON s.raceId = d.raceId AND s.driverId = d.driverId JOIN races r ON s.raceId = r.raceId
      WHERE s.milliseconds < 60000 AND d.constructorId IS NOT NULL AND r.year IS NOT NULL
      GROUP BY r.year, d.constructorId)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY mean_stop_ms) AS INTEGER) AS team_rank FROM a
"""


# Reference SQL for stints between pit stops.
STINT_LENGTHS_SQL = f"""
WITH l AS ({CURRENT_LAPS_SQL}),
s AS (SELECT DISTINCT raceId, driverId, lap FROM ({CURRENT_STOPS_SQL}) WHERE lap IS NOT NULL),
tagged AS (
  SELECT l.raceId, l.driverId, l.lap, l.milliseconds,
         (SELECT count(*) FROM s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS raw_stint
  FROM l),
g AS (SELECT raceId, driverId, raw_stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
             avg(milliseconds) AS avg_lap_ms
      FROM tagged GROUP BY raceId, driverId, raw_stint)
SELECT raceId, driverId, CAST(row_number() OVER (PARTITION BY raceId, driverId ORDER BY raw_stint) AS INTEGER) AS stint,
       first_lap, last_lap, laps, avg_lap_ms
FROM g
"""


# Reference SQL for battles of at least three laps within a second.
CLOSE_BATTLES_SQL = f"""
WITH cur AS ({CURRENT_LAPS_SQL}),
e AS (SELECT raceId, driverId, lap, position,
             sum(coalesce(milliseconds, 0)) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS elapsed_ms
      FROM cur),
duels AS (SELECT a.raceId, least(a.driverId, b.driverId) AS driver_a, greatest(a.driverId, b.driverId) AS driver_b, a.lap, a.driverId AS ahead
          FROM e a JOIN e b ON a.raceId = b.raceId AND a.lap = b.lap AND b.position = a.position + 1
          WHERE abs(a.elapsed_ms - b.elapsed_ms) <= 1000),
runs AS (SELECT *, lap - row_number() OVER pair AS run, lag(ahead) OVER pair AS before, lag(lap) OVER pair AS lap_before
         FROM duels WINDOW pair AS (PARTITION BY raceId, driver_a, driver_b ORDER BY lap))
SELECT raceId, driver_a, driver_b, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) FILTER (WHERE lap_before = lap - 1 AND before <> ahead) AS swaps, arg_max(ahead, lap) AS winner_id
FROM runs GROUP BY raceId, driver_a, driver_b, run HAVING count(*) >= 3
"""


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Every current lap equal to its race's fastest lap."""
    laps = current_laps(lap_times, "time").where(F.col("milliseconds").isNotNull())
    best = laps.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, ["raceId", "milliseconds"], "left_semi").select(
        "raceId", "driverId", "lap", "milliseconds", "time"
    )


def lap_gaps(lap_times: DataFrame) -> DataFrame:
    """Running race time per car after every lap and its gap to the leader on that lap."""
    laps = current_laps(lap_times, narrow=True).select(
        "raceId", "driverId", "lap", F.coalesce("milliseconds", F.lit(0)).cast("long").alias("ms")
    )
    running = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elapsed = laps.withColumn("elapsed_ms", F.sum("ms").over(running))
    leader = elapsed.groupBy("raceId", "lap").agg(F.min("elapsed_ms").alias("_lead"))
    return elapsed.join(leader, ["raceId", "lap"]).select(
        "raceId", "driverId", "lap", "elapsed_ms", (F.col("elapsed_ms") - F.col("_lead")).alias("gap_ms")
    )


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Positions gained from a car's first to its last recorded lap."""
    agg = current_laps(lap_times, "position").groupBy(*CAR).agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.min_by("position", "lap").alias("first_position"),
        F.max_by("position", "lap").alias("last_position"),
        F.count(F.lit(1)).alias("laps_recorded"),
    )
    return agg.withColumn("positions_gained", (F.col("first_position") - F.col("last_position")).cast("int"))


def lap_consistency(lap_times: DataFrame) -> DataFrame:
    """Count, mean, sample spread, best and worst lap of each car in each race."""
    laps = current_laps(lap_times, narrow=True).where(F.col("milliseconds").isNotNull())
    return laps.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.min("milliseconds").alias("best_ms"),
        F.max("milliseconds").alias("worst_ms"),
    )


def slow_lap_flags(lap_times: DataFrame, factor: float = 1.2) -> DataFrame:
    """Laps slower than ``factor`` times the car's lower-median lap in that race."""
    laps = current_laps(lap_times, narrow=True).where(F.col("milliseconds").isNotNull())
    medians = laps.groupBy(*CAR).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY milliseconds)").cast("int").alias("median_ms")
    )
    flagged = laps.join(medians, CAR).where(F.col("milliseconds") > F.lit(factor) * F.col("median_ms"))
    return flagged.select(
        "raceId", "driverId", "lap", "milliseconds", "median_ms",
        (F.col("milliseconds") / F.col("median_ms")).alias("ratio"),
    )


def lap_overtakes(lap_times: DataFrame) -> DataFrame:
    """On-track gains and losses per car from consecutive current laps."""
    laps = current_laps(lap_times, "position")
    w = Window.partitionBy(*CAR).orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    change = F.when(
        (prev_lap == F.col("lap") - 1) & prev_pos.isNotNull() & F.col("position").isNotNull(),
        prev_pos - F.col("position"),
    )
    changes = laps.withColumn("_change", change)
    return changes.groupBy(*CAR).agg(
        F.count(F.when(F.col("_change") > 0, True)).alias("gains"),
        F.count(F.when(F.col("_change") < 0, True)).alias("losses"),
        F.coalesce(F.sum("_change"), F.lit(0)).cast("long").alias("net_change"),
    )


def laps_led(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Laps and races led per driver and season."""
    leading = current_laps(lap_times, "position").where(F.col("position") == 1).select("raceId", "driverId")
    seasons = races.select("raceId", F.col("year").alias("race_year")).where(F.col("race_year").isNotNull())
    return leading.join(seasons, "raceId").groupBy("race_year", "driverId").agg(
        F.count(F.lit(1)).alias("laps_led"),
        F.countDistinct("raceId").alias("races_led"),
    )


def circuit_pace_trend(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Mean and best lap per circuit and season.

    Laps are first reduced per race (a partial aggregate), so the join to
    races and the final grouping see one row per race, not per lap.
    """
    laps = current_laps(lap_times, narrow=True).where(F.col("milliseconds").isNotNull())
    per_race = laps.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("_laps"),
        F.sum(F.col("milliseconds").cast("long")).alias("_sum"),
        F.min("milliseconds").alias("_best"),
    )
    venues = races.select("raceId", "circuitId", F.col("year").alias("race_year")).where(
        F.col("race_year").isNotNull() & F.col("circuitId").isNotNull()
    )
    return per_race.join(venues, "raceId").groupBy("circuitId", "race_year").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("_laps").alias("laps"),
        (F.sum("_sum") / F.sum("_laps")).alias("mean_lap_ms"),
        F.min("_best").alias("best_lap_ms"),
    )


def circuit_lap_records(lap_times: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Every current lap equal to its circuit's all-time fastest lap."""
    laps = current_laps(lap_times, narrow=True).where(F.col("milliseconds").isNotNull())
    venues = races.select("raceId", "circuitId", F.col("year").alias("race_year")).join(
        circuits.select("circuitId", F.col("name").alias("circuit_name")), "circuitId"
    )
    located = laps.select("raceId", "driverId", "lap", "milliseconds").join(venues, "raceId")
    # The record per circuit is a partial aggregate: at most one row per circuit
    # is shuffled per task, then joined back on (circuit, time).
    records = located.groupBy("circuitId").agg(F.min("milliseconds").alias("milliseconds"))
    return located.join(records, ["circuitId", "milliseconds"], "left_semi").select(
        "circuitId", "circuit_name", "raceId", "race_year", "driverId", "lap", "milliseconds"
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total and longest stop time and stop laps per car and race."""
    return current_stops(pit_stops, "lap").groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("long")).alias("total_stop_ms"),
        F.max("milliseconds").alias("longest_stop_ms"),
        F.min("lap").alias("first_stop_lap"),
        F.max("lap").alias("last_stop_lap"),
    )


def stint_lengths(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Split each car's race at its stop laps; one row per stint that holds laps.

    Stop laps and laps are merged into one ordered stream per car; the running
    count of stops before a lap is its stint, so no lap is paired with a stop.
    """
    laps = current_laps(lap_times, narrow=True).select(*CAR, "lap", "milliseconds", F.lit(0).alias("_kind"))
    stops = (
        current_stops(pit_stops, "lap")
        .where(F.col("lap").isNotNull())
        .select(*CAR, "lap")
        .distinct()
        .select(*CAR, "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("_kind"))
    )
    merged = laps.unionByName(stops)
    # Within one lap number the lap row sorts before the stop, since a stop on
    # lap p closes the stint that contains lap p.
    w = Window.partitionBy(*CAR).orderBy("lap", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = merged.withColumn("_stint", F.sum("_kind").over(w)).where(F.col("_kind") == 0)
    stints = tagged.groupBy(*CAR, "_stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("avg_lap_ms"),
    )
    number = F.row_number().over(Window.partitionBy(*CAR).orderBy("_stint"))
    return stints.select(
        *CAR, number.cast("int").alias("stint"), "first_lap", "last_lap", "laps", "avg_lap_ms"
    )


def team_pit_stop_ranking(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Teams ranked per season by mean pit-stop time (stops under a minute)."""
    stops = current_stops(pit_stops, narrow=True).where(F.col("milliseconds") < 60000).select(*CAR, "milliseconds")
    teams = dedupe_results(results, "constructorId").where(F.col("constructorId").isNotNull()).select(*CAR, "constructorId")
    seasons = races.select("raceId", F.col("year").alias("race_year")).where(F.col("race_year").isNotNull())
    agg = stops.join(teams, CAR).join(seasons, "raceId").groupBy("race_year", "constructorId").agg(
        F.count(F.lit(1)).alias("stops"), F.avg("milliseconds").alias("mean_stop_ms")
    )
    rank = F.rank().over(Window.partitionBy("race_year").orderBy(F.asc("mean_stop_ms")))
    return agg.withColumn("team_rank", rank)


def undercut_outcomes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Every stop made right behind a car that stopped later, and whether it gained the place.

    The car ahead is looked up by race, lap and running position, so cars are
    never paired beyond neighbours on the track.
    """
    laps = current_laps(lap_times, "position").select("raceId", "driverId", "lap", "position")
    stops = current_stops(pit_stops, "lap").where("lap is not null").groupBy(*CAR).agg(F.collect_set("lap").alias("stop_laps"))
    chasers = stops.select("raceId", F.col("driverId").alias("chaser_id"), F.explode("stop_laps").alias("chaser_lap"))
    at = lambda car, lap, position: laps.select("raceId", F.col("driverId").alias(car), F.col("lap").alias(lap), F.col("position").alias(position))
    attempts = (
        chasers.withColumn("before", F.col("chaser_lap") - 1)
        .join(at("chaser_id", "before", "place"), ["raceId", "chaser_id", "before"])
        .withColumn("ahead", F.col("place") - 1)
        .join(at("target_id", "before", "ahead"), ["raceId", "before", "ahead"])
        .join(stops.select("raceId", F.col("driverId").alias("target_id"), "stop_laps"), ["raceId", "target_id"])
        .withColumn("target_lap", F.array_min(F.filter("stop_laps", lambda lap: lap > F.col("chaser_lap"))))
        .where(~F.array_contains("stop_laps", F.col("chaser_lap")) & F.col("target_lap").isNotNull())
        .withColumn("after", F.col("target_lap") + 1)
    )
    return (
        attempts.join(at("chaser_id", "after", "chaser_place"), ["raceId", "chaser_id", "after"], "left")
        .join(at("target_id", "after", "target_place"), ["raceId", "target_id", "after"], "left")
        .select("raceId", "chaser_id", "target_id", "chaser_lap", "target_lap", (F.col("chaser_place") < F.col("target_place")).alias("gained"))
    )


def all_time_drives(lap_times: DataFrame) -> DataFrame:
    """Every drive of at least half a race, ranked over all of history by its pace against the race's field.

    Pace is the drive's median lap over the median lap of all cars, so circuits
    and eras compare. Repeated and re-sent laps change nothing.
    """
    laps = current_laps(lap_times, narrow=True).where("milliseconds is not null")
    median = F.expr("percentile_disc(0.5) within group (order by milliseconds)")
    cars = laps.groupBy(*CAR).agg(F.count(F.lit(1)).alias("laps"), median.alias("own"))
    fields = laps.groupBy("raceId").agg(median.alias("field")).where("field > 0")
    longest = cars.groupBy("raceId").agg(F.max("laps").alias("longest"))
    drives = cut_lineage(
        cars.join(fields, "raceId").join(longest, "raceId").where("2 * laps >= longest").select(*CAR, "laps", (F.col("own") / F.col("field")).alias("pace"))
    )
    share = F.col("drive_rank") / F.lit(drives.count())
    return global_rank(drives, "pace", "drive_rank").select(*CAR, "laps", "pace", "drive_rank", share.alias("top_share"))


def close_battles(lap_times: DataFrame, max_gap_ms: int = 1000, min_laps: int = 3) -> DataFrame:
    """Two cars in adjacent positions within ``max_gap_ms`` for at least ``min_laps`` laps on end."""
    laps = current_laps(lap_times, "position").select(
        "raceId", "driverId", "lap", "position", F.coalesce("milliseconds", F.lit(0)).cast("long").alias("ms")
    )
    running = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elapsed = laps.withColumn("elapsed_ms", F.sum("ms").over(running)).where(F.col("position").isNotNull()).drop("ms")
    # The car behind looks up the position right before its own: an equality join, not all pairs of a lap.
    behind = elapsed.select(
        "raceId", "lap", (F.col("position") - 1).alias("position"), F.col("driverId").alias("behind"), F.col("elapsed_ms").alias("behind_ms")
    )
    duels = elapsed.join(behind, ["raceId", "lap", "position"]).where(F.abs(F.col("elapsed_ms") - F.col("behind_ms")) <= max_gap_ms)
    pair = ["raceId", "driver_a", "driver_b"]
    duels = duels.select(
        "raceId", F.least("driverId", "behind").alias("driver_a"), F.greatest("driverId", "behind").alias("driver_b"), "lap", F.col("driverId").alias("ahead")
    )
    in_order = Window.partitionBy(*pair).orderBy("lap")
    swapped = (F.lag("lap").over(in_order) == F.col("lap") - 1) & (F.lag("ahead").over(in_order) != F.col("ahead"))
    runs = duels.select("*", (F.col("lap") - F.row_number().over(in_order)).alias("_run"), swapped.alias("_swapped"))
    battles = runs.groupBy(*pair, "_run").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count_if("_swapped").alias("swaps"), F.max_by("ahead", "lap").alias("winner_id"),
        F.count(F.lit(1)).alias("_laps"),
    )
    return battles.where(F.col("_laps") >= min_laps).drop("_run", "_laps")
