"""Feed checks run on a delivery before it is accepted: counts, repeats, orphans, profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.scalars import is_clock_time
from paddock.operators.shaping import deal_by

FACT_FEEDS = ("results", "qualifying", "pit_stops", "lap_times")


def _fact_checks_sql(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, 'null_race_id' AS "check", count(*) FILTER (WHERE raceId IS NULL) AS bad_rows FROM {feed}
UNION ALL SELECT '{feed}', 'repeated_row', (SELECT count(*) FROM {feed}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}))
UNION ALL SELECT '{feed}', 'unknown_race', count(*) FROM {feed} f
  WHERE f.raceId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM races r WHERE r.raceId = f.raceId)
UNION ALL SELECT '{feed}', 'unknown_driver', count(*) FROM {feed} f
  WHERE f.driverId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = f.driverId)"""


# Reference SQL (DuckDB) for rule violations per feed and check.
FEED_QUALITY_CHECKS_SQL = "\nUNION ALL".join(_fact_checks_sql(f) for f in FACT_FEEDS) + """
UNION ALL SELECT 'results', 'repeated_race_driver',
  (SELECT count(*) FROM results) - (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, file_date FROM results))
UNION ALL SELECT 'races', 'bad_time', count(*) FILTER (WHERE time IS NOT NULL AND NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')) FROM races
UNION ALL SELECT 'races', 'null_year', count(*) FILTER (WHERE year IS NULL) FROM races
UNION ALL SELECT 'drivers', 'null_name_part', count(*) FILTER (WHERE name.forename IS NULL OR name.surname IS NULL) FROM drivers
UNION ALL SELECT 'drivers', 'shared_full_name', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM drivers WHERE name.forename IS NOT NULL AND name.surname IS NOT NULL
  GROUP BY name.forename, name.surname HAVING count(*) >= 2)
"""

# Reference SQL for results rows that cannot join to a race, driver or team.
QUARANTINE_BAD_RESULTS_SQL = """
SELECT r.resultId, r.raceId, r.driverId, r.constructorId, r.file_date,
  CASE WHEN r.raceId IS NULL THEN 'null_race_id'
       WHEN NOT EXISTS (SELECT 1 FROM races x WHERE x.raceId = r.raceId) THEN 'unknown_race'
       WHEN r.driverId IS NULL OR NOT EXISTS (SELECT 1 FROM drivers x WHERE x.driverId = r.driverId) THEN 'unknown_driver'
       WHEN r.constructorId IS NULL OR NOT EXISTS (SELECT 1 FROM constructors x WHERE x.constructorId = r.constructorId)
         THEN 'unknown_constructor' END AS reason
FROM results r
WHERE r.raceId IS NULL
   OR NOT EXISTS (SELECT 1 FROM races x WHERE x.raceId = r.raceId)
   OR r.driverId IS NULL OR NOT EXISTS (SELECT 1 FROM drivers x WHERE x.driverId = r.driverId)
   OR r.constructorId IS NULL OR NOT EXISTS (SELECT 1 FROM constructors x WHERE x.constructorId = r.constructorId)
"""


def _check(feed: str, check: str, bad_rows: Column, frame: DataFrame) -> DataFrame:
    return frame.agg(bad_rows.cast("long").alias("bad_rows")).select(
        F.lit(feed).alias("feed"), F.lit(check).alias("check"), F.coalesce("bad_rows", F.lit(0)).alias("bad_rows")
    )


def _repeats(df: DataFrame) -> DataFrame:
    """One row per distinct whole row with its multiplicity; nearly all rows differ."""
    return deal_by(df, df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def feed_quality_checks(facts: dict[str, DataFrame], races: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per (feed, check) with the number of rows breaking the rule (0 included).

    Each check is a single aggregation; orphans are anti-joins against the
    dimension keys, which the planner broadcasts when the dimension is small.
    """
    race_ids = races.select("raceId").distinct()
    driver_ids = drivers.select("driverId").distinct()
    checks = []
    for feed in FACT_FEEDS:
        df = facts[feed]
        checks.append(_check(feed, "null_race_id", F.count(F.when(F.col("raceId").isNull(), True)), df))
        checks.append(_check(feed, "repeated_row", F.sum(F.col("_copies") - 1), _repeats(df)))
        checks.append(
            _check(
                feed, "unknown_race", F.count(F.lit(1)),
                df.where(F.col("raceId").isNotNull()).select("raceId").join(race_ids, "raceId", "left_anti"),
            )
        )
        checks.append(
            _check(
                feed, "unknown_driver", F.count(F.lit(1)),
                df.where(F.col("driverId").isNotNull()).select("driverId").join(driver_ids, "driverId", "left_anti"),
            )
        )
        if feed == "results":
            per_key = df.groupBy("raceId", "driverId", "file_date").agg(F.count(F.lit(1)).alias("_copies"))
            checks.append(_check(feed, "repeated_race_driver", F.sum(F.col("_copies") - 1), per_key))
    checks.append(
        _check("races", "bad_time", F.count(F.when(F.col("time").isNotNull() & ~is_clock_time(F.col("time")), True)), races)
    )
    checks.append(_check("races", "null_year", F.count(F.when(F.col("year").isNull(), True)), races))
    checks.append(
        _check(
            "drivers", "null_name_part",
            F.count(F.when(F.col("name.forename").isNull() | F.col("name.surname").isNull(), True)),
            drivers,
        )
    )
    namesakes = (
        drivers.where(F.col("name.forename").isNotNull() & F.col("name.surname").isNotNull())
        .groupBy(F.col("name.forename").alias("f"), F.col("name.surname").alias("s"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
    )
    checks.append(_check("drivers", "shared_full_name", F.sum("_n"), namesakes))
    return reduce(DataFrame.unionByName, checks)


def quarantine_split(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split results into loadable rows and quarantined rows tagged with the first failing reason."""
    flagged = (
        results.join(races.select("raceId", F.lit(True).alias("_race_ok")).distinct(), "raceId", "left")
        .join(drivers.select("driverId", F.lit(True).alias("_driver_ok")).distinct(), "driverId", "left")
        .join(constructors.select("constructorId", F.lit(True).alias("_team_ok")).distinct(), "constructorId", "left")
    )
    reason = (
        F.when(F.col("raceId").isNull(), "null_race_id")
        .when(F.col("_race_ok").isNull(), "unknown_race")
        .when(F.col("_driver_ok").isNull(), "unknown_driver")
        .when(F.col("_team_ok").isNull(), "unknown_constructor")
    )
    tagged = flagged.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).select(*results.columns)
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "resultId", "raceId", "driverId", "constructorId", "file_date", "reason"
    )
    return clean, quarantined


def delivery_reconciliation(facts: dict[str, DataFrame], races: DataFrame, first_delivery: str) -> DataFrame:
    """Per fact feed and delivery: rows, distinct rows, and rows later than their race's week."""
    race_days = races.select("raceId", F.col("date").alias("_race_date"))
    frames = []
    for feed in FACT_FEEDS:
        df = facts[feed]
        # Grouping by every column gives one row per distinct row with its copies;
        # the race date depends on raceId only, so it does not split groups.
        distinct_rows = df.join(race_days, "raceId", "left").groupBy(*df.columns, "_race_date").agg(
            F.count(F.lit(1)).alias("_copies")
        )
        late = (
            (F.col("file_date") != F.lit(first_delivery))
            & F.col("_race_date").isNotNull()
            & (F.col("_race_date") < F.date_sub(F.to_date("file_date"), 7))
        )
        frames.append(
            distinct_rows.groupBy("file_date").agg(
                F.sum("_copies").cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.sum(F.when(late, F.col("_copies"))), F.lit(0)).cast("long").alias("late_rows"),
            ).select(F.lit(feed).alias("feed"), "file_date", "rows", "distinct_rows", "late_rows")
        )
    return reduce(DataFrame.unionByName, frames)


def profile_columns(df: DataFrame) -> DataFrame:
    """count, mean, stddev, min and max of every number or text column, as text.

    One aggregation computes every statistic; the five output rows are then
    unpivoted from that single row. Mean and stddev are NULL for text.
    """
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in (
        "byte", "short", "integer", "long", "float", "double", "decimal")}
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    cols = [c for c in df.columns if c in numeric or c in text]
    aggs = []
    for i, c in enumerate(cols):
        col = F.col(c)
        aggs.append(F.count(col).cast("string").alias(f"count_{i}"))
        if c in numeric:
            aggs.append(F.avg(col).cast("string").alias(f"mean_{i}"))
            aggs.append(F.stddev_samp(col).cast("string").alias(f"stddev_{i}"))
        else:
            aggs.append(F.lit(None).cast("string").alias(f"mean_{i}"))
            aggs.append(F.lit(None).cast("string").alias(f"stddev_{i}"))
        aggs.append(F.min(col).cast("string").alias(f"min_{i}"))
        aggs.append(F.max(col).cast("string").alias(f"max_{i}"))
    one_row = df.agg(*aggs)
    stats = ("count", "mean", "stddev", "min", "max")
    rows = [
        F.struct(F.lit(s).alias("summary"), *[F.col(f"{s}_{i}").alias(c) for i, c in enumerate(cols)])
        for s in stats
    ]
    return one_row.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
