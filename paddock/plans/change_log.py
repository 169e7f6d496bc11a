"""What each delivery changed in the season standings.

A delivery adds points to some standings rows and takes away those of the
results it corrects. Running sums of these changes give the totals after every
delivery, and only the seasons that a delivery changed are ranked again for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.replay import LAST, strip_history, upsert_history
from paddock.plans import marts
from paddock.plans.processed import dimensions, fact_history
from paddock.session import cut_lineage
from paddock.sources.tables import FeedArchive

SEASON_DRIVER = ["race_year", "driver_name", "driver_nationality"]
#: Exact for the points of results, so that taking away what was added leaves nothing behind.
POINTS = "decimal(28,10)"


def result_changes(history: DataFrame) -> DataFrame:
    """Points, wins and rows that each delivery adds to a standings row, less those of the versions it replaces.

    ``history`` holds the versions of the wide results (see ``upsert_history``).
    """
    keys = list(marts.RACE_RESULTS_KEYS)
    kept = history.where("race_year is not null").select(
        *SEASON_DRIVER, "race_id", "file_date", LAST, F.col("points").cast(POINTS).alias("points"), (F.col("position") == 1).alias("won")
    )
    carried = kept.where(F.col("driver_name").isNotNull()).groupBy(*keys).agg(F.collect_set("file_date").alias("dates"))
    replaced = (
        kept.where(F.col("file_date") < F.col(LAST)).join(carried, keys)
        .withColumn("file_date", F.array_min(F.filter("dates", lambda d: d > F.col("file_date"))))
        .drop("dates")
    )
    signed = kept.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
    return signed.groupBy(*SEASON_DRIVER, "file_date").agg(
        F.sum(F.col("points") * F.col("sign")).cast(POINTS).alias("points"),
        F.sum(F.when(F.col("points").isNotNull(), F.col("sign")).otherwise(0)).alias("scored"),
        F.sum(F.when(F.col("won"), F.col("sign")).otherwise(0)).alias("wins"),
        F.sum("sign").alias("rows"),
    )


def change_log(changes: DataFrame) -> DataFrame:
    """Standings rows whose points, wins or rank differ after a delivery, with the values before and after it."""
    changes = cut_lineage(changes)
    touched = changes.select("race_year", F.col("file_date").alias("at")).distinct()
    drivers = changes.groupBy(*SEASON_DRIVER).agg(F.min("file_date").alias("since"))
    # Every driver of a season is looked at again whenever a delivery changed that season.
    looks = drivers.join(touched, "race_year").where("at >= since").select(*SEASON_DRIVER, F.col("at").alias("file_date"))
    measures = ["points", "scored", "wins", "rows"]
    events = changes.unionByName(looks.select("*", *[F.lit(0).cast(changes.schema[m].dataType).alias(m) for m in measures]))
    after = Window.partitionBy(*SEASON_DRIVER).orderBy("file_date")
    totals = events.groupBy(*SEASON_DRIVER, "file_date").agg(*[F.sum(m).alias(m) for m in measures]).select(
        *SEASON_DRIVER, "file_date", *[F.sum(m).over(after).alias(m) for m in measures]
    )
    there = F.col("rows") > 0
    season = Window.partitionBy("race_year", "file_date", there).orderBy(F.desc("new_points"), F.desc("new_wins"))
    state = (
        totals.withColumn("new_points", F.when(there & (F.col("scored") > 0), F.col("points").cast("double")))
        .withColumn("new_wins", F.when(there, F.col("wins")))
        .withColumn("new_rank", F.when(there, F.rank().over(season)))
    )
    names = ["points", "wins", "rank"]
    compared = state.select(
        "file_date", *SEASON_DRIVER, *[c for n in names for c in (F.lag(f"new_{n}").over(after).alias(f"old_{n}"), F.col(f"new_{n}"))]
    )
    return compared.where(reduce(lambda a, b: a | b, [~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}")) for n in names]))


def standings_change_log(archive: FeedArchive) -> DataFrame:
    """Every change of the driver standings, delivery by delivery; applied in order it gives the final standings."""
    dims = dimensions(archive, None)
    loaded = strip_history(fact_history(archive, "results"))
    wide = marts.wide_results(loaded, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"])
    return change_log(result_changes(upsert_history(wide, marts.RACE_RESULTS_KEYS)))
