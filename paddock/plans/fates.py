"""What became of every delivered results row on its way to the wide table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.replay import failing_deliveries, final_state, upsert_history
from paddock.operators.shaping import dedupe_results_in_delivery
from paddock.plans.marts import RACE_RESULTS_KEYS
from paddock.plans.processed import dimensions
from paddock.session import cut_lineage
from paddock.sources.feeds import RESULTS
from paddock.sources.tables import FeedArchive

ROW = ("_row", "file_date", "resultId", "raceId", "driverId")
REACHED = "_reached"


def results_row_fates(archive: FeedArchive) -> DataFrame:
    """Every results row with the stage at which it was lost or replaced, or 'shown'.

    Rows get a number of their own, which follows them through the same steps
    as the load: choice within the delivery, upsert into the processed table,
    joins with the dimensions, and upsert into the wide table.
    """
    raw = archive.results.select(*ROW[1:], "constructorId", "positionOrder").withColumn("_row", F.monotonically_increasing_id())
    rows = cut_lineage(raw)  # so that a row keeps its number
    kept = cut_lineage(dedupe_results_in_delivery(rows))
    offered = kept.withColumns({"result_id": F.col("resultId"), "race_id": F.col("raceId")})
    refused = failing_deliveries(offered, RESULTS.keys, "file_date")
    loaded = upsert_history(offered.where(~F.col("file_date").isin(refused)), RESULTS.keys, check_failures=False)

    dims = dimensions(archive, None)
    races = dims["races"].join(dims["circuits"], "circuit_id", "left_semi").select("race_id")
    drivers = dims["drivers"].select(F.col("driver_id").alias("driverId"), F.col("name").alias("driver_name"))
    teams = dims["constructors"].select(F.col("constructor_id").alias("constructorId"))
    named = loaded.select(*ROW, "race_id", "constructorId").join(races, "race_id").join(drivers, "driverId").join(teams, "constructorId")
    matched = cut_lineage(named)
    held_back = failing_deliveries(matched, RACE_RESULTS_KEYS, "file_date")
    wide = final_state(upsert_history(matched.where(~F.col("file_date").isin(held_back)), RACE_RESULTS_KEYS, check_failures=False))

    stages = [stage.select(*ROW, F.lit(i).alias(REACHED)) for i, stage in enumerate((rows, kept, matched, wide))]
    furthest = reduce(DataFrame.unionByName, stages).groupBy(*ROW).agg(F.max(REACHED).alias(REACHED))
    fate = (
        F.when(F.col(REACHED) == 0, "repeated")
        .when(F.col("file_date").isin(refused), "refused")
        .when(F.col(REACHED) == 1, "unmatched")
        .when(F.col("file_date").isin(held_back), "held_back")
        .when(F.col(REACHED) == 2, "replaced")
        .otherwise("shown")
    )
    return furthest.select(*ROW[1:], fate.alias("fate"))
