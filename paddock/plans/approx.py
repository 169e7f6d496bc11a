"""Approximate statistics that stay cheap over the whole history.

Each one is a mergeable sketch computed as a partial aggregate: a
HyperLogLog++ per season, a quantile sketch per race, and a frequent-items
summary for heavy drivers. None of them moves raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.current import current_laps

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch (1 / accuracy is the rank error).
QUANTILE_ACCURACY = 10000


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = results.where(F.col("driverId").isNotNull()).select("raceId", "driverId").join(
        races.select("raceId", F.col("year").alias("race_year")).where(F.col("race_year").isNotNull()), "raceId"
    )
    return rows.groupBy("race_year").agg(
        F.approx_count_distinct("driverId", rsd=DISTINCT_RSD).cast("double").alias("approx_drivers")
    )


def approx_lap_time_percentiles(lap_times: DataFrame) -> DataFrame:
    laps = current_laps(lap_times, narrow=True).where(F.col("milliseconds").isNotNull())
    agg = laps.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "raceId", "laps", F.col("_q")[0].cast("double").alias("p50_ms"), F.col("_q")[1].cast("double").alias("p90_ms")
    )


def approx_heavy_lap_drivers(lap_times: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``min_share`` of all lap rows.

    A frequent-items summary (Karp-Schenker-Papadimitriou, merged across
    partitions) names at most ``2 / min_share`` candidates that include every
    driver above half the share; only those candidates are then counted, with
    a broadcast semi-join. The candidate list is bounded by the support, not by
    the data, so collecting it is safe.
    """
    rows = lap_times.where(F.col("driverId").isNotNull()).select("driverId")
    support = min_share / 2
    candidates = rows.stat.freqItems(["driverId"], support).first()[0] or []
    spark = lap_times.sparkSession
    cand = F.broadcast(spark.createDataFrame([(int(c),) for c in candidates], "driverId bigint"))
    total = rows.agg(F.count(F.lit(1)).alias("n"))
    counted = rows.join(cand, "driverId", "left_semi").groupBy("driverId").agg(
        F.count(F.lit(1)).cast("double").alias("approx_rows")
    )
    # The one-row total joins on a constant key, a broadcast of a single row.
    out = counted.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
    return out.select(
        "driverId", "approx_rows", (F.col("approx_rows") / F.col("n")).alias("share")
    ).where(F.col("share") >= min_share)
