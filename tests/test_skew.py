"""A key holding a third of all rows: results stay whole and the work is combined before shuffling."""

from pyspark.sql import functions as F

from paddock.operators import shaping
from paddock.operators.current import current_laps
from paddock.operators.replay import final_state, strip_history, upsert_history
from paddock.plans import quality

LAPS = "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int, file_date string"


def hot_laps(spark, copies=3000):
    hot = spark.range(copies).select(
        F.lit(1).cast("long").alias("raceId"), F.lit(1).cast("long").alias("driverId"), F.lit(1).alias("lap"),
        F.lit(1).alias("position"), F.lit("1:30.000").alias("time"),
        (F.lit(90000) + (F.col("id") % 7)).cast("int").alias("milliseconds"), F.lit("2021-03-21").alias("file_date"),
    )
    rest = spark.range(2 * copies).select(
        (F.col("id") % 50 + 2).alias("raceId"), (F.col("id") % 20).alias("driverId"), (F.col("id") / 1000).cast("int").alias("lap"),
        F.lit(3).alias("position"), F.lit("1:31.000").alias("time"), F.lit(91000).alias("milliseconds"),
        F.lit("2021-03-21").alias("file_date"),
    )
    return hot.unionByName(rest)


def test_current_laps_collapse_copies_map_side(spark):
    laps = hot_laps(spark)
    current = current_laps(laps)
    hot = current.where((F.col("raceId") == 1) & (F.col("driverId") == 1)).collect()
    assert len(hot) == 1 and hot[0]["milliseconds"] == 90000
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan


def test_upsert_history_keeps_every_copy_of_a_hot_key(spark):
    first = hot_laps(spark, copies=3000).where(F.col("raceId") == 1)
    later = spark.createDataFrame([(1, 1, 1, 2, "1:29.000", 89000, "2021-03-28")], LAPS)
    final = strip_history(final_state(upsert_history(first.unionByName(later), ["raceId", "driverId", "lap"])))
    rows = final.groupBy("milliseconds", "file_date").count().collect()
    assert [(r["milliseconds"], r["file_date"], r["count"]) for r in rows] == [(89000, "2021-03-28", 3000)]
    plan = final._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_the_chosen_row_carries_its_key_once(spark):
    plan = current_laps(hot_laps(spark, 10))._jdf.queryExecution().optimizedPlan().toString()
    assert "min_by(struct(position" in plan


def test_only_repeated_results_are_sorted_to_choose_one(spark):
    rows = [(3, 1, None, 5), (2, 1, None, 6), (4, 1, 7, 1), (9, None, 7, 1), (8, None, 7, 2)]
    results = spark.createDataFrame(rows, "resultId long, raceId long, driverId long, positionOrder int").withColumn("file_date", F.lit("2021-03-21"))
    kept = shaping.dedupe_results_in_delivery(results)
    assert {r["resultId"] for r in kept.collect()} == {2, 4, 8} and kept.columns == results.columns
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan


def test_groupings_get_as_many_tasks_as_their_rows_need(spark, monkeypatch):
    monkeypatch.setattr(shaping, "ROWS_PER_TASK", 1000)
    assert shaping.deal_by(spark.range(2500), ["id"]).rdd.getNumPartitions() == 3


def test_rows_that_all_differ_are_grouped_by_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(shaping, "ROWS_PER_TASK", 1000)
    laps = hot_laps(spark)
    counted = quality._repeats(laps)
    assert counted.agg(F.sum("_copies")).first()[0] == laps.count() == 9000
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan
