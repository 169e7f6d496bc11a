"""Stored-table operations: partition replacement laws and the selective upsert's audit stamps."""

import os

from pyspark.sql import functions as F

from paddock.operators.partitions import initial_race_table, latest_race_rows, replace_race_partitions
from paddock.operators.upsert import merge_selected

STOPS = "raceId bigint, driverId bigint, stop string, milliseconds int, file_date string"


def files_of(path, bucket):
    folder = f"{path}/race_bucket={bucket}"
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else []


def table(spark, path):
    return sorted(((r["raceId"], r["driverId"], r["stop"], r["file_date"]) for r in spark.read.parquet(path).collect()), key=repr)


def test_replace_partitions_laws(spark, scratch):
    path = f"{scratch}/stops"
    first = spark.createDataFrame(
        [(1, 10, "1", 20000, "d1"), (1, 11, "1", 21000, "d1"), (5, 10, "1", 22000, "d1"), (None, 12, "1", 1, "d1")], STOPS
    )
    second = spark.createDataFrame([(1, 10, "2", 23000, "d2"), (1, 10, "2", 23000, "d2")], STOPS)
    initial_race_table(first, path, width=2)
    untouched = files_of(path, 2)
    replace_race_partitions(spark, path, second, width=2)
    after = table(spark, path)
    # Race 1 holds exactly the second delivery (repeats kept); race 5 and the NULL race are untouched.
    assert after == sorted([(1, 10, "2", "d2"), (1, 10, "2", "d2"), (5, 10, "1", "d1"), (None, 12, "1", "d1")], key=repr)
    assert files_of(path, 2) == untouched
    replace_race_partitions(spark, path, second, width=2)
    assert table(spark, path) == after
    replace_race_partitions(spark, path, first.where(F.col("raceId") == 1), width=2)
    assert sorted(r for r in table(spark, path) if r[0] == 1) == [(1, 10, "1", "d1"), (1, 11, "1", "d1")]


def test_selective_upsert_keeps_created_and_stamps_updates(spark):
    schema = "driver_id bigint, race_id bigint, driver_name string, position int, file_date string"
    d1 = spark.createDataFrame([(1, 1, "Old Name", 3, "2021-03-21"), (2, 1, "Other", 5, "2021-03-21")], schema)
    d2 = spark.createDataFrame([(1, 1, "New Name", 4, "2021-03-28")], schema)
    first = merge_selected(None, d1, ["driver_id", "race_id"], ["position"])
    second = {r["driver_id"]: r for r in merge_selected(first, d2, ["driver_id", "race_id"], ["position"]).collect()}
    assert second[1]["position"] == 4 and second[1]["driver_name"] == "Old Name"
    assert second[1]["created_date"].strftime("%Y-%m-%d") == "2021-03-21"
    assert second[1]["updated_date"].strftime("%Y-%m-%d") == "2021-03-28"
    assert second[2]["updated_date"] is None


def test_deliveries_applied_at_once_leave_each_race_as_its_latest_has_it(spark, scratch):
    # Made-up rows: a race sent twice, a repeated row, and rows without a race.
    sent = [(1, 10, "d1"), (1, 11, "d1"), (2, 20, "d1"), (2, 20, "d1"), (None, 30, "d1"), (1, 12, "d2"), (None, 31, "d3"), (3, 40, "d3")]
    rows = spark.createDataFrame(sent, "raceId long, driverId long, file_date string")
    for d in ("d1", "d2", "d3"):
        replace_race_partitions(spark, f"{scratch}/each", rows.where(rows.file_date == d), width=2)
    replace_race_partitions(spark, f"{scratch}/once", latest_race_rows(rows), width=2)
    each, once = (spark.read.parquet(f"{scratch}/{t}").select(*rows.columns) for t in ("each", "once"))
    assert once.exceptAll(each).count() == 0 and each.exceptAll(once).count() == 0 and once.count() == 5
