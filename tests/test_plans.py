"""Physical plans: scans read only what they need, filters reach the files, no Python in the hot path."""

from pyspark.sql import functions as F

from paddock.operators.upsert import bucket_column, partition_filter, write_partitions
from paddock.plans import laps, marts
from paddock.sources.tables import FeedArchive


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lap_scan_is_pruned_and_stays_in_the_jvm(spark, small):
    text = plan(laps.fastest_laps(FeedArchive(spark, small).lap_times))
    scan = next(line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line)
    assert "position" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "EvalPython" not in text
    assert scan


def test_delivery_filter_is_pushed_to_parquet(spark, small):
    rows = FeedArchive(spark, small).results.where(F.col("file_date") == "2021-03-21")
    assert "EqualTo(file_date,2021-03-21)" in plan(rows)


def test_touched_buckets_prune_partitions(spark, small, scratch):
    laps_df = FeedArchive(spark, small).lap_times
    path = f"{scratch}/laps"
    write_partitions(laps_df.withColumn("race_bucket", bucket_column("raceId", 10)), path, "race_bucket")
    read = spark.read.parquet(path).where(partition_filter("race_bucket", [1, 2], False))
    text = plan(read)
    assert "PartitionFilters: [" in text and "race_bucket" in text.split("PartitionFilters: [")[1].split("]")[0]


def test_presentation_plan_has_no_python(spark, small):
    text = plan(marts.race_results_after_all(FeedArchive(spark, small)))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
