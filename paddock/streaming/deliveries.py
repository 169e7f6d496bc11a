"""Structured Streaming jobs over feeds that land as Parquet files, one folder per delivery.

The file source picks up whatever landed since the last trigger; a
micro-batch may hold several whole deliveries, and every handler applies
them in date order in one pass (the closed forms of
:mod:`paddock.operators.replay`), which equals applying them one at a time.
Every job keeps its progress in a streaming checkpoint and its state in
stored tables under an output folder, and writes through ``foreachBatch``:

* deliveries already recorded in the job's applied log are dropped from a
  batch, and applying one that a failure kept out of the log changes nothing
  that is stored already;
* state tables are race-bucketed, and a batch reads only the buckets of the
  races it carries.

Start a job with :func:`start`, and run it to the end of the landed files
with ``trigger(availableNow=True)`` or continuously with a processing-time
trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.current import current_laps
from paddock.operators.partitions import BUCKET
from paddock.operators.shaping import deal_by
from paddock.operators.upsert import bucket_column, merge_into_path, partition_filter, path_exists, touched_values, write_partitions
from paddock.plans.processed import prepared_deliveries
from paddock.sources.feeds import RESULTS

# Races per state-table partition, unless a job is started with another width; a job keeps its width for good.
STATE_WIDTH = 25


def landing_stream(
    spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """The landing folder as a stream; ``max_files`` caps the files read per micro-batch.

    A delivery's files must not be split across batches, so set ``max_files``
    only when every delivery lands as a single file.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _applied(spark: SparkSession, out: str) -> set:
    log = f"{out}/_applied"
    if not path_exists(spark, log):
        return set()
    return {r[0] for r in spark.read.parquet(log).select("file_date").collect()}


def _record(spark: SparkSession, out: str, dates: list[str]) -> None:
    spark.createDataFrame([(d,) for d in dates], "file_date string").write.mode("append").parquet(f"{out}/_applied")


def _deliveries(batch: DataFrame) -> list[str]:
    return sorted(r[0] for r in batch.select("file_date").distinct().collect() if r[0] is not None)


def _per_batch(out: str, apply: Callable[[SparkSession, DataFrame, list[str]], None]):
    """A foreachBatch handler that applies the batch's not-yet-applied deliveries, then logs them.

    The rows are dealt out by race first: a large delivery that lies in a few files would else stay in as few tasks.
    """

    def handle(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        done = _applied(spark, out)
        dates = [d for d in _deliveries(batch) if d not in done]
        if not dates:
            return
        fresh = deal_by(batch.where(F.col("file_date").isin(dates)), ["raceId"]).persist()
        try:
            apply(spark, fresh, dates)
        finally:
            fresh.unpersist()
        _record(spark, out, dates)

    return handle


def _read_buckets(spark: SparkSession, path: str, schema: T.StructType, buckets: list, has_null: bool) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema.add(BUCKET, "long")).parquet(path).where(partition_filter(BUCKET, buckets, has_null)).drop(BUCKET)


# Results ---------------------------------------------------------------------------


def results_upsert_handler(out: str, clock=None, standings: bool = False, width: int = STATE_WIDTH):
    """Upsert each results delivery into ``out/results``; optionally refresh standings by driver id."""

    def apply(spark: SparkSession, deliveries: DataFrame, dates: list[str]) -> None:
        rows = prepared_deliveries(RESULTS, deliveries, clock=clock)
        merge_into_path(
            spark, f"{out}/results", rows, RESULTS.keys, BUCKET, bucket_column("race_id", width),
            fail_on_conflict=False, repeatable=True,
        )
        if standings:
            _refresh_standings(spark, out, rows)

    return _per_batch(out, apply)


def _refresh_standings(spark: SparkSession, out: str, rows: DataFrame) -> None:
    races = spark.read.parquet(f"{out}/races")
    years = [r[0] for r in rows.join(races, "race_id").where(F.col("race_year").isNotNull()).select("race_year").distinct().collect()]
    if not years:
        return
    stored = spark.read.parquet(f"{out}/results").drop(BUCKET)
    fresh = standings_by_driver_id(stored, races.where(F.col("race_year").isin(years)))
    write_partitions(fresh, f"{out}/standings", "race_year")


def standings_by_driver_id(results: DataFrame, races: DataFrame) -> DataFrame:
    joined = results.select("race_id", "driver_id", "points", "position").join(
        races.where(F.col("race_year").isNotNull()), "race_id"
    )
    agg = joined.groupBy("race_year", "driver_id").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )
    rank = F.rank().over(Window.partitionBy("race_year").orderBy(F.desc("total_points"), F.desc("wins")))
    return agg.withColumn("rank", rank).select("race_year", "driver_id", "total_points", "wins", "rank")


def store_race_seasons(races: DataFrame, out: str) -> None:
    """The race-to-season lookup the live standings join against."""
    races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year")).write.mode("overwrite").parquet(f"{out}/races")


def result_corrections_handler(out: str, width: int = STATE_WIDTH):
    """Emit old and new values whenever a result id is re-delivered with another position or points."""
    key = ["resultId", "raceId"]
    state_schema = T.StructType(
        [
            T.StructField("resultId", T.LongType()),
            T.StructField("raceId", T.LongType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("points", T.FloatType()),
            T.StructField("file_date", T.StringType()),
        ]
    )

    def apply(spark: SparkSession, deliveries: DataFrame, dates: list[str]) -> None:
        by_delivery = Window.partitionBy(*key, "file_date").orderBy(
            F.col("driverId").asc_nulls_last(), F.col("positionOrder").asc_nulls_last()
        )
        versions = (
            deliveries.where(F.col("resultId").isNotNull() & F.col("raceId").isNotNull())
            .withColumn("_rn", F.row_number().over(by_delivery))
            .where(F.col("_rn") == 1)
            .select(*key, "position", "points", "file_date")
            .withColumn(BUCKET, bucket_column("raceId", width))
            .persist()
        )
        try:
            buckets, has_null = touched_values(versions, BUCKET)
            if not buckets and not has_null:
                return
            chain = versions.drop(BUCKET)
            prior = _read_buckets(spark, f"{out}/last_version", state_schema, buckets, has_null)
            if prior is not None:
                chain = prior.unionByName(chain)
            # Consecutive versions of a key: the stored last version, then the batch's in date order.
            w = Window.partitionBy(*key).orderBy("file_date")
            paired = chain.select(
                *key,
                F.lag("position").over(w).alias("old_position"),
                F.col("position").alias("new_position"),
                F.lag("points").over(w).alias("old_points"),
                F.col("points").alias("new_points"),
                F.lag("file_date").over(w).alias("old_file_date"),
                F.col("file_date").alias("new_file_date"),
            )
            changed = paired.where(
                F.col("old_file_date").isNotNull()
                & F.col("new_file_date").isin(dates)
                & (
                    ~F.col("old_position").eqNullSafe(F.col("new_position"))
                    | ~F.col("old_points").eqNullSafe(F.col("new_points"))
                )
            )
            if path_exists(spark, f"{out}/corrections"):
                # An attempt that stopped before it was logged may have written some already.
                written = spark.read.schema(changed.schema).parquet(f"{out}/corrections").where(F.col("new_file_date").isin(dates))
                changed = changed.join(written, [*key, "new_file_date"], "left_anti").select(*changed.columns)
            changed.write.mode("append").parquet(f"{out}/corrections")
            merge_into_path(
                spark, f"{out}/last_version", versions.drop(BUCKET), key, BUCKET, bucket_column("raceId", width)
            )
        finally:
            versions.unpersist()

    return _per_batch(out, apply)


# First arrivals -----------------------------------------------------------------------


def first_arrival_handler(
    out: str, keys: list[str], choose: list, keep: Callable[[DataFrame], DataFrame] | None = None, width: int = STATE_WIDTH
):
    """Append each key's first arrival to ``out/first``; the stored rows are the set of keys seen.

    Within a delivery the copy is chosen by ``choose``; keys compare NULL-safely.
    """

    def apply(spark: SparkSession, deliveries: DataFrame, dates: list[str]) -> None:
        rows = keep(deliveries) if keep else deliveries
        first = (
            rows.withColumn(
                "_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("file_date").asc(), *choose))
            )
            .where(F.col("_rn") == 1)
            .drop("_rn")
            .withColumn(BUCKET, bucket_column("raceId", width))
            .persist()
        )
        try:
            buckets, has_null = touched_values(first, BUCKET)
            if not buckets and not has_null:
                return
            seen = _read_buckets(spark, f"{out}/first", T.StructType(first.drop(BUCKET).schema.fields), buckets, has_null)
            fresh = first
            if seen is not None:
                seen_keys = seen.select(*keys).distinct()
                cond = reduce(lambda a, b: a & b, [first[k].eqNullSafe(seen_keys[k]) for k in keys])
                fresh = first.join(seen_keys, cond, "left_anti")
            write_partitions(fresh, f"{out}/first", BUCKET, mode="append")
        finally:
            first.unpersist()

    return _per_batch(out, apply)


def lap_dedupe_handler(out: str, width: int = STATE_WIDTH):
    return first_arrival_handler(
        out,
        ["raceId", "driverId", "lap"],
        [F.col("milliseconds").asc_nulls_last(), F.col("position").asc_nulls_last()],
        width=width,
    )


def long_pit_stop_handler(out: str, threshold_ms: int = 60000, width: int = STATE_WIDTH):
    return first_arrival_handler(
        out,
        ["raceId", "driverId", "stop"],
        [F.col("milliseconds").desc_nulls_last()],
        keep=lambda df: df.where(F.col("milliseconds") >= threshold_ms).select(
            "raceId", "driverId", "stop", "lap", "duration", "milliseconds", "file_date"
        ),
        width=width,
    )


# Live running order ---------------------------------------------------------------------


def race_order_handler(out: str, width: int = STATE_WIDTH):
    """Keep current laps per key and the running order of every race the stream touched."""
    lap_schema = T.StructType(
        [
            T.StructField("raceId", T.LongType()),
            T.StructField("driverId", T.LongType()),
            T.StructField("lap", T.IntegerType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("time", T.StringType()),
            T.StructField("milliseconds", T.IntegerType()),
            T.StructField("file_date", T.StringType()),
        ]
    )

    def apply(spark: SparkSession, deliveries: DataFrame, dates: list[str]) -> None:
        incoming = deliveries.select(*lap_schema.fieldNames()).withColumn(BUCKET, bucket_column("raceId", width)).persist()
        try:
            buckets, has_null = touched_values(incoming, BUCKET)
            if not buckets and not has_null:
                return
            stored = _read_buckets(spark, f"{out}/current_laps", T.StructType(lap_schema.fields), buckets, has_null)
            rows = incoming.drop(BUCKET)
            if stored is not None:
                rows = stored.unionByName(rows)
            current = current_laps(rows).withColumn(BUCKET, bucket_column("raceId", width))
            write_partitions(current, f"{out}/current_laps", BUCKET)
            # The order is rebuilt from the laps just stored, so it reads the new files.
            fresh = _read_buckets(spark, f"{out}/current_laps", T.StructType(lap_schema.fields), buckets, has_null)
            write_partitions(
                running_order(fresh).withColumn(BUCKET, bucket_column("raceId", width)),
                f"{out}/race_order", BUCKET,
            )
        finally:
            incoming.unpersist()

    return _per_batch(out, apply)


def running_order(current: DataFrame) -> DataFrame:
    """Laps completed, elapsed time and running position of every car, from current laps."""
    cars = current.groupBy("raceId", "driverId").agg(
        F.max("lap").alias("laps_completed"),
        F.sum(F.coalesce(F.col("milliseconds"), F.lit(0)).cast("long")).alias("elapsed_ms"),
    )
    order = Window.partitionBy("raceId").orderBy(F.desc("laps_completed"), F.asc("elapsed_ms"), F.asc("driverId"))
    return cars.withColumn("running_position", F.row_number().over(order).cast("int"))
