"""Profiles of each delivery's values, which later deliveries add to, and how far they drift.

A profile row describes one numeric column of one delivery: row and NULL
counts, a sketch of its distinct values and one of their distribution.
Sketches merge, so all earlier deliveries together are described without
reading them again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.upsert import path_exists
from paddock.sources.lake import append_rows
from paddock.sources.tables import FACT_TABLES, FeedArchive

#: Size of a distribution sketch: shares are within about 0.004 of the exact ones.
SKETCH_SIZE = 1000
#: Steps in which two distributions are compared; one step is the error that this adds.
STEPS = 250

PROFILE_SCHEMA = "feed string, column_name string, file_date string, rows bigint, filled bigint, distinct_sketch binary, value_sketch binary"


def profile_feed(rows: DataFrame, feed: str) -> DataFrame:
    """One profile row per delivery and numeric column, from one pass over the rows."""
    numeric = [f for f in rows.schema if isinstance(f.dataType, (T.IntegerType, T.FloatType))]
    facts = []
    for field in numeric:
        value = F.col(field.name)
        if isinstance(field.dataType, T.FloatType):
            value = F.when(~F.isnan(value), value + F.lit(0).cast("float"))  # -0.0 becomes 0.0
        counted = value if isinstance(field.dataType, T.IntegerType) else value.cast("string")
        facts.append(
            F.struct(
                F.lit(field.name).alias("column_name"), F.count(value).alias("filled"), F.hll_sketch_agg(counted).alias("distinct_sketch"),
                F.kll_sketch_agg_double(value.cast("double"), SKETCH_SIZE).alias("value_sketch"),
            )
        )
    profile = rows.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"), F.array(*facts).alias("_facts"))
    return profile.select(F.lit(feed).alias("feed"), "file_date", "rows", F.inline("_facts")).select(*T.StructType.fromDDL(PROFILE_SCHEMA).names)


def add_profiles(spark: SparkSession, archive: FeedArchive, path: str, until: str | None = None) -> DataFrame:
    """Profile the deliveries after the newest one stored at ``path`` (up to ``until``), append them and return all."""
    known = {}
    if path_exists(spark, path):
        stored = spark.read.schema(PROFILE_SCHEMA).parquet(path)
        known = {r["feed"]: r["last"] for r in stored.groupBy("feed").agg(F.max("file_date").alias("last")).collect()}
    new = []
    for feed in FACT_TABLES:
        rows = archive.table(feed)
        if feed in known:
            rows = rows.where(F.col("file_date") > known[feed])
        if until is not None:
            rows = rows.where(F.col("file_date") <= until)
        new.append(profile_feed(rows, feed))
    append_rows(reduce(DataFrame.unionByName, new), path)
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)


def delivery_drift(profiles: DataFrame) -> DataFrame:
    """How far each delivery's values depart from all earlier ones, for each column.

    ``shift`` is the largest difference between the two cumulative
    distributions. Both are cut into quantiles of equal share; going up through
    the quantiles of both, the difference is how many more of one have passed.
    """
    in_order = Window.partitionBy("feed", "column_name").orderBy("file_date")  # one row per delivery
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Sketches without values are left out: they have no quantiles.
    both = profiles.withColumn("_now", F.when(F.col("filled") > 0, F.col("value_sketch"))).select(
        "feed", "column_name", "file_date", "rows", (1 - F.col("filled") / F.col("rows")).alias("null_share"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch").over(so_far)).alias("distinct_values"),
        "_now", F.when(F.sum("filled").over(earlier) > 0, F.kll_merge_agg_double("_now").over(earlier)).alias("_before"),
    )
    keys = [c for c in both.columns if not c.startswith("_")]
    shares = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    passed = lambda sketch, side: F.transform(F.kll_sketch_get_quantile_double(sketch, shares), lambda v: F.struct(v.alias("v"), F.lit(side).alias("side")))
    # NULL if either has no value, which leaves one row without a value.
    quantiles = both.select(*keys, F.explode_outer(F.concat(passed("_now", 1), passed("_before", -1))).alias("_q"))
    levels = quantiles.groupBy(*keys, F.col("_q.v").alias("_v")).agg(F.sum("_q.side").alias("_side"))
    upwards = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = levels.withColumn("_apart", F.abs(F.sum("_side").over(upwards)))
    return apart.groupBy(*keys).agg((F.max("_apart") / STEPS).alias("shift"))
