"""Ranks over a whole table, without one task that sees all of it."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import cut_lineage


def global_rank(rows: DataFrame, by: str, into: str, descending: bool = False) -> DataFrame:
    """``rows`` with competition rank ``into``: 1 plus the number of rows with a smaller (or larger) ``by``.

    Equal values are counted first, so that a value that many rows share is one
    entry. The values are then dealt out in ranges, ranked within each, and
    moved up by what the ranges before hold. Only the size of each range comes
    to the Spark driver. NULL values rank last.
    """
    order = F.desc_nulls_last(by) if descending else F.asc_nulls_last(by)
    levels = rows.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    dealt = cut_lineage(levels.repartitionByRange(order).withColumn("_range", F.spark_partition_id()))
    sizes = {r["_range"]: r["n"] for r in dealt.groupBy("_range").agg(F.sum("_n").alias("n")).collect()}
    before = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0))
    up_to = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = F.element_at(F.array(*[F.lit(n).cast("long") for n in before]), F.col("_range") + 1)
    ranks = dealt.select(F.col(by).alias("_by"), (moved + F.sum("_n").over(up_to) - F.col("_n") + 1).alias(into))
    return rows.join(ranks, F.col(by).eqNullSafe(F.col("_by"))).drop("_by")
