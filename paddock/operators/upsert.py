"""Keyed upserts of deliveries into stored tables, as DataFrame operations.

The merge is a pure function of the stored rows and the incoming deliveries
(:func:`merge_rows`, :func:`merge_selected`); the table operation
(:func:`merge_into_path`) reads only the partitions the deliveries touch,
merges them, and rewrites exactly those partitions with a dynamic overwrite.

Semantics follow SQL ``MERGE``: keys match on plain equality (a NULL part
never matches), matched rows are updated, other incoming rows inserted, and
nothing is deleted. Two incoming rows of one delivery matching one stored row
fail that delivery: :class:`MergeConflict` is raised before anything is
written, so the table is left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.replay import FIRST, LAST, failing_deliveries, final_state, shared_keys, strip_history, upsert_history
from paddock.operators.shaping import resolve_clock
from paddock.session import save_rows

SEQ = "_seq"


class MergeConflict(ValueError):
    """Several incoming rows of one delivery match one stored row."""


def _sequenced(stored: DataFrame | None, incoming: DataFrame, order: str) -> DataFrame:
    # Stored rows act as one delivery older than every incoming one.
    inc = incoming.withColumn(SEQ, F.col(order).cast("string"))
    if stored is None:
        return inc
    if order not in stored.columns:
        stored = stored.withColumn(order, F.lit(None).cast("string"))
    return stored.select(*incoming.columns).withColumn(SEQ, F.lit("")).unionByName(inc)


def check_conflicts(
    stored: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order: str = "file_date", shared: DataFrame | None = None
) -> None:
    """Raise :class:`MergeConflict` if a delivery fails; ``shared`` are the rows' ``shared_keys``, if they were counted before."""
    failed = failing_deliveries(_sequenced(stored, incoming, order), keys, SEQ, shared)
    if failed:
        raise MergeConflict(f"deliveries {failed} carry a stored key more than once; nothing was written")


def merge_rows(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    order: str = "file_date",
    fail_on_conflict: bool = True,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Stored rows after upserting the incoming deliveries in ``order``, every column replaced.

    ``shared`` are the ``shared_keys`` of both, by delivery in column ``_seq``, if they were counted before.
    """
    seq = _sequenced(stored, incoming, order)
    shared = shared_keys(seq, keys, SEQ) if shared is None else shared
    if fail_on_conflict:
        check_conflicts(stored, incoming, keys, order, shared)
    merged = final_state(upsert_history(seq, keys, SEQ, check_failures=not fail_on_conflict, shared=shared), SEQ)
    return strip_history(merged).drop(SEQ).select(*incoming.columns)


def merge_selected(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    clock=None,
    order: str = "file_date",
    fail_on_conflict: bool = True,
) -> DataFrame:
    """Upsert that changes only ``update_cols`` on a match and keeps audit stamps.

    Inserted rows get ``created_date`` = clock and a NULL ``updated_date``;
    matched rows keep every other column and their ``created_date`` and get
    ``updated_date`` = clock of the latest delivery that matched them. Without
    ``fail_on_conflict``, deliveries that would fail their load are left out.
    """
    if fail_on_conflict:
        check_conflicts(stored, incoming, keys, order)
    else:
        failed = failing_deliveries(_sequenced(stored, incoming, order), keys, SEQ)
        if failed:
            incoming = incoming.where(~F.col(order).isin(failed))
    clock_fn = resolve_clock(clock)
    inc = incoming.withColumn(SEQ, F.col(order).cast("string")).withColumn(
        "created_date", clock_fn(F.col(order).cast("string"))
    ).withColumn("updated_date", F.lit(None).cast("timestamp"))
    rows = inc
    if stored is not None:
        # Stored rows carry no delivery column; they sort before every delivery.
        rows = (
            stored.withColumn(order, F.lit(None).cast("string"))
            .select(*inc.drop(SEQ).columns)
            .withColumn(SEQ, F.lit(""))
            .unionByName(inc)
        )
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    matchable = rows.where(present)
    # Per-key aggregates (combined map-side), joined back to each key's first rows.
    bounds = matchable.groupBy(*keys).agg(
        F.min(SEQ).alias(FIRST),
        F.max(SEQ).alias(LAST),
        F.max_by(F.struct(*update_cols), F.col(SEQ)).alias("_latest"),
    )
    out = matchable.join(bounds, list(keys)).where(F.col(SEQ) == F.col(FIRST))
    updated = F.col(LAST) != F.col(FIRST)
    for c in update_cols:
        out = out.withColumn(c, F.when(updated, F.col(f"_latest.{c}")).otherwise(F.col(c)))
    out = out.withColumn(
        "updated_date", F.when(updated, clock_fn(F.col(LAST))).otherwise(F.col("updated_date"))
    ).drop("_latest", FIRST, LAST)
    # Rows whose key has a NULL part never match and are kept as they are.
    out = out.unionByName(rows.where(~present))
    return out.drop(SEQ, order)


# Stored tables ------------------------------------------------------------------


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path`` (it may hold no rows yet)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def bucket_column(race_col: str, width: int):
    """Partition value for race-keyed tables: ``race_id DIV width`` (NULL stays NULL)."""
    return F.floor(F.col(race_col) / F.lit(width)).cast("long")


def touched_values(incoming: DataFrame, part: str) -> tuple[list, bool]:
    """Distinct partition values of the incoming rows and whether NULL is among them.

    Only partition keys reach the Spark driver, a list bounded by the table's
    partition count.
    """
    values = [r[0] for r in incoming.select(part).distinct().collect()]
    return [v for v in values if v is not None], any(v is None for v in values)


def partition_filter(part: str, values: list, has_null: bool):
    cond = F.col(part).isin(values) if values else F.lit(False)
    if has_null:
        # isin never matches NULL, and a dynamic overwrite would erase that partition.
        cond = cond | F.col(part).isNull()
    return cond


def write_partitions(df: DataFrame, path: str, part: str, mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``part``; with overwrite, only its partitions are replaced.

    The rebalance hint clusters rows by partition value so each folder gets few
    files, and lets AQE split a skewed (hot) partition across several tasks
    and merge small ones.
    """
    (
        df.hint("rebalance", part)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part)
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, columns: Sequence[str], schema=None) -> DataFrame:
    """A stored table in its declared column order (the partition column comes back last)."""
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    return df.select(*[c for c in columns if c in df.columns])


def merge_into_path(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    keys: Sequence[str],
    part: str,
    part_expr=None,
    order: str = "file_date",
    selected: Sequence[str] | None = None,
    clock=None,
    fail_on_conflict: bool = True,
    repeatable: bool = False,
) -> None:
    """Upsert deliveries into the partitioned table at ``path``, rewriting touched partitions only.

    With ``fail_on_conflict`` a conflicting delivery raises before any write;
    without it, such deliveries are left out and the others applied.
    With ``repeatable``, applying a delivery again does not add its rows without
    a full key again, although nothing can match them. The table must then keep
    the column ``order``.

    The partition value must be a function of the keys (a race bucket of
    ``race_id``), so a key can only live in the partition its incoming row
    names. The job may read the partitions it replaces: a dynamic overwrite
    writes to a staging folder and swaps the partition folders only when the
    job commits, so a retried task still finds the old files.
    """
    part_expr = part_expr if part_expr is not None else F.col(part)
    columns = (
        list(incoming.columns)
        if selected is None
        else [c for c in incoming.columns if c != order] + ["created_date", "updated_date"]
    )
    if not path_exists(spark, path):
        first = merge_rows(None, incoming, keys, order, fail_on_conflict) if selected is None else merge_selected(
            None, incoming, keys, selected, clock, order
        )
        write_partitions(first.withColumn(part, part_expr), path, part, mode="errorifexists")
        return
    staged = incoming.withColumn(part, part_expr).persist()
    try:
        values, has_null = touched_values(staged, part)
        if not values and not has_null:
            return
        schema = staged.select(*[c for c in columns if c in staged.columns and c != part]).schema
        if selected is not None:
            schema = schema.add("created_date", "timestamp").add("updated_date", "timestamp")
        # Read with the declared schema: a table created empty has no file to infer from.
        touched = spark.read.schema(schema.add(part, "long")).parquet(path).where(partition_filter(part, values, has_null))
        src = staged.drop(part)
        if repeatable:
            keyless = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
            there = touched.where(keyless).select(F.col(order).alias("_order"), F.col(part).alias("_part")).distinct()
            same = F.col(order).eqNullSafe(F.col("_order")) & F.col(part).eqNullSafe(F.col("_part"))
            src = staged.where(~keyless).unionByName(staged.where(keyless).join(there, same, "left_anti")).drop(part)
        # Only stored rows whose key a delivery carries take part in the merge; they are few, and all others pass as they are.
        carried = staged.select(*keys).distinct()
        stored = save_rows(touched.select(*columns).join(carried, list(keys), "left_semi").select(*columns), "matched")
        merged = merge_rows(stored, src, keys, order, fail_on_conflict) if selected is None else merge_selected(
            stored, src, keys, selected, clock, order
        )
        kept = touched.select(*columns).join(carried, list(keys), "left_anti")
        write_partitions(merged.unionByName(kept).withColumn(part, part_expr), path, part)
    finally:
        staged.unpersist()
