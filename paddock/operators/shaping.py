"""Feed shaping: snake-case projection, lineage stamps and in-delivery duplicate removal."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.scalars import delivery_clock, full_name, race_timestamp
from paddock.session import save_rows
from paddock.sources.feeds import FeedSpec

Clock = Callable[[Column], Column]

# Rows that one task groups; it bounds the memory of a task, however large the table is.
ROWS_PER_TASK = 500_000


def deal_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` shuffled by ``columns`` over as many tasks as their number needs.

    For groupings in which nearly every row is a group of its own: combining
    those before the shuffle saves nothing and fills the memory of the tasks
    that read.
    """
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, *columns)


def deal_in_order(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` dealt out in ranges of ``columns``, to as many tasks as their number needs.

    For folders that hold very different numbers of rows: a large one is shared by several tasks, even if all its rows
    were read by one, and each of the small ones gets few files.
    """
    return rows.repartitionByRange(rows.count() // ROWS_PER_TASK + 1, *columns)


def resolve_clock(clock) -> Clock:
    """A clock is a function of the delivery-date column, a fixed timestamp, or None.

    None stamps each delivery with midnight UTC of its date, which makes a
    replay of the history reproducible; live loads pass ``current_timestamp``.
    """
    if clock is None:
        return delivery_clock
    if callable(clock):
        return clock
    return lambda _file_date: F.lit(clock).cast("timestamp")


def require_file_date(file_date) -> None:
    if file_date is None or (isinstance(file_date, str) and not file_date.strip()):
        raise ValueError("a delivery date (file_date, yyyy-MM-dd) is required")


def shape_feed(
    spec: FeedSpec,
    raw: DataFrame,
    file_date: Column,
    source: str = "",
    clock=None,
) -> DataFrame:
    """Project a raw feed onto its processed columns with lineage stamps, in one select."""
    clock_fn = resolve_clock(clock)
    exprs: dict[str, Column] = {}
    for raw_name, new_name in spec.renames:
        exprs[new_name] = F.col(raw_name)
    if spec.name == "drivers":
        exprs["name"] = full_name(F.col("name"))
    if spec.name == "races":
        exprs["race_timestamp"] = race_timestamp(F.col("date"), F.col("time"))
    exprs["data_source"] = F.lit(source).cast("string")
    exprs["file_date"] = file_date.cast("string")
    exprs[spec.stamp_column] = clock_fn(file_date.cast("string"))
    return raw.select(*[exprs[c].alias(c) for c in spec.columns])


def pick_first(df: DataFrame, group: Sequence[str], order: Sequence[tuple]) -> DataFrame:
    """One row per group (NULLs equal): the first row in ``order``.

    ``order`` lists ``(column, "asc" | "desc", "first" | "last", kind)`` where
    ``kind`` is ``"num"`` or ``"date"`` (``yyyy-MM-dd`` text). The sort keys are
    encoded into one struct so that the choice is a ``min_by`` aggregate:
    Spark combines it map-side, so a group made of many repeated copies is
    reduced before the shuffle instead of landing whole in one task.
    """
    parts = []
    for i, (name, direction, nulls, kind) in enumerate(order):
        value = F.col(name)
        if kind == "date":
            value = F.datediff(F.to_date(value), F.lit("1970-01-01"))
        if direction == "desc":
            value = -value
        flag = F.col(name).isNotNull() if nulls == "first" else F.col(name).isNull()
        parts += [flag.alias(f"_f{i}"), value.alias(f"_v{i}")]
    # The group's columns are the key already; carrying them in the row too would only widen the shuffle.
    row = F.struct(*[F.col(c) for c in df.columns if c not in group])
    chosen = df.groupBy(*group).agg(F.min_by(row, F.struct(*parts)).alias("_row"))
    return chosen.select(*[F.col(c) if c in group else F.col(f"_row.{c}") for c in df.columns])


def dedupe_results_in_delivery(raw_results: DataFrame, delivery: str = "file_date") -> DataFrame:
    """Within each delivery keep one row per race and driver: the lowest result id.

    Few rows are repeated. Which ones is found and stored first, so that all others pass as they are, neither
    sorted nor shuffled.
    """
    group = ["raceId", "driverId", delivery]
    copies = raw_results.groupBy(*group).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    repeated = save_rows(copies.select(*[F.col(c).alias(f"_{c}") for c in group]), "repeated")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    order = [("resultId", "asc", "last", "num"), ("positionOrder", "asc", "last", "num")]
    chosen = pick_first(raw_results.join(repeated, same, "left_semi"), group, order)
    return raw_results.join(repeated, same, "left_anti").unionByName(chosen)
