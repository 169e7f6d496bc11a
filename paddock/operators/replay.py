"""The state a keyed upsert reaches after a sequence of deliveries, in one pass.

Loading deliveries one by one with ``MERGE`` semantics (match on plain key
equality, update every matched row, insert the rest, never delete) has a
closed form that Spark can compute over the whole history at once, with
aggregates of the keys in several rows joined back to the rows:

* a row whose key has a NULL part never matches, so it is inserted as is;
* a key is first inserted by its first delivery ``F``, with as many copies as
  ``F`` carried (``F``'s rows are unmatched, so all are added);
* every later delivery carrying the key must carry it once (two source rows
  for one stored row fail that delivery's load, leaving the table unchanged)
  and then overwrites each stored copy;
* so after delivery ``D`` the key holds ``copies(F)`` rows with the values of
  the latest delivery up to ``D`` that carried it.

:func:`upsert_history` returns, for every accepted delivery, the rows its keys
hold right after it was applied ("versions"), which is what a downstream job
scheduled after that delivery sees. Deliveries that fail the load are found
first; they are rare and each is decided in date order from a small list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.shaping import deal_by
from paddock.session import save_rows

FIRST = "_first_delivery"
LAST = "_last_delivery"
COPIES = "_copies"


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def shared_keys(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """How many rows (``_n``) each delivery has for every key that stands in several rows.

    Nearly all keys stand in one row. All are shuffled once, and those in several rows are counted where they lie.
    These are stored, so whatever reads them needn't group all keys again.
    """
    keys = list(keys)
    matchable = rows.where(_all_present(keys)).select(*keys, order)
    several = deal_by(matchable, keys).withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(F.col("_rows") > 1)
    return save_rows(several.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_n")), "shared")


def repeated_keys(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The :func:`shared_keys` that several deliveries carry and one repeats; only they can make a load fail."""
    shared = shared_keys(rows, keys, order)
    per_key = shared.groupBy(*keys).agg(F.max("_n").alias("_most"), F.count(F.lit(1)).alias("_deliveries"))
    return shared.join(per_key.where((F.col("_most") > 1) & (F.col("_deliveries") > 1)), list(keys), "left_semi")


def failing_deliveries(rows: DataFrame, keys: Sequence[str], order: str, repeated: DataFrame | None = None) -> list:
    """Deliveries whose load fails because two of their rows match one stored row.

    A delivery fails if it carries a key twice that an accepted earlier one
    stored. Only pairs of deliveries come back to the driver, one for a repeat
    and one for the key's first accepted delivery. A pair is decided once its
    first delivery can't fail itself; what that decision changes is looked up
    again, until no repeat is left. ``repeated`` are the rows'
    :func:`repeated_keys` or :func:`shared_keys`, if they were counted before.
    """
    keys = list(keys)
    per_delivery = repeated_keys(rows, keys, order) if repeated is None else repeated
    failed: set = set()
    while True:
        accepted = per_delivery.where(~F.col(order).isin(sorted(failed))) if failed else per_delivery
        repeats = accepted.groupBy(*keys).agg(
            F.min(order).alias("_first"), F.collect_set(F.when(F.col("_n") >= 2, F.col(order))).alias("_repeated")
        )
        pairs = (
            repeats.select("_first", F.explode("_repeated").alias("_at")).where(F.col("_first") < F.col("_at")).distinct().collect()
        )
        open_deliveries = {r["_at"] for r in pairs}
        failed |= {r["_at"] for r in pairs if r["_first"] not in open_deliveries}
        if not pairs:
            return sorted(failed)


def upsert_history(
    rows: DataFrame,
    keys: Sequence[str],
    order: str = "file_date",
    check_failures: bool = True,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Versions of the stored rows after each accepted delivery.

    ``rows`` are the prepared rows of every delivery, each tagged with its
    delivery in column ``order``. The result has the input columns plus
    ``_first_delivery``, ``_last_delivery`` and ``_copies`` and holds, for each
    accepted delivery ``D`` and each key it carried, the rows that key holds
    right after ``D``. Keys with a NULL part are their own single version.
    ``shared`` are the rows' :func:`shared_keys`, if they were counted before.
    """
    keys = list(keys)
    shared = shared_keys(rows, keys, order) if shared is None else shared
    if check_failures:
        failed = failing_deliveries(rows, keys, order, shared)
        if failed:
            rows, shared = rows.where(~F.col(order).isin(failed)), shared.where(~F.col(order).isin(failed))

    # Per key in several rows: first and last delivery, and how many copies the first one carried.
    bounds = shared.groupBy(*keys).agg(F.min(order).alias(FIRST), F.max(order).alias(LAST), F.min_by("_n", order).alias(COPIES))
    # Any other row is its key's only version, as is each row whose key has a
    # NULL part and never matches. The first delivery's rows are the stored
    # copies as they are; a later delivery's single row stands for every copy.
    return (
        rows.join(bounds, keys, "left")
        .withColumns({
            FIRST: F.coalesce(FIRST, order), LAST: F.coalesce(LAST, order), COPIES: F.coalesce(COPIES, F.lit(1).cast("long")),
        })
        .withColumn("_rep", F.when(F.col(order) == F.col(FIRST), F.lit(1)).otherwise(F.col(COPIES)))
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_rep").cast("int"))))
        .drop("_rep", "_i")
    )


def final_state(history: DataFrame, order: str = "file_date") -> DataFrame:
    """The stored table after the last delivery: each key's latest version."""
    return history.where(F.col(order) == F.col(LAST))


def strip_history(df: DataFrame) -> DataFrame:
    return df.drop(FIRST, LAST, COPIES)
