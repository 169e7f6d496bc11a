"""Joins of whole texts with small facts about some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows and bytes of a side that is sent to every executor. Beyond it, both sides are shuffled.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20


def join_facts(docs: DataFrame, facts: DataFrame, key: str | list[str], how: str, width: str | None = None) -> DataFrame:
    """Join ``docs`` with ``facts`` on ``key``, without moving the texts when the facts are few.

    ``facts`` must be cheap to read twice, such as a saved table: its rows are
    counted first, with the bytes of the string or array column ``width``.
    """
    size = F.lit(0) if width is None else F.coalesce(F.sum(F.length(F.col(width).cast("string"))), F.lit(0))
    rows, wide = facts.agg(F.count(F.lit(1)), size).first()
    if rows <= BROADCAST_ROWS and rows * 16 + wide <= BROADCAST_BYTES:
        facts = F.broadcast(facts)
    return docs.join(facts, key, how)


def hashed_sample(rows: DataFrame, key: str, about: int, seed: int = 5) -> DataFrame:
    """About ``about`` of the rows, or all if there are fewer, chosen by a hash of ``key``; moves no row."""
    total = rows.count()
    if total <= about:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) < int(about / total * (1 << 40)))
