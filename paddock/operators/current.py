"""Current versions of re-sent fact rows.

Facts arrive with repeats and late re-sends. The "current" row of a key is the
one from the latest delivery, ties broken by the smaller measurement, so
repeats collapse to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.shaping import pick_first

# Reference SQL (DuckDB dialect) for the current version of every lap, as a CTE body.
CURRENT_LAPS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY raceId, driverId, lap ORDER BY file_date DESC, milliseconds ASC NULLS LAST) AS rn
  FROM lap_times
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
WHERE rn = 1
"""

# Reference SQL for the current version of every pit stop, as a CTE body.
CURRENT_STOPS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY raceId, driverId, stop ORDER BY file_date DESC, milliseconds ASC NULLS LAST) AS rn
  FROM pit_stops
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)
WHERE rn = 1
"""

# Reference SQL for one results row per race and driver over the whole history.
DEDUPED_RESULTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY raceId, driverId
    ORDER BY resultId ASC NULLS LAST, file_date DESC NULLS LAST, positionOrder ASC NULLS FIRST, grid ASC NULLS FIRST) AS rn
  FROM results)
WHERE rn = 1
"""


def not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def current_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Latest-delivery row per fully present key, the smallest milliseconds among ties.

    The choice is a map-side-combined aggregate, so repeated copies of a row
    collapse before the shuffle, however many there are.
    """
    rows = df.where(not_null(keys))
    return pick_first(rows, list(keys), [("file_date", "desc", "last", "date"), ("milliseconds", "asc", "last", "num")])


def current_laps(lap_times: DataFrame, *extra: str, narrow: bool = False) -> DataFrame:
    """One row per (raceId, driverId, lap): the latest delivery, then the fastest copy.

    With ``narrow`` or ``extra`` columns, only the keys, ``file_date``,
    ``milliseconds`` and the extra columns are kept, projected before the
    choice so the scan reads nothing else; otherwise every column is kept.
    """
    if extra or narrow:
        wanted = dict.fromkeys(["raceId", "driverId", "lap", "milliseconds", "file_date", *extra])
        lap_times = lap_times.select(*wanted)
    return current_rows(lap_times, ["raceId", "driverId", "lap"])


def current_stops(pit_stops: DataFrame, *extra: str, narrow: bool = False) -> DataFrame:
    """One row per (raceId, driverId, stop): the latest delivery, then the shortest copy."""
    if extra or narrow:
        wanted = dict.fromkeys(["raceId", "driverId", "stop", "milliseconds", "file_date", *extra])
        pit_stops = pit_stops.select(*wanted)
    return current_rows(pit_stops, ["raceId", "driverId", "stop"])


def dedupe_results(results: DataFrame, *extra: str) -> DataFrame:
    """One results row per (raceId, driverId), NULLs equal, over the whole history.

    The lowest resultId wins; then the latest delivery; then the smallest
    positionOrder and grid (NULL first). With ``extra`` columns, only those and
    the ordering columns are kept, so the scan reads nothing else.
    """
    if extra:
        wanted = dict.fromkeys(["raceId", "driverId", "resultId", "file_date", "positionOrder", "grid", *extra])
        results = results.select(*wanted)
    return pick_first(
        results,
        ["raceId", "driverId"],
        [
            ("resultId", "asc", "last", "num"),
            ("file_date", "desc", "last", "date"),
            ("positionOrder", "asc", "first", "num"),
            ("grid", "asc", "first", "num"),
        ],
    )
