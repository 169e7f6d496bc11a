"""Column expressions shared by the jobs; all built-in, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Race start text pattern, and the pattern of a delivery date.
RACE_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = "yyyy-MM-dd"

# A date in that pattern.
DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A lap or session time: minutes, colon, two-digit seconds below 60, dot, milliseconds.
LAP_TIME_REGEX = r"^([0-9]{1,2}):([0-5][0-9])\.([0-9]{3})$"
# A gap to the winner: plus sign, seconds, dot, three decimals.
GAP_REGEX = r"^\+([0-9]+)\.([0-9]{3})$"
# A clock time of day: two digits, colon, two digits, colon, two digits.
CLOCK_TIME_REGEX = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def full_name(name: Column) -> Column:
    """Forename, one space, surname; NULL when either part (or the struct) is NULL."""
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def utc_timestamp_from_text(text: Column, pattern: str = RACE_TIMESTAMP_PATTERN) -> Column:
    """Parse wall-clock text as a UTC instant; NULL when it does not fit the pattern.

    The zone is appended to the text, so the result does not depend on the
    session time zone, and ``try_to_timestamp`` keeps ANSI mode from failing
    the load on a malformed time.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def race_timestamp(date: Column, time: Column) -> Column:
    """Race start from the race day and its ``HH:mm:ss`` start time, in UTC."""
    return utc_timestamp_from_text(F.concat(F.date_format(date, DATE_PATTERN), F.lit(" "), time))


def utc_date_text(ts: Column) -> Column:
    """A timestamp's UTC calendar day as ``yyyy-MM-dd`` text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), DATE_PATTERN)


def delivery_clock(file_date: Column) -> Column:
    """The default audit clock of a delivery: midnight UTC of its date.

    It stamps every row of a load, and a cast takes a fraction of the time of parsing by a pattern. A cast also takes
    other forms of a date, so these are sorted out first; they give NULL.
    """
    midnight = F.concat(file_date, F.lit("T00:00:00Z")).try_cast("timestamp")
    return F.when(file_date.rlike(DATE_REGEX), midnight)


def position_points(position: Column, cutoff: int = 10) -> Column:
    """Uniform points scale of every era: ``cutoff + 1 - position``."""
    return (F.lit(cutoff + 1) - position).cast("int")


def lap_time_ms(text: Column) -> Column:
    """``m:ss.SSS`` or ``mm:ss.SSS`` as milliseconds; NULL for blanks, markers and other forms."""
    ok = text.rlike(LAP_TIME_REGEX)
    minutes = F.regexp_extract(text, LAP_TIME_REGEX, 1).cast("int")
    seconds = F.regexp_extract(text, LAP_TIME_REGEX, 2).cast("int")
    millis = F.regexp_extract(text, LAP_TIME_REGEX, 3).cast("int")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis).cast("int")


def gap_ms(text: Column) -> Column:
    """A ``+seconds.mmm`` gap as milliseconds; NULL for any other form (laps down, blank)."""
    ok = text.rlike(GAP_REGEX)
    seconds = F.regexp_extract(text, GAP_REGEX, 1).cast("long")
    millis = F.regexp_extract(text, GAP_REGEX, 2).cast("long")
    return F.when(ok, seconds * 1000 + millis)


def is_clock_time(text: Column) -> Column:
    """True when the text is a ``HH:mm:ss``-shaped clock time."""
    return text.rlike(CLOCK_TIME_REGEX)
