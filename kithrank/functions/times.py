"""Date and time expressions. They use Unix epoch seconds, so results are independent of the session time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    substr,
    try_to_timestamp,
    unix_seconds,
    weekday,
    when,
)

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

TimeOrder = Literal["raw", "parsed"]

# The only supported created_at format: "Wed Mar 06 17:11:59 +0000 2024", with a UTC offset of up to 18 hours.
_CREATED_AT = (
    r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d "
    r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-7])[0-5]\d|1800) (?!0000)\d{4}\z"
)
_FORMAT_AFTER_WEEKDAY = "MMM dd HH:mm:ss Z yyyy"


def posted_second(created_at: Column) -> Column:
    """Parse ``created_at`` to epoch seconds, or null if invalid. The weekday is not checked against the date."""
    timestamp = try_to_timestamp(substr(created_at, lit(5)), lit(_FORMAT_AFTER_WEEKDAY))
    return when(created_at.rlike(_CREATED_AT), unix_seconds(timestamp))


def recency_key(created_at: Column, time_order: TimeOrder) -> Column:
    """Return the sort key for ordering tweets by recency.

    ``"raw"`` compares ``created_at`` lexicographically (the serving tables' legacy behavior), so any Wednesday
    sorts after any Thursday. ``"parsed"`` is chronological, with invalid timestamps treated as oldest.
    """
    if time_order not in ("raw", "parsed"):
        raise ValueError(f"time_order must be 'raw' or 'parsed', not {time_order!r}")
    return created_at if time_order == "raw" else posted_second(created_at)


def period_start(second: Column, period_seconds: int) -> Column:
    """Truncate epoch seconds to the start of the hour, day or other period of length ``period_seconds``."""
    return second - pmod(second, lit(period_seconds))


def utc_day(second: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(second / DAY).cast("int"))


def utc_week(second: Column) -> Column:
    """Convert epoch seconds to the start date (Monday) of the UTC week."""
    day = utc_day(second)
    return date_sub(day, weekday(day))
