"""UTC date parts of epoch milliseconds, computed arithmetically to ignore the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import number

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
HOUR_SECONDS = HOUR_MS // SECOND_MS
# Timestamps are signed 64-bit microseconds, covering about 292,000 years either side of the epoch.
LIMIT_MS = (2**63 - 1) // 1000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_ms(moment: str) -> int:
    """Convert an ISO date or datetime to epoch milliseconds, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(moment)
    tz_aware = parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
    return (tz_aware - _EPOCH) // timedelta(milliseconds=1)


_MIN_TIMESTAMP_MS = utc_ms("0001-01-01")
_MAX_TIMESTAMP_MS = utc_ms("9999-12-31 23:59:59.999")


def epoch_ms(text: Column) -> Column:
    """Parse text as epoch milliseconds; null if non-numeric or outside the timestamp range."""
    # Try long first: near the limit, a double cannot represent every integer exactly.
    ms = F.coalesce(text.try_cast("long"), F.floor(text.try_cast("double")))
    return F.when(F.abs(number(text)) < 2 * LIMIT_MS, F.when(F.abs(ms) <= LIMIT_MS, ms))


def period_index(ms: Column, period_ms: int) -> Column:
    """Return the number of periods since the epoch, rounded down; negative before the epoch."""
    return F.floor(ms / period_ms)


def truncate_to_second(ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the second."""
    truncated_ms = ms - F.pmod(ms, SECOND_MS)
    return F.timestamp_millis(F.when(truncated_ms >= -LIMIT_MS, truncated_ms))


def hour_start(ms: Column) -> Column:
    """Return the start of the hour in epoch seconds."""
    return period_index(ms, HOUR_MS) * HOUR_SECONDS


def hour_of_day(ms: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(ms, HOUR_MS), 24)


def weekday(ms: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.pmod(period_index(ms, DAY_MS) + _EPOCH.weekday(), 7)


def utc_day(ms: Column) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period_index(ms, DAY_MS).try_cast("int"))


def week_start(ms: Column) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.date_from_unix_date(
        (period_index(ms, DAY_MS) - weekday(ms)).try_cast("int")
    )


def day_label(ms: Column) -> Column:
    """Format the date as yyyyMMdd for directory names; null outside the years 1 to 9999."""
    label = F.replace(utc_day(ms).cast("string"), F.lit("-"), F.lit(""))
    return F.when(ms.between(_MIN_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), label)
