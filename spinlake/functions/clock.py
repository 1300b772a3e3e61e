"""Timestamp parsing and calendar bucketing.

All calculations use epoch milliseconds, so results are in UTC regardless of the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_millis,
    trunc,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_MINUTE})?)?\z"


def to_epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(milliseconds=1)


def parse_millis(column: str) -> Column:
    """Parse a string of 1 to 13 ASCII digits as a bigint, returning null for any other input."""
    return F.expr(parse_millis_sql(column))


def parse_millis_sql(expr: str) -> str:
    """Return the SQL expression for ``parse_millis``, for use in catalog views."""
    # A cast is several times cheaper than a regex. It accepts signs and whitespace at the ends, but not between digits.
    in_range = (
        f"{expr} >= '0' AND {expr} <= '{'9' * 13}' AND octet_length({expr}) <= 13"
    )
    all_digits = f"try_cast(concat({expr}, '0') AS bigint) IS NOT NULL"
    return f"CASE WHEN {in_range} AND {all_digits} THEN try_cast({expr} AS bigint) END"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses epoch milliseconds, epoch seconds or ISO 8601 to a whole-second timestamp, or null."""

    def two_digits_sql(position: int) -> str:
        return f"coalesce(try_cast(substring({expr}, {position}, 2) AS bigint), 0)"

    midnight_seconds = (
        f"bigint(unix_date(try_cast(substring({expr}, 1, 10) AS date))) * 86400"
    )
    seconds_of_day = f"{two_digits_sql(12)} * 3600 + {two_digits_sql(15)} * 60 + {two_digits_sql(18)}"
    offset_sign = f"CASE WHEN {expr} LIKE '%+__:__' THEN 1 WHEN {expr} LIKE '%-__:__' THEN -1 ELSE 0 END"
    return f"""timestamp_seconds(CASE
        WHEN octet_length({expr}) IN (9, 10, 13) AND {parse_millis_sql(expr)} IS NOT NULL
            THEN try_cast(substring({expr}, 1, 10) AS bigint)
        WHEN {expr} RLIKE r'{_ISO_TIMESTAMP_PATTERN}'
            THEN {midnight_seconds} + {seconds_of_day} - {offset_sign} * ({two_digits_sql(-5)} * 3600 + {two_digits_sql(-2)} * 60)
    END)"""


def floor_to_multiple(value: Column | str, width: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``width``."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(width))


def hour_start(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the hour."""
    return timestamp_millis(floor_to_multiple(millis, HOUR_MS))


def epoch_day(millis: Column | str) -> Column:
    """Convert epoch milliseconds to whole days since the epoch."""
    return (floor_to_multiple(millis, DAY_MS) / DAY_MS).cast("int")


def utc_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(epoch_day(millis))


def truncate_to_week(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")
