"""Timestamp parsing, bucketing and arithmetic, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_DATETIME_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONED_DATETIME_PATTERN = _DATETIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d) *\z"
_NAIVE_DATETIME_PATTERN = _DATETIME_PATTERN + r" *\z"

# The first millisecond of year 1 and the last millisecond of year 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def parse_iso_timestamp(text: str, strict: bool = False) -> Column:
    """Parse a full ISO timestamp, defaulting to UTC. Invalid input returns null, or raises an error if `strict`.

    A plain Spark cast would also accept keywords and time-only strings, resolving them against the current time.
    """
    timestamp = F.expr(
        f"CASE WHEN {text} RLIKE r'{_ZONED_DATETIME_PATTERN}' THEN try_cast({text} AS timestamp_ltz)"
        f" WHEN {text} RLIKE r'{_NAIVE_DATETIME_PATTERN}' THEN try_cast(trim({text}) || 'Z' AS timestamp_ltz) END"
    )
    if strict:
        return F.coalesce(
            timestamp,
            F.expr(
                f"if({text} IS NULL, NULL, raise_error('Unreadable time: ' || {text}))"
            ),
        )
    return timestamp


def is_unreadable_time(text: str) -> Column:
    """Return true for non-null values that `parse_iso_timestamp` cannot parse."""
    return F.isnotnull(text) & F.isnull(parse_iso_timestamp(text))


def parse_epoch_millis(millis_col: str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return F.expr(
        f"if({millis_col} BETWEEN {_MIN_EPOCH_MILLIS} AND {_MAX_EPOCH_MILLIS}, timestamp_millis({millis_col}), NULL)"
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})))"
    )


def week_end(timestamp_col: str) -> Column:
    """Return the Sunday that ends a timestamp's Monday-to-Sunday UTC week."""
    return F.next_day(F.date_sub(utc_day(timestamp_col), 1), "Sunday")


def month_end(timestamp_col: str) -> Column:
    """Return the last day of a timestamp's UTC month."""
    return F.last_day(utc_day(timestamp_col))


def elapsed_seconds(start_col: str, end_col: str) -> Column:
    """Return the seconds from `start_col` to `end_col`, rounded down so that -0.5 becomes -1."""
    micros_sql = f"(unix_micros({end_col}) - unix_micros({start_col}))"
    return F.expr(f"({micros_sql} - pmod({micros_sql}, 1000000)) DIV 1000000")
