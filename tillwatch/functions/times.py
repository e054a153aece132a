"""Timestamp parsing and formatting, epoch-aligned windows and UTC date parts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from tillwatch.functions.columns import ColumnOrName, to_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Maximum delay between event time and arrival for a transaction to be included in streaming windows.
ALLOWED_LATENESS_MS = 5 * SECOND_MS

_LOCAL_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
)
_UTC_OFFSET_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string to a timestamp, returning null if it is invalid.

    Accepts `yyyy-MM-ddTHH:mm:ss` with a valid calendar date, up to six fractional digits and an optional `Z` or
    offset of at most 18 hours. Strings without an offset are treated as UTC.
    """
    text = to_column(text)
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?\z"),
        with_offset.try_cast("timestamp"),
    )


def has_local_hour(text: ColumnOrName, hours: Iterable[int]) -> Column:
    """Return true where a timestamp string is valid and its hour as written (cardholder local time) is in `hours`."""
    return (
        substring(text, 12, 2).isin([f"{hour:02d}" for hour in hours])
        & parse_time(text).isNotNull()
    )


def purchase_time(
    text: ColumnOrName = "txn_timestamp", received_at: ColumnOrName = "received_at"
) -> Column:
    """Return the parsed transaction timestamp, falling back to the arrival time if it is null or invalid."""
    return coalesce(parse_time(text), received_at)


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    value = to_column(value)
    return value - pmod(value, lit(step))


def day_bucket(epoch_ms: ColumnOrName) -> Column:
    """Return the epoch day modulo 1,000, which bounds the number of buckets for any input."""
    return pmod(floor(to_column(epoch_ms) / DAY_MS), lit(1000))


def epoch_ms_to_date(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(to_column(epoch_ms) / DAY_MS).try_cast("int"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_ms_to_date(unix_millis(timestamp))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_millis(timestamp), lit(DAY_MS)) / HOUR_MS).cast("int")


def minute_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute."""
    return timestamp_millis(floor_to(unix_millis(timestamp), MINUTE_MS))


def minute_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm` in UTC."""
    minute = (pmod(unix_millis(timestamp), lit(HOUR_MS)) / MINUTE_MS).cast("int")
    return format_string(
        "%s %02d:%02d", utc_date(timestamp).cast("string"), utc_hour(timestamp), minute
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def ceil_ms(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding up."""
    return unix_millis(timestamp_micros(unix_micros(timestamp) + 999))


def is_late(allowed_lateness_ms: int) -> Column:
    """Return true where `received_at` is over `allowed_lateness_ms` after `event_time`, at microsecond precision."""
    return col("event_time") < ceil_ms("received_at") - allowed_lateness_ms


def now_ms() -> Column:
    """Return the processing time in epoch milliseconds."""
    return unix_millis(current_timestamp())


def now_iso_string() -> Column:
    """Return the processing time as an ISO 8601 string accepted by `parse_time`."""
    return date_format(current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
