"""Timestamp conversion, bucketing and truncation, independent of the session time zone.

Instants are TIMESTAMP and local (wall-clock) times are TIMESTAMP_NTZ. This module avoids casts
between the two, `date_trunc`, `date_format` and `timestampdiff`, because they all depend on the
session time zone and would silently change keys and dates.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    hour,
    least,
    lit,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_micros,
    unix_seconds,
)

# Default time zone for the warehouse's hour and day boundaries.
DEFAULT_ZONE = "America/Sao_Paulo"

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Years 1 to 9999, minus a day at each end so that the local date is valid in every time zone.
FIRST_EPOCH_SECOND = int(datetime(1, 1, 2, tzinfo=timezone.utc).timestamp())
LAST_EPOCH_SECOND = int(datetime(9999, 12, 31, tzinfo=timezone.utc).timestamp()) - 1

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time, which jobs use as their default run time."""
    return datetime.now(timezone.utc)


def seconds(duration: timedelta) -> int:
    """Convert `duration` to whole seconds."""
    return duration // timedelta(seconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains `timestamp`."""
    return floor(unix_seconds(timestamp) / seconds(bucket_size))


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return timestamp_seconds(bucket_index * seconds(bucket_size))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def local_date(timestamp: Column | str, zone: Column | str = DEFAULT_ZONE) -> Column:
    """Return the date of a timestamp in `zone`."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def local_month(timestamp: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Return the first day of a timestamp's month in `zone`."""
    return trunc(local_date(timestamp, zone), "month")


def utc_dates_covering(local_dates: Iterable[date]) -> set[date]:
    """Return the UTC dates that can overlap `local_dates` in any time zone."""
    ordinals = {
        day.toordinal() + offset for day in local_dates for offset in (-1, 0, 1)
    }
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def timestamp_ntz_literal(local_dt: datetime) -> Column:
    """Convert a naive Python datetime to a TIMESTAMP_NTZ literal."""
    return lit(local_dt.isoformat()).cast("timestamp_ntz")


def to_local_timestamp(timestamp: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Convert `timestamp` to local time in `zone`, truncated to whole seconds.

    `convert_timezone` would give the same result, but it reparses both zone names for every row.
    """
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, zone))
    return timestamp_add("SECOND", local_seconds, timestamp_ntz_literal(_EPOCH))


def earliest_instant(local_dt: datetime, zone: str = DEFAULT_ZONE) -> Column:
    """Return a constant lower bound for timestamps whose local time in `zone` is after `local_dt`.

    Also tries the next day's UTC offset, in case `local_dt` falls in a DST gap.
    """
    candidates = [
        unix_micros(to_utc_timestamp(_utc_timestamp_literal(local_dt, shift), zone))
        - to_micros(shift)
        for shift in (timedelta(0), DAY)
    ]
    return timestamp_micros(least(*candidates))


def is_after_local_time(
    timestamp: Column, local_dt: datetime, zone: str = DEFAULT_ZONE
) -> Column:
    """Check whether `timestamp` in `zone` is strictly after `local_dt`, at sub-second precision.

    The bound on the unconverted timestamp is redundant, but it can be pushed down to skip Parquet
    row groups.
    """
    is_after = from_utc_timestamp(timestamp, zone) > _utc_timestamp_literal(local_dt)
    return (timestamp >= earliest_instant(local_dt, zone)) & is_after


def _utc_timestamp_literal(
    local_dt: datetime, shift: timedelta = timedelta(0)
) -> Column:
    return timestamp_micros(lit(to_micros(local_dt - _EPOCH + shift)))


def truncate_to_day(local_ts: Column) -> Column:
    """Truncate a local timestamp to midnight, even if midnight falls in a DST gap."""
    return local_ts.cast("date").cast("timestamp_ntz")


def truncate_to_hour(local_ts: Column) -> Column:
    """Truncate a local timestamp to the hour."""
    return timestamp_add("HOUR", hour(local_ts), truncate_to_day(local_ts))


def local_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two local timestamps, ignoring DST transitions."""
    return (end - start).cast("long")


def format_local_timestamp(local_ts: Column) -> Column:
    """Format a whole-second local timestamp as YYYY-MM-DD HH:MM:SS."""
    return local_ts.cast("string")
