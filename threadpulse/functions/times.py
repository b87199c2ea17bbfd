"""Date and time expressions derived from epoch seconds.

All functions use epoch arithmetic, so results are in UTC regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# 9999-12-31 23:59:59, the last second in the supported timestamp range.
MAX_EPOCH_SECONDS = 253402300799


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def period_number(epoch_seconds: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of length ``period_seconds`` since the epoch."""
    return F.floor(_to_column(epoch_seconds) / period_seconds)


def period_start(period_index: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(_to_column(period_index) * period_seconds)


def floor_time(epoch_seconds: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp of the period containing ``epoch_seconds``."""
    return period_start(period_number(epoch_seconds, period_seconds), period_seconds)


def utc_date(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        period_number(epoch_seconds, SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(epoch_seconds: Column | str) -> Column:
    """Format integer epoch seconds as ``yyyy-MM-dd HH:mm:ss`` (24-hour clock)."""
    time_of_day = F.make_dt_interval(
        secs=(_to_column(epoch_seconds) % SECONDS_PER_DAY).cast("int")
    )
    return (utc_date(epoch_seconds).cast("timestamp_ntz") + time_of_day).cast("string")
