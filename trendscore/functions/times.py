"""Timezone-naive timestamps and calendar periods. Only the run timestamp depends on the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    hour,
    lit,
    localtimestamp,
    make_dt_interval,
    month,
    timestamp_seconds,
    to_date,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    year,
)

from trendscore.functions.arithmetic import column

TimeLike = str | date | datetime

_SECONDS_PER_DAY = 24 * 60 * 60


def to_naive_timestamp(value: Column | str) -> Column:
    """Cast a date, ISO string or timestamp to ``timestamp_ntz``."""
    return column(value).cast("timestamp_ntz")


def moment(value: TimeLike) -> Column:
    """Return a ``timestamp_ntz`` literal. The value is passed as a string to avoid time zone conversion."""
    return to_naive_timestamp(lit(str(value)))


def run_timestamp(fixed_time: TimeLike | None = None) -> Column:
    """Return one local wall-clock time for all rows of a run, or ``fixed_time`` for reproducible output."""
    return localtimestamp() if fixed_time is None else moment(fixed_time)


def hours(count: int) -> Column:
    return make_dt_interval(hours=lit(count))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return unix_date(to_date(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    return to_naive_timestamp(to_date(timestamp)) + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp."""
    return date_sub(to_date(timestamp), weekday(timestamp))


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def season(timestamp: Column | str) -> Column:
    """Return the starting year of the season, which runs from 1 July to 30 June."""
    return year(timestamp) - (month(timestamp) < 7).cast("int")


def utc_midnight(timestamp: Column | str) -> Column:
    """Return midnight UTC on the timestamp's date. Watermarks require ``timestamp`` rather than ``timestamp_ntz``."""
    return timestamp_seconds(epoch_day(timestamp).cast("bigint") * _SECONDS_PER_DAY)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of an instant."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
