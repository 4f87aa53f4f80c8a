"""Date and time expressions over UTC `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    floor,
    hour,
    lit,
    make_dt_interval,
    unix_date,
    when,
)


def timestamp_literal(value: datetime | date | str) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def day_of(col_name: str) -> Column:
    return col(col_name).cast("date")


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    return timestamp.cast("timestamp_ntz") + make_dt_interval(lit(0), lit(hours))


def truncate_to_hour(col_name: str) -> Column:
    return add_hours(day_of(col_name), hour(col_name))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / 3600


def time_bucket(col_name: str, seconds: float) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(
        seconds_between(timestamp_literal("1970-01-01"), col(col_name)) / seconds
    )


def trailing_days_window(keys: list[str], date_col: str, days: int = 7) -> WindowSpec:
    """Return a rolling window of `days` calendar days ending on the row's date. Expects one row per key and day."""
    return (
        Window.partitionBy(*keys).orderBy(unix_date(date_col)).rangeBetween(1 - days, 0)
    )


def parse_release_date(text: Column) -> Column:
    """Parse YYYY, YYYY-MM or YYYY-MM-DD as midnight on the period's first day. Return null for anything else."""
    is_valid_format = text.rlike(r"\A(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z")
    return when(is_valid_format, text.try_cast("date").cast("timestamp_ntz"))
