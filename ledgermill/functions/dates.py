"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.types import DateType, TimestampType

from ledgermill.functions.columns import ColumnOrName, column

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}"
_TIMEZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})"


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of ``width`` from the Unix epoch."""
    return floor(unix_seconds(timestamp) / width.total_seconds())


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(utc_date(timestamp), "month")


def calendar_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` of the timestamp in UTC."""
    day = utc_date(timestamp)
    return {"year": year(day), "month": month(day), "day": dayofmonth(day)}


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on the given date as a timestamp literal."""
    return lit(datetime.combine(day, time(), UTC))


def run_timestamp(as_of: datetime | None = None) -> Column:
    """Return the timestamp recorded on results: the current time, or ``as_of`` for a reproducible run."""
    if as_of is None:
        return current_timestamp()
    return lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def parse_timestamp(
    text: ColumnOrName, max_fraction_digits: int | None = None
) -> Column:
    """Parse an ISO-style timestamp with a ``T`` or space separator and optional fractional seconds and UTC offset.

    Defaults to UTC. Other formats and invalid dates return null. The regex check runs first because Spark's
    cast also accepts partial dates, time-only strings and time zone names.
    """
    text = column(text)
    is_well_formed = text.rlike(
        rf"\A{_DATETIME_PATTERN}(\.\d{{1,{max_fraction_digits or ''}}})?{_TIMEZONE_PATTERN}?\z"
    )
    text_with_tz = when(text.rlike(rf"{_TIMEZONE_PATTERN}\z"), text).otherwise(
        concat(text, lit("Z"))
    )
    return when(is_well_formed, text_with_tz.try_cast("timestamp"))


def as_timestamp(df: DataFrame, col_name: str) -> Column:
    """Convert a timestamp, timestamp_ntz, date or string column to timestamp, treating naive values as UTC."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampType):
        return col(col_name)
    value = (
        col(col_name).cast("timestamp_ntz")
        if isinstance(data_type, DateType)
        else col(col_name)
    )
    return parse_timestamp(value.cast("string"))
