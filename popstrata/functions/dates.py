"""Date parsing and UTC calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    struct,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(col_name: str) -> Column:
    """Parse a string column as a date; return null unless it is a valid date in exact ``yyyy-MM-dd`` format."""
    text = col(col_name)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_iso_year(col_name: str) -> Column:
    """Return the year of the date parsed by `parse_iso_date`."""
    return year(parse_iso_date(col_name))


def years_between(start_col: str, end_col: str) -> Column:
    """Return the number of completed years between two dates, as when calculating an age."""

    def month_day(col_name: str) -> Column:
        return struct(month(col_name).alias("month"), dayofmonth(col_name).alias("day"))

    return (
        year(end_col)
        - year(start_col)
        - (month_day(end_col) < month_day(start_col)).cast("int")
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds between two timestamps, unaffected by daylight saving time."""
    return unix_micros(end) - unix_micros(start)
