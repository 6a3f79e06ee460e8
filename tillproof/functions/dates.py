"""Date key and time helpers. All times are wall-clock, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    make_dt_interval,
    sequence,
    timestamp_add,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from tillproof.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Anchor with \z because $ would accept a trailing newline.
_VALID_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + dayofmonth(day)


def month_key(key: ColumnOrName) -> Column:
    """Truncate a yyyyMMdd key to yyyyMM without validating the date."""
    return (as_column(key) / 100).cast("int")


def key_date(key: ColumnOrName) -> Column:
    """Parse an eight-digit yyyyMMdd key as a date. Invalid keys return null, with no rollover."""
    key = as_column(key)
    year = (key / 10_000).cast("int")
    month = month_key(key) % 100
    day = key % 100
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(key.between(10_000_000, 99_999_999), midnight.cast("date"))


def weekday_no(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return weekday(day) + 1


def days_between(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return an array of dates from ``first`` to ``last`` inclusive, or null if reversed."""
    return when(as_column(first) <= as_column(last), sequence(first, last))


def hours(num_hours: int) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return make_dt_interval(hours=lit(num_hours))


def second_of_day(time_text: ColumnOrName) -> Column:
    """Parse a strict HH:mm:ss string as seconds since midnight, returning null if invalid."""
    text = as_column(time_text)
    hour, minute, second = (text.substr(start, 2).cast("int") for start in (1, 4, 7))
    return when(
        text.rlike(_VALID_TIME_PATTERN), hour * SECONDS_PER_HOUR + minute * 60 + second
    )


def timestamp_at_second(day: ColumnOrName, offset_seconds: ColumnOrName) -> Column:
    """Return the wall-clock timestamp ``offset_seconds`` after midnight on ``day``."""
    return timestamp_add("SECOND", offset_seconds, as_column(day).cast("timestamp_ntz"))
