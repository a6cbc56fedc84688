"""Timezone-naive timestamp expressions.

All helpers use ``timestamp_ntz`` and avoid functions that depend on the session
time zone, so daylight saving transitions never shift or invalidate a value.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    substring,
    try_make_timestamp_ntz,
    when,
)

from callweave.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

DateLike = str | date

_TIMESTAMP_PATTERN = (
    r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def timestamp_literal(value: DateLike) -> Column:
    """Convert a date or timestamp to a ``timestamp_ntz`` literal; the time defaults to midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def parse_text_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``; return null unless the string is a valid timestamp in exactly that format."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def text_time_before(text: ColumnOrName, upper_bound: DateLike) -> Column:
    """Check whether a string is a valid timestamp before ``upper_bound``.

    Valid timestamps sort lexicographically, and the string comparison can be pushed down to the scan.
    """
    return (as_column(text) < timestamp_literal(upper_bound).cast("string")) & (
        parse_text_time(text) < timestamp_literal(upper_bound)
    )


def parse_call_time(call_time: ColumnOrName) -> Column:
    """Parse a ``yyyyMMddHHmmss`` integer; return null unless it has 14 digits and is a valid timestamp."""
    call_time = as_column(call_time)
    year, *rest = (
        call_function("div", call_time, lit(10**digits)) for digits in (10, 8, 6, 4, 2)
    )
    second = call_time % 100
    # Spark would roll second 60 over to the next minute.
    is_well_formed = call_time.between(10**13, 10**14 - 1) & (second < 60)
    return when(
        is_well_formed,
        try_make_timestamp_ntz(year, *(field % 100 for field in rest), second),
    )


def as_call_time(value: DateLike) -> int:
    """Convert a date or timestamp to a ``yyyyMMddHHmmss`` integer."""
    return int(datetime.fromisoformat(str(value)).strftime("%Y%m%d%H%M%S"))


def valid_call_time(call_time: ColumnOrName) -> Column:
    """Return the call time unchanged if valid, otherwise null. Valid call times can be sorted numerically."""
    return when(parse_call_time(call_time).isNotNull(), as_column(call_time))


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp with no fractional seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return as_column(timestamp).cast("string")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's month as ``yyyy-MM``."""
    return substring(format_time(timestamp), 1, 7)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, ignoring time zones."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since 1970-01-01 00:00:00, ignoring time zones."""
    return seconds_between(timestamp_literal("1970-01-01"), timestamp)
