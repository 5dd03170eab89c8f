"""Column expressions for dates and timezone-naive timestamps.

Logged timestamps have no time zone. Spark's `timestampdiff`, `date_trunc` and `date_format` convert such values through
the session time zone, which shifts timestamps that fall in a daylight-saving gap. These functions use integer epoch
seconds instead, so results do not depend on the Spark configuration.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitloom.functions.text import matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Log formats: yyyy-MM-dd and H:mm:ss. The casts below reject out-of-range dates and times.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_CLOCK_PATTERN = r"\d\d?:\d\d:\d\d"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(matches(text, _DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Strictly parse a yyyy-MM-dd H:mm:ss or yyyy-MM-dd HH:mm:ss timestamp, returning null if it is invalid."""
    return F.when(
        matches(text, f"{_DATE_PATTERN} {_CLOCK_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def to_seconds(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to integer epoch seconds."""
    return (timestamp - F.expr(_EPOCH)).cast("bigint")


def from_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timezone-naive timestamp."""
    return F.expr(_EPOCH) + epoch_seconds.cast("interval second")


def day_start_seconds(day: dt.date) -> int:
    """Return the start of `day` in epoch seconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY


def floor_to(epoch_seconds: Column, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of `interval_seconds`."""
    return epoch_seconds - F.pmod(epoch_seconds, interval_seconds)


def day_of(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))


def hour_key(epoch_seconds: Column) -> Column:
    """Format epoch seconds as a yyyy-MM-dd_HH hour key."""
    return F.translate(
        F.substring(from_seconds(epoch_seconds).cast("string"), 1, 13), " ", "_"
    )
