"""Date and time expressions. All use UTC regardless of the session time zone.

A slot is a fixed-length, epoch-aligned time bucket with an inclusive start and an exclusive end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.columns import ColumnOrName, as_column
from curbflow.settings import DAY, HOUR

MICROS_PER_SECOND = 1_000_000

_WHITESPACE = " \t\n\r\v\f"
_FULL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?(?:\.\d*)?"
_PARTIAL_TIMESTAMP_PATTERN = r"^\d{4}(?:-\d\d?(?:-\d\d?(?:[ T]\d\d?(?::\d\d?)?)?)?)?\z"
_DEFAULT_TIMESTAMP_SUFFIX = "-01-01 00:00:00Z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a producer timestamp in ``yyyy-MM-dd HH:mm:ss`` format or a variant of it; return null if malformed.

    Missing trailing fields and a missing time zone are filled in before the cast, so the result depends neither on
    the session time zone nor, for time-only input, on the current date. In a UTC session, unpadded strings that
    start with a date take a fast path straight to the cast, which halves the per-row cost.
    """
    text = as_column(text)
    can_cast_directly = (F.substring(text, 5, 1) == "-") & F.substring(
        text, -1, 1
    ).between("0", "9")
    trimmed = F.btrim(text, F.lit(_WHITESPACE))
    missing_parts = F.substr(
        F.lit(_DEFAULT_TIMESTAMP_SUFFIX),
        1 + 3 * F.regexp_count(trimmed, F.lit("[-T :]")),
    )
    return (
        F.when(F.current_timezone().isin("UTC", "Etc/UTC") & can_cast_directly, text)
        .when(
            trimmed.rlike(_FULL_TIMESTAMP_PATTERN + r"\z"),
            F.concat(trimmed, F.lit("Z")),
        )
        .when(trimmed.rlike(_FULL_TIMESTAMP_PATTERN + " ?[A-Z+-]"), trimmed)
        .when(
            trimmed.rlike(_PARTIAL_TIMESTAMP_PATTERN), F.concat(trimmed, missing_parts)
        )
        .try_cast("timestamp")
    )


def slot_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the slot containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def slot_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the inclusive start of the slot containing ``timestamp``."""
    return F.timestamp_seconds(slot_number(timestamp, seconds) * seconds)


def slot_end(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the exclusive end of the slot containing ``timestamp``."""
    return F.timestamp_seconds((slot_number(timestamp, seconds) + 1) * seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(slot_number(timestamp, HOUR), 24).cast("int")


def utc_weekday(timestamp: ColumnOrName) -> Column:
    """Return the UTC weekday of a timestamp, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp. Interval arithmetic would use calendar days in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
