"""Expressions over UTC values stored as ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    concat,
    concat_ws,
    expr,
    lit,
    lpad,
    make_dt_interval,
    regexp_replace,
    rpad,
    split,
    transform,
    trunc,
    when,
)

LATE_AFTER_HOURS = 48

# Captures year, month, day, hour, minute, second, fraction and offset, with or without separators.
# Digit-only strings are treated as numbers and rejected.
_ISO_8601 = (
    r"\A(?!\d+\z)(\d{4})-?(\d\d)-?(\d\d)(?:[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(?:Z|([+-](?:[01]\d|2[0-3]))(?::?([0-5]\d))?)?\z"
)


def epoch() -> Column:
    """Return the Unix epoch, which publishers also send as a placeholder for an unknown date."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_utc(text: Column) -> Column:
    """Parse ISO 8601 text to UTC, assuming UTC if it has no offset. Invalid input returns null."""

    def build_utc_timestamp(parts: Column) -> Column:
        day, hours, minutes, seconds, fraction, offset = (
            parts[index] for index in range(6)
        )
        time = concat_ws(
            ":", *(lpad(part, 2, "0") for part in (hours, minutes, seconds))
        )
        local_timestamp = concat(day, lit(" "), time, fraction).try_cast(
            "timestamp_ntz"
        )
        signed_hhmm = rpad(offset, 5, "0").cast("int")
        return local_timestamp - make_dt_interval(
            hours=(signed_hhmm / 100).cast("int"), mins=signed_hhmm % 100
        )

    parts = split(regexp_replace(text, _ISO_8601, "$1-$2-$3/$4/$5/$6/.$7\\0/$8$9"), "/")
    return when(text.rlike(_ISO_8601), transform(array(parts), build_utc_timestamp)[0])


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its calendar month."""
    return trunc(timestamp.cast("date"), "month").cast("timestamp_ntz")


def shift_months(month: Column, months: Column | int) -> Column:
    """Add ``months`` months to a month-start timestamp."""
    return add_months(month.cast("date"), months).cast("timestamp_ntz")


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return trunc(timestamp.cast("date"), "week")


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours, at microsecond precision."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600


def is_late(pulled_at: Column, published_at: Column) -> Column:
    """Check whether a record arrived more than ``LATE_AFTER_HOURS`` after publication."""
    return pulled_at - published_at > make_dt_interval(hours=lit(LATE_AFTER_HOURS))
