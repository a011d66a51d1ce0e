"""Parse manually entered times of day into seconds since midnight.

The laboratories use different conventions: ``1.4`` means 01:04 on hot-metal sheets and 01:40 on strength sheets.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    expr,
    floor,
    lit,
    regexp_extract,
    regexp_extract_all,
    rpad,
    translate,
    try_element_at,
    when,
)

from hearthline.functions.numbers import extract_number

SECONDS_PER_DAY = 86_400

_LENIENT_TIME_PATTERN = r"(?s)^(\d+)(?:([.:])(\d+)(?:\2.*)?)?\.*\z"
_COLON_TIME_PATTERN = r"^(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?\z"
_DECIMAL_TIME_PATTERN = r"^(\d{1,2})(?:\.(\d+))?\z"
# Matches H:MM or H.MM, with optional seconds, anywhere in free text.
_TIME_IN_TEXT_PATTERN = r"(?<!\d)([01]?\d|2[0-3])[:.]([0-5]\d)(?::([0-5]\d))?"


def parse_lenient_time(text: Column) -> Column:
    """Parse ``H``, ``H.M`` or ``H:M``, ignoring further components. Minutes carry into hours and hours wrap at 24."""
    hours, minutes = (
        regexp_extract(text, _LENIENT_TIME_PATTERN, group).try_cast("decimal(38,0)")
        for group in (1, 3)
    )
    total_minutes = (hours % 24).cast("int") * 60 + coalesce(
        (minutes % 1440).cast("int"), lit(0)
    )
    return total_minutes % 1440 * 60


def parse_strict_time(text: Column, number: Column) -> Column:
    """Parse ``H:M[:S]``, or ``H.F`` with the fraction as two-digit minutes. Return null if a component is out of range.

    ``number`` is the value of a numeric cell, whose fraction is rounded. A fraction in text is padded or truncated.
    """
    decimal_value = when(
        (number >= 0) & (number < 24), number.try_cast("decimal(22,20)")
    )
    from_number = _to_seconds_of_day(
        floor(decimal_value), bround(decimal_value % 1 * 100)
    )
    from_colon_format = _to_seconds_of_day(
        *(extract_number(text, _COLON_TIME_PATTERN, group) for group in (1, 2, 3))
    )
    minutes = rpad(regexp_extract(text, _DECIMAL_TIME_PATTERN, 2), 2, "0").try_cast(
        "int"
    )
    from_text = coalesce(
        from_colon_format,
        _to_seconds_of_day(extract_number(text, _DECIMAL_TIME_PATTERN, 1), minutes),
    )
    return when(number.isNotNull(), from_number).otherwise(from_text)


def extract_last_time(text: Column) -> Column:
    """Extract the last time of day from free text, e.g. 14:20 from ``13.20 to 14.20``."""
    last_match = try_element_at(
        regexp_extract_all(text, lit(_TIME_IN_TEXT_PATTERN), 0), lit(-1)
    )
    epoch_day_ts = concat(lit("1970-01-01 "), translate(last_match, ".", ":")).try_cast(
        "timestamp_ntz"
    )
    return (epoch_day_ts - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("int")


def day_fraction_to_seconds(number: Column) -> Column:
    """Convert an unformatted spreadsheet time, a fraction of a day in [0, 1), to the nearest second."""
    fraction = when((number >= 0) & (number < 1), number.try_cast("decimal(22,20)"))
    return bround(fraction * SECONDS_PER_DAY).cast("int") % SECONDS_PER_DAY


def _to_seconds_of_day(
    hours: Column, minutes: Column, seconds: Column | None = None
) -> Column:
    seconds = lit(0) if seconds is None else coalesce(seconds, lit(0))
    is_valid = (hours <= 23) & (minutes <= 59) & (seconds <= 59)
    return when(is_valid, (hours * 3600 + minutes * 60 + seconds).cast("int"))
