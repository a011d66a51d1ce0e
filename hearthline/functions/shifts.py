"""Column expressions for the shift calendar.

A working day starts with night shift C at 23:00 on the previous calendar day, followed by shifts A and B.
A shift is represented by its start hour, relative to midnight on the working day's date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, substring, try_element_at, upper, when

from hearthline.functions.dates import timestamp_at_seconds, local_day, add_hours
from hearthline.functions.numbers import extract_number

SHIFT_START_HOURS = {"A": 7, "B": 15, "C": -1}
HALF_SHIFT_HOURS = 4
# Local hours at which a half-shift starts.
ANCHOR_HOURS = (3, 7, 11, 15, 19, 23)


def shift_hour(text: Column) -> Column:
    """Map the first character of trimmed text to a shift start hour, case-insensitively."""
    map_entries = ", ".join(
        f"'{letter}', {hour}" for letter, hour in SHIFT_START_HOURS.items()
    )
    return try_element_at(expr(f"map({map_entries})"), upper(substring(text, 1, 1)))


def shift_letter(start_hour: Column | str) -> Column:
    """Map a start hour to its shift letter; the inverse of :func:`shift_hour`."""
    map_entries = ", ".join(
        f"{hour}, '{letter}'" for letter, hour in SHIFT_START_HOURS.items()
    )
    return try_element_at(expr(f"map({map_entries})"), start_hour)


def parse_shift_slot(text: Column) -> Column:
    """Parse the half-shift number (1 or 2) from trimmed text such as ``A-1``, ``b/2`` or ``C 1``; null if absent."""
    return extract_number(text, r"(?U)^[ABCabc]\s*+[-_/]?\s*+([12])", 1)


def shift_start(day: Column | str, start_hour: Column) -> Column:
    """Return the local start timestamp of a shift on the given working day."""
    return timestamp_at_seconds(day, start_hour * 3600)


def half_shift_start(day: Column | str, start_hour: Column, slot: Column) -> Column:
    """Return the local start timestamp (the anchor) of a shift's first or second half."""
    return shift_start(day, start_hour + (slot - 1) * HALF_SHIFT_HOURS)


def working_day(shift_instant: Column | str) -> Column:
    """Return the date a shift is reported under. Times from 23:00 belong to the next day."""
    return local_day(add_hours(shift_instant, -SHIFT_START_HOURS["C"]))


def anchor_violation_reason(local_ts: Column) -> Column:
    """Return the reason a local timestamp is not a valid half-shift anchor, or null if it is valid."""
    is_on_the_hour = local_ts == shift_start(local_ts.cast("date"), F.hour(local_ts))
    return (
        when(local_ts.isNull(), "no_time")
        .when(~F.hour(local_ts).isin(*ANCHOR_HOURS), "wrong_hour")
        .when(~is_on_the_hour, "not_on_hour")
    )
