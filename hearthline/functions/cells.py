"""Typed accessors for the cell table, where each row stores its value in ``txt``, ``num`` or ``ts``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from hearthline.functions.dates import parse_timestamp, parse_strict_date
from hearthline.functions.numbers import parse_lenient_number, parse_number
from hearthline.functions.text import trimmed

# Enough optional digits to format any double without scientific notation.
_PLAIN_NUMBER_FORMAT = "0." + "#" * 340


def cell_text() -> Column:
    """Return the cell as a string: trimmed text, the shortest plain number (``7``, ``1.4``), or ``yyyy-MM-dd HH:mm:ss``."""
    return coalesce(
        trimmed("txt"),
        expr(f"format_number(num + 0D, '{_PLAIN_NUMBER_FORMAT}')"),
        expr("substring(CAST(ts AS string), 1, 19)"),
    )


def is_non_blank() -> Column:
    """Return whether the cell contains anything other than whitespace."""
    return expr("num IS NOT NULL OR ts IS NOT NULL") | coalesce(
        trimmed("txt") != "", lit(False)
    )


def cell_number() -> Column:
    """Return the cell's numeric value, falling back to parsing its entire text as a number."""
    return coalesce("num", parse_number("txt"))


def cell_lenient_number() -> Column:
    """Like :func:`cell_number`, but also accept thousands separators and trailing percent signs."""
    return coalesce("num", parse_lenient_number("txt"))


def cell_timestamp(month_first: bool = False) -> Column:
    """Return the cell's local timestamp, falling back to parsing its text as a valid date with an optional time."""
    return coalesce("ts", parse_timestamp(trimmed("txt"), month_first))


def cell_date(month_first: bool = False) -> Column:
    """Return the date part of :func:`cell_timestamp`."""
    return cell_timestamp(month_first).cast("date")


def cell_strict_date() -> Column:
    """Return the date of the cell's timestamp, falling back to parsing its text strictly as ``d-m-yyyy``."""
    return coalesce(expr("CAST(ts AS date)"), parse_strict_date(trimmed("txt")))
