"""Helpers for parsing and normalizing scalar values."""

import math
import re
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from fractions import Fraction

LOCAL_UTC_OFFSET = timedelta(hours=5, minutes=30)
# Exclude the separators U+001C to U+001F, which Python treats as whitespace but Unicode does not.
WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def first(items):
    return next(iter(items), None)


def midnight(day):
    return datetime.combine(day, time())


def local_day(utc_ts):
    return (utc_ts + LOCAL_UTC_OFFSET).date()


def trim(value):
    return None if value is None else value.strip(WHITESPACE_CHARS)


def normalize_text(value):
    return " ".join(re.findall(f"[^{WHITESPACE_CHARS}]+", (value or "").lower()))


def words(value):
    return re.findall("[a-z0-9]+", (value or "").lower())


def compact(value):
    return "".join(words(value))


def contains_sublist(items, sublist):
    return any(
        items[i : i + len(sublist)] == sublist
        for i in range(len(items) - len(sublist) + 1)
    )


def text(cell):
    if cell is None:
        return None
    if cell.num is not None:
        return format(Decimal(repr(cell.num + 0.0)).normalize(), "f")
    if cell.ts is not None:
        return cell.ts.isoformat(" ", "seconds")
    return trim(cell.txt)


def parse_number(value):
    if value and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value
    ):
        return float(value) if math.isfinite(float(value)) else None
    return None


def number(cell):
    return (
        cell.num
        if cell is not None and cell.num is not None
        else parse_number(text(cell))
    )


def parse_lenient_number(cell):
    value = number(cell)
    return (
        value
        if value is not None
        else parse_number(trim((text(cell) or "").replace(",", "").rstrip("%")))
    )


def parse_datetime_parts(value):
    time_pattern = r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?"
    date_patterns = (
        r"([0-9]{4})-([0-9]{2})-([0-9]{2})",
        r"([0-9]{1,2})[-./]([0-9]{1,2})[-./]([0-9]{4}|[0-9]{2})",
    )
    return first(
        match.groups("0")
        for pattern in date_patterns
        if (match := re.fullmatch(pattern + time_pattern, value or ""))
    )


def try_build_datetime(*parts):
    try:
        return datetime(*map(int, parts))
    except ValueError:
        return None


def parse_datetime(value, month_first=False):
    if not (parts := parse_datetime_parts(value)):
        return None
    a, b, c, *time_parts = parts
    if len(a) == 4:
        return try_build_datetime(a, b, c, *time_parts)
    year = c if len(c) == 4 else "20" + c
    month, day = (a, b) if month_first else (b, a)
    return try_build_datetime(year, month, day, *time_parts) or try_build_datetime(
        year, day, month, *time_parts
    )


def moment(cell, month_first=False):
    return cell and (cell.ts or parse_datetime(text(cell), month_first))


def parse_cell_date(cell, month_first=False):
    value = moment(cell, month_first)
    return value and value.date()


def parse_strict_date(value):
    match = re.fullmatch("([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", value or "")
    parsed = match and try_build_datetime(*reversed(match.groups()))
    return parsed and parsed.date()


def parse_lenient_clock(cell):
    value = (text(cell) or "").rstrip(".")
    for separator in ".:":
        parts = value.split(separator)[:2]
        if all(re.fullmatch("[0-9]+", part) for part in parts):
            return (int(parts[0]) * 60 + int((parts + ["0"])[1])) % 1440 * 60
    return None


def parse_strict_clock(cell):
    value = text(cell) or ""
    if cell is not None and cell.num is not None:
        hours, fraction = divmod(exact(cell.num), 1)
        minutes, seconds = round(fraction * 100), 0
    elif match := re.fullmatch("([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?", value):
        hours, minutes, seconds = map(int, match.groups("0"))
    elif match := re.fullmatch(r"([0-9]{1,2})(?:\.([0-9]+))?", value):
        hours = int(match[1])
        minutes = int(((match[2] or "") + "00")[:2])
        seconds = 0
    else:
        return None
    return (
        hours * 3600 + minutes * 60 + seconds
        if 0 <= hours <= 23 and minutes <= 59 and seconds <= 59
        else None
    )


def shift_start(day: date, shift: str) -> datetime:
    return midnight(day) + timedelta(hours={"A": 7, "B": 15, "C": -1}[shift])


def exact(value):
    return Fraction(repr(value))


def exact_mean(values, decimal_places=None):
    if not values:
        return None
    mean = sum(map(exact, values)) / len(values)
    return float(mean if decimal_places is None else round(mean, decimal_places))


def nullify_non_positive(values: dict) -> dict:
    return {
        name: value if value is not None and value > 0 else None
        for name, value in values.items()
    }


def has_any_value(values: dict) -> bool:
    return any(value is not None for value in values.values())
