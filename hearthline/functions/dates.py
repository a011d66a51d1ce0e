"""Date parsing, plant time zone conversion and financial year helpers.

Sheets store plant-local wall-clock times (``timestamp_ntz``) and databases store instants (``timestamp``).
Conversions use the time zone in the plant settings, so results do not depend on the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    concat_ws,
    convert_timezone,
    datediff,
    expr,
    find_in_set,
    format_string,
    lit,
    lpad,
    minute,
    regexp_extract,
    regexp_replace,
    second,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from hearthline.settings import plant_settings

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_DATE_PARTS_PATTERN = r"^(\d{1,2})[-./](\d{1,2})[-./]"
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d|\d{1,2}[-./]\d{1,2}[-./](\d{4}|\d\d))( \d{1,2}:\d\d(:\d\d)?)?\z"
)
_NO_YEAR_ZERO_PATTERN = "^(?!.*0000)"

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _get_epoch_and_timezone() -> tuple[Column, str | None]:
    """Return the epoch and the time zone to convert, if any. A fixed offset just shifts the epoch, which is faster."""
    timezone = plant_settings().zone
    if re.fullmatch(r"[+-]\d\d:\d\d", timezone):
        return expr(f"{_EPOCH} + INTERVAL '{timezone}' HOUR TO MINUTE"), None
    return expr(_EPOCH), timezone


def to_instant(local_ts: Column | str) -> Column:
    """Convert a plant-local timestamp to an instant. A date is treated as local midnight."""
    (epoch, timezone), local_ts = _get_epoch_and_timezone(), _to_column(local_ts).cast(
        "timestamp_ntz"
    )
    elapsed = (
        convert_timezone(lit(timezone), lit("UTC"), local_ts) if timezone else local_ts
    ) - epoch
    return timestamp_seconds(elapsed.cast("decimal(18,6)"))


def to_local(instant: Column | str) -> Column:
    """Convert an instant to a plant-local timestamp."""
    epoch, timezone = _get_epoch_and_timezone()
    naive_ts = epoch + expr("INTERVAL '0.000001' SECOND") * unix_micros(instant)
    return (
        convert_timezone(lit("UTC"), lit(timezone), naive_ts) if timezone else naive_ts
    )


def local_day(instant: Column | str) -> Column:
    """Return the plant-local date of an instant."""
    return to_local(instant).cast("date")


def local_hour_start(instant: Column | str) -> Column:
    """Truncate an instant to the start of its local hour, which falls on the half hour in UTC."""
    local_ts = to_local(instant)
    return timestamp_seconds(
        unix_seconds(instant) - minute(local_ts) * 60 - second(local_ts)
    )


def timestamp_at_seconds(day: Column | str, seconds: Column) -> Column:
    """Return the local timestamp at an offset of ``seconds`` from midnight on ``day``. The offset may be negative."""
    return _to_column(day).cast("timestamp_ntz") + expr("INTERVAL 1 SECOND") * seconds


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    """Add ``hours`` of elapsed time to an instant."""
    return timestamp_micros(unix_micros(instant) + lit(hours) * 3_600_000_000)


def parse_timestamp(text: Column, month_first: bool = False) -> Column:
    """Parse a local timestamp from trimmed text such as ``2026-03-27``, ``27.3.26`` or ``27/03/2026 7:05:30``.

    Day and month are swapped only if the preferred order does not produce a valid date.
    """
    with_full_year = regexp_replace(
        text, _DATE_PARTS_PATTERN + r"(\d\d)(?!\d)", "$1-$2-20$3"
    )
    templates = ("$3-$1-$2", "$3-$2-$1") if month_first else ("$3-$2-$1", "$3-$1-$2")
    candidates = [
        regexp_replace(with_full_year, _DATE_PARTS_PATTERN + r"(\d{4})", template)
        for template in templates
    ]
    return when(
        text.rlike(_NO_YEAR_ZERO_PATTERN + TIMESTAMP_PATTERN),
        coalesce(*(candidate.try_cast("timestamp_ntz") for candidate in candidates)),
    )


def parse_strict_date(text: Column) -> Column:
    """Parse a date from trimmed text, accepting only the day-first, hyphenated format ``d-m-yyyy``."""
    pattern = r"^(\d{1,2})-(\d{1,2})-(\d{4})\z"
    return when(
        text.rlike(_NO_YEAR_ZERO_PATTERN + pattern),
        regexp_replace(text, pattern, "$3-$2-$1").try_cast("date"),
    )


def parse_sheet_month(compact_name: Column | str) -> Column:
    """Parse a compact sheet name such as ``mar26`` or ``sept2026`` into the first day of that month."""
    pattern = rf"^({'|'.join(_MONTHS)})[a-z]*((?!0000)\d{{4}}|\d\d)\z"
    month = find_in_set(
        regexp_extract(compact_name, pattern, 1), lit(",".join(_MONTHS))
    )
    year = lpad(regexp_extract(compact_name, pattern, 2), 4, "20")
    return concat_ws("-", year, month, lit(1)).try_cast("date")


def parse_sheet_day(sheet_name: Column, end_date: Column) -> Column:
    """Resolve a ``dd.mm`` sheet name to a date in the 365 days up to and including ``end_date``."""
    month_and_day = concat(
        lit("-"), substring(sheet_name, 4, 2), lit("-"), substring(sheet_name, 1, 2)
    )
    candidates = [
        concat(F.year(end_date) - years_back, month_and_day).try_cast("date")
        for years_back in (0, 1)
    ]
    dates_in_range = [
        when(datediff(end_date, day).between(0, 364), day) for day in candidates
    ]
    return when(sheet_name.rlike(r"^\d\d\.\d\d\z"), coalesce(*dates_in_range))


def financial_year(day: Column | str) -> Column:
    """Return the start year of the April-to-March financial year that contains ``day``."""
    return F.year(add_months(day, -3))


def financial_year_label(day: Column | str) -> Column:
    """Return the financial year as a label such as ``2026-27``."""
    start_year = financial_year(day)
    return format_string("%d-%02d", start_year, (start_year + 1) % 100)
