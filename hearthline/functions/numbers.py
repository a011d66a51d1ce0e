"""Numeric parsing, sign rules, and sums that are independent of row order."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    bround,
    coalesce,
    count,
    exists,
    expr,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    rlike,
    try_divide,
    try_sum,
    when,
)

from hearthline.functions.text import trimmed

# A plain cast would also accept NaN, inf, 1d and 12F.
_DECIMAL_PATTERN = (
    r"(?U)^\s*+[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"
)

_DECIMAL_SUM_TYPE = "decimal(38,22)"
_DECIMAL_TERM_TYPE = "decimal(37,22)"
_DECIMAL_MAGNITUDE_RANGE = (1e-12, 1e12)


def parse_number(text: Column | str) -> Column:
    """Parse the entire text as a finite decimal number, ignoring surrounding whitespace."""
    value = trimmed(text).try_cast("double")
    return when(
        rlike(text, lit(_DECIMAL_PATTERN)), when(F.abs(value) < float("inf"), value)
    )


def parse_lenient_number(text: Column | str) -> Column:
    """Like :func:`parse_number`, but strip commas and trailing percent signs first: ``1,234.5%`` becomes 1234.5."""
    return parse_number(regexp_replace(trimmed(text), r"[,%]++\z|,", ""))


def extract_number(text: Column, pattern: str, group: int) -> Column:
    """Extract a regex group as an integer, or null. Empty matches are nulled first, as a failed cast throws internally."""
    return nullif(regexp_extract(text, pattern, group), lit("")).try_cast("int")


def exact_sum(value: Column) -> Column:
    """Aggregate function: sum using decimal arithmetic, so that 0.1 + 0.2 - 0.3 is 0 rather than slightly positive."""
    return coalesce(_decimal_sum(value).cast("double"), F.sum(value))


def exact_mean(value: Column, places: int | None = None) -> Column:
    """Aggregate function: average using decimal arithmetic, rounding half to even if ``places`` is given."""
    means = [
        try_divide(_decimal_sum(value), count(value)),
        try_divide(F.sum(value), count(value)),
    ]
    if places is not None:
        means = [bround(mean, places) for mean in means]
    return coalesce(*(mean.cast("double") for mean in means))


def is_short(value: Column) -> Column:
    """Return whether a number has at most nine integer and three fractional digits, so a decimal cast is lossless."""
    return (F.abs(value) < 1e9) & (rint(value * 1000) / 1000 == value)


def _decimal_sum(value: Column) -> Column:
    """Sum as decimals. Return null if the group's magnitudes do not fit, so callers can fall back to floating point."""
    return when(
        F.max(F.abs(value)).between(*_DECIMAL_MAGNITUDE_RANGE),
        try_sum(value.try_cast(_DECIMAL_SUM_TYPE)),
    )


def exact_array_sum(values: Column) -> Column:
    """Sum the elements of an array, like :func:`exact_sum`."""
    # Cancellation requires mixed signs, so the common non-negative case skips decimal arithmetic.
    return _array_sum(values, array_min(values) < 0)


def strict_exact_array_sum(values: Column) -> Column:
    """Like :func:`exact_array_sum`, but bit-identical to :func:`exact_sum`. Whole numbers skip decimal arithmetic."""
    max_abs = greatest(array_max(values), -array_min(values))
    return _array_sum(
        values,
        exists(values, lambda x: x % 1 != 0)
        & max_abs.between(*_DECIMAL_MAGNITUDE_RANGE),
    )


def _array_sum(values: Column, use_decimal: Column) -> Column:
    decimal_sum = aggregate(
        values,
        lit(0).cast(_DECIMAL_TERM_TYPE),
        lambda acc, x: (acc + x.try_cast(_DECIMAL_TERM_TYPE)).try_cast(
            _DECIMAL_TERM_TYPE
        ),
    )
    float_sum = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return coalesce(when(use_decimal, decimal_sum.cast("double")), float_sum)


def nullify_non_positive(columns: Iterable[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces zero and negative values with null."""
    return {name: expr(f"CASE WHEN `{name}` > 0 THEN `{name}` END") for name in columns}


def row_total(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the columns, treating nulls as 0."""
    return expr(" + ".join(f"coalesce(`{name}`, 0D)" for name in columns))
