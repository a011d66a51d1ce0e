"""Normalize inconsistently formatted size headers to canonical sieve classes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    translate,
    upper,
    when,
)

# Sieve apertures, in millimetres, for which the retained or passing fraction is stored.
RETAINED_SIZES = (100, 90, 80, 70, 60, 50, 40, 30, 25, 20, 16, 12, 10, 8, 6, 5)
PASSING_SIZES = (10, 6, 5)
SIEVE_CLASSES = (
    *(f"plus_{size}mm" for size in RETAINED_SIZES),
    *(f"minus_{size}mm" for size in PASSING_SIZES),
)

# Unicode hyphens, dashes and the minus sign.
_DASHES = "".join(map(chr, [*range(0x2010, 0x2015), 0x2212]))
_IGNORED_CHARS = "%()_"
_SIZE_PATTERN = r"\s*0*([0-9]+)\s*(?:MM)?\b"


def parse_sieve_class(header: Column | str) -> Column:
    """Parse a size header into a sieve class, or null for mesh and unsupported sizes.

    For example, ``% (+10 MM)`` becomes ``plus_10mm`` and ``Below 05`` becomes ``minus_5mm``.
    """
    text = translate(
        upper(header),
        _DASHES + _IGNORED_CHARS,
        "-" * len(_DASHES) + " " * len(_IGNORED_CHARS),
    )

    def extract_class(prefix: str, sign_pattern: str) -> Column:
        size = nullif(
            regexp_extract(text, f"(?U)(?:{sign_pattern}){_SIZE_PATTERN}", 1), lit("")
        )
        return concat(lit(prefix), size, lit("mm"))

    sieve_class = coalesce(
        extract_class("plus_", r"\+|PLUS"), extract_class("minus_", "-|MINUS|BELOW|<")
    )
    return when(~text.contains("MESH") & sieve_class.isin(*SIEVE_CLASSES), sieve_class)
