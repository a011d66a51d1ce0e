"""Text normalization for building join keys from inconsistently entered labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    collect_set,
    concat,
    contains,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    trim,
    upper,
    when,
)

# All characters with the Unicode White_Space property; equivalent to the regex (?U)\s.
WHITE_SPACE = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def trimmed(text: Column | str) -> Column:
    """Trim all Unicode whitespace; the built-in ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text and return null if the result is empty."""
    return nullif(trimmed(text), lit(""))


def code_key(text: Column | str) -> Column:
    """Normalize a material code for comparison by trimming and lowercasing it."""
    return lower(trimmed(text))


def spaces_key(text: Column | str) -> Column:
    """Lowercase and trim the text, collapsing consecutive whitespace into a single space."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def words_key(text: Column | str) -> Column:
    """Lowercase the text and join its alphanumeric (a-z, 0-9) tokens with single spaces."""
    return trim(regexp_replace(lower(text), "[^a-z0-9]+", " "))


def compact_key(text: Column | str) -> Column:
    """Lowercase the text and keep only a-z and 0-9, so that ``% Fe(T)`` matches ``fet``."""
    return regexp_replace(lower(text), "[^a-z0-9]+", "")


def snake_key(text: Column | str) -> Column:
    """Trim and uppercase the text, replacing each ASCII space with an underscore."""
    return replace(upper(trimmed(text)), lit(" "), lit("_"))


def contains_phrase(words: Column | str, phrase: Column | str) -> Column:
    """Return whether ``words`` contains ``phrase`` on word boundaries. Both must be in :func:`words_key` form."""
    space = lit(" ")
    return contains(concat(space, words, space), concat(space, phrase, space))


def normalize_identifier(text: Column) -> Column:
    """Return a manually entered cast or sample ID, or null if it is empty or a null placeholder such as ``nan``."""
    return when(~lower(text).isin("", "nan", "nat", "none"), text)


def concat_sorted_distinct(value: Column | str, separator: str) -> Column:
    """Aggregate function: concatenate the sorted distinct non-null values, or return an empty string if there are none."""
    return array_join(sort_array(collect_set(value)), separator)
