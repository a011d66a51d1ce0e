"""Detect each table's header row and map fields to columns.

A table's layout is a single row: the selected sheet plus ``header``, an array of ``(col_no, text, key)`` with one
entry per non-blank header cell, left to right. The size of these arrays is bounded by the sheet width.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    col,
    collect_list,
    explode_outer,
    expr,
    sort_array,
    struct,
    transform,
)

from hearthline.functions.text import compact_key
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.sheets import TABLE_KEY, CellSelector, select_cells_for_specs

# Dimension and identifier fields. All other fields are measures.
KEY_FIELDS = (
    "date",
    "shift",
    "status",
    "plant",
    "clock",
    "event_time",
    "cast_no",
    "lab_sample_id",
)


def select_header_cells(specs: Iterable[Row], rows_below: int = 0) -> CellSelector:
    """Return a selector covering at least the specs' fixed header rows and the next ``rows_below`` rows."""
    specs_by_row = defaultdict(list)
    for spec in specs:
        specs_by_row[spec.header_row].append(spec)
    selectors = [
        select_cells_for_specs(
            specs_by_row[row], f"row_no BETWEEN {row} AND {row + rows_below}"
        )
        for row in specs_by_row
    ]
    return reduce(or_, selectors, frozenset())


def header_at(
    row_no: Column, key_func: Callable[[Column], Column] = compact_key
) -> Column:
    """Build a header array from one row of ``top_cells``, without restricting it to the spec's column range."""
    return transform(
        F.filter("top_cells", lambda cell: cell["row_no"] == row_no),
        lambda cell: struct(
            cell["col_no"].alias("col_no"),
            cell["text"].alias("text"),
            key_func(cell["text"]).alias("key"),
        ),
    )


def resolve_fixed_headers(sheets: DataFrame) -> DataFrame:
    """Build layouts using the header row configured in the spec."""
    return sheets.withColumn("header", header_at(col("header_row")))


def find_headers_by_labels(
    sheets: DataFrame,
    scan_rows: int,
    key_func: Callable[[Column], Column],
    label_patterns: Sequence[str],
) -> DataFrame:
    """Build layouts whose header is the first row in which every regex in ``label_patterns`` matches some cell's key.

    ``header_row`` is null if no row within ``scan_rows`` qualifies.
    """
    keyed_cells = transform(
        _scanned_cells(scan_rows),
        lambda cell: cell.withField("key", key_func(cell["text"])),
    )
    rows_per_pattern = [
        F.filter("_keyed", lambda cell: cell["key"].rlike(pattern))["row_no"]
        for pattern in label_patterns
    ]
    header_sql = "transform(filter(_keyed, c -> c.row_no = header_row), c -> struct(c.col_no, c.text, c.key))"
    return (
        sheets.withColumn("_keyed", keyed_cells)
        .withColumn("header_row", array_min(reduce(array_intersect, rows_per_pattern)))
        .withColumn("header", expr(header_sql))
        .drop("_keyed")
    )


def find_best_matching_headers(
    sheets: DataFrame, rules: DataFrame, required_fields: Sequence[str], scan_rows: int
) -> DataFrame:
    """Build matched layouts whose header is the row matching the most fields. Ties go to the topmost row.

    ``header_row`` is null if no row within ``scan_rows`` has all the required fields.
    """
    candidates = sheets.withColumn(
        "header_row", explode_outer(array_distinct(_scanned_cells(scan_rows)["row_no"]))
    )
    has_required_fields = " AND ".join(
        f"array_contains(matches.field_name, '{field}')" for field in required_fields
    )
    scored = match_rules(resolve_fixed_headers(candidates), rules).withColumn(
        "_score",
        expr(
            f"CASE WHEN {has_required_fields} THEN size(array_distinct(matches.field_name)) END"
        ),
    )
    best = keep_latest_per_key(scored, TABLE_KEY, ["_score", -col("header_row")])
    return best.withColumn(
        "header_row", expr("CASE WHEN _score IS NOT NULL THEN header_row END")
    ).drop("_score")


def _scanned_cells(scan_rows: int) -> Column:
    return expr(
        f"filter(top_cells, c -> c.row_no <= {scan_rows} AND c.col_no BETWEEN first_col AND last_col)"
    )


def match_rules(
    layouts: DataFrame, rules: DataFrame, conditions: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``matches`` and ``misses``: the spec's matched and unmatched rules, in rule order.

    A rule matches the leftmost header cell whose key equals the compact key of its label, restricted to the rule's
    column if it specifies one. A trailing ``*`` makes it a prefix match, and an empty label requires a blank header
    in the rule's column. ``conditions`` maps fields to an extra SQL predicate on the header ``cell``. In
    ``matches``, ``col_no`` is the matched column.
    """
    label = col("label_text")
    rule = struct(
        "rule_id",
        "field_name",
        "label_text",
        "col_no",
        compact_key(label).alias("key"),
        label.endswith("*").alias("open"),
    )
    rules_by_spec = rules.groupBy("spec_id").agg(
        sort_array(collect_list(rule)).alias("_rules")
    )

    def build_search_sql(condition: str) -> str:
        match_sql = "if(rule.open, startswith(cell.key, rule.key), cell.key = rule.key) AND rule.col_no IN (0, cell.col_no)"
        return f"get(filter(_within, cell -> {match_sql} AND {condition}), 0).col_no"

    field_branches = " ".join(
        f"WHEN rule.field_name = '{field}' THEN {build_search_sql(sql)}"
        for field, sql in (conditions or {}).items()
    )
    has_blank_header = "rule.col_no BETWEEN first_col AND last_col AND NOT array_contains(_within.col_no, rule.col_no)"
    # Most rules only need an exact key match, which the ELSE branch resolves much faster than a filter() search.
    col_no_sql = f"""CASE
        WHEN rule.label_text = '' THEN if({has_blank_header}, rule.col_no, NULL)
        {field_branches}
        WHEN rule.open OR rule.col_no > 0 THEN {build_search_sql("true")}
        ELSE get(_within, int(array_position(_keys, rule.key)) - 1).col_no
    END"""
    resolved = (
        layouts.join(rules_by_spec, "spec_id", "left")
        .selectExpr(
            "*",
            "filter(header, cell -> cell.col_no BETWEEN first_col AND last_col) AS _within",
        )
        .selectExpr("*", "_within.key AS _keys")
        .selectExpr(
            "*",
            f"transform(coalesce(_rules, array()), rule -> struct(rule AS rule, {col_no_sql} AS col_no)) AS _found",
        )
    )
    return resolved.selectExpr(
        "* EXCEPT (_rules, _within, _keys, _found)",
        """transform(filter(_found, f -> f.col_no IS NOT NULL), f ->
            struct(f.rule.field_name AS field_name, f.rule.label_text AS label_text, f.col_no AS col_no)) AS matches""",
        "filter(_found, f -> f.col_no IS NULL).rule AS misses",
    )


def locate_fields(matched_layouts: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Prepare layouts for reading by adding ``<field>_col``: the column of the field's first matching rule, or null."""
    return _resolve_column_positions(
        matched_layouts, "matches", "field_name", {field: field for field in fields}
    )


def locate_keys(layouts: DataFrame, keys_by_field: Mapping[str, str]) -> DataFrame:
    """Like :func:`locate_fields`, for fields without rules: each maps to the leftmost header cell with its key."""
    return _resolve_column_positions(layouts, "header", "key", keys_by_field)


def _resolve_column_positions(
    layouts: DataFrame,
    array_col: str,
    attribute: str,
    names_by_field: Mapping[str, str],
) -> DataFrame:
    with_lookups = layouts.selectExpr(
        "*", f"{array_col}.{attribute} AS _names", f"{array_col}.col_no AS _columns"
    )
    resolved = with_lookups.selectExpr(
        "*",
        *(
            f"get(_columns, int(array_position(_names, '{name}')) - 1) AS {field}_col"
            for field, name in names_by_field.items()
        ),
    )
    return resolved.drop(
        "_names", "_columns", "top_cells", "header", "matches", "misses"
    )


def chosen_matches() -> Column:
    """Return the entries of ``matches`` that are read: the first per field, plus every event time candidate."""
    return expr(
        """filter(matches, (m, index) ->
        m.field_name = 'event_time' OR array_position(matches.field_name, m.field_name) = index + 1)"""
    )


def measure_matches() -> Column:
    """Return the entries of :func:`chosen_matches` that are measures."""
    return F.filter(
        chosen_matches(), lambda match: ~match["field_name"].isin(*KEY_FIELDS)
    )


def extended_last_col(extra_columns: int) -> Column:
    """Return a table's last column, extended to the last header within ``extra_columns`` of the spec's ``last_col``."""
    return expr(
        f"greatest(last_col, array_max(filter(header.col_no, c -> c <= last_col + {extra_columns})))"
    )


def column_names() -> Column:
    """Return a map from column number to header text, with duplicate names suffixed ``_2``, ``_3`` and so on."""
    occurrence_sql = "size(filter(header, other -> other.text = cell.text AND other.col_no BETWEEN first_col AND cell.col_no))"
    return expr(
        f"map_from_arrays(header.col_no, transform(header, cell -> "
        f"concat_ws('_', cell.text, string(nullif({occurrence_sql}, 1)))))"
    )
