"""Select the sheets that match the sheet specs in each workbook."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    replace,
    row_number,
    when,
)

from hearthline.functions.cells import cell_text
from hearthline.functions.dates import (
    local_day,
    parse_sheet_day,
    parse_sheet_month,
    parse_timestamp,
)
from hearthline.functions.text import compact_key, spaces_key
from hearthline.operators.merge import union_all
from hearthline.runtime import is_small, materialize, materialize_partitioned

SHEET_KEY = ["file_id", "sheet_idx"]
# Two specs may read the same sheet, so a table is identified by both sheet and spec.
TABLE_KEY = ["file_id", "sheet_idx", "spec_id"]
# Orders the versions of a report from oldest to newest.
VERSION_ORDER = ["fetched_at", "file_id"]

MAX_BROADCAST_WORKBOOK_BYTES = 16 * 1024 * 1024
MAX_PUSHED_SHEET_NAMES = 5_000
SHEETS_PER_TASK = 10_000

# Pairs of (SQL condition, pattern for the sheet's compact name). A cell is selected if it matches any pair.
CellSelector = frozenset[tuple[str, str]]
_ANY_NAME_PATTERN = ".*"


@dataclass(frozen=True)
class SheetSet:
    """Selected sheets, one row per table, and the cells to read them from.

    ``sheets`` is lazy and scans the cells, so derive the layouts from it and materialize those.
    """

    sheets: DataFrame
    cells: DataFrame


def _get_broadcastable_ids(workbooks: DataFrame) -> DataFrame | None:
    """Return the workbook IDs if they are small enough to broadcast, otherwise None.

    The IDs of a large table are materialized separately to get an accurate size estimate.
    """
    ids = workbooks.select("file_id")
    if is_small(ids, MAX_BROADCAST_WORKBOOK_BYTES):
        return ids
    ids = materialize(ids)
    return ids if is_small(ids, MAX_BROADCAST_WORKBOOK_BYTES // 2) else None


def open_sheets(
    cells: DataFrame,
    workbooks: DataFrame,
    specs: DataFrame,
    header_cells: CellSelector,
    body_cells: str,
) -> SheetSet:
    """Select the matching sheets in all workbooks, listing the sheets and their ``top_cells`` in a single pass.

    Most irrelevant cells are filtered out during the scan, before any shuffle: by the ``body_cells`` predicate, and
    by a semi join on the workbook IDs if they can be broadcast. Otherwise the scan is filtered by the selected sheet
    names, which repeat across workbooks, unless there are too many of those as well.
    """
    if (ids := _get_broadcastable_ids(workbooks)) is not None:
        cells = cells.join(broadcast(ids), "file_id", "left_semi")
        return SheetSet(
            select_sheets(list_sheets(cells, header_cells), workbooks, specs),
            cells.where(body_cells),
        )
    sheets = materialize(
        select_sheets(list_sheets(cells, header_cells), workbooks, specs)
    )
    return SheetSet(
        sheets, prefilter_cells_by_sheet_name(cells, sheets).where(body_cells)
    )


def prefilter_cells_by_sheet_name(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Push a filter on the names of the materialized ``sheets`` down to the cell scan, unless there are too many names.

    The result may still include cells from other sheets.
    """
    names = [
        row[0]
        for row in sheets.select("sheet_name")
        .distinct()
        .limit(MAX_PUSHED_SHEET_NAMES + 1)
        .collect()
    ]
    return (
        cells
        if len(names) > MAX_PUSHED_SHEET_NAMES
        else cells.where(col("sheet_name").isin(names))
    )


def cells_by_feed(
    cells: DataFrame, sheets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Partition cell positions and values by feed in a single scan, based on each feed's ``sheets``."""
    sheet_feeds = materialize(
        union_all([df.select(*SHEET_KEY, "feed") for df in sheets.values()]).distinct()
    )
    sheet_feeds = (
        broadcast(sheet_feeds)
        if is_small(sheet_feeds, MAX_BROADCAST_WORKBOOK_BYTES // 4)
        else sheet_feeds
    )
    partitioned = materialize_partitioned(
        join_cells(cells.drop("kind"), sheet_feeds), "feed"
    )
    return {
        feed: partitioned.where(col("feed") == feed).drop("feed") for feed in sheets
    }


def select_cells_for_specs(specs: Iterable[Row], condition: str) -> CellSelector:
    """Build a selector for cells that satisfy a cheap SQL condition, in sheets whose names could match a spec."""

    def build_name_pattern(spec: Row) -> str:
        parts = [
            re.sub("[^a-z0-9]", "", part) for part in spec.sheet_name.lower().split("*")
        ]
        patterns = {
            "name": "".join(parts),
            "glob": ".*".join(parts),
            "month": r"[a-z]+\d+",
            "day": r"\d{4}",
        }
        return patterns.get(spec.pick, _ANY_NAME_PATTERN)

    return frozenset((condition, build_name_pattern(spec)) for spec in specs)


def _with_selected_text(cells: DataFrame, selector: CellSelector) -> DataFrame:
    """Add a ``text`` column with the text of the selected cells and an empty string for all others.

    This runs on every cell in the table, so each condition is evaluated once regardless of how many feeds use it.
    The sheet name is normalised at most once, and only where a condition holds.
    """
    by_condition = defaultdict(list)
    for condition, pattern in sorted(selector):
        by_condition[condition].append(pattern)
    flags = {
        f"_meets_{index}": condition for index, condition in enumerate(by_condition)
    }
    needs_name = (
        " OR ".join(
            flag for flag in flags if _ANY_NAME_PATTERN not in by_condition[flags[flag]]
        )
        or "false"
    )
    matches = [
        when(col(flag), _matches_any_pattern(col("_name"), by_condition[flags[flag]]))
        for flag in flags
    ]
    return (
        cells.selectExpr(
            "*",
            *(f"({condition}) IS TRUE AS {flag}" for flag, condition in flags.items()),
        )
        .withColumn("_name", when(expr(needs_name), compact_key("sheet_name")))
        .withColumn(
            "text",
            coalesce(when(reduce(or_, matches, lit(False)), cell_text()), lit("")),
        )
        .drop("_name", *flags)
    )


def _matches_any_pattern(name: Column, patterns: Sequence[str]) -> Column:
    """Check whether a compact name matches any pattern. ``isin`` and substring checks avoid most regex evaluation."""
    if _ANY_NAME_PATTERN in patterns:
        return lit(True)
    literals = [pattern for pattern in patterns if pattern.isalnum()]
    predicates = [name.isin(literals)] if literals else []
    for pattern in (pattern for pattern in patterns if pattern not in literals):
        substring_checks = [
            name.contains(part) for part in pattern.split(".*") if part.isalnum()
        ]
        predicates.append(reduce(and_, [*substring_checks, name.rlike(f"^{pattern}$")]))
    return reduce(or_, predicates)


def join_cells(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Inner join cells to the materialized ``sheets``, adding the sheet columns to each cell.

    If the sheets are too large to broadcast, use a shuffle hash join with about ``SHEETS_PER_TASK`` sheets per task,
    which avoids sorting the cells. The task count grows with the input while memory per task stays bounded.
    """
    cells = cells.drop("site_id", "sheet_name")
    if is_small(sheets, MAX_BROADCAST_WORKBOOK_BYTES):
        return cells.join(sheets, SHEET_KEY)
    num_tasks = estimate_sheet_tasks(sheets)
    return cells.repartition(num_tasks, *SHEET_KEY).join(
        sheets.repartition(num_tasks, *SHEET_KEY).hint("shuffle_hash"), SHEET_KEY
    )


def estimate_sheet_tasks(sheets: DataFrame) -> int:
    """Estimate the number of tasks needed to process the materialized ``sheets``."""
    return max(
        sheets.count() // SHEETS_PER_TASK + 1,
        sheets.sparkSession.sparkContext.defaultParallelism,
    )


def list_sheets(
    cells: DataFrame, header_cells: CellSelector | None = None
) -> DataFrame:
    """Return one row per sheet that has cells, with its name and ``cell_count``.

    ``header_cells`` selects cells from a bounded number of rows. The non-blank ones are collected into
    ``top_cells``, an array of ``(row_no, col_no, text, ts)`` sorted by row and column.
    """
    group_cols = [*SHEET_KEY, "sheet_name"]
    if header_cells is None:
        return cells.groupBy(*group_cols).agg(count("*").alias("cell_count"))
    # A sheet's remaining cells share one group, so partial aggregation reduces them to a count before the shuffle.
    with_text = _with_selected_text(cells, header_cells)
    position = [
        expr(f"if(text = '', 0, {axis}) AS {axis}") for axis in ("row_no", "col_no")
    ]
    aggregated = with_text.groupBy(*group_cols, *position, "text").agg(
        count("*").alias("cell_count"), F.max("ts").alias("ts")
    )
    return (
        aggregated.repartition("file_id")
        .groupBy(*group_cols)
        .agg(
            F.sum("cell_count").alias("cell_count"),
            expr(
                "sort_array(collect_list(struct(row_no, col_no, text, ts)) FILTER (WHERE text != '')) AS top_cells"
            ),
        )
    )


def top_cell_timestamp(cell: Column, month_first: bool = False) -> Column:
    """Return the timestamp of a ``top_cells`` element, falling back to parsing its text."""
    return coalesce(cell["ts"], parse_timestamp(cell["text"], month_first))


def select_sheets(
    all_sheets: DataFrame, workbooks: DataFrame, specs: DataFrame
) -> DataFrame:
    """Return one row per workbook, spec of its source and selected sheet, with the columns of all three.

    A spec's ``pick`` sets the matching strategy; ties are broken by the lowest sheet index:

    - ``name``: the exact name, falling back to a match that ignores case and spacing;
    - ``glob``: a compact name that matches the pattern and is not assigned to an earlier glob spec;
    - ``hint``: a name that contains the hint, falling back to the first sheet;
    - ``month`` and ``day``: one sheet for each period found in the workbook's sheet names.

    Adds ``found_by``, the rule that matched, and ``period_start`` for months and days. Days are resolved backwards
    from the workbook's ``received_at``, which defaults to ``fetched_at`` if the column is absent.
    """
    received_at = (
        "received_at"
        if "received_at" in workbooks.columns
        else "fetched_at AS received_at"
    )
    metadata = workbooks.selectExpr(
        "file_id",
        "site_id",
        "source_name",
        "fetched_at",
        "mtime",
        "report_date",
        received_at,
    )
    # Parse names before the join. Doing so in the join condition makes the generated loop too large for the JVM to compile.
    parsed_sheets = (
        all_sheets.join(
            metadata.withColumn("received_on", local_day("received_at")), "file_id"
        )
        .withColumns(
            {
                "folded": spaces_key("sheet_name"),
                "compact": compact_key("sheet_name"),
            }
        )
        .withColumns(
            {
                "as_month": parse_sheet_month("compact"),
                "as_day": parse_sheet_day(col("sheet_name"), col("received_on")),
            }
        )
    )
    spec_patterns = (
        specs.drop("folder", "file_tag")
        .withColumnRenamed("sheet_name", "wanted")
        .withColumns(
            {
                "wanted_folded": spaces_key("wanted"),
                "wanted_pattern": format_string(
                    r"^\Q%s\E\z", replace("wanted", lit("*"), lit(r"\E.*\Q"))
                ),
            }
        )
    )
    period_start = expr(
        "CASE pick WHEN 'month' THEN as_month WHEN 'day' THEN as_day END"
    )
    found_by = expr("""CASE
        WHEN pick = 'name' AND sheet_name = wanted THEN 'exact'
        WHEN pick = 'name' AND folded = wanted_folded THEN 'folded'
        WHEN pick = 'glob' AND compact RLIKE wanted_pattern THEN 'glob'
        WHEN pick = 'hint' THEN if(contains(lower(sheet_name), lower(wanted)), 'hint', 'first_sheet')
        WHEN period_start IS NOT NULL THEN pick
    END""")
    candidates = (
        parsed_sheets.join(spec_patterns, "source_name")
        .withColumn("period_start", period_start)
        .withColumn("found_by", found_by)
        .where("found_by IS NOT NULL")
        .drop(
            "received_on",
            "folded",
            "compact",
            "as_month",
            "as_day",
            "wanted",
            "wanted_folded",
            "wanted_pattern",
        )
    )
    priority_window = Window.partitionBy("file_id", "spec_id", "period_start").orderBy(
        expr("found_by IN ('folded', 'first_sheet')"), "sheet_idx"
    )
    ranked = _assign_glob_matches(candidates).withColumn(
        "_place", row_number().over(priority_window)
    )
    return ranked.where("_place = 1").drop("_place")


def _assign_glob_matches(candidates: DataFrame) -> DataFrame:
    """Greedily assign each glob spec its first unassigned matching sheet, in ``spec_id`` order within each workbook."""
    glob_matches = expr(
        "collect_list(CASE WHEN pick = 'glob' THEN struct(spec_id, sheet_idx) END)"
    )
    is_assigned = """array_contains(
        aggregate(sort_array(_claims), slice(_claims, 1, 0), (granted, claim) ->
            if(array_contains(granted.spec_id, claim.spec_id) OR array_contains(granted.sheet_idx, claim.sheet_idx),
               granted, concat(granted, array(claim)))),
        struct(spec_id, sheet_idx))"""
    with_matches = candidates.withColumn(
        "_claims", glob_matches.over(Window.partitionBy("file_id"))
    )
    return with_matches.where(f"pick != 'glob' OR {is_assigned}").drop("_claims")


def expected_sheets(workbooks: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the workbook and spec pairs that :func:`select_sheets` tries to match, joined on source."""
    return workbooks.join(specs, "source_name").select(
        "file_id", "spec_id", "site_id", "feed", "pick"
    )
