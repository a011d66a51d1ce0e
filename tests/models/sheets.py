"""Represent workbooks as nested dictionaries and locate their sheets, headers and columns."""

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta
from fnmatch import fnmatchcase
from functools import cache
from types import SimpleNamespace

from tests.models.values import (
    compact,
    first,
    normalize_text,
    group_by_key,
    local_day,
    text,
    trim,
)

KEY_FIELDS = {
    "date",
    "shift",
    "status",
    "plant",
    "clock",
    "event_time",
    "cast_no",
    "lab_sample_id",
}


@dataclass
class SheetView:
    """A worksheet paired with the spec that selected it and that spec's field rules."""

    book: SimpleNamespace
    spec: SimpleNamespace
    rules: list
    idx: int
    name: str
    grid: dict
    found_by: str
    period: date | None

    def cell(self, row, col):
        return self.grid.get(row, {}).get(col)

    def cells(self, row, last_col=None):
        row_cells = sorted(self.grid.get(row, {}).items())
        return [
            cell
            for col, cell in row_cells
            if self.spec.first_col <= col <= (last_col or self.spec.last_col)
        ]

    def data_rows(self, header, last_col=None):
        return [
            row
            for row in sorted(self.grid)
            if row > header and any(map(text, self.cells(row, last_col)))
        ]

    def rule_column(self, rule, header, last_col=None, admits=lambda rule, col: True):
        if not rule.label_text:
            return (
                rule.col_no
                if rule.col_no and not text(self.cell(header, rule.col_no))
                else None
            )
        pattern = compact(rule.label_text) + "*" * rule.label_text.endswith("*")
        return first(
            cell.col_no
            for cell in self.cells(header, last_col)
            if fnmatchcase(compact(text(cell)), pattern)
            and rule.col_no in (0, cell.col_no)
            and admits(rule, cell.col_no)
        )

    def columns(self, header, **options):
        cols_by_field = {}
        for rule in self.rules:
            if col := self.rule_column(rule, header, **options):
                cols_by_field.setdefault(rule.field_name, col)
        return cols_by_field

    def record(self, row, columns):
        return {field: self.cell(row, col) for field, col in columns.items()}


@cache
def workbooks(tables):
    """Return the non-empty workbooks, oldest first, each paired with its tabs as (index, name, grid) tuples."""
    cells_by_file = group_by_key(tables.sheet_cells, lambda cell: cell.file_id)
    books = []
    for book in sorted(
        tables.workbooks, key=lambda book: (book.fetched_at, book.file_id)
    ):
        tabs = []
        for (idx, name), cells in sorted(
            group_by_key(
                cells_by_file[book.file_id], lambda c: (c.sheet_idx, c.sheet_name)
            ).items()
        ):
            rows = group_by_key(cells, lambda cell: cell.row_no)
            tabs.append(
                (
                    idx,
                    name,
                    {row: {cell.col_no: cell for cell in rows[row]} for row in rows},
                )
            )
        if tabs:
            books.append((book, tabs))
    return books


def _period(book, spec, sheet_name):
    if spec.pick == "day":
        days = (
            local_day(book.fetched_at) - timedelta(days_ago) for days_ago in range(365)
        )
        return first(
            day for day in days if f"{day.day:02}.{day.month:02}" == sheet_name
        )
    for month in range(1, 13):
        if match := re.fullmatch(
            calendar.month_abbr[month].lower() + "[a-z]*([0-9]{4}|[0-9]{2})",
            compact(sheet_name),
        ):
            return date(int(match[1]) + 2000 * (len(match[1]) == 2), month, 1)
    return None


@cache
def all_sheets(tables):
    rules = group_by_key(
        sorted(tables.field_rules, key=lambda rule: rule.rule_id),
        lambda rule: rule.spec_id,
    )
    specs = group_by_key(
        sorted(tables.sheet_specs, key=lambda spec: spec.spec_id),
        lambda spec: spec.source_name,
    )
    selected = []
    for book, tabs in workbooks(tables):
        claimed_idxs = set()
        for spec in specs[book.source_name]:
            pattern = spec.sheet_name
            matchers = {
                "name": {
                    "exact": lambda i, n: n == pattern,
                    "folded": lambda i, n: normalize_text(n) == normalize_text(pattern),
                },
                "glob": {
                    "glob": lambda i, n: fnmatchcase(compact(n), pattern)
                    and i not in claimed_idxs
                },
                "hint": {
                    "hint": lambda i, n: pattern.lower() in n.lower(),
                    "first_sheet": lambda i, n: True,
                },
            }.get(spec.pick, {spec.pick: lambda i, n: _period(book, spec, n)})
            sheets_by_period = {}
            for found_by, matcher in matchers.items():
                for idx, name, grid in tabs:
                    if match := matcher(idx, name):
                        period = match if isinstance(match, date) else None
                        sheets_by_period.setdefault(
                            period,
                            SheetView(
                                book,
                                spec,
                                rules[spec.spec_id],
                                idx,
                                name,
                                grid,
                                found_by,
                                period,
                            ),
                        )
            selected += sheets_by_period.values()
            if spec.pick == "glob":
                claimed_idxs |= {sheet.idx for sheet in sheets_by_period.values()}
    return selected


def sheets(tables, *feeds):
    """Return the sheets selected for the given feeds, oldest workbook first."""
    return [sheet for sheet in all_sheets(tables) if sheet.spec.feed in feeds]


def measures(tables, feed):
    spec_ids = {spec.spec_id for spec in tables.sheet_specs if spec.feed == feed}
    return sorted(
        {rule.field_name for rule in tables.field_rules if rule.spec_id in spec_ids}
        - KEY_FIELDS
    )


@cache
def active(tables, code):
    """Return the first active material master row matching the code, or None."""
    rows = sorted(tables.materials, key=lambda row: row.material_id)
    return code and first(
        row
        for row in rows
        if row.is_active is not False
        and row.material_code
        and trim(row.material_code).lower() == trim(code).lower()
    )
