"""Base classes for feeds. A feed parses each workbook independently (``read``), deduplicates the entries from all
workbook versions to one row per key (``resolve``), and upserts those rows (``store``). Loads, the watcher, data
quality findings and metric points are built from these steps. Incremental jobs, which see only some workbooks at a
time, keep the entries in a ledger (``record``) and rewrite the keys that have new entries (``restate``).
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, datediff, expr, lit

from hearthline.functions.dates import local_day
from hearthline.functions.numbers import nullify_non_positive
from hearthline.operators.headers import select_header_cells
from hearthline.operators.materials import with_code_status
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.sheets import (
    VERSION_ORDER,
    CellSelector,
    SheetSet,
    expected_sheets,
)
from hearthline.runtime import materialize, run_concurrently
from hearthline.sinks.exports import export_sorted
from hearthline.sinks.points import measured, write_points
from hearthline.sinks.tables import KeyedTable, TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

# When a report changes, the watcher reloads that day and this many days before it; older edits need a backfill.
LOOKBACK_DAYS = 2
# Entries are resolved separately for each value of this column, which identifies a workbook or a watcher run.
PART_COLUMN = "part"

_POSITION_COLUMN_TYPES = {
    "site_id": "bigint",
    "file_id": "bigint",
    "spec_id": "bigint",
    "sheet_idx": "int",
    "row_no": "int",
}


@dataclass(frozen=True)
class LoadScope:
    """The business days that a run loads. Defaults to all days.

    ``days`` is an inclusive range. With ``recent_only``, a workbook contributes only the day on which it was
    fetched and the preceding ``LOOKBACK_DAYS``.
    """

    days: tuple[date, date] | None = None
    recent_only: bool = False

    def __post_init__(self):
        if self.days and self.days[0] > self.days[1]:
            raise ValueError(f"the range {self.days[0]} to {self.days[1]} is reversed")

    def covers(self, day_col: str = "day") -> Column:
        """Return a predicate that is true when the business day in ``day_col`` is in scope."""
        in_range = (
            col(day_col).between(*map(date.isoformat, self.days))
            if self.days
            else lit(True)
        )
        is_recent = datediff(local_day("fetched_at"), day_col).between(0, LOOKBACK_DAYS)
        return in_range & is_recent if self.recent_only else in_range


@dataclass(frozen=True)
class FeedRun:
    """Context for one feed run. ``book`` holds all selected sheets, and ``sheets`` those that can affect the scope."""

    data: PlantData
    book: SheetSet
    sheets: DataFrame
    warehouse: Warehouse
    scope: LoadScope = LoadScope()
    single_use: bool = False

    def keep(self, records: DataFrame) -> DataFrame:
        """Materialize records for reuse. With ``single_use`` they stay lazy, so unused fields are never parsed."""
        return records if self.single_use else materialize(records)


@dataclass(frozen=True)
class ParsedFeed:
    """The result of parsing each workbook independently, before material master validation and load rules apply.

    ``entries`` include their workbook's ``VERSION_ORDER`` columns and their business ``day``. ``tasks`` is the
    minimum parallelism for processing them.
    """

    layouts: DataFrame
    entries: DataFrame
    findings: Sequence[DataFrame] = ()
    tasks: int = 1


class Feed(ABC):
    """Base class for a report type. By default, the latest workbook's entry for a key replaces the entire row."""

    name: str
    # Output tables, which all share the same keys, mapped to their non-key columns.
    payloads: Mapping[TableSpec, Sequence[str]]
    # The floating-point payload columns.
    measures: Sequence[str]
    # Columns stored alongside the payload to identify each row's source.
    lineage: Sequence[str] = VERSION_ORDER
    # Material master statuses accepted for a spec's material; leave empty to skip the lookup.
    code_statuses: Sequence[str] = ("active",)
    blanks_non_positive = True
    # Whether a row's key determines its day. If so, entries can be filtered by day before deduplication.
    key_fixes_day = True
    # Whether a row from a newer workbook always takes precedence over one from an older workbook.
    newest_wins = True
    # Whether the feed produces row-level findings. If not, all findings are derived from the layouts.
    judges_rows = True
    lookback_days = LOOKBACK_DAYS
    # Measurement name for the feed's metric points, if it has any.
    measurement: str | None = None

    @property
    def tables(self) -> list[TableSpec]:
        return list(self.payloads)

    @property
    def keys(self) -> list[str]:
        return list(self.tables[0].keys)

    @property
    def unit(self) -> list[str]:
        """The grouping columns for entries that must be resolved together."""
        return self.keys

    @property
    def ledger_index(self) -> str | None:
        """The index expression for looking up a unit's ledger entries, or None if the key determines the day."""
        return None if self.key_fixes_day else f"struct({', '.join(self.unit)})"

    def header_cells(self, specs: Sequence[Row]) -> CellSelector:
        """Return a selector for the cells that may contain headers."""
        return select_header_cells(specs)

    def body_cells(self, spec: Row) -> str:
        """Return a SQL predicate, applied in the scan, that matches every cell :meth:`read` needs for a spec."""
        return f"row_no > {spec.header_row} AND col_no BETWEEN {spec.first_col} AND {spec.last_col}"

    def sheets_for(
        self, sheets: DataFrame, first_day: Column, last_day: Column
    ) -> DataFrame:
        """Prune sheets that are guaranteed not to affect the date range."""
        return sheets

    def sheets_covering(
        self, zone_map: DataFrame, first_day: Column, last_day: Column
    ) -> DataFrame:
        """Like :meth:`sheets_for`, but for indexed sheets, whose date ranges are known."""
        return zone_map.where(overlaps_date_range(first_day, last_day))

    @abstractmethod
    def read(self, run: FeedRun) -> ParsedFeed:
        """Parse the run's sheets."""

    def record(self, run: FeedRun, parsed: ParsedFeed) -> DataFrame:
        """Return all entries that could produce a row, regardless of other tables, with their keys and ``day``."""
        return parsed.entries

    def sheet_days(self, run: FeedRun, parsed: ParsedFeed) -> DataFrame:
        """Return rows listing each ``day`` in each sheet, with a ``row_key`` if a key can move between days."""
        return self.record(run, parsed)

    def entry_order(self) -> Sequence[Column | str]:
        """Return the ordering columns used to rank entries with the same key."""
        return VERSION_ORDER

    def resolve(
        self, run: FeedRun, entries: DataFrame, group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Resolve entries to one row per key within each ``group_by`` group.

        Rows where ``is_stored`` is false are only markers that tell the feed something was deleted or blocked.
        """
        rows = self.admit(
            run,
            keep_latest_per_key(entries, [*group_by, *self.keys], self.entry_order()),
        )
        nullified_measures = nullify_non_positive(
            self.measures if self.blanks_non_positive else ()
        )
        return rows.withColumns({**nullified_measures, "is_stored": lit(True)})

    def resolve_recorded(
        self, run: FeedRun, entries: DataFrame, keys: DataFrame
    ) -> DataFrame:
        """Resolve the rows for the :meth:`affected_keys` from entries that may come from any earlier run."""
        return self.resolve(run, entries)

    def resolve_days(
        self,
        run: FeedRun,
        entries: DataFrame,
        day_filter: Column,
        group_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the rows from :meth:`resolve` whose day matches ``day_filter``."""
        return self.resolve(
            run, entries.where(day_filter) if self.key_fixes_day else entries, group_by
        ).where(day_filter)

    def resolve_chosen(
        self,
        run: FeedRun,
        entries: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the rows from :meth:`resolve` that pass ``filter_fn``, which may only use their keys and workbook."""
        return filter_fn(self.resolve(run, entries))

    def admit(self, run: FeedRun, rows: DataFrame) -> DataFrame:
        """Filter to rows whose material has an accepted status in the material master."""
        if not self.code_statuses:
            return rows
        return with_code_status(rows, run.data["materials"]).where(
            col("code_status").isin(*self.code_statuses)
        )

    def table_rows(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Select the resolved rows to write to ``table``, projected to its schema."""
        return rows.where("is_stored").select(
            *table.keys, *self.payloads[table], *self.lineage
        )

    def store(self, run: FeedRun, rows: DataFrame) -> None:
        """Upsert resolved rows into every target. The rows should be materialized, as each target reads them."""
        self.write_tables(
            run,
            lambda table, target_table: target_table.upsert(
                self.table_rows(table, rows)
            ),
        )

    def restate(
        self,
        run: FeedRun,
        rows: DataFrame,
        keys: DataFrame,
        version_cols: Sequence[str] = (),
    ) -> None:
        """Replace each target's rows for ``keys`` with ``rows``, keeping stored rows with greater ``version_cols``."""
        self.write_tables(
            run,
            lambda table, target_table: target_table.upsert(
                self.table_rows(table, rows), version_cols, keys
            ),
        )

    def write_tables(
        self, run: FeedRun, write_fn: Callable[[TableSpec, KeyedTable], object]
    ) -> None:
        """Call ``write_fn`` concurrently for each of the feed's tables in each target."""
        run.warehouse.write_targets(
            lambda target: run_concurrently(
                run.data.spark,
                {
                    table.name: partial(
                        write_fn, table, run.warehouse.target_table(target, table)
                    )
                    for table in self.tables
                },
            )
        )

    def audit(
        self, run: FeedRun, parsed: ParsedFeed, rows: DataFrame
    ) -> AbstractContextManager:
        """Return a context manager that wraps the write, for feeds that audit their loads."""
        return nullcontext()

    def export(
        self, run: FeedRun, parsed: ParsedFeed, rows: DataFrame, path: str
    ) -> None:
        """Write the run's result as CSV, sorted by time and then by the remaining keys in reverse key order."""
        table = self.tables[0]
        export_sorted(
            self.table_rows(table, rows),
            path,
            list(dict.fromkeys([table.time, *reversed(self.keys)])),
        )

    def points(self, run: FeedRun, entries: DataFrame) -> DataFrame:
        """Convert the latest raw entry per key to metric points using :func:`hearthline.sinks.points.measured`."""
        latest_entries = keep_latest_per_key(
            entries.where(run.scope.covers()), self.keys, self.entry_order()
        )
        tags = [key for key in self.keys if key == "material_code"]
        return measured(latest_entries, self.tables[0].time, self.measures, *tags)

    def store_points(self, run: FeedRun, entries: DataFrame) -> None:
        """Upsert the :meth:`points` into the feed's measurement."""
        write_points(run.warehouse, self.measurement, self.points(run, entries))

    def sheet_findings(self, run: FeedRun, parsed: ParsedFeed) -> list[DataFrame]:
        """Return parse findings, plus findings for specs with no sheet and rejected material codes in matched specs."""
        specs = run.data["sheet_specs"].where(col("feed") == self.name)
        matched = (run.book.sheets if run.scope.days else parsed.layouts).select(
            "site_id", "file_id", "spec_id"
        )
        missing = expected_sheets(run.data["workbooks"], specs).join(
            matched, ["file_id", "spec_id"], "left_anti"
        )
        findings = [*parsed.findings, finding(missing, "missing_sheet", col("pick"))]
        if self.code_statuses:
            codes = specs.selectExpr(
                "spec_id",
                "explode(array(material_code, offline_code)) AS material_code",
            )
            rejected = with_code_status(
                codes.where("material_code != ''"), run.data["materials"]
            )
            rejected = matched.join(
                rejected.where(~col("code_status").isin(*self.code_statuses)), "spec_id"
            )
            findings.append(
                finding(rejected.distinct(), "rejected_code", col("material_code"))
            )
        return findings

    def row_findings(self, run: FeedRun, rows: DataFrame) -> list[DataFrame]:
        """Return findings that can only be detected in resolved rows."""
        return []

    def workbook_findings(self, run: FeedRun, entries: DataFrame) -> list[DataFrame]:
        """Return :meth:`row_findings` for every workbook, including those superseded by a newer one."""
        return []

    def rivals(self, ledger: KeyedTable, changed: DataFrame) -> DataFrame:
        """Return the ledger rows that must be resolved with the ``changed`` rows, reading only their partitions."""
        candidates = (
            ledger.read_around(changed)
            if self.key_fixes_day
            else ledger.read_matching(changed)
        )
        return materialize(
            candidates.join(
                changed.select(*self.unit).distinct(), self.unit, "left_semi"
            )
        )

    def affected_keys(self, history: DataFrame, changed: DataFrame) -> DataFrame:
        """Return rows with the keys that the ``changed`` rows may affect, given ``history`` from :meth:`rivals`."""
        return history

    def replay(self, history: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the final rows for ``keys`` after applying the resolved ``history`` in ``PART_COLUMN`` order."""
        return keep_latest_per_key(
            history.where("is_stored").join(keys, self.keys, "left_semi"),
            self.keys,
            [PART_COLUMN],
        )


def overlaps_date_range(first_day: Column, last_day: Column) -> Column:
    """Return a predicate that is true when an indexed sheet's date range overlaps the given inclusive range."""
    return (
        col("first_day").isNotNull()
        & (col("first_day") <= last_day)
        & (col("last_day") >= first_day)
    )


def finding(
    df: DataFrame,
    problem: Column | str,
    detail: Column | None = None,
    count_expr: str = "1",
) -> DataFrame:
    """Project rows to the findings schema: position columns (null if absent), problem, detail and occurrence count."""
    position_cols = [
        name if name in df.columns else expr(f"CAST(NULL AS {data_type}) AS {name}")
        for name, data_type in _POSITION_COLUMN_TYPES.items()
    ]
    return df.select(
        *position_cols,
        lit(problem).alias("problem"),
        lit(detail).cast("string").alias("detail"),
        expr(f"bigint({count_expr}) AS occurrences"),
    )
