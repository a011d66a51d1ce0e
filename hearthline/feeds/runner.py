"""The single entry point that runs any set of feeds."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hearthline.feeds import (
    charge,
    daily_assays,
    fines,
    hot_metal,
    production,
    raw_materials,
    sinter,
    stock,
    strength,
)
from hearthline.feeds.base import Feed, FeedRun, ParsedFeed, LoadScope
from hearthline.functions.dates import local_day
from hearthline.operators.merge import union_all
from hearthline.operators.sheets import SheetSet, cells_by_feed, open_sheets
from hearthline.runtime import (
    materialize,
    materialize_with_parallelism,
    run_concurrently,
    scratch_scope,
)
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

Result = TypeVar("Result")

FEEDS: dict[str, Feed] = {
    feed.name: feed
    for feed in (
        raw_materials.RawMaterialFeed(),
        sinter.SinterFeed(),
        fines.FinesFeed(),
        production.ProductionFeed(),
        hot_metal.HotMetalFeed(),
        strength.StrengthFeed(),
        stock.StockFeed(),
        charge.ChargeFeed(),
        daily_assays.BasicDustFeed(),
        daily_assays.ChemicalDustFeed(),
        daily_assays.AshFeed(),
    )
}


@dataclass(frozen=True)
class Outputs:
    """The sinks a load writes to: target tables, metric points, or both."""

    tables: bool = True
    points: bool = False


@dataclass(frozen=True)
class SheetSelection:
    """The sheets and cells selected for a run.

    ``picked`` holds all selected sheets. ``examined`` maps each feed to the sheets whose layouts are inspected,
    and ``cells`` maps it to the cells to read.
    """

    picked: DataFrame
    examined: Mapping[str, DataFrame]
    cells: Mapping[str, DataFrame]


def body_cells(data: PlantData, feeds: Sequence[str]) -> str:
    """Build a SQL predicate that matches every cell the feeds read below their headers."""
    predicates = {
        f"({FEEDS[spec.feed].body_cells(spec)})"
        for spec in data.specs
        if spec.feed in feeds
    }
    return " OR ".join(sorted(predicates)) or "false"


def load_feed_sheets(data: PlantData, *feeds: str) -> SheetSet:
    """Load the sheets that the feeds read, each with its candidate header cells."""
    header_selectors = [
        FEEDS[feed].header_cells([spec for spec in data.specs if spec.feed == feed])
        for feed in feeds
    ]
    return open_sheets(
        data["sheet_cells"],
        data.workbooks_of(*feeds),
        data["sheet_specs"].where(col("feed").isin(*feeds)),
        reduce(or_, header_selectors),
        body_cells(data, feeds),
    )


def select_sheets(
    data: PlantData,
    feeds: Sequence[str],
    scope: LoadScope = LoadScope(),
    date_ranges: DataFrame | None = None,
    findings_only: bool = False,
) -> SheetSelection:
    """Select the sheets and cells that the feeds need.

    The cell table is scanned twice regardless of the number of feeds: once for sheets and headers, and once for
    the cells of the required sheets. A sheet is required if it can affect the scope or, when ``date_ranges`` is
    given, the days from ``wanted_from`` to ``wanted_to`` for its ``file_id``. With ``findings_only``, feeds without
    row-level validation read the cell table directly instead of a copy.
    """
    sheet_set = load_feed_sheets(data, *feeds)
    is_reused = len(feeds) > 1 or scope.days
    selected, date_bounds = sheet_set.sheets, [
        lit(day.isoformat()).cast("date") for day in scope.days or ()
    ]
    if date_ranges is not None:
        selected, date_bounds = selected.join(date_ranges, "file_id"), [
            col("wanted_from"),
            col("wanted_to"),
        ]
    selected = materialize(selected) if is_reused else selected
    by_feed = {feed: selected.where(col("feed") == feed) for feed in feeds}
    required = {
        feed: (
            FEEDS[feed].sheets_for(by_feed[feed], *date_bounds)
            if date_bounds
            else by_feed[feed]
        )
        for feed in feeds
    }
    to_copy = {
        feed: required[feed]
        for feed in feeds
        if FEEDS[feed].judges_rows or not findings_only
    }
    cells = dict.fromkeys(feeds, sheet_set.cells) | (
        cells_by_feed(sheet_set.cells, to_copy) if is_reused and to_copy else {}
    )
    return SheetSelection(selected, required, cells)


def validate_feed_names(feeds: Sequence[str]) -> list[str]:
    """Return the deduplicated feed names. Raise ``ValueError`` if any name is unknown or none are given."""
    unknown = [feed for feed in feeds if feed not in FEEDS]
    if unknown or not feeds:
        raise ValueError(f"unknown feeds {unknown}; choose some of {', '.join(FEEDS)}")
    return list(dict.fromkeys(feeds))


def run_feeds(
    data: PlantData,
    warehouse: Warehouse,
    feeds: Sequence[str],
    step: Callable[[Feed, FeedRun, ParsedFeed], Result],
    scope: LoadScope = LoadScope(),
    selection: SheetSelection | None = None,
    single_use: bool = False,
) -> dict[str, Result]:
    """Read the named feeds concurrently and pass each to ``step``. Must be called inside a ``scratch_scope``.

    ``selection`` defaults to the result of :func:`select_sheets`. A failed feed does not stop the others and is
    reported in a ``PartialFailureError``. Set ``single_use`` if ``step`` runs only one query on a parsed feed, to
    avoid materializing its records.
    """
    feeds = validate_feed_names(feeds)
    selection = selection or select_sheets(data, feeds, scope)

    def run_feed(feed: str) -> Result:
        sheet_set = SheetSet(
            selection.picked.where(col("feed") == feed), selection.cells[feed]
        )
        run = FeedRun(
            data, sheet_set, selection.examined[feed], warehouse, scope, single_use
        )
        return step(FEEDS[feed], run, FEEDS[feed].read(run))

    return run_concurrently(
        data.spark, {feed: partial(run_feed, feed) for feed in feeds}
    )


def load_feeds(
    data: PlantData,
    warehouse: Warehouse,
    feeds: Sequence[str],
    scope: LoadScope = LoadScope(),
    outputs: Outputs = Outputs(),
    selection: SheetSelection | None = None,
) -> None:
    """Load the named feeds into the warehouse. All writes are keyed, so runs are idempotent and safe to restart."""
    with scratch_scope(data.spark):
        run_feeds(
            data, warehouse, feeds, partial(publish, outputs=outputs), scope, selection
        )


def publish(
    feed: Feed, run: FeedRun, reading: ParsedFeed, outputs: Outputs = Outputs()
) -> DataFrame | None:
    """Write a parsed feed to its outputs.

    If table output is enabled, also write the findings and an export, and return the resolved rows.
    """
    steps, rows = {}, None

    def store() -> None:
        with feed.audit(run, reading, rows):
            feed.store(run, rows)

    if outputs.points and feed.measurement:
        steps["points"] = partial(feed.store_points, run, reading.entries)
    if outputs.tables:
        rows = materialize_with_parallelism(
            feed.resolve_days(run, reading.entries, run.scope.covers()), reading.tasks
        )
        steps |= {
            "store": store,
            "findings": partial(save_findings, feed, run, reading, rows),
        }
        steps["export"] = partial(
            feed.export,
            run,
            reading,
            rows,
            run.warehouse.run_path(f"{feed.name}/export"),
        )
    run_concurrently(run.data.spark, steps)
    return rows


def save_findings(
    feed: Feed, run: FeedRun, reading: ParsedFeed, rows: DataFrame
) -> None:
    """Save the run's data quality findings. For a date range, workbooks fetched before it are not reported again."""
    findings = union_all(
        [*feed.sheet_findings(run, reading), *feed.row_findings(run, rows)]
    )
    if run.scope.days:
        recent_workbooks = run.data.workbooks_of(feed.name).where(
            local_day("fetched_at") >= run.scope.days[0].isoformat()
        )
        findings = findings.join(recent_workbooks, "file_id", "left_semi").select(
            findings.columns
        )
    run.warehouse.save(findings, f"{feed.name}/findings")
