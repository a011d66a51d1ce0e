"""Stock on hand: yard line items from one sheet per day, and sinter stock from a monthly cross-tab."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from hearthline.feeds.base import PART_COLUMN, Feed, FeedRun, ParsedFeed, finding
from hearthline.functions.cells import cell_number, cell_text
from hearthline.functions.dates import local_day, to_instant
from hearthline.functions.numbers import exact_sum, nullify_non_positive
from hearthline.functions.text import code_key, spaces_key
from hearthline.operators.headers import find_headers_by_labels, locate_keys
from hearthline.operators.materials import join_active_codes, map_labels, resolve_codes
from hearthline.operators.merge import union_all
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.records import (
    LINEAGE_COLUMNS,
    body_cells,
    truncate_at_marker,
    agg_field,
    to_records,
)
from hearthline.operators.sheets import (
    VERSION_ORDER,
    SHEET_KEY,
    TABLE_KEY,
    CellSelector,
    select_cells_for_specs,
    join_cells,
    top_cell_timestamp,
)
from hearthline.operators.skew import salted_join
from hearthline.runtime import materialize
from hearthline.sinks.audit import with_file_metadata, audited, build_load_id
from hearthline.sinks.points import write_points
from hearthline.sinks.tables import KeyedTable, TableSpec
from hearthline.sources.tables import PlantData

STOCK = TableSpec(
    "raw_material_stock",
    ("site_id", "material_code", "date_time"),
    "date_time",
    index="CASE WHEN sinter_day IS NOT NULL THEN struct(site_id, sinter_day) END",
)
YARD_SOURCE = "yard_stock"
SINTER_SOURCE = "sinter_stock"

LABEL_HEADER = "particulars"
STOCK_HEADER = "physical stock"
YARD_END_MARKER = "sinter plant"
HEADER_SEARCH_ROWS = 20
TITLE_SEARCH_ROWS = 8
VALID_YEAR_RANGE = (2000, 2100)

SINTER_STOCK_LABEL = "stock qty"
SINTER_DATE_LABEL = "date"
SINTER_REPORT_KEY = "sinter_yard_mt"
SINTER_SEARCH_ROWS = 80
SINTER_DEFAULT_DATE_ROW = 5

_DAY_KEYS = ["site_id", "stock_day"]
# Cross-tab rows store their day in ``sinter_day``. They take precedence over yard lines, and later days over earlier.
_SINTER_DAY_KEYS = ["site_id", "sinter_day"]
_PRECEDENCE_ORDER = ["sinter_day", *VERSION_ORDER]


def _parse_title_timestamp() -> Column:
    """Return the first timestamp with a valid year in a yard sheet's title, defaulting to midnight of its day."""
    timestamps = transform(
        expr(f"filter(top_cells, cell -> cell.row_no <= {TITLE_SEARCH_ROWS})"),
        lambda cell: top_cell_timestamp(cell),
    )
    first_timestamp = get(
        F.filter(timestamps, lambda ts: year(ts).between(*VALID_YEAR_RANGE)), 0
    )
    return to_instant(
        coalesce(first_timestamp, col("period_start").cast("timestamp_ntz"))
    )


def find_layouts(sheets: DataFrame) -> DataFrame:
    """Return sheet layouts for both sources. Only yard sheets have a header row and a ``date_time`` in their title."""
    layouts = find_headers_by_labels(
        sheets,
        HEADER_SEARCH_ROWS,
        spaces_key,
        [f"^{LABEL_HEADER}$", f"^{STOCK_HEADER}$"],
    )
    timestamped = layouts.withColumns(
        {
            "header_row": expr(
                f"CASE WHEN source_name = '{YARD_SOURCE}' THEN header_row END"
            ),
            "stock_day": col("period_start"),
            "date_time": _parse_title_timestamp(),
        }
    )
    return locate_keys(timestamped, {"label": LABEL_HEADER, "stock": STOCK_HEADER})


def ends_yard() -> Column:
    """Check whether a cell starts the sinter plant section, which is not part of the yard."""
    return spaces_key("txt") == YARD_END_MARKER


def read_yard_lines(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse ``label_text`` and ``stock_mt`` from each line above the sinter plant section."""
    lines = to_records(
        body_cells(cells, layouts),
        nullif(agg_field("label", cell_text()), lit("")).alias("label_text"),
        agg_field("stock", cell_number()).alias("stock_mt"),
        bool_or(ends_yard()).alias("ends_yard"),
        carry=["stock_day", "date_time"],
    )
    return truncate_at_marker(lines, "ends_yard")


def map_material_codes(
    lines: DataFrame, rules: DataFrame, materials: DataFrame
) -> DataFrame:
    """Map labels to report keys and master codes. Lines without a report key, such as subtotals, get no code."""
    code = expr(
        "CASE WHEN report_key IS NOT NULL THEN coalesce(db_code, report_key) END"
    )
    return resolve_codes(map_labels(lines, rules), materials, code)


def read_sinter_stock(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse each workbook's daily sinter stock. Missing or non-positive values are flagged as ``is_delete``."""
    sheets = layouts.where(col("source_name") == SINTER_SOURCE).select(
        *LINEAGE_COLUMNS, "period_start", "material_code"
    )
    cells = join_cells(cells.where(f"row_no <= {SINTER_SEARCH_ROWS}"), sheets)

    def find_label_row(label: str) -> Column:
        return F.min(when(code_key("txt") == label, col("row_no"))).over(
            Window.partitionBy(*TABLE_KEY)
        )

    with_label_rows = cells.withColumn("number", cell_number()).withColumns(
        {
            "stock_row": find_label_row(SINTER_STOCK_LABEL),
            "date_row": coalesce(
                find_label_row(SINTER_DATE_LABEL), lit(SINTER_DEFAULT_DATE_ROW)
            ),
        }
    )
    column_values = (
        with_label_rows.where("stock_row IS NOT NULL")
        .groupBy(*sheets.columns, "col_no")
        .agg(
            expr("max(number) FILTER (WHERE row_no = date_row) AS day_no"),
            expr(
                "max(number) FILTER (WHERE row_no = stock_row AND number > 0) AS stock_mt"
            ),
        )
    )
    daily_stock = column_values.where(
        "day_no BETWEEN 1 AND day(last_day(period_start)) AND day_no % 1 = 0"
    ).withColumns(
        {
            "stock_day": expr("date_add(period_start, try_cast(day_no AS int) - 1)"),
            "is_delete": expr("stock_mt IS NULL"),
        }
    )
    return keep_latest_per_key(daily_stock, [*TABLE_KEY, "stock_day"], [-col("col_no")])


def read_stock(data: PlantData, cells: DataFrame, layouts: DataFrame) -> ParsedFeed:
    """Parse the entries of both sources, distinguished by ``kind``:

    - ``sheet``: a yard sheet that has a header, with its timestamp;
    - ``total`` and ``report``: that sheet's lines summed by master code and by report key, respectively;
    - ``sinter``: one day of a cross-tab, with its master code if the code is active.
    """
    is_required = when(
        col("source_name") == SINTER_SOURCE, col("row_no") <= SINTER_SEARCH_ROWS
    ).otherwise(
        expr("row_no > header_row")
        & (expr("col_no IN (label_col, stock_col)") | ends_yard())
    )
    required_cells = (
        join_cells(cells, layouts)
        .where(is_required)
        .select(*SHEET_KEY, "row_no", "col_no", "txt", "num", "ts")
    )
    cells = materialize(required_cells)
    materials = data["materials"]
    lines = materialize(
        map_material_codes(
            read_yard_lines(cells, layouts), data["field_rules"], materials
        )
    )

    sheet_cols = ["site_id", *VERSION_ORDER, "stock_day", "date_time"]
    sinter = join_active_codes(
        read_sinter_stock(cells, layouts),
        materials,
        "material_code",
        master_code="master_code",
    )
    total = exact_sum(col("stock_mt")).alias("stock_mt")
    entries_by_kind = {
        "sheet": layouts.where("header_row IS NOT NULL").select(
            *sheet_cols, "spec_id", "sheet_idx"
        ),
        "total": lines.dropna(subset=["material_code", "stock_mt"])
        .groupBy(*sheet_cols, "material_code")
        .agg(total),
        "report": lines.dropna(subset=["report_key", "stock_mt"])
        .groupBy(*sheet_cols, "report_key")
        .agg(total),
        "sinter": sinter.selectExpr(
            *LINEAGE_COLUMNS, "stock_day", "stock_mt", "master_code AS material_code"
        ),
    }
    invalid_lines = lines.where(
        "report_key IS NOT NULL AND (stock_mt IS NULL OR material_code IS NULL)"
    )
    return ParsedFeed(
        layouts,
        union_all(
            [
                rows.withColumn("kind", lit(kind))
                for kind, rows in entries_by_kind.items()
            ]
        ),
        [
            finding(
                layouts.where(f"header_row IS NULL AND source_name = '{YARD_SOURCE}'"),
                "no_header",
            ),
            finding(
                invalid_lines,
                expr("if(stock_mt IS NULL, 'blank_stock', 'unresolved_code')"),
                col("label_text"),
            ),
        ],
    )


def _get_latest_per_day(
    entries: DataFrame, kind: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    return keep_latest_per_key(
        entries.where(col("kind") == kind), [*group_keys, *_DAY_KEYS], VERSION_ORDER
    )


def _add_stock_timestamp(
    daily_rows: DataFrame, entries: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Set ``date_time`` to the timestamp of the day's latest yard sheet, defaulting to midnight."""
    sheet_times = _get_latest_per_day(entries, "sheet", group_keys).select(
        *group_keys, *_DAY_KEYS, "date_time"
    )
    joined = daily_rows.drop("date_time").join(
        sheet_times, [*group_keys, *_DAY_KEYS], "left"
    )
    return joined.withColumn(
        "date_time", coalesce("date_time", to_instant("stock_day"))
    )


def get_report_totals(entries: DataFrame) -> DataFrame:
    """Sum the stock reported in the latest sheets by site, day and ``report_key``, ignoring the material master."""
    latest_sheets = _get_latest_per_day(entries, "sheet")
    yard = entries.where("kind = 'report'").join(
        latest_sheets, [*_DAY_KEYS, "file_id"], "left_semi"
    )
    sinter = _get_latest_per_day(entries, "sinter").withColumn(
        "report_key", lit(SINTER_REPORT_KEY)
    )
    grouped = yard.unionByName(sinter.dropna(subset="stock_mt")).groupBy(
        *_DAY_KEYS, "report_key"
    )
    return _add_stock_timestamp(
        grouped.agg(exact_sum(col("stock_mt")).alias("stock_mt")), entries
    )


class StockFeed(Feed):
    """Stores stock tonnages and audits each workbook's load.

    Sinter stock takes its timestamp from that day's yard sheet, so its key can change between runs. The existing
    row is therefore looked up by day, and replaced or deleted regardless of its timestamp.
    """

    name = "stock"
    payloads = {STOCK: ("stock_mt",)}
    measures = ("stock_mt",)
    lineage = (*_PRECEDENCE_ORDER, "import_batch_id")
    key_fixes_day = False
    newest_wins = False
    unit = _DAY_KEYS
    measurement = "rm_stock"

    def header_cells(self, specs: Sequence[Row]) -> CellSelector:
        """Select the candidate title timestamp cells and header cells of the yard sheets."""
        header_pattern = "|".join(
            header.split()[0] for header in (LABEL_HEADER, STOCK_HEADER)
        )
        in_title = (
            f"row_no <= {TITLE_SEARCH_ROWS} AND (ts IS NOT NULL OR txt RLIKE '[0-9]')"
        )
        in_header = (
            f"row_no <= {HEADER_SEARCH_ROWS} AND lower(txt) RLIKE '{header_pattern}'"
        )
        return select_cells_for_specs(
            [spec for spec in specs if spec.source_name == YARD_SOURCE],
            f"{in_title} OR {in_header}",
        )

    def sheets_for(
        self, sheets: DataFrame, first_day: Column, last_day: Column
    ) -> DataFrame:
        """Return the yard sheets timestamped within the date range, and all cross-tabs.

        Cross-tabs cannot be pruned because a yard sheet's title can move any of their days into the range.
        """
        in_range = local_day(_parse_title_timestamp()).between(first_day, last_day)
        return sheets.where((col("source_name") == SINTER_SOURCE) | in_range)

    def sheets_covering(
        self, zones: DataFrame, first_day: Column, last_day: Column
    ) -> DataFrame:
        """Return the yard sheets that overlap the date range, and the relevant cross-tabs.

        A cross-tab is relevant if one of its days is in the range or may take its timestamp from those yard sheets.
        """
        yard_sheets = super().sheets_covering(
            zones.where(col("source_name") == YARD_SOURCE), first_day, last_day
        )
        site_bounds = yard_sheets.groupBy("site_id").agg(
            F.min("first_day").alias("low"), F.max("last_day").alias("high")
        )
        crosstabs = salted_join(
            zones.where(col("source_name") == SINTER_SOURCE),
            site_bounds,
            ["site_id"],
            "file_id",
            "left",
        )
        crosstabs = super().sheets_covering(
            crosstabs, least("low", first_day), greatest("high", last_day)
        )
        return yard_sheets.unionByName(crosstabs.drop("low", "high"))

    def read(self, run: FeedRun) -> ParsedFeed:
        # Yard sheets outside the range have no cells here, but still determine their day's timestamp.
        return read_stock(
            run.data, run.book.cells, materialize(find_layouts(run.book.sheets))
        )

    def record(self, run: FeedRun, reading: ParsedFeed) -> DataFrame:
        """Return the entries to record. Cross-tab days use midnight, which applies unless a yard sheet sets a time."""
        return (
            reading.entries.where("kind != 'report'")
            .drop("report_key")
            .withColumns(
                {
                    "date_time": coalesce("date_time", to_instant("stock_day")),
                    "sinter_day": expr("CASE WHEN kind = 'sinter' THEN stock_day END"),
                }
            )
            .withColumn("day", local_day("date_time"))
        )

    def sheet_days(self, run: FeedRun, reading: ParsedFeed) -> DataFrame:
        sheets = self.record(run, reading).where("kind != 'total'")
        return sheets.select(
            *TABLE_KEY, explode(array("stock_day", "day")).alias("day")
        )

    def resolve(
        self, run: FeedRun, entries: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the highest-precedence tonnage per key. Deleted or superseded sinter days are included but not stored."""
        sinter = _add_stock_timestamp(
            _get_latest_per_day(entries, "sinter", by).dropna(subset="material_code"),
            entries,
            by,
        )
        rows = union_all(
            [
                entries.where("kind = 'total'"),
                sinter.withColumn("sinter_day", col("stock_day")),
            ]
        )
        is_tombstone = col("stock_mt").isNull()
        precedence_window = Window.partitionBy(*by, *STOCK.keys).orderBy(
            is_tombstone, *map(desc, [*_PRECEDENCE_ORDER, "stock_day"])
        )
        ranked = rows.withColumn(
            "is_stored", (row_number().over(precedence_window) == 1) & ~is_tombstone
        )
        return (
            ranked.where("is_stored OR sinter_day IS NOT NULL")
            .drop("kind", "report_key")
            .withColumns(
                {
                    "day": when(is_tombstone, col("stock_day")).otherwise(
                        local_day("date_time")
                    ),
                    "import_batch_id": build_load_id(run.warehouse, self.name),
                    **nullify_non_positive(["stock_mt"]),
                }
            )
        )

    def resolve_recorded(
        self, run: FeedRun, entries: DataFrame, keys: DataFrame
    ) -> DataFrame:
        return self.resolve(run, entries).join(keys, self.keys, "left_semi")

    def store(self, run: FeedRun, rows: DataFrame) -> None:
        def merge(table: TableSpec, target: KeyedTable) -> None:
            updates = self.table_rows(table, rows)
            stale_rows = None
            if target.exists():
                existing = target.read_matching(rows).join(
                    rows, _SINTER_DAY_KEYS, "left_semi"
                )
                stale_rows = materialize(
                    existing.join(
                        updates,
                        [*STOCK.keys, *_PRECEDENCE_ORDER, "stock_mt"],
                        "left_anti",
                    )
                )
            target.upsert(updates, deletes=stale_rows)

        self.write_tables(run, merge)

    def audit(
        self, run: FeedRun, reading: ParsedFeed, rows: DataFrame
    ) -> AbstractContextManager:
        """Audit all workbooks or, for a date range, only those that contribute rows or are unreadable."""
        workbooks = with_file_metadata(run.data.workbooks_of(self.name)).dropDuplicates(
            ["file_id"]
        )
        if run.scope.days:
            workbooks = workbooks.join(rows, "file_id", "left_semi").unionByName(
                workbooks.where("NOT is_readable")
            )
        file_counts = (
            union_all([rows.select("file_id", "is_stored"), *reading.findings])
            .groupBy("file_id")
            .agg(
                count_if("is_stored").alias("row_count"),
                count("problem").alias("error_count"),
            )
        )
        loads = workbooks.join(file_counts, "file_id", "left").fillna(
            0, ["row_count", "error_count"]
        )
        error = expr("CASE WHEN NOT is_readable THEN 'unreadable' END")
        return audited(run.warehouse, self.name, loads.withColumn("error", error))

    def points(self, run: FeedRun, entries: DataFrame) -> DataFrame:
        """Build one metric point per site and report time, with a field per report key."""
        field = struct(
            col("report_key").alias("field_name"), col("stock_mt").alias("amount")
        )
        by_day = get_report_totals(entries).groupBy(
            *_DAY_KEYS, "date_time", local_day("date_time").alias("day")
        )
        reports = by_day.agg(sort_array(collect_list(field)).alias("payload")).where(
            run.scope.covers()
        )
        return keep_latest_per_key(
            reports, ["site_id", "date_time"], ["stock_day"]
        ).selectExpr(
            "site_id",
            "date_time AS point_time",
            "'' AS key_tag",
            "'' AS sample_tag",
            "payload",
            "stock_day",
        )

    def store_points(self, run: FeedRun, entries: DataFrame) -> None:
        """Replace each day's stored point regardless of its timestamp, or delete it if the day has no values left."""
        days = _add_stock_timestamp(
            entries.where("kind IN ('sheet', 'sinter')").select(*_DAY_KEYS).distinct(),
            entries,
        )
        in_scope = materialize(
            days.withColumn("day", local_day("date_time"))
            .where(run.scope.covers())
            .select(*_DAY_KEYS)
        )
        write_points(
            run.warehouse,
            self.measurement,
            self.points(run, entries),
            replaced=in_scope,
        )

    def rivals(self, ledger: KeyedTable, changed: DataFrame) -> DataFrame:
        """Return only the ledger rows for the changed days and for days that share a timestamp with them."""
        timestamps = (
            super()
            .rivals(ledger, changed)
            .select("site_id", "date_time", local_day("date_time").alias("day"))
        )
        conflicts = ledger.read_around(timestamps).join(
            timestamps, ["site_id", "date_time"], "left_semi"
        )
        return super().rivals(
            ledger,
            materialize(
                conflicts.select(*_DAY_KEYS)
                .union(changed.select(*_DAY_KEYS))
                .distinct()
            ),
        )

    def affected_keys(self, history: DataFrame, changed: DataFrame) -> DataFrame:
        """Return the keys of the changed rows, plus every key that the sinter stock for those days could have."""
        day_history = history.join(changed, _DAY_KEYS, "left_semi")
        sinter_codes = (
            day_history.where("sinter_day IS NOT NULL")
            .select(*_DAY_KEYS, "material_code")
            .distinct()
        )
        candidate_keys = (
            day_history.select(*_DAY_KEYS, "date_time")
            .distinct()
            .join(sinter_codes, _DAY_KEYS)
        )
        return (
            changed.select(*self.keys).union(candidate_keys.select(*self.keys)).dropna()
        )

    def replay(self, history: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the last row per key, excluding sinter rows whose day's stock a later run moved or deleted."""
        sinter_writes = history.where(
            "sinter_day IS NOT NULL AND (is_stored OR stock_mt IS NULL)"
        )
        latest_writes = sinter_writes.groupBy(*_SINTER_DAY_KEYS).agg(
            F.max(PART_COLUMN).alias(PART_COLUMN)
        )
        rows = super().replay(history, keys)
        return rows.where("sinter_day IS NULL").unionByName(
            rows.join(latest_writes, [*_SINTER_DAY_KEYS, PART_COLUMN], "left_semi")
        )
