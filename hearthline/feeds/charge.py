"""Furnace charge feed: converts daily hopper weights to tonnes per material using the hopper history."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    upper,
)

from hearthline.feeds.base import PART_COLUMN, Feed, FeedRun, ParsedFeed, finding
from hearthline.functions.cells import cell_timestamp, cell_number
from hearthline.functions.dates import local_day, to_instant
from hearthline.functions.numbers import row_total, strict_exact_array_sum
from hearthline.operators.headers import find_headers_by_labels, locate_keys
from hearthline.operators.hoppers import (
    HOPPER_NUMBERS,
    with_material_codes,
    snapshots_for_days,
)
from hearthline.operators.ordered import keep_latest_per_key, asof_join_small_groups
from hearthline.operators.records import body_cells, agg_field, agg_fields, to_records
from hearthline.operators.sheets import (
    VERSION_ORDER,
    CellSelector,
    select_cells_for_specs,
)
from hearthline.operators.skew import salted_join
from hearthline.runtime import materialize
from hearthline.settings import plant_settings
from hearthline.sinks.audit import with_file_metadata, audited, build_load_id
from hearthline.sinks.exports import EXPORT_DAY, export_by_day
from hearthline.sinks.tables import TableSpec

CHARGE_TABLE = TableSpec("charge_data", ("site_id", "date_time"), "date_time")
SOURCE = "charge"
_GRADE_COUNTS = {
    "sinter": 4,
    "pellet": 2,
    "ore": 12,
    "flux": 3,
    "coke": 2,
    "nut_coke": 2,
}
TONNAGE_COLUMNS = (
    *(
        f"{material}_{grade}_mt"
        for material, grade_count in _GRADE_COUNTS.items()
        for grade in range(1, grade_count + 1)
    ),
    "pci_mt",
)
PAYLOAD_COLUMNS = ("charge_no", "source_row_number", *TONNAGE_COLUMNS)

HEADER_SEARCH_ROWS = 50
# Target number of input cells per task. Charges are wide rows that are aggregated and sorted in full.
CELLS_PER_TASK = 1_000_000
_WEIGHT_HEADERS = {f"kg_{hopper}": f"HOPPER_{hopper}_ACT" for hopper in HOPPER_NUMBERS}
_HEADERS = {"moment": "DATETIME", "charge_no": "CHARGE_NO", **_WEIGHT_HEADERS}
_CHARGE_COLUMNS = [
    "site_id",
    "report_date",
    "date_time",
    *VERSION_ORDER,
    "spec_id",
    "charge_no",
    "source_row_number",
]


def find_layouts(sheets: DataFrame) -> DataFrame:
    """Detect sheet layouts, using the first row with both a timestamp label and a hopper label as the header."""

    def normalize_header(text: Column) -> Column:
        return regexp_replace(
            regexp_replace(upper(text), r"(?U)\s+", "_"), "^HOPPER_0+", "HOPPER_"
        )

    return locate_keys(
        find_headers_by_labels(
            sheets, HEADER_SEARCH_ROWS, normalize_header, ["^DATETIME$", "HOPPER"]
        ),
        _HEADERS,
    )


def _add_snapshot_flag(reports: DataFrame, history: DataFrame) -> DataFrame:
    first_snapshot_days = history.groupBy("site_id").agg(
        local_day(F.min("date_time")).alias("first_snapshot_day")
    )
    joined = salted_join(
        reports, first_snapshot_days, ["site_id"], spread_by="file_id", how="left"
    )
    return joined.withColumn(
        "has_snapshot", expr("(first_snapshot_day <= report_date) IS TRUE")
    )


def validate_layouts(layouts: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``has_snapshot`` (the site has a snapshot on or before the report date) and ``refusal`` (rejection reason)."""
    return _add_snapshot_flag(layouts, history).withColumn(
        "refusal",
        expr("""CASE
        WHEN header_row IS NULL THEN 'no_header'
        WHEN report_date IS NULL THEN 'no_report_date'
        WHEN NOT has_snapshot THEN 'no_snapshot'
    END"""),
    )


def read_entries(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the rows whose timestamp falls on the report date, collecting hopper weights into ``weights``."""
    rows = to_records(
        body_cells(cells, layouts.where("refusal IS NULL")).withColumn(
            "number", cell_number()
        ),
        agg_field("moment", cell_timestamp(month_first=True)).alias("moment"),
        *agg_fields(["charge_no", *_WEIGHT_HEADERS]),
        carry=["report_date"],
    )
    return rows.where("CAST(moment AS date) = report_date").select(
        "site_id",
        "report_date",
        *VERSION_ORDER,
        "spec_id",
        "sheet_idx",
        to_instant("moment").alias("date_time"),
        expr(
            "CASE WHEN charge_no > 0 AND charge_no % 1 = 0 THEN try_cast(charge_no AS bigint) END AS charge_no"
        ),
        col("row_no").alias("source_row_number"),
        array(*_WEIGHT_HEADERS).alias("weights"),
    )


def _deduplicate_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return keep_latest_per_key(
        entries, [*by, *CHARGE_TABLE.keys], [*VERSION_ORDER, "source_row_number"]
    )


def get_latest_charges(
    entries: DataFrame, reports: DataFrame, history: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest entry per charge, as-of joined to its ``snapshot``. ``reports`` lists the sites and dates.

    The snapshot is joined as a single struct, so an emptied hopper never falls back to an earlier code.
    """
    charges = _deduplicate_entries(entries, by)
    indexed = snapshots_for_days(history, reports).withColumn(
        "places", transform("codes", _tonnage_index)
    )
    unknown_mask = _hopper_bitmask(
        "snapshot_id IS NOT NULL AND codes[{slot}] IS NOT NULL AND places[{slot}] IS NULL"
    )
    snapshots = indexed.withColumn(
        "snapshot",
        struct("snapshot_id", "codes", "places", unknown_mask.alias("unknown")),
    )
    return asof_join_small_groups(
        charges,
        snapshots,
        ["site_id", "report_date"],
        "date_time",
        "snapshot",
        "snapshot_id",
    )


def _hopper_bitmask(condition: str) -> Column:
    """Build a bitmask of the hoppers that satisfy a SQL condition, where ``{slot}`` is the zero-based hopper index."""
    return expr(
        " | ".join(
            f"if({condition.format(slot=slot)}, {1 << slot}, 0)"
            for slot in range(len(_WEIGHT_HEADERS))
        )
    )


def _tonnage_index(code: Column) -> Column:
    """Map a hopper code to its index in ``TONNAGE_COLUMNS``, or null if the code is unmapped."""
    column_by_code = {column.removesuffix("_mt"): column for column in TONNAGE_COLUMNS}
    column_by_code |= {
        name.strip().lower(): column
        for name, column in plant_settings().hopper_columns.items()
    }
    map_args = ", ".join(
        f"{name!r}, {TONNAGE_COLUMNS.index(column)}"
        for name, column in column_by_code.items()
    )
    return try_element_at(expr(f"map({map_args})"), code)


def _hopper_weights_array() -> Column:
    """Build an array with one struct per non-null hopper weight. See :func:`hopper_weights` for the fields."""
    return expr(
        """filter(transform(weights, (kg, slot) -> CASE WHEN kg IS NOT NULL THEN struct(
        slot + 1 AS hopper_no, kg AS kg, snapshot.codes[slot] AS hopper_code, snapshot.places[slot] AS place,
        CASE WHEN snapshot.places[slot] IS NULL AND kg != 0 THEN CASE
            WHEN snapshot.snapshot_id IS NULL THEN 'no_snapshot'
            WHEN snapshot.codes[slot] IS NULL THEN 'empty_hopper'
            ELSE 'unknown_code'
        END END AS loss_reason) END), hopper -> hopper IS NOT NULL)"""
    )


def hopper_weights(charges: DataFrame) -> DataFrame:
    """Explode charges into one row per non-null hopper weight, with ``kg``, ``hopper_code`` and ``place``.

    ``place`` is the index in ``TONNAGE_COLUMNS``. Non-zero weights that map to no column have a ``loss_reason``.
    """
    return charges.select(
        *_CHARGE_COLUMNS, "snapshot.snapshot_id", inline(_hopper_weights_array())
    )


def sum_tonnages(charges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum each charge's hopper weights into tonnes per material. Non-positive totals become null.

    Weights are summed within each row, so a task holds only one charge at a time. ``unknown_hoppers``
    is a bitmask of the hoppers with a non-zero weight and an unmapped code.
    """
    keys = [*by, *_CHARGE_COLUMNS]
    with_hoppers = charges.select(
        *keys, "snapshot.*", "weights", _hopper_weights_array().alias("hoppers")
    )
    with_indices = with_hoppers.withColumn(
        "places", array_distinct(array_compact("hoppers.place"))
    )
    kg_by_material = expr(
        "transform(places, place -> filter(hoppers, hopper -> hopper.place = place).kg)"
    )
    tonnes = map_from_arrays(
        "places",
        transform(kg_by_material, lambda kg: strict_exact_array_sum(kg) / 1000),
    )
    unknown_mask = col("unknown").bitwiseAND(_hopper_bitmask("weights[{slot}] != 0"))
    totals = with_indices.select(
        *keys,
        "snapshot_id",
        coalesce(unknown_mask, lit(0)).alias("unknown_hoppers"),
        map_filter(tonnes, lambda _, amount: amount > 0).alias("tonnes"),
    )
    return totals.selectExpr(
        "* EXCEPT (tonnes)",
        *(
            f"try_element_at(tonnes, {index}) AS {name}"
            for index, name in enumerate(TONNAGE_COLUMNS)
        ),
    )


def build_load_audit(run: FeedRun, layouts: DataFrame, charges: DataFrame) -> DataFrame:
    """Build one audit row per workbook in the run's date range, with charge count, tonnage and any rejection ``error``.

    Earlier workbooks whose charges the run restates also get an audit row.
    """
    workbooks = run.data["workbooks"].where(
        (col("source_name") == SOURCE) & run.scope.covers("report_date")
    )
    totals = charges.groupBy("site_id", "file_id").agg(
        count("*").alias("row_count"),
        expr("count_if(unknown_hoppers != 0) AS error_count"),
        F.sum(row_total(TONNAGE_COLUMNS)).alias("total_mt"),
    )
    with_layouts = with_file_metadata(workbooks).join(
        layouts.select("file_id", "spec_id", "refusal"), "file_id", "left"
    )
    statuses = with_layouts.selectExpr(
        "site_id",
        "file_id",
        "report_date",
        "file_path",
        "file_sha256",
        "CASE WHEN NOT is_readable THEN 'unreadable' WHEN spec_id IS NULL THEN 'no_header' ELSE refusal END AS error",
    )
    return statuses.join(totals, ["site_id", "file_id"], "full").fillna(
        0, ["row_count", "error_count", "total_mt"]
    )


class ChargeFeed(Feed):
    """Loads tonnages per charge, audits each workbook load, and reports rejected logs and unmapped codes."""

    name = "charge"
    payloads = {CHARGE_TABLE: PAYLOAD_COLUMNS}
    measures = TONNAGE_COLUMNS
    lineage = (*VERSION_ORDER, "snapshot_id", "import_batch_id")
    code_statuses = ()
    # There is one log file per day, so a changed file only affects that day.
    lookback_days = 0

    def header_cells(self, specs: Sequence[Row]) -> CellSelector:
        """Select candidate header cells for the timestamp, charge number and hopper columns."""
        return select_cells_for_specs(
            specs,
            f"row_no <= {HEADER_SEARCH_ROWS} AND upper(txt) RLIKE 'HOPPER|DATETIME|CHARGE'",
        )

    def sheets_for(
        self, sheets: DataFrame, first_day: Column, last_day: Column
    ) -> DataFrame:
        return sheets.where(col("report_date").between(first_day, last_day))

    def read(self, run: FeedRun) -> ParsedFeed:
        layouts = materialize(
            validate_layouts(find_layouts(run.sheets), run.data["hopper_history"])
        )
        errors = layouts.withColumn(
            "fault",
            expr(
                "explode(array(if(header_row IS NULL, 'no_header', NULL), if(has_snapshot, NULL, 'no_snapshot')))"
            ),
        )
        paths = run.data["workbooks"].select("file_id", "file_path")
        rejected = errors.where("fault IS NOT NULL").join(paths, "file_id")
        entries = read_entries(run.book.cells, layouts).withColumn(
            "day", col("report_date")
        )
        num_tasks = (
            layouts.agg(F.sum("cell_count")).first()[0] or 0
        ) // CELLS_PER_TASK + 1
        return ParsedFeed(
            layouts,
            entries,
            [finding(rejected, col("fault"), col("file_path"))],
            num_tasks,
        )

    def record(self, run: FeedRun, parsed: ParsedFeed) -> DataFrame:
        """Return the entries to persist, including logs rejected only for a missing snapshot, which may arrive late."""
        layouts = parsed.layouts.withColumn(
            "refusal", expr("nullif(refusal, 'no_snapshot')")
        )
        return read_entries(run.book.cells, layouts).withColumn(
            "day", col("report_date")
        )

    def resolve(
        self, run: FeedRun, entries: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        reports = run.data.workbooks_of(self.name).where(
            run.scope.covers("report_date")
        )
        return self._weigh(run, entries, reports, by)

    def resolve_recorded(
        self, run: FeedRun, entries: DataFrame, keys: DataFrame
    ) -> DataFrame:
        return self._weigh(
            run,
            _add_snapshot_flag(entries, run.data["hopper_history"]).where(
                "has_snapshot"
            ),
            entries,
        )

    def resolve_chosen(
        self,
        run: FeedRun,
        entries: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Filter before computing tonnages, since a charge takes its keys and workbook from its latest entry."""
        return self.resolve(run, filter_fn(_deduplicate_entries(entries)))

    def _weigh(
        self,
        run: FeedRun,
        entries: DataFrame,
        reports: DataFrame,
        by: Sequence[str] = (),
    ) -> DataFrame:
        charges = get_latest_charges(entries, reports, run.data["hopper_history"], by)
        return sum_tonnages(charges, by).withColumns(
            {
                "day": col("report_date"),
                "import_batch_id": build_load_id(run.warehouse, self.name),
                "is_stored": lit(True),
            }
        )

    def audit(
        self, run: FeedRun, parsed: ParsedFeed, rows: DataFrame
    ) -> AbstractContextManager:
        return audited(
            run.warehouse,
            self.name,
            materialize(build_load_audit(run, parsed.layouts, rows)),
        )

    def export(
        self, run: FeedRun, parsed: ParsedFeed, rows: DataFrame, path: str
    ) -> None:
        export_by_day(
            self.table_rows(CHARGE_TABLE, rows).withColumn(
                EXPORT_DAY, local_day("date_time")
            ),
            path,
            CHARGE_TABLE.keys,
        )

    def row_findings(self, run: FeedRun, rows: DataFrame) -> list[DataFrame]:
        affected = rows.where("unknown_hoppers != 0").select(
            "file_id", "spec_id", "snapshot_id", "unknown_hoppers"
        )
        hoppers = (
            affected.distinct()
            .join(with_material_codes(run.data["hopper_history"]), "snapshot_id")
            .select("*", posexplode("codes").alias("slot", "code"))
        )
        unmapped_codes = hoppers.where("getbit(unknown_hoppers, slot) = 1").select(
            "site_id", "file_id", "spec_id", "code"
        )
        return [finding(unmapped_codes.distinct(), "unmapped_code", col("code"))]

    def workbook_findings(self, run: FeedRun, entries: DataFrame) -> list[DataFrame]:
        return self.row_findings(
            run,
            self.resolve(
                run, entries.withColumn(PART_COLUMN, col("file_id")), [PART_COLUMN]
            ),
        )
