"""Content-addressed store that keeps one copy of each distinct sheet's cells and laboratory records.

A report is saved many times a day and most of its sheets do not change between saves. Sheets are deduplicated by a
hash of their cells, and a small index table maps each workbook's sheets to the stored contents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from hearthline.feeds.readings import LABORATORY_FEEDS, read_raw_records
from hearthline.operators.headers import select_header_cells
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.sheets import (
    SHEET_KEY,
    TABLE_KEY,
    SheetSet,
    prefilter_cells_by_sheet_name,
    join_cells,
    list_sheets,
    select_sheets,
)
from hearthline.operators.skew import hot_key_join
from hearthline.runtime import materialize, scratch_scope
from hearthline.sinks.manifest import (
    CELL,
    CellManifest,
    Receipts,
    by_workbook,
    under_settings,
)
from hearthline.sinks.tables import TableSpec
from hearthline.sinks.warehouse import Warehouse
from hearthline.sources.tables import PlantData

CONTENT_KEYS = ["site_id", "content_id"]
_STORE_NAME = "content_store"


class ContentStore:
    """A warehouse's content store. ``sheets`` maps workbook sheets to cells (``contents``) and records (``parses``)."""

    def __init__(self, warehouse: Warehouse):
        self.sheets = warehouse.table(by_workbook(f"{_STORE_NAME}/sheets", "sheet_idx"))
        self.contents = _AppendOnlyTable(
            warehouse, f"{_STORE_NAME}/cells", CONTENT_KEYS
        )
        self.parses = _AppendOnlyTable(
            warehouse, f"{_STORE_NAME}/records", [*CONTENT_KEYS, "spec_key"]
        )
        self._manifest = CellManifest(warehouse, _STORE_NAME)
        self._receipts = Receipts(warehouse, _STORE_NAME)

    def refresh(self, data: PlantData) -> None:
        """Ingest new or changed workbooks, copying and parsing only the contents that are not stored yet."""
        self._manifest.survey(data)
        with scratch_scope(data.spark):
            workbooks = materialize(
                under_settings(
                    self._manifest.describe(data["workbooks"]), repr(data.specs)
                )
            )
            changed = materialize(self._receipts.missing(workbooks))
            if self.sheets.exists() and changed.isEmpty():
                return
            versions = changed.select("file_id", "site_id", "fetched_at")
            sheets = materialize(
                self._manifest.sheets(changed).join(versions, "file_id")
            )
            new_sheets = self.contents.unseen(sheets.select(*SHEET_KEY, *CONTENT_KEYS))
            self.contents.add(
                new_sheets,
                join_cells(
                    data.only_workbooks(new_sheets)["sheet_cells"], new_sheets
                ).drop(*SHEET_KEY),
            )
            self._parse(data, self.parses.unseen(_select_lab_sheets(data, sheets)))
            self.sheets.rewrite(
                changed,
                lambda existing: sheets.unionByName(
                    existing.join(changed, "file_id", "left_anti")
                ),
                sheets.limit(0),
            )
            self._receipts.commit(changed)

    def cells(self, sheets: DataFrame | None = None) -> DataFrame:
        """Return the cell table rows for the given stored ``sheets``, or for all sheets by default."""
        sheet_columns = ["file_id", "site_id", "sheet_idx", "sheet_name"]
        requested = (self.sheets.read() if sheets is None else sheets).select(
            *sheet_columns, "content_id"
        )
        return self.contents.expand(requested).select(*sheet_columns, *CELL)

    def records(self, data: PlantData) -> DataFrame:
        """Return the stored :func:`read_raw_records` output for every workbook's sheets, without scanning cells."""
        tables = materialize(
            _select_lab_sheets(data, self.sheets.read()).select(
                *TABLE_KEY, "feed", *self.parses.keys
            )
        )
        return self.parses.expand(tables).select(
            *TABLE_KEY, "site_id", "feed", "row_no", "cells"
        )

    def _parse(self, data: PlantData, tables: DataFrame) -> None:
        """Parse each content from one representative sheet, so the scan can skip most other cells by sheet name."""
        cells = prefilter_cells_by_sheet_name(
            data.only_workbooks(tables)["sheet_cells"], tables
        )
        sheets = list_sheets(
            cells,
            select_header_cells(
                spec for spec in data.specs if spec.feed in LABORATORY_FEEDS
            ),
        )
        sheet_set = SheetSet(
            tables.join(sheets.select(*SHEET_KEY, "top_cells"), SHEET_KEY), cells
        )
        records = read_raw_records(sheet_set, carry=["content_id", "spec_key"])
        self.parses.add(tables, records.select(*self.parses.keys, "row_no", "cells"))


def _select_lab_sheets(data: PlantData, sheets: DataFrame) -> DataFrame:
    """Select the sheets that match a laboratory spec. ``spec_key`` hashes the spec fields that affect parsing."""
    specs = data["sheet_specs"].where(col("feed").isin(*LABORATORY_FEEDS))
    tables = select_sheets(
        sheets.select(*SHEET_KEY, "sheet_name", "content_id"), data["workbooks"], specs
    )
    return tables.withColumn(
        "spec_key", xxhash64("spec_id", "feed", "header_row", "first_col", "last_col")
    )


class _AppendOnlyTable:
    """A table whose rows are immutable once their key is stored. Each batch has its own partition, tracked in a catalog."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows = warehouse.table(
            TableSpec(name, keys, None, section="addition", gathered=False)
        )
        self.catalog = warehouse.table(
            TableSpec(f"{name}_catalog", keys, None, section="pmod(site_id, 16)")
        )

    def unseen(self, sheets: DataFrame) -> DataFrame:
        """Return one representative sheet for each key that is not stored yet."""
        deduplicated = keep_latest_per_key(sheets, self.keys, SHEET_KEY)
        if self.catalog.exists():
            deduplicated = deduplicated.join(
                self.catalog.read_around(sheets), self.keys, "left_anti"
            )
        return materialize(deduplicated)

    def add(self, new_sheets: DataFrame, rows: DataFrame) -> None:
        """Append the rows for new keys. A retry after a failure overwrites the same partition, avoiding duplicates."""
        batch_id = lit(self.catalog.version() + 1)
        catalog_entries, rows = (
            df.withColumn("addition", batch_id)
            for df in (new_sheets.select(*self.keys), rows)
        )
        self.rows.rewrite(catalog_entries, lambda _: rows, rows.limit(0))
        self.catalog.upsert(catalog_entries)

    def expand(self, sheets: DataFrame) -> DataFrame:
        """Join each sheet to its stored rows. The key is skewed: an empty template may make up a third of all sheets."""
        catalog_entries = self.catalog.read_around(sheets).join(
            sheets.select(*self.keys).distinct(), self.keys, "left_semi"
        )
        return hot_key_join(
            sheets,
            self.rows.read_around(catalog_entries).drop("addition"),
            self.keys,
            spread_by="file_id",
        )
