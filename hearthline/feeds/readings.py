"""Helpers that parse each feed's rows from the input tables, for jobs that analyze them without loading them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, inline, struct, when

from hearthline.feeds import charge, fines, hot_metal, sinter
from hearthline.feeds.runner import load_feed_sheets
from hearthline.functions.cells import cell_text, is_non_blank
from hearthline.functions.numbers import nullify_non_positive
from hearthline.operators.headers import (
    column_names,
    resolve_fixed_headers,
    extended_last_col,
)
from hearthline.operators.records import body_cells, truncate_at_gap
from hearthline.operators.sheets import (
    SHEET_KEY,
    TABLE_KEY,
    SheetSet,
    estimate_sheet_tasks,
)
from hearthline.runtime import materialize
from hearthline.sources.tables import PlantData

# Feeds whose tables have free-form headers in a fixed row.
LABORATORY_FEEDS = ("rm", "sinter", "dust_chemical", "fines")


def read_raw_records(sheet_set: SheetSet, carry: Sequence[str] = ()) -> DataFrame:
    """Return one record per data row of the laboratory tables, with its raw ``cells`` and their source headers.

    ``carry`` lists sheet columns to include in each record. Cells are shuffled once, by sheet, before being joined
    to their headers.
    """
    is_fines = col("feed") == "fines"
    layouts = materialize(
        resolve_fixed_headers(sheet_set.sheets)
        .withColumns(
            {
                "last_col": when(
                    is_fines, extended_last_col(fines.EXTRA_COLUMNS)
                ).otherwise(col("last_col")),
                "column_names": column_names(),
            }
        )
        .drop("top_cells", "header")
    )
    cell = struct(
        "col_no",
        expr(
            "coalesce(try_element_at(column_names, col_no), concat('UNNAMED_', col_no)) AS column_name"
        ),
        "kind",
        cell_text().alias("cell_text"),
    )
    cells_by_sheet = sheet_set.cells.drop("site_id", "sheet_name").repartition(
        estimate_sheet_tasks(layouts), *SHEET_KEY
    )
    body = (
        body_cells(cells_by_sheet, layouts)
        .where(is_non_blank())
        .withColumn("cell", cell)
    )
    rows = body.groupBy(*TABLE_KEY, "row_no", "site_id", "feed", *carry).agg(
        collect_list("cell").alias("cells")
    )
    return truncate_at_gap(rows, when(is_fines, fines.MAX_BLANK_ROWS))


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode the output of :func:`read_raw_records` into one row per cell."""
    return records.select("*", inline("cells")).select(
        "file_id",
        "spec_id",
        "row_no",
        "col_no",
        "site_id",
        "sheet_idx",
        "column_name",
        "kind",
        "cell_text",
    )


def read_sinter_samples(data: PlantData) -> DataFrame:
    """Read the sinter samples from all workbooks."""
    sheet_set = load_feed_sheets(data, "sinter")
    return sinter.read_samples(
        sheet_set.cells,
        materialize(sinter.find_layouts(sheet_set.sheets, data["field_rules"])),
    )


def read_cast_entries(data: PlantData) -> DataFrame:
    """Read the entries with a cast number from all workbooks, replacing non-positive measures with null."""
    sheet_set = load_feed_sheets(data, "hot_metal")
    layouts = materialize(hot_metal.find_layouts(sheet_set.sheets, data["field_rules"]))
    entries = hot_metal.read_entries(sheet_set.cells, layouts).where(
        "cast_no IS NOT NULL"
    )
    return entries.withColumns(nullify_non_positive(hot_metal.MEASURES))


def read_hopper_weights(data: PlantData) -> DataFrame:
    """Read the non-null hopper weights from the latest entry for each charge."""
    sheet_set = load_feed_sheets(data, "charge")
    history = data["hopper_history"]
    layouts = materialize(
        charge.validate_layouts(charge.find_layouts(sheet_set.sheets), history)
    )
    charges = charge.get_latest_charges(
        charge.read_entries(sheet_set.cells, layouts), layouts, history
    )
    return charge.hopper_weights(charges).where("kg IS NOT NULL")
