"""Diff each version of a workbook against the previous version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from hearthline.functions.numbers import parse_number
from hearthline.operators.ordered import Series, with_preceding_max
from hearthline.operators.sheets import VERSION_ORDER, SHEET_KEY
from hearthline.runtime import materialize

CHANGE_TYPES = ("added", "removed", "retyped", "overwritten")
_SHEET_ROW_KEY = [*SHEET_KEY, "row_no"]
_CONTENT_COLUMNS = ["kind", "txt", "num", "ts"]


def link_previous_versions(workbooks: DataFrame) -> DataFrame:
    """Return each workbook that has a previous version with the same site and path, with its ``previous_file_id``."""
    version_series = Series.in_time(["site_id", "file_path"], *VERSION_ORDER)
    linked = with_preceding_max(
        workbooks, version_series, previous=struct(*VERSION_ORDER)
    )
    return linked.where("previous IS NOT NULL").selectExpr(
        "file_id", "site_id", "previous.file_id AS previous_file_id"
    )


def count_cell_changes(cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Count changed cells by change type for each version and changed sheet. Workbooks without cells are skipped.

    Most rows are unchanged, so rows are first compared by a 128-bit digest. Only edited rows are then compared
    cell by cell.
    """
    row_hashes = [
        bit_xor(xxhash64(lit(seed), "col_no", *_CONTENT_COLUMNS)) for seed in (0, 1)
    ]
    digests = materialize(
        cells.groupBy(*_SHEET_ROW_KEY).agg(
            struct(count("*").alias("size"), *row_hashes).alias("digest")
        )
    )
    version_links = materialize(
        link_previous_versions(
            workbooks.join(digests.select("file_id").distinct(), "file_id", "left_semi")
        )
    )

    new_digests = digests.join(version_links, "file_id", "left_semi").withColumnRenamed(
        "digest", "new"
    )
    old_digests = digests.withColumnsRenamed(
        {"file_id": "previous_file_id", "digest": "old"}
    )
    old_digests = old_digests.join(version_links, "previous_file_id").select(
        *_SHEET_ROW_KEY, "old"
    )
    changed_rows = materialize(
        new_digests.join(old_digests, _SHEET_ROW_KEY, "full").where(
            "new IS DISTINCT FROM old"
        )
    )

    added_or_removed_rows = changed_rows.where("old IS NULL OR new IS NULL").selectExpr(
        *SHEET_KEY,
        "if(old IS NULL, 'added', 'removed') AS change",
        "coalesce(new.size, old.size) AS cells",
    )
    edited_rows = materialize(
        changed_rows.dropna(subset=["old", "new"])
        .select(*_SHEET_ROW_KEY)
        .join(version_links, "file_id")
    )
    counts = (
        added_or_removed_rows.unionByName(_diff_cells(cells, edited_rows))
        .groupBy(*SHEET_KEY)
        .agg(
            *(
                expr(f"sum(if(change = '{change_type}', cells, 0)) AS {change_type}")
                for change_type in CHANGE_TYPES
            )
        )
    )
    return counts.join(version_links, "file_id").select(
        *SHEET_KEY, "site_id", "previous_file_id", *CHANGE_TYPES
    )


def _diff_cells(cells: DataFrame, edited_rows: DataFrame) -> DataFrame:
    """Return one row per changed cell in ``edited_rows``. A cell is ``retyped`` if its numeric value is unchanged."""
    versions = edited_rows.selectExpr(
        "file_id AS save",
        "sheet_idx",
        "row_no",
        "explode(array(previous_file_id, file_id)) AS file_id",
    )
    cell_pairs = (
        cells.join(versions, _SHEET_ROW_KEY)
        .groupBy("save", "sheet_idx", "row_no", "col_no")
        .agg(
            F.max(when(expr("file_id != save"), struct(*_CONTENT_COLUMNS))).alias(
                "old"
            ),
            F.max(when(expr("file_id = save"), struct(*_CONTENT_COLUMNS))).alias("new"),
        )
    )
    old_number, new_number = (
        coalesce(f"{side}.num", parse_number(f"{side}.txt")) for side in ("old", "new")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(old_number == new_number, "retyped")
        .otherwise("overwritten")
    )
    return cell_pairs.where("new IS DISTINCT FROM old").select(
        col("save").alias("file_id"),
        "sheet_idx",
        change_type.alias("change"),
        lit(1).alias("cells"),
    )
