"""Sinter chemistry: samples from both furnaces merged into one half-shift time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    min_by,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from hearthline.feeds.base import PART_COLUMN, Feed, FeedRun, ParsedFeed, finding
from hearthline.functions.cells import (
    cell_date,
    cell_lenient_number,
    cell_timestamp,
    cell_text,
)
from hearthline.functions.clocks import (
    SECONDS_PER_DAY,
    day_fraction_to_seconds,
    extract_last_time,
)
from hearthline.functions.dates import timestamp_at_seconds, to_instant, to_local
from hearthline.functions.numbers import nullify_non_positive
from hearthline.functions.shifts import (
    SHIFT_START_HOURS,
    anchor_violation_reason,
    half_shift_start,
    shift_hour,
    parse_shift_slot,
)
from hearthline.functions.text import trimmed
from hearthline.operators.headers import (
    resolve_fixed_headers,
    locate_fields,
    match_rules,
)
from hearthline.operators.materials import with_code_status
from hearthline.operators.ordered import keep_latest_per_key
from hearthline.operators.records import (
    body_cells,
    any_field_has_value,
    agg_field,
    agg_fields,
    to_records,
)
from hearthline.operators.sheets import VERSION_ORDER, TABLE_KEY
from hearthline.runtime import materialize
from hearthline.sinks.outbox import deliver_changes
from hearthline.sinks.tables import TableSpec

MEASURES = (
    "fe_t",
    "feo",
    "sio2",
    "al2o3",
    "cao",
    "mgo",
    "na2o",
    "k2o",
    "p",
    "mno",
    "tio2",
    "basicity",
)
CHEMISTRY_TABLE = TableSpec(
    "sinter_chemistry", ("site_id", "material_code", "date_time"), "date_time"
)
HALF_SHIFT_KEYS = ("site_id", "source_name", "anchor")
FINGERPRINT_TABLE = TableSpec("sinter_fingerprints", HALF_SHIFT_KEYS, "anchor")
_SAMPLE_COLUMNS = [
    *HALF_SHIFT_KEYS,
    "spec_id",
    "sheet_idx",
    "row_no",
    "material_code",
    "day",
    *MEASURES,
    *VERSION_ORDER,
]

# The furnaces alternate: if a sample does not specify its half of the shift, this source defaults to the first.
FIRST_HALF_SOURCE = "bf1_bunker"
ANCHOR_CONFLICT = "anchor_clash"


def fingerprint() -> Column:
    """Return a null-safe SHA-256 hash of all measures for change detection. Adding 0 normalizes -0.0 to 0.0."""
    values = ", ".join(f"{measure} + 0D" for measure in MEASURES)
    return expr(f"sha2(to_json(array({values})), 256)")


def find_layouts(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return sheet layouts with each field's column and the candidate event time columns in priority order."""
    matched = match_rules(resolve_fixed_headers(sheets), rules).withColumns(
        {
            "time_cols": expr(
                "filter(matches, m -> m.field_name = 'event_time').col_no"
            ),
            "time_labels": expr(
                "filter(matches, m -> m.field_name = 'event_time').label_text"
            ),
        }
    )
    return locate_fields(matched, ["date", "shift", *MEASURES])


def read_samples(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the rows that have a date, a shift and a measure, adding ``anchor``, ``event_time`` and ``fingerprint``.

    The event time comes from the first time column that holds a timestamp, a day fraction or a time of day in free
    text, and falls back to the file's timestamp. ``time_source`` records which was used.
    """
    is_time_col = expr("array_contains(time_cols, col_no)")
    body = (
        body_cells(cells, layouts)
        .withColumns(
            {
                "number": cell_lenient_number(),
                "moment": when(is_time_col, cell_timestamp()),
                "clock": when(
                    is_time_col,
                    coalesce(
                        day_fraction_to_seconds(col("num")),
                        extract_last_time(cell_text()),
                    ),
                ),
            }
        )
        .withColumn(
            "time_rank",
            expr(
                "CASE WHEN moment IS NOT NULL OR clock IS NOT NULL THEN int(array_position(time_cols, col_no)) END"
            ),
        )
    )
    rows = to_records(
        body,
        agg_field("date", cell_date()).alias("sheet_date"),
        agg_field("shift", shift_hour(trimmed("txt"))).alias("shift_hour"),
        agg_field("shift", parse_shift_slot(trimmed("txt"))).alias("slot"),
        F.min("time_rank").alias("time_rank"),
        min_by("moment", "time_rank").alias("moment"),
        min_by("clock", "time_rank").alias("clock"),
        any_field_has_value(MEASURES),
        *agg_fields(MEASURES),
    )
    samples = rows.where(
        "sheet_date IS NOT NULL AND shift_hour IS NOT NULL AND has_measure"
    ).join(
        layouts.select(
            *TABLE_KEY,
            "source_name",
            "material_code",
            "mtime",
            "received_at",
            "time_labels",
        ),
        TABLE_KEY,
    )

    slot = expr(f"coalesce(slot, if(source_name = '{FIRST_HALF_SOURCE}', 1, 2))")
    before_midnight = f"shift_hour = {SHIFT_START_HOURS['C']} AND clock >= 23 * 3600"
    sample_time = timestamp_at_seconds(
        "sheet_date", expr(f"clock - if({before_midnight}, {SECONDS_PER_DAY}, 0)")
    )
    file_time = to_local(coalesce(timestamp_seconds("mtime"), "received_at"))
    return samples.withColumns(
        {
            "anchor": half_shift_start("sheet_date", col("shift_hour"), slot),
            "event_time": coalesce("moment", sample_time, file_time),
            "time_source": expr(
                "coalesce(get(time_labels, time_rank - 1), nvl2(mtime, 'mtime', 'fetched_at'))"
            ),
            "fingerprint": fingerprint(),
        }
    ).drop(
        "shift_hour",
        "slot",
        "time_rank",
        "moment",
        "clock",
        "has_measure",
        "mtime",
        "received_at",
        "time_labels",
    )


def get_latest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest sample per workbook and half-shift. Sinter samples are never averaged."""
    return keep_latest_per_key(
        samples, ["file_id", "anchor"], ["event_time", "row_no", "sheet_idx"]
    )


def _flag_anchor_conflicts(
    samples: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Set ``problem`` to a conflict where both furnaces report an anchor. Only samples with no problem are stored."""
    anchor_window = Window.partitionBy(*group_keys, "site_id", "anchor")
    has_conflict = F.min("source_name").over(anchor_window) != F.max(
        "source_name"
    ).over(anchor_window)
    flagged = samples.withColumn(
        "problem", when(has_conflict, ANCHOR_CONFLICT).otherwise(col("problem"))
    )
    return flagged.withColumn("is_stored", col("problem").isNull())


class SinterFeed(Feed):
    """Upserts half-shifts whose chemistry changed. Those reported by both furnaces are deleted and quarantined."""

    name = "sinter"
    payloads = {CHEMISTRY_TABLE: ("source_name", *MEASURES)}
    measures = MEASURES
    unit = ["site_id", "anchor"]

    def read(self, run: FeedRun) -> ParsedFeed:
        layouts = materialize(find_layouts(run.sheets, run.data["field_rules"]))
        return ParsedFeed(
            layouts,
            read_samples(run.book.cells, layouts).withColumnRenamed(
                "sheet_date", "day"
            ),
        )

    def record(self, run: FeedRun, reading: ParsedFeed) -> DataFrame:
        return reading.entries.select(
            *_SAMPLE_COLUMNS, "event_time", to_instant("anchor").alias("date_time")
        )

    def entry_order(self) -> list[str]:
        return [*VERSION_ORDER, "event_time", "row_no", "sheet_idx"]

    def resolve(
        self, run: FeedRun, entries: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the last sample per source and anchor from the latest workbook version.

        Measures are left unchanged. ``problem`` holds the rejection reason, if any.
        """
        latest = keep_latest_per_key(
            entries, [*by, *HALF_SHIFT_KEYS], self.entry_order()
        ).select(*by, *_SAMPLE_COLUMNS)
        problem = coalesce(
            anchor_violation_reason(col("anchor")),
            expr("concat(nullif(code_status, 'active'), '_code')"),
        )
        with_status = with_code_status(latest, run.data["materials"])
        return _flag_anchor_conflicts(
            with_status.withColumns(
                {"problem": problem, "date_time": to_instant("anchor")}
            ),
            by,
        )

    def table_rows(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        return super().table_rows(
            table, rows.withColumns(nullify_non_positive(MEASURES))
        )

    def store(self, run: FeedRun, rows: DataFrame) -> None:
        def upsert_pending(pending: DataFrame) -> None:
            # A sample left pending by an earlier run may conflict with one from the other furnace.
            flagged = _flag_anchor_conflicts(pending)
            accepted = self.table_rows(CHEMISTRY_TABLE, flagged)
            conflicts = flagged.where(col("problem") == ANCHOR_CONFLICT)
            self.write_tables(
                run, lambda _, target: target.upsert(accepted, deletes=conflicts)
            )

        fingerprinted = rows.withColumn(
            "fingerprint", coalesce("problem", fingerprint())
        )
        deliver_changes(
            run.warehouse.table(FINGERPRINT_TABLE), fingerprinted, upsert_pending
        )

    def restate(
        self,
        run: FeedRun,
        rows: DataFrame,
        keys: DataFrame,
        version: Sequence[str] = (),
    ) -> None:
        """Restate the keys, first deleting their fingerprints from :meth:`store`, which will no longer match the targets."""
        fingerprints = run.warehouse.table(FINGERPRINT_TABLE)
        anchors = keys.withColumn("anchor", to_local("date_time"))
        if fingerprints.exists():
            fingerprints.rewrite(
                anchors, lambda existing: existing.join(anchors, self.unit, "left_anti")
            )
        super().restate(run, rows, keys, version)

    def row_findings(self, run: FeedRun, rows: DataFrame) -> list[DataFrame]:
        rejected = rows.where("NOT endswith(problem, '_code')")
        return [finding(rejected, col("problem"), to_json(struct("anchor", *MEASURES)))]

    def workbook_findings(self, run: FeedRun, entries: DataFrame) -> list[DataFrame]:
        samples = get_latest_samples(entries).withColumn(
            "problem", anchor_violation_reason(col("anchor"))
        )
        return self.row_findings(run, _flag_anchor_conflicts(samples))

    def replay(self, history: DataFrame, keys: DataFrame) -> DataFrame:
        return _flag_anchor_conflicts(
            keep_latest_per_key(
                history.join(keys, self.keys, "left_semi"),
                HALF_SHIFT_KEYS,
                [PART_COLUMN],
            )
        )
