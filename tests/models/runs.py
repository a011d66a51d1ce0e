"""Reference models for the cross-feed jobs, built by applying the per-feed models to successive workbook sets."""

import math
from collections import Counter
from datetime import datetime

from tests.models import feeds, inspection, watching
from tests.models import values as v
from tests.models.sheets import active, all_sheets, measures
from tests.models.values import LOCAL_UTC_OFFSET, first, group_by_key, midnight, number

LOADERS_BY_FEED = {
    "rm": feeds.rm_chemistry_load,
    "sinter": feeds.sinter_chemistry_load,
    "fines": feeds.fines_analysis_load,
    "production": feeds.daily_production_load,
    "hot_metal": feeds.hot_metal_load,
    "strength": feeds.material_strength_load,
    "stock": feeds.material_stock_load,
    "charge": feeds.charge_burden_load,
    "dust_basic": feeds.dust_basic_load,
    "dust_chemical": feeds.dust_chemical_load,
    "ash": feeds.ash_analysis_load,
}
TABLE_NAMES = {loader: table for table, loader in feeds.LOADERS_BY_TABLE.items()}


def identity(loader, row):
    return dict(
        site_id=row["site_id"],
        table_name=TABLE_NAMES[loader] or row["table_name"],
        row_key=first(
            row[name]
            for name in ("material_code", "material_type", "cast_no")
            if name in row
        )
        or "",
        date_time=row.get("date_time")
        or midnight(row["sample_date"]) - LOCAL_UTC_OFFSET,
    )


def get_row_key(loader, row):
    return tuple(identity(loader, row).values())[: 3 if "cast_no" in row else 4]


def amounts(row):
    return {name: value for name, value in row.items() if isinstance(value, float)}


def incremental_load_run(tables, cutoff=datetime(2026, 4, 2) - LOCAL_UTC_OFFSET):
    def values_differ(old, new):
        return old != new and not (
            isinstance(old, float)
            and isinstance(new, float)
            and math.dist([old], [new]) <= 1e-9
        )

    def sum_amounts(row):
        return sum(amounts(row).values()) if row and amounts(row) else None

    baseline = tables.only(
        book for book in tables.workbooks if book.fetched_at < cutoff
    )
    for loader in LOADERS_BY_FEED.values():
        before, after = (
            {get_row_key(loader, row): row for row in loader(inputs)}
            for inputs in (baseline, tables)
        )
        for old, new in ((before.get(key), after.get(key)) for key in before | after):
            changed = (
                old
                and new
                and ",".join(
                    sorted(name for name in new if values_differ(old[name], new[name]))
                )
            )
            if changed != "":
                yield dict(
                    identity(loader, new or old),
                    change_kind="update" if changed else "insert" if new else "delete",
                    changed_fields=changed,
                    old_sum=sum_amounts(old),
                    new_sum=sum_amounts(new),
                )


def watched_feed_tables(tables):
    downloads = group_by_key(
        tables.workbooks, lambda book: (book.site_id, watching.revision(book))
    )
    stored, loaded_anchors = {}, set()
    for run, revisions in watching.feed_runs(tables):
        site, loader = run["site_id"], LOADERS_BY_FEED[run["feed"]]
        inputs = tables.only(
            book for revision in set(revisions) for book in downloads[site, revision]
        )

        def in_range(day):
            return run["first_day"] <= day <= run["last_day"]

        rows, sinter_days = [
            row for row in loader(inputs) if in_range(feeds.business_day(loader, row))
        ], {}
        if run["feed"] == "sinter":
            anchors = [
                (source, anchor - LOCAL_UTC_OFFSET)
                for _, source, anchor in feeds.sinter_history(inputs)
            ]
            loaded_anchors |= {
                (site, ts, s)
                for s, ts in anchors
                if in_range(feeds.business_day(loader, {"date_time": ts}))
            }
        if run["feed"] == "stock":
            totals = feeds.stock_totals(inputs)
            sinter_days = {
                get_row_key(loader, row): totals[
                    site, row["material_code"], row["date_time"]
                ][1]
                for row in rows
            }
            tombstone_days = [
                day["stock_day"]
                for day in feeds.sinter_stock_lookup(inputs)
                if day["is_delete"]
            ]
            superseded_days = {
                *sinter_days.values(),
                *filter(in_range, tombstone_days),
            } - {None}
            stored = {
                key: entry
                for key, entry in stored.items()
                if key[0] != site or entry[2] not in superseded_days
            }
        stored |= {
            key: (loader, row, sinter_days.get(key))
            for row in rows
            for key in [get_row_key(loader, row)]
        }

    furnace_counts = Counter(entry[:2] for entry in loaded_anchors)
    for loader, row, _ in stored.values():
        if (
            loader is not feeds.sinter_chemistry_load
            or furnace_counts[row["site_id"], row["date_time"]] == 1
        ):
            for name, amount in amounts(row).items() or [("", None)]:
                yield dict(identity(loader, row), field_name=name, amount=amount)


def feed_metric_points(tables):
    points = {}
    for (site, code, ts), (_, means) in feeds.rm_shifts(tables).items():
        fields = {f"{code}_pct_{name}": mean for name, mean in means.items()}
        points.setdefault(("rm_updated_data", site, ts, "", ""), {}).update(fields)
    for (site, ts), values in feeds.latest_production_values(tables).items():
        points["dpr_data", site, ts, "", ""] = values
    for row in sorted(
        inspection.stock_wide_report(tables), key=lambda row: row["stock_day"]
    ):
        points["rm_stock", row["site_id"], row["date_time"], "", ""] = row
    for loader in (feeds.dust_basic_load, feeds.dust_chemical_load):
        for row in loader(tables):
            site, table, code, ts = get_row_key(loader, row)
            points[table, site, ts, code, ""] = row
    for entry in feeds.cast_rows(tables):
        tags = (entry.row[name] or "" for name in ("cast_no", "lab_sample_id"))
        if v.has_any_value(entry.written):
            points[
                "hotmetal_slag_updated_data",
                entry.book.site_id,
                entry.row["date_time"],
                *tags,
            ] = entry.written
    for key, values in points.items():
        for name, amount in amounts(values).items():
            yield dict(
                zip(
                    ("measurement", "site_id", "point_time", "key_tag", "sample_tag"),
                    key,
                ),
                field_name=name,
                amount=amount,
            )


def _sheet_findings(tables, sheet):
    spec = sheet.spec
    columns = sheet.columns(sheet.spec.header_row)
    if spec.feed == "rm":
        yield from (
            row.verdict for row in feeds.parse_rm_rows(sheet) if row.verdict != "kept"
        )
    elif spec.feed == "fines":
        last_col, _ = feeds.find_fines_extent(sheet)
        sizes = [
            feeds.classify_sieve_header(v.text(cell) or "")
            for cell in sheet.cells(spec.header_row, last_col)
        ]
        yield from ["missing_column"] * (
            "date" not in sheet.columns(spec.header_row, last_col=last_col)
            or not any(sizes)
        )
    elif spec.feed == "dust_chemical":
        yield from ["missing_column"] * (not {"date", "plant"} <= columns.keys())
    elif spec.feed == "dust_basic":
        records = [
            sheet.record(row, columns) for row in sheet.data_rows(spec.header_row)
        ]
        days = [
            v.parse_cell_date(cells["date"])
            for cells in records
            if v.parse_cell_date(cells["date"])
            if any(
                (n := number(cells[name])) is not None and n >= 0
                for name in measures(tables, spec.feed)
            )
        ]
        yield from ["averaged_repeat"] * (len(days) - len(set(days)))
    elif spec.feed == "strength":
        yield from ["layout_mismatch"] * (
            not all(sheet.rule_column(rule, spec.header_row) for rule in sheet.rules)
        )
    elif spec.feed == "production":
        yield from (
            "missing_field"
            for matches in feeds.find_alias_matches(sheet).values()
            if not matches
        )
    elif spec.feed in ("ash", "charge"):
        yield from ["no_header"] * (
            not (feeds.ash_header if spec.feed == "ash" else feeds.charge_header)(sheet)
        )
    elif spec.source_name == "yard_stock":
        yard = feeds.parse_yard_sheet(sheet)
        yield from ["no_header"] * (not yard)
        for _, label, stock in yard.lines if yard else ():
            mapped = feeds.map_label(tables, sheet.rules, label)
            if mapped["report_key"] and (stock is None or not mapped["material_code"]):
                yield "blank_stock" if stock is None else "unresolved_code"


def _spec_findings(tables, book_tables, book, spec):
    known_codes = {v.trim(row.material_code or "").lower() for row in tables.materials}
    for code in (
        {spec.material_code, spec.offline_code} - {"", None}
        if spec.feed != "ash"
        else ()
    ):
        yield from ["rejected_code"] * (
            not (
                code.lower() in known_codes
                if spec.feed == "strength"
                else active(tables, code)
            )
        )
    if spec.feed == "hot_metal":
        yield from (
            "no_cast_no"
            for entry in feeds.cast_rows(book_tables)
            if not entry.row["cast_no"]
        )
        yield from (
            "repeated_cast" for _ in inspection.duplicate_cast_numbers(book_tables)
        )
    elif spec.feed == "charge":
        days = [
            v.local_day(snapshot.date_time)
            for snapshot in feeds.hopper_history_by_site(tables)[book.site_id]
        ]
        yield from ["no_snapshot"] * (
            not (book.report_date and days and min(days) <= book.report_date)
        )
        unmapped = inspection.charge_unmapped_materials(book_tables)
        yield from (
            "unmapped_code"
            for _ in {
                row["hopper_code"]
                for row in unmapped
                if row["reason"] == "unknown_code"
            }
        )


def feed_findings(tables):
    furnace_counts = Counter(
        (site, anchor) for site, _, anchor in feeds.sinter_history(tables)
    )
    for book in tables.workbooks:
        book_tables = tables.only([book])
        sheets_by_spec = group_by_key(
            all_sheets(book_tables), lambda sheet: sheet.spec.spec_id
        )
        for spec in (
            spec for spec in tables.sheet_specs if spec.source_name == book.source_name
        ):
            counts = Counter(
                finding
                for sheet in sheets_by_spec[spec.spec_id]
                for finding in _sheet_findings(tables, sheet)
            )
            if not sheets_by_spec[spec.spec_id]:
                counts["missing_sheet" if book_tables.sheet_cells else "no_cells"] = 1
            else:
                counts.update(_spec_findings(tables, book_tables, book, spec))
            if spec.feed == "sinter":
                counts.update(
                    "anchor_clash"
                    for site, _, ts in feeds.sinter_history(book_tables)
                    if furnace_counts[site, ts] > 1
                )
            for finding, count in counts.items():
                yield dict(
                    file_id=book.file_id,
                    spec_id=spec.spec_id,
                    finding=finding,
                    site_id=book.site_id,
                    feed=spec.feed,
                    items=count,
                )
