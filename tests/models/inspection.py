"""Reference models of the feed inspection jobs: layouts, detail reports, data quality and changes between versions."""

import calendar
from collections import Counter
from datetime import timedelta

from tests.models import feeds
from tests.models import values as v
from tests.models.sheets import KEY_FIELDS, active, all_sheets, sheets, workbooks
from tests.models.values import LOCAL_UTC_OFFSET, first, group_by_key, number, text


def _sheet_key_columns(sheet):
    return dict(
        file_id=sheet.book.file_id, sheet_idx=sheet.idx, site_id=sheet.book.site_id
    )


def sheet_resolution(tables):
    resolved_sheets = {
        (sheet.book.file_id, sheet.spec.spec_id): sheet for sheet in all_sheets(tables)
    }
    for book, _ in workbooks(tables):
        for spec in tables.sheet_specs:
            if spec.source_name == book.source_name and spec.pick in (
                "name",
                "glob",
                "hint",
            ):
                sheet = resolved_sheets.get((book.file_id, spec.spec_id))
                yield dict(
                    file_id=book.file_id,
                    spec_id=spec.spec_id,
                    site_id=book.site_id,
                    feed=spec.feed,
                    sheet_idx=sheet and sheet.idx,
                    sheet_name=sheet and sheet.name,
                    found_by=sheet.found_by if sheet else "missing",
                )


def period_sheet_index(tables):
    sheets_by_period = group_by_key(
        all_sheets(tables), lambda s: (s.book.site_id, s.book.source_name, s.period)
    )
    for (site, source, start), (*older_versions, sheet) in sheets_by_period.items():
        if start:
            last_day = (
                start.day
                if sheet.spec.pick == "day"
                else calendar.monthrange(start.year, start.month)[1]
            )
            yield dict(
                _sheet_key_columns(sheet),
                source_name=source,
                period_start=start,
                period_end=start.replace(day=last_day),
                versions=len(older_versions) + 1,
                sheet_name=sheet.name,
                cell_count=sum(map(len, sheet.grid.values())),
            )


def header_discovery(tables):
    for sheet in all_sheets(tables):
        source = sheet.spec.source_name
        if source == "yard_stock":
            yard = feeds.parse_yard_sheet(sheet)
            header_row, rows = (
                (yard.header, [line[0] for line in yard.lines]) if yard else (None, [])
            )
        elif source in ("charge", "ash"):
            header_row = (
                feeds.charge_header(sheet)
                if source == "charge"
                else feeds.ash_header(sheet)
            )
            rows = sheet.data_rows(header_row) if header_row else []
        else:
            continue
        yield dict(
            _sheet_key_columns(sheet),
            source_name=source,
            header_row=header_row,
            data_rows=header_row and len(rows),
            last_row=max(rows, default=None),
        )


def sheet_records(tables):
    for sheet in sheets(tables, "rm", "sinter", "dust_chemical", "fines"):
        spec = sheet.spec
        column_names = {}
        name_counts = Counter()
        last_col, rows = spec.last_col, sheet.data_rows(spec.header_row)
        if spec.feed == "fines":
            last_col, rows = feeds.find_fines_extent(sheet)
        for col in range(spec.first_col, last_col + 1):
            name = text(sheet.cell(spec.header_row, col)) or f"UNNAMED_{col}"
            name_counts[name] += 1
            column_names[col] = (
                name if name_counts[name] == 1 else f"{name}_{name_counts[name]}"
            )
        for cell in (
            cell for row in rows for cell in sheet.cells(row, last_col) if text(cell)
        ):
            yield dict(
                _sheet_key_columns(sheet),
                spec_id=spec.spec_id,
                row_no=cell.row_no,
                col_no=cell.col_no,
                column_name=column_names[cell.col_no],
                kind=cell.kind,
                cell_text=text(cell),
            )


def header_mapping_report(tables):
    mappings = []
    for sheet in sheets(tables, "rm", "sinter", "dust_chemical", "hot_metal"):
        spec, is_hot_metal = sheet.spec, sheet.spec.feed == "hot_metal"
        columns = (
            feeds.hot_metal_columns(sheet)
            if is_hot_metal
            else sheet.columns(spec.header_row)
        )
        field_by_col = {col: field for field, col in columns.items()}
        field_by_col |= {
            sheet.rule_column(r, spec.header_row): "event_time"
            for r in sheet.rules
            if r.field_name == "event_time"
        }
        for col in range(spec.first_col, spec.last_col + 1):
            parts = [
                text(sheet.cell(row, col))
                for row in ((4, 5) if is_hot_metal else (spec.header_row,))
            ]
            if header := " | ".join(filter(None, parts)):
                mappings.append(
                    (
                        sheet.book.site_id,
                        spec.feed,
                        header,
                        field_by_col.get(col, "(unmapped)"),
                        sheet.book.fetched_at,
                    )
                )
    for (site, feed, header, field), rows in group_by_key(
        mappings, lambda row: row[:4]
    ).items():
        yield dict(
            site_id=site,
            feed=feed,
            header_text=header,
            field_name=field,
            occurrences=len(rows),
            first_seen=min(rows)[4],
            last_seen=max(rows)[4],
        )


def layout_mismatches(tables):
    for sheet in sheets(tables, "strength"):
        header_by_col = {
            col: text(cell)
            for col, cell in sorted(sheet.grid.get(sheet.spec.header_row, {}).items())
        }
        for rule in sheet.rules:
            matching_cols = [
                col
                for col, label in header_by_col.items()
                if v.compact(label) == v.compact(rule.label_text)
            ]
            if rule.col_no not in matching_cols:
                yield dict(
                    _sheet_key_columns(sheet),
                    rule_id=rule.rule_id,
                    col_no=rule.col_no,
                    expected=rule.label_text,
                    found=header_by_col.get(rule.col_no) or None,
                    moved_to=first(matching_cols),
                )


def sieve_header_classes(tables):
    header_counts = Counter(
        text(c)
        for s in sheets(tables, "fines")
        for c in s.cells(s.spec.header_row, s.spec.last_col + 20)
    )
    return [
        dict(header_text=h, sieve_class=feeds.classify_sieve_header(h), occurrences=n)
        for h, n in header_counts.items()
        if h
    ]


def production_alias_rows(tables):
    for sheet in sheets(tables, "production"):
        for field, matches in feeds.find_alias_matches(sheet).items():
            alias, row = matches[0] if matches else (None, None)
            yield dict(
                _sheet_key_columns(sheet),
                field_name=field,
                alias_text=alias,
                row_no=row,
                matching_rows=len({row for _, row in matches}),
            )


def production_token_match(tables):
    production_sheets = sheets(tables, "production")
    label_counts = Counter(
        (cell.site_id, " ".join(v.words(cell.txt)))
        for sheet in production_sheets
        for row in sheet.grid.values()
        for cell in row.values()
        if cell.kind == "text" and cell.col_no <= 7 and v.words(cell.txt)
    )
    for (site, label), occurrences in label_counts.items():
        scores = [
            (
                v.words(rule.label_text) == label.split(),
                len({*v.words(rule.label_text)} & {*label.split()}),
                rule.field_name,
            )
            for rule in production_sheets[0].rules
        ]
        is_exact, overlap_count, field = max(scores, key=lambda score: score[:2])
        yield dict(
            site_id=site,
            label_words=label,
            field_name=field if overlap_count else label,
            shared=overlap_count,
            match_kind="exact" if is_exact else "overlap" if overlap_count else "none",
            occurrences=occurrences,
        )


def online_offline_split(tables):
    for sheet in sheets(tables, "rm"):
        for (day, shift, side), rows in feeds.group_rm_rows(sheet).items():
            for field in rows[0].cells.keys() - KEY_FIELDS if side else ():
                meets_threshold, mean = feeds.rm_mean(rows, field, side)
                texts = " | ".join(
                    sorted({text(row.cells[field]) for row in rows} - {None, ""})
                )
                yield dict(
                    file_id=sheet.book.file_id,
                    spec_id=sheet.spec.spec_id,
                    sheet_date=day,
                    shift=shift,
                    side=side,
                    field_name=field,
                    site_id=sheet.book.site_id,
                    samples=len(rows),
                    mean_value=mean,
                    texts=None if meets_threshold else texts,
                )


def sinter_sample_times(tables):
    for sample in feeds.sinter_samples(tables):
        yield dict(
            _sheet_key_columns(sample.sheet),
            row_no=sample.row,
            anchor=sample.anchor,
            event_time=sample.event,
            time_source=sample.origin,
            measures=tuple(sample.values.values()),
        )


def sinter_corrections(tables):
    for (site, source, anchor), samples in feeds.sinter_history(tables).items():
        changes = [
            new
            for old, new in zip([None, *samples], samples)
            if not old or old.values != new.values
        ]
        for change_no, sample in enumerate(changes, start=1):
            yield dict(
                site_id=site,
                source_name=source,
                anchor=anchor,
                change_no=change_no,
                change_kind="correction" if change_no > 1 else "event",
                file_id=sample.sheet.book.file_id,
                row_no=sample.row,
                **sample.values,
            )


def sinter_state_stream(tables):
    for (site, source, anchor), samples in feeds.sinter_history(tables).items():
        yield dict(
            site_id=site,
            source_name=source,
            anchor=anchor,
            file_id=samples[-1].sheet.book.file_id,
            sightings=len(samples),
            variants=len({tuple(s.values.values()) for s in samples}),
            **samples[-1].values,
        )


def stock_label_mapping(tables):
    lines = [
        (yard.sheet, label, stock)
        for yard in feeds.yard_sheets(tables)
        for _, label, stock in yard.lines
        if label
    ]
    for (site, label), group in group_by_key(
        lines, lambda line: (line[0].book.site_id, line[1])
    ).items():
        yield dict(
            feeds.map_label(tables, group[0][0].rules, label),
            site_id=site,
            label_text=label,
            line_count=len(group),
            blank_stock=sum(line[2] is None for line in group),
        )


def stock_wide_report(tables):
    (yard_spec_id,) = (
        spec.spec_id for spec in tables.sheet_specs if spec.source_name == "yard_stock"
    )
    report_keys = [
        rule.field_name for rule in tables.field_rules if rule.spec_id == yard_spec_id
    ]
    yards = {
        (yard.sheet.book.site_id, yard.sheet.period): yard
        for yard in feeds.yard_sheets(tables)
    }
    sinter_stock = {
        (record["site_id"], record["stock_day"]): record["stock_mt"]
        for record in feeds.sinter_stock_lookup(tables)
    }
    for site, day in yards.keys() | sinter_stock.keys():
        yard, totals = yards.get((site, day)), dict.fromkeys(report_keys) | {
            "sinter_yard_mt": sinter_stock.get((site, day))
        }
        for _, label, stock in yard.lines if yard else ():
            if stock is not None and (
                key := feeds.map_label(tables, yard.sheet.rules, label)["report_key"]
            ):
                totals[key] = (totals[key] or 0) + stock
        if v.has_any_value(totals):
            yield dict(
                site_id=site,
                stock_day=day,
                date_time=(
                    yard.date_time if yard else v.midnight(day) - LOCAL_UTC_OFFSET
                ),
                **totals,
            )


def charge_hopper_detail(tables):
    for charge in feeds.charges(tables):
        for hopper in charge.hoppers:
            material = active(tables, hopper.code)
            yield dict(
                site_id=charge.book.site_id,
                date_time=charge.date_time,
                hopper_no=hopper.no,
                kg=hopper.kg,
                snapshot_id=charge.snapshot and charge.snapshot.snapshot_id,
                hopper_code=hopper.code,
                material_name=material
                and v.trim(material.material_name)
                or hopper.code,
            )


def charge_unmapped_materials(tables):
    def get_group_key(item):
        charge, hopper = item
        reason = (
            "no_snapshot"
            if not charge.snapshot
            else "unknown_code" if hopper.code else "empty_hopper"
        )
        return (
            charge.book.site_id,
            v.local_day(charge.date_time),
            reason,
            hopper.code or "",
        )

    unmapped = [
        (c, hopper)
        for c in feeds.charges(tables)
        for hopper in c.hoppers
        if hopper.kg and not hopper.column
    ]
    for (site, day, reason, code), items in group_by_key(
        unmapped, get_group_key
    ).items():
        yield dict(
            site_id=site,
            charge_day=day,
            reason=reason,
            hopper_code=code,
            charges=len({charge.date_time for charge, _ in items}),
            lost_mt=sum(h.kg for _, h in items) / 1000,
        )


def charge_burden_stream(tables):
    charges = feeds.charges(
        tables, lambda book: v.local_day(book.fetched_at) == book.report_date
    )
    for (site, day), group in group_by_key(
        charges, lambda charge: (charge.book.site_id, charge.book.report_date)
    ).items():
        yield dict(
            site_id=site,
            report_date=day,
            charges=len(group),
            last_charge=max(c.date_time for c in group),
            file_id=max((c.book.fetched_at, c.book.file_id) for c in group)[1],
            total_mt=sum((total or 0.0) for c in group for total in c.totals.values()),
        )


def refresh_recent_stream(tables):
    latest_by_key = {}
    for entry in feeds.cast_entries(tables):
        if (
            0
            <= (
                v.local_day(entry.book.fetched_at) - v.local_day(entry.row["date_time"])
            ).days
            <= 2
        ):
            latest_by_key[entry.book.site_id, entry.row["cast_no"]] = dict(
                entry.row, file_id=entry.book.file_id
            )
    return latest_by_key.values()


def backfill_backlog(tables):
    refreshed_by_key = {
        (row["site_id"], row["cast_no"]): row for row in refresh_recent_stream(tables)
    }
    for row in feeds.hot_metal_load(tables):
        refreshed_row, day = refreshed_by_key.get(
            (row["site_id"], row["cast_no"])
        ), v.local_day(row["date_time"])
        mismatch_count = refreshed_row and sum(
            value != refreshed_row[name] for name, value in row.items()
        )
        if mismatch_count != 0:
            yield dict(
                site_id=row["site_id"],
                cast_no=row["cast_no"],
                problem="stale" if refreshed_row else "missing",
                cast_day=day,
                differing=mismatch_count,
                backfill_sunday=day + timedelta(7 - day.isoweekday() % 7),
            )


def standardize_dates(tables):
    source_by_file_id = {book.file_id: book.source_name for book in tables.workbooks}
    text_counts = Counter(
        (source_by_file_id[cell.file_id], text(cell))
        for cell in tables.sheet_cells
        if cell.kind == "text"
    )
    for (source, value), occurrences in text_counts.items():
        if v.parse_datetime_parts(value):
            day_first = v.parse_datetime(value)
            month_first = v.parse_datetime(value, month_first=True)
            yield dict(
                source_name=source,
                date_text=value,
                day_first=day_first,
                month_first=month_first,
                strict_date=v.parse_strict_date(value),
                ambiguous=day_first != month_first,
                occurrences=occurrences,
            )


def standardize_clocks(tables):
    time_cells = []
    for sheet in sheets(tables, "hot_metal", "strength"):
        col = sheet.columns(sheet.spec.header_row).get("clock")
        rows = sheet.data_rows(
            5 if sheet.spec.feed == "hot_metal" else sheet.spec.header_row
        )
        time_cells += [
            (sheet.spec.feed, cell)
            for row in rows
            if text(cell := sheet.cell(row, col))
        ]
    for (feed, kind, value), group in group_by_key(
        time_cells, lambda item: (item[0], item[1].kind, text(item[1]))
    ).items():
        lenient = v.parse_lenient_clock(group[0][1])
        strict = v.parse_strict_clock(group[0][1])
        yield dict(
            feed=feed,
            kind=kind,
            clock_text=value,
            lenient_seconds=lenient,
            strict_seconds=strict,
            agree=lenient is not None and lenient == strict,
            occurrences=len(group),
        )


def measure_cell_quality(tables):
    def classify_cell(cell):
        if not text(cell):
            return "blanks"
        if (value := number(cell)) is not None:
            return "positives" if value > 0 else "negatives" if value < 0 else "zeros"
        return "junk" if v.parse_lenient_number(cell) is None else "rescued"

    counts_by_key = {}
    for sheet in sheets(tables, "rm", "sinter", "dust_chemical"):
        columns = sheet.columns(sheet.spec.header_row)
        for row in sheet.data_rows(sheet.spec.header_row):
            for field in columns.keys() - KEY_FIELDS:
                key = sheet.book.site_id, sheet.spec.feed, field
                counts_by_key.setdefault(key, Counter())[
                    classify_cell(sheet.cell(row, columns[field]))
                ] += 1
    for (site, feed, field), counts in counts_by_key.items():
        category_counts = {
            name: counts[name]
            for name in ("positives", "zeros", "negatives", "blanks", "rescued", "junk")
        }
        yield dict(
            site_id=site,
            feed=feed,
            field_name=field,
            total=counts.total(),
            **category_counts,
        )


def rm_row_quality(tables):
    for sheet in sheets(tables, "rm"):
        counts = Counter(row.verdict for row in feeds.parse_rm_rows(sheet))
        shifts = {key[:2] for key in feeds.group_rm_rows(sheet)}
        yield dict(
            {
                name: counts[name]
                for name in ("bad_date", "bad_shift", "marked", "kept")
            },
            file_id=sheet.book.file_id,
            spec_id=sheet.spec.spec_id,
            site_id=sheet.book.site_id,
            data_rows=counts.total(),
            collapsed=counts["kept"] - len(shifts),
        )


def duplicate_cast_numbers(tables):
    entries_by_cast = group_by_key(
        feeds.cast_entries(tables),
        lambda entry: (entry.book.file_id, entry.row["cast_no"]),
    )
    for (file_id, cast_no), entries in entries_by_cast.items():
        timestamps = [entry.row["date_time"] for entry in entries]
        if len(entries) > 1:
            yield dict(
                file_id=file_id,
                cast_no=cast_no,
                site_id=entries[0].book.site_id,
                entries=len(entries),
                first_time=min(timestamps),
                last_time=max(timestamps),
                conflicting=any(entry.values != entries[0].values for entry in entries),
            )


def label_families(tables):
    def is_edit_distance_one(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return len(longer) == len(shorter) + 1 and any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )

    source_by_file_id = {book.file_id: book.source_name for book in tables.workbooks}
    for source in ("yard_stock", "production"):
        cells = [
            c
            for c in tables.sheet_cells
            if c.kind == "text"
            and c.col_no <= 7
            and source_by_file_id[c.file_id] == source
        ]
        label_counts = Counter(
            label
            for cell in cells
            if len(label := v.compact(cell.txt)) >= 8 and label[0].isalpha()
        )
        unvisited = set(label_counts)
        while unvisited:
            component = [unvisited.pop()]
            for node in component:
                neighbors = {
                    label for label in unvisited if is_edit_distance_one(node, label)
                }
                component += neighbors
                unvisited -= neighbors
            canonical_label = min(
                component, key=lambda label: (-label_counts[label], label)
            )
            for label in component:
                yield dict(
                    source_name=source,
                    label_key=label,
                    occurrences=label_counts[label],
                    family_label=canonical_label,
                    family_size=len(component),
                )
