"""Reference models of the feed loads. Workbooks are read oldest first, so the latest workbook wins for each key."""

import calendar
import re
from datetime import date, datetime, timedelta
from functools import cache
from types import SimpleNamespace

from tests.models import values as v
from tests.models.sheets import active, measures, sheets
from tests.models.values import (
    LOCAL_UTC_OFFSET,
    first,
    group_by_key,
    midnight,
    number,
    text,
)

SIEVE_CLASSES = [
    f"plus_{n}mm"
    for n in (100, 90, 80, 70, 60, 50, 40, 30, 25, 20, 16, 12, 10, 8, 6, 5)
] + [
    "minus_10mm",
    "minus_6mm",
    "minus_5mm",
]
CHARGE_COLUMNS = ["pci_mt"] + [
    f"{name}_{n + 1}_mt"
    for name, count in [
        ("sinter", 4),
        ("pellet", 2),
        ("ore", 12),
        ("flux", 3),
        ("coke", 2),
        ("nut_coke", 2),
    ]
    for n in range(count)
]


def parse_rm_rows(sheet):
    columns = sheet.columns(sheet.spec.header_row)
    for row in sheet.data_rows(sheet.spec.header_row):
        cells = sheet.record(row, columns)
        date_cell = cells.get("date")
        day = (
            date_cell.ts.date()
            if date_cell and date_cell.ts
            else v.parse_strict_date(text(date_cell))
        )
        shift = (text(cells.get("shift")) or " ")[0].upper()
        texts = [
            text(cell).upper() for cell in sheet.cells(row) if text(cell) is not None
        ]
        failures = {
            "bad_date": not day,
            "bad_shift": shift not in ("A", "B", "C"),
            "marked": {"STOP", "-", ""} & {*texts},
        }
        status = (text(cells.get("status")) or "").upper()
        side = (
            None
            if "status" not in columns
            else "ON" if "ONLINE" in status or "INHOUSE" in status else "OFF"
        )
        validation_result = (
            first(name for name, failed in failures.items() if failed) or "kept"
        )
        yield SimpleNamespace(
            day=day, shift=shift, side=side, verdict=validation_result, cells=cells
        )


def group_rm_rows(sheet):
    return group_by_key(
        (row for row in parse_rm_rows(sheet) if row.verdict == "kept"),
        lambda r: (r.day, r.shift, r.side),
    )


def rm_mean(rows, field, side):
    """Return whether the share of numeric rows meets the threshold and, if so, the mean of the non-zero values."""
    numbers = [n for row in rows if (n := number(row.cells.get(field))) is not None]
    meets_threshold = len(numbers) * 10 >= len(rows) * (8 if side else 5)
    return meets_threshold, (
        v.exact_mean([n for n in numbers if n], 3 if side else None)
        if meets_threshold
        else None
    )


def rm_shifts(tables):
    fields, latest_by_key = measures(tables, "rm"), {}
    for sheet in sheets(tables, "rm"):
        for (day, shift, side), rows in group_rm_rows(sheet).items():
            code = (
                sheet.spec.offline_code if side == "OFF" else sheet.spec.material_code
            )
            means = {field: rm_mean(rows, field, side)[1] for field in fields}
            if code and v.has_any_value(means):
                latest_by_key[
                    sheet.book.site_id,
                    code,
                    v.shift_start(day, shift) - LOCAL_UTC_OFFSET,
                ] = (sheet.spec.table_name, means)
    return latest_by_key


def rm_chemistry_load(tables):
    for (site, code, timestamp), (table, means) in rm_shifts(tables).items():
        if active(tables, code):
            yield dict(
                site_id=site,
                material_code=code,
                date_time=timestamp,
                table_name=table,
                **v.nullify_non_positive(means),
            )


def _resolve_sinter_event_time(sheet, row, day, shift):
    for rule in sheet.rules:
        if rule.field_name != "event_time":
            continue
        cell = sheet.cell(row, sheet.rule_column(rule, sheet.spec.header_row))
        if v.moment(cell):
            return v.moment(cell), rule.label_text
        time_matches = re.findall(
            r"(?<![0-9])(2[0-3]|[01]?[0-9])[.:]([0-5][0-9])(?::([0-5][0-9]))?",
            text(cell) or "",
        )
        if cell and cell.num is not None and 0 <= cell.num < 1:
            seconds = round(v.exact(cell.num) * 86400) % 86400
        elif time_matches:
            seconds = sum(
                int(part or 0) * unit
                for part, unit in zip(time_matches[-1], (3600, 60, 1))
            )
        else:
            continue
        return (
            midnight(day)
            + timedelta(-(shift == "C" and seconds // 3600 == 23), seconds),
            rule.label_text,
        )
    if sheet.book.mtime is not None:
        return (
            datetime(1970, 1, 1)
            + timedelta(seconds=sheet.book.mtime)
            + LOCAL_UTC_OFFSET,
            "mtime",
        )
    return sheet.book.fetched_at + LOCAL_UTC_OFFSET, "fetched_at"


@cache
def sinter_samples(tables):
    samples, fields = [], measures(tables, "sinter")
    for sheet in sheets(tables, "sinter"):
        columns = sheet.columns(sheet.spec.header_row)
        for row in sheet.data_rows(sheet.spec.header_row):
            cells = sheet.record(row, columns)
            day = v.parse_cell_date(cells.get("date"))
            shift_match = re.match(
                r"([ABC])\s*[-_/]?\s*([12]?)", (text(cells.get("shift")) or "").upper()
            )
            values = {
                field: v.parse_lenient_number(cells.get(field)) for field in fields
            }
            if day and shift_match and v.has_any_value(values):
                slot = int(
                    shift_match[2]
                    or {"bf1_bunker": 1, "bf2_bunker": 2}[sheet.book.source_name]
                )
                anchor = v.shift_start(day, shift_match[1]) + timedelta(
                    hours=4 * (slot - 1)
                )
                event_time, time_source = _resolve_sinter_event_time(
                    sheet, row, day, shift_match[1]
                )
                samples.append(
                    SimpleNamespace(
                        sheet=sheet,
                        row=row,
                        anchor=anchor,
                        event=event_time,
                        origin=time_source,
                        values=values,
                    )
                )
    return samples


def sinter_history(tables):
    """Group each workbook's latest sample by site, source and anchor time, oldest workbook first."""
    by_book_and_anchor = group_by_key(
        sinter_samples(tables), lambda s: (s.sheet.book.file_id, s.anchor)
    )
    latest_samples = [
        max(samples, key=lambda s: (s.event, s.row))
        for samples in by_book_and_anchor.values()
    ]
    return group_by_key(
        latest_samples,
        lambda s: (s.sheet.book.site_id, s.sheet.book.source_name, s.anchor),
    )


def sinter_chemistry_load(tables):
    latest_samples = [samples[-1] for samples in sinter_history(tables).values()]
    for (site, anchor), (sample, *conflicts) in group_by_key(
        latest_samples, lambda s: (s.sheet.book.site_id, s.anchor)
    ).items():
        spec = sample.sheet.spec
        if not conflicts and active(tables, spec.material_code):
            yield dict(
                site_id=site,
                material_code=spec.material_code,
                date_time=anchor - LOCAL_UTC_OFFSET,
                source_name=spec.source_name,
                **v.nullify_non_positive(sample.values),
            )


def classify_sieve_header(header):
    header = re.sub(
        "[%()_]",
        " ",
        re.sub("[\N{HYPHEN}-\N{EM DASH}\N{MINUS SIGN}]", "-", header.upper()),
    )
    for prefix, sign_pattern in (("plus", r"\+|PLUS"), ("minus", "-|MINUS|BELOW|<")):
        if "MESH" not in header and (
            match := re.search(rf"(?:{sign_pattern})\s*([0-9]+)\s*(?:MM)?\b", header)
        ):
            return first(
                sieve
                for sieve in SIEVE_CLASSES
                if sieve == f"{prefix}_{int(match[1])}mm"
            )
    return None


def find_fines_extent(sheet):
    """Return the last column number and the data row numbers of a fines sheet."""
    spec = sheet.spec
    last_col = max(
        [spec.last_col]
        + [
            c.col_no
            for c in sheet.cells(spec.header_row, spec.last_col + 20)
            if text(c)
        ]
    )
    rows = []
    for row in sheet.data_rows(spec.header_row, last_col):
        if rows and row - rows[-1] - 1 >= 50:
            break
        rows.append(row)
    return last_col, rows


def fines_analysis_load(tables):
    latest_by_key = {}
    for sheet in sheets(tables, "fines"):
        header_row = sheet.spec.header_row
        code = sheet.spec.material_code
        last_col, rows = find_fines_extent(sheet)
        columns = sheet.columns(header_row, last_col=last_col)
        headers_by_class = group_by_key(
            sheet.cells(header_row, last_col),
            lambda cell: classify_sieve_header(text(cell) or ""),
        )
        samples, date_cell = [], None
        for row in rows:
            cells = sheet.record(row, columns)
            date_cell = cells["date"] if text(cells.get("date")) else date_cell
            day = v.parse_cell_date(date_cell)
            shift = (text(cells.get("shift")) or " ")[0].upper()
            values = {
                sieve: first(
                    n
                    for header in headers_by_class[sieve]
                    if (n := number(sheet.cell(row, header.col_no))) is not None
                )
                for sieve in SIEVE_CLASSES
            }
            if (
                day
                and v.has_any_value(values)
                and ("shift" not in columns or shift in ("A", "B", "C"))
            ):
                samples.append(
                    (
                        (
                            v.shift_start(day, shift)
                            if "shift" in columns
                            else midnight(day)
                        ),
                        values,
                    )
                )
        for timestamp, group in group_by_key(
            samples, lambda sample: sample[0] - LOCAL_UTC_OFFSET
        ).items():
            means = {
                s: v.exact_mean(
                    [v.exact_mean([x[s]], 3) for _, x in group if x[s] is not None]
                )
                for s in SIEVE_CLASSES
            }
            if active(tables, code):
                site = sheet.book.site_id
                latest_by_key[site, code, timestamp] = dict(
                    site_id=site,
                    material_code=code,
                    date_time=timestamp,
                    **v.nullify_non_positive(means),
                )
    return latest_by_key.values()


def find_alias_matches(sheet):
    """Return the matching (alias, row) pairs for each production field, in priority order."""
    cells_by_label = group_by_key(
        (
            cell
            for row in sorted(sheet.grid)
            for cell in sheet.grid[row].values()
            if cell.col_no <= 7
        ),
        lambda cell: tuple(v.words(text(cell))),
    )
    matches = {rule.field_name: [] for rule in sheet.rules}
    for rule in sheet.rules:
        matches[rule.field_name] += [
            (rule.label_text, cell.row_no)
            for cell in cells_by_label[tuple(v.words(rule.label_text))]
        ]
    return matches


def latest_production_values(tables):
    """Return the latest raw production values for each site and day."""
    latest_by_key = {}
    for book_sheets in group_by_key(
        sheets(tables, "production"), lambda sheet: sheet.book.file_id
    ).values():
        months = {sheet.period for sheet in book_sheets}
        records = []
        for sheet in book_sheets:
            row_by_field = {
                field: matches[0][1] if matches else None
                for field, matches in find_alias_matches(sheet).items()
            }
            for col in range(8, 40):
                if day := v.parse_cell_date(sheet.cell(5, col), month_first=True):
                    month = day.replace(day=1)
                    values = {
                        field: number(sheet.cell(row, col))
                        for field, row in row_by_field.items()
                    }
                    if v.has_any_value(values) and sheet.period == (
                        month if month in months else max(months)
                    ):
                        records.append((col, sheet.book.site_id, day, values))
        for _, site, day, values in sorted(records, key=lambda record: record[0]):
            latest_by_key[site, midnight(day) - LOCAL_UTC_OFFSET] = values
    return latest_by_key


def daily_production_load(tables):
    for (site, timestamp), values in latest_production_values(tables).items():
        yield dict(site_id=site, date_time=timestamp, **v.nullify_non_positive(values))


def hot_metal_columns(sheet):
    def is_valid_column(rule, col):
        has_limit = bool(text(sheet.cell(5, col)))
        return {"chem_pct_s": has_limit, "slag_pct_s": not has_limit}.get(
            rule.field_name, True
        )

    return sheet.columns(4, admits=is_valid_column)


@cache
def cast_rows(tables):
    """Return the hot metal rows dated within their sheet's month, in ascending order of precedence."""
    entries = []
    fields = measures(tables, "hot_metal")
    for sheet in sheets(tables, "hot_metal"):
        columns = hot_metal_columns(sheet)
        book = sheet.book
        for row in sheet.data_rows(5):
            cells = sheet.record(row, columns)
            day = v.parse_cell_date(cells.get("date"))
            seconds = v.parse_lenient_clock(cells.get("clock"))
            ids = {name: text(cells.get(name)) for name in ("cast_no", "lab_sample_id")}
            ids = {
                name: None if (x or "").lower() in ("", "nan", "nat", "none") else x
                for name, x in ids.items()
            }
            if day and day.replace(day=1) == sheet.period:
                local_time = midnight(day) + timedelta(
                    seconds=0 if seconds is None else seconds - 960
                )
                raw_values = {field: number(cells.get(field)) for field in fields}
                values = v.nullify_non_positive(raw_values)
                entries.append(
                    SimpleNamespace(
                        rank=(
                            book.fetched_at,
                            book.file_id,
                            local_time.date(),
                            sheet.idx,
                            row,
                        ),
                        book=book,
                        values=values,
                        row=dict(
                            site_id=book.site_id,
                            date_time=local_time - LOCAL_UTC_OFFSET,
                            **ids,
                            **values,
                        ),
                        written=raw_values,
                        spec=sheet.spec,
                    )
                )
    return sorted(entries, key=lambda entry: entry.rank)


def cast_entries(tables):
    return [entry for entry in cast_rows(tables) if entry.row["cast_no"]]


def hot_metal_load(tables):
    return {
        (entry.book.site_id, entry.row["cast_no"]): entry.row
        for entry in cast_entries(tables)
    }.values()


def material_strength_load(tables):
    known_codes = {v.trim(row.material_code or "").lower() for row in tables.materials}
    latest_by_key = {}
    for sheet in sorted(
        sheets(tables, "strength"),
        key=lambda s: (s.book.fetched_at, s.book.file_id, s.idx),
    ):
        spec, site = sheet.spec, sheet.book.site_id
        has_expected_layout = all(
            sheet.rule_column(rule, spec.header_row) for rule in sheet.rules
        )
        if has_expected_layout and spec.material_code.lower() in known_codes:
            for row in sheet.data_rows(spec.header_row):
                cells = sheet.record(
                    row, {rule.field_name: rule.col_no for rule in sheet.rules}
                )
                values = {
                    f"property_{n}": number(cells[f"property_{n}"])
                    for n in (1, 2, 3, 4)
                }
                seconds = (
                    0
                    if spec.source_name == "coke_strength"
                    else v.parse_strict_clock(cells["clock"])
                )
                if (
                    (day := v.parse_cell_date(cells["date"]))
                    and v.has_any_value(values)
                    and seconds is not None
                ):
                    timestamp = (
                        midnight(day) + timedelta(seconds=seconds) - LOCAL_UTC_OFFSET
                    )
                    key = dict(
                        site_id=site,
                        material_code=spec.material_code,
                        date_time=timestamp,
                    )
                    latest_by_key[tuple(key.values())] = key | values
    return latest_by_key.values()


def parse_yard_sheet(sheet):
    """Parse a yard sheet's header row, timestamp and stock lines. Return None if it has no header."""

    def find_column(row, label):
        return first(
            cell.col_no
            for cell in sheet.cells(row)
            if v.normalize_text(text(cell)) == label
        )

    header_row = first(
        row
        for row in range(1, 21)
        if find_column(row, "particulars") and find_column(row, "physical stock")
    )
    if not header_row:
        return None
    label_col = find_column(header_row, "particulars")
    stock_col = find_column(header_row, "physical stock")
    lines = []
    for row in sheet.data_rows(header_row):
        if find_column(row, "sinter plant"):
            break
        lines.append(
            (row, text(sheet.cell(row, label_col)), number(sheet.cell(row, stock_col)))
        )
    timestamps = (v.moment(cell) for row in range(1, 9) for cell in sheet.cells(row))
    local_time = first(
        ts for ts in timestamps if ts and 2000 <= ts.year <= 2100
    ) or midnight(sheet.period)
    return SimpleNamespace(
        sheet=sheet,
        header=header_row,
        lines=lines,
        date_time=local_time - LOCAL_UTC_OFFSET,
    )


@cache
def yard_sheets(tables):
    daily_sheets = [
        sheet
        for sheet in sheets(tables, "stock")
        if sheet.spec.source_name == "yard_stock"
    ]
    daily_sheets.sort(
        key=lambda sheet: (sheet.book.fetched_at, sheet.book.file_id, sheet.period)
    )
    return [parsed for sheet in daily_sheets if (parsed := parse_yard_sheet(sheet))]


def map_label(tables, rules, label):
    words = v.words(label)
    matches = [
        rule
        for rule in rules
        if not rule.keywords and v.words(rule.label_text) == words
    ]
    matches += [
        rule
        for rule in rules
        if rule.keywords
        and all(v.contains_sublist(words, v.words(k)) for k in rule.keywords)
    ]
    key = first(rule.field_name for rule in matches)
    db_code = first(r.material_code for r in matches if r.material_code)
    material = key and (
        active(tables, db_code or key)
        or active(tables, (db_code or key).removesuffix("_mt"))
    )
    match_kind = (
        "none" if not matches else "keywords" if matches[0].keywords else "exact"
    )
    return dict(
        report_key=key,
        db_code=db_code,
        match_kind=match_kind,
        material_code=material and v.trim(material.material_code),
    )


def sinter_stock_lookup(tables):
    latest_by_key = {}
    for sheet in sheets(tables, "stock"):
        stock_row, date_row = (
            first(
                row
                for row in range(1, 81)
                if any((text(c) or "").lower() == label for c in sheet.cells(row))
            )
            for label in ("stock qty", "date")
        )
        if sheet.spec.source_name != "sinter_stock" or not stock_row:
            continue
        for day_no in range(
            1, calendar.monthrange(sheet.period.year, sheet.period.month)[1] + 1
        ):
            if col := first(
                cell.col_no
                for cell in sheet.cells(date_row or 5)
                if number(cell) == day_no
            ):
                site = sheet.book.site_id
                day = sheet.period.replace(day=day_no)
                values = v.nullify_non_positive(
                    {"stock_mt": number(sheet.cell(stock_row, col))}
                )
                latest_by_key[site, day] = dict(
                    site_id=site,
                    stock_day=day,
                    is_delete=not v.has_any_value(values),
                    file_id=sheet.book.file_id,
                    **values,
                )
    return [latest_by_key[key] for key in sorted(latest_by_key)]


def stock_totals(tables):
    """Map each (site, material, timestamp) to its tonnage and its sinter cross-tab date (None for yard stock)."""
    latest_by_key, yard_timestamps = {}, {}
    for yard in yard_sheets(tables):
        site = yard.sheet.book.site_id
        yard_timestamps[site, yard.sheet.period] = yard.date_time
        non_null_lines = [line for line in yard.lines if line[2] is not None]
        lines_by_code = group_by_key(
            non_null_lines,
            lambda line: map_label(tables, yard.sheet.rules, line[1])["material_code"],
        )
        for code, lines in lines_by_code.items():
            if code:
                latest_by_key[site, code, yard.date_time] = (
                    float(sum(v.exact(line[2]) for line in lines)),
                    None,
                )
    for record in sinter_stock_lookup(tables):
        if record["stock_mt"] and active(tables, "sinter_3"):
            timestamp = yard_timestamps.get(
                (record["site_id"], record["stock_day"]),
                midnight(record["stock_day"]) - LOCAL_UTC_OFFSET,
            )
            latest_by_key[record["site_id"], "sinter_3", timestamp] = (
                record["stock_mt"],
                record["stock_day"],
            )
    return latest_by_key


def material_stock_load(tables):
    for (site, code, timestamp), (total, _) in stock_totals(tables).items():
        yield dict(
            site_id=site,
            material_code=code,
            date_time=timestamp,
            **v.nullify_non_positive({"stock_mt": total}),
        )


def charge_header(sheet):
    for row in range(1, 51):
        labels = [(text(cell) or "").upper() for cell in sheet.cells(row)]
        if "DATETIME" in labels and any("HOPPER" in label for label in labels):
            return row
    return None


def charge_rejection_reason(sheet, history):
    if not charge_header(sheet):
        return "no_header"
    day = sheet.book.report_date
    return (
        None
        if day and any(v.local_day(snapshot.date_time) <= day for snapshot in history)
        else "no_snapshot"
    )


def hopper_history_by_site(tables):
    return group_by_key(
        sorted(tables.hopper_history, key=lambda s: (s.date_time, s.snapshot_id)),
        lambda s: s.site_id,
    )


def charges(tables, book_filter=lambda book: True):
    latest_by_key = {}
    history_by_site = hopper_history_by_site(tables)
    for sheet in sheets(tables, "charge"):
        book, history = sheet.book, history_by_site[sheet.book.site_id]
        if not book_filter(book) or charge_rejection_reason(sheet, history):
            continue
        header_row, columns = charge_header(sheet), {}
        for cell in sheet.cells(header_row):
            name = v.normalize_text(text(cell)).upper().replace(" ", "_")
            hopper_match = re.fullmatch("HOPPER_([0-9]+)_ACT", name)
            columns.setdefault(
                int(hopper_match[1]) if hopper_match else name, cell.col_no
            )
        for row in sheet.data_rows(header_row):
            cells = sheet.record(row, columns)
            local_time = v.moment(cells["DATETIME"], month_first=True)
            if local_time and local_time.date() == book.report_date:
                snapshot = first(
                    s
                    for s in reversed(history)
                    if s.date_time + LOCAL_UTC_OFFSET <= local_time
                )
                hoppers = [
                    _build_hopper(n, kg, snapshot)
                    for n in range(1, 20)
                    if (kg := number(cells.get(n))) is not None
                ]
                totals = dict.fromkeys(CHARGE_COLUMNS) | {
                    column: float(sum(v.exact(hopper.kg) for hopper in group) / 1000)
                    for column, group in group_by_key(
                        hoppers, lambda hopper: hopper.column
                    ).items()
                    if column
                }
                latest_by_key[book.site_id, local_time] = SimpleNamespace(
                    book=book,
                    row=row,
                    date_time=local_time - LOCAL_UTC_OFFSET,
                    number=number(cells.get("CHARGE_NO")),
                    snapshot=snapshot,
                    hoppers=hoppers,
                    totals=v.nullify_non_positive(totals),
                )
    return list(latest_by_key.values())


def _build_hopper(hopper_no, kg, snapshot):
    code = (
        snapshot
        and v.trim(getattr(snapshot, f"hopper_{hopper_no:02}") or "").lower()
        or None
    )
    column = {"pci_1": "pci_mt", "online": "coke_1_mt", "coke_online": "coke_1_mt"}.get(
        code, f"{code}_mt"
    )
    return SimpleNamespace(
        no=hopper_no,
        kg=kg,
        code=code,
        column=column if column in CHARGE_COLUMNS else None,
    )


def charge_burden_load(tables):
    for charge in charges(tables):
        is_positive_integer = (
            charge.number is not None
            and charge.number > 0
            and charge.number.is_integer()
        )
        yield dict(
            site_id=charge.book.site_id,
            date_time=charge.date_time,
            source_row_number=charge.row,
            charge_no=int(charge.number) if is_positive_integer else None,
            **charge.totals,
        )


def ash_header(sheet):
    columns_by_row = {row: sheet.columns(row) for row in range(1, 16)}
    candidate_rows = [
        row
        for row in columns_by_row
        if {"date", "im", "ash", "vm", "fc", "sio2"} <= columns_by_row[row].keys()
    ]
    return max(candidate_rows, key=lambda row: len(columns_by_row[row]), default=None)


def _daily_means(tables, feed, material_column="material_code"):
    latest_by_key, fields = {}, measures(tables, feed)
    for sheet in sheets(tables, feed):
        header_row, code = (
            ash_header(sheet) if feed == "ash" else sheet.spec.header_row
        ), sheet.spec.material_code
        if header_row is None or not (feed == "ash" or active(tables, code)):
            continue
        columns = sheet.columns(header_row)
        records = [sheet.record(row, columns) for row in sheet.data_rows(header_row)]
        if feed == "dust_chemical":
            records = [
                cells
                for cells in records
                if re.fullmatch("bf0*2", v.compact(text(cells.get("plant"))))
            ]
        for day, group in group_by_key(
            records, lambda cells: v.parse_cell_date(cells.get("date"))
        ).items():
            means = {
                field: v.exact_mean(
                    [
                        n
                        for cells in group
                        if (n := number(cells.get(field))) is not None and n >= 0
                    ],
                    4,
                )
                for field in fields
            }
            if day and v.has_any_value(means):
                site = sheet.book.site_id
                latest_by_key[site, code, day] = {
                    "site_id": site,
                    material_column: code,
                    "sample_date": day,
                    **means,
                }
    return latest_by_key.values()


def dust_basic_load(tables):
    return _daily_means(tables, "dust_basic")


def dust_chemical_load(tables):
    return _daily_means(tables, "dust_chemical")


def ash_analysis_load(tables):
    return _daily_means(tables, "ash", "material_type")


LOADERS_BY_TABLE = {
    None: rm_chemistry_load,
    "sinter_chemistry": sinter_chemistry_load,
    "material_fines_analysis": fines_analysis_load,
    "dpr_data": daily_production_load,
    "hot_metal_slag_analysis": hot_metal_load,
    "raw_material_strength_analysis": material_strength_load,
    "raw_material_stock": material_stock_load,
    "charge_data": charge_burden_load,
    "dust_basic_analysis": dust_basic_load,
    "dust_chemical_analysis": dust_chemical_load,
    "ash_chemical_analysis": ash_analysis_load,
}


def business_day(loader, row):
    is_shift_based = loader in (
        rm_chemistry_load,
        sinter_chemistry_load,
        fines_analysis_load,
    )
    local_time = (
        row["date_time"] + LOCAL_UTC_OFFSET
        if "date_time" in row
        else midnight(row["sample_date"])
    )
    return local_time.date() + timedelta(is_shift_based and local_time.hour == 23)


def weekly_backfill_run(tables):
    loaded_rows = []
    for table, loader in LOADERS_BY_TABLE.items():
        for row in loader(tables):
            day = business_day(loader, row)
            if date(2026, 3, 29) <= day <= date(2026, 4, 4):
                loaded_rows.append((row["site_id"], table or row["table_name"], day))
    for (site, table), rows in group_by_key(loaded_rows, lambda row: row[:2]).items():
        days = {row[2] for row in rows}
        for target in ("edge", "cloud"):
            yield dict(
                target_name=target,
                site_id=site,
                table_name=table,
                row_count=len(rows),
                days=len(days),
                first_day=min(days),
                last_day=max(days),
            )
