"""Reference models for the incremental maintenance jobs, each implemented as a full recomputation."""

import copy
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise
from operator import attrgetter
from types import SimpleNamespace

from hearthline.sources.tables import HOPPER_COLUMNS
from tests.models import feeds, runs, storing, watching
from tests.models.sheets import all_sheets
from tests.models.values import LOCAL_UTC_OFFSET, group_by_key, local_day


def changed(tables, **overrides):
    """Return a shallow copy of `tables` with the given tables replaced."""
    updated = copy.copy(tables)
    vars(updated).update(overrides)
    return updated


def total(amounts):
    return sum(amounts) if amounts else None


def _load_sheet_days(book_tables, sheet):
    """Return the days a sheet covers by loading its workbook for that sheet's spec.

    The other sheets are blanked, the spec's material codes are marked active, and a stub hopper snapshot
    predates all data.
    """
    spec = sheet.spec
    loader = runs.LOADERS_BY_FEED[sheet.spec.feed]
    other_tabs = {
        cell.sheet_idx: cell
        for cell in book_tables.sheet_cells
        if cell.sheet_idx != sheet.idx
    }
    cells = [cell for row in sheet.grid.values() for cell in row.values()]
    cells += [
        SimpleNamespace(**vars(cell) | dict(txt=None, num=None, ts=None))
        for cell in other_tabs.values()
    ]
    materials = [
        SimpleNamespace(material_id=0, material_code=code, is_active=True)
        for code in (spec.material_code, spec.offline_code)
    ]
    other_globs = [
        other
        for other in book_tables.sheet_specs
        if other.pick == spec.pick == "glob" and other is not spec
    ]
    inputs = changed(
        book_tables,
        sheet_cells=cells,
        materials=materials,
        sheet_specs=[spec, *other_globs],
        field_rules=sheet.rules,
    )
    hoppers = dict.fromkeys(HOPPER_COLUMNS)
    inputs.hopper_history = [
        SimpleNamespace(
            site_id=sheet.book.site_id, snapshot_id=0, date_time=datetime.min, **hoppers
        )
    ]
    if spec.source_name == "yard_stock":
        return {
            day
            for yard in feeds.yard_sheets(inputs)
            for day in (yard.sheet.period, local_day(yard.date_time))
        }
    if spec.source_name == "sinter_stock":
        return {row["stock_day"] for row in feeds.sinter_stock_lookup(inputs)}
    rows = (
        [entry.row for entry in feeds.cast_entries(inputs)]
        if spec.feed == "hot_metal"
        else loader(inputs)
    )
    return {feeds.business_day(loader, row) for row in rows}


def sheet_day_index(tables, first_day=date(2026, 3, 29), last_day=date(2026, 4, 4)):
    for book in tables.workbooks:
        book_tables = tables.only([book])
        for sheet in all_sheets(book_tables):
            days = _load_sheet_days(book_tables, sheet)
            yield dict(
                file_id=book.file_id,
                spec_id=sheet.spec.spec_id,
                sheet_idx=sheet.idx,
                site_id=book.site_id,
                feed=sheet.spec.feed,
                days=len(days),
                first_day=min(days, default=None),
                last_day=max(days, default=None),
                in_range=bool(days)
                and min(days) <= last_day
                and max(days) >= first_day,
            )


def cell_content_key(cells, *extra_fields):
    return frozenset(
        map(
            attrgetter("row_no", "col_no", "kind", "txt", "num", "ts", *extra_fields),
            cells,
        )
    )


def sheet_content_store(tables):
    fetch_times = {book.file_id: book.fetched_at for book in tables.workbooks}
    sheets = group_by_key(
        tables.sheet_cells,
        lambda cell: (fetch_times[cell.file_id], cell.file_id, cell.sheet_idx),
    )
    for copies in group_by_key(
        sorted(sheets),
        lambda key: (sheets[key][0].site_id, cell_content_key(sheets[key])),
    ).values():
        for cell, count in ((sheets[key][0], len(sheets[key])) for key in copies):
            yield dict(
                file_id=cell.file_id,
                sheet_idx=cell.sheet_idx,
                site_id=cell.site_id,
                sheet_name=cell.sheet_name,
                cell_count=count,
                copies=len(copies),
                first_file_id=copies[0][1],
                first_sheet_idx=copies[0][2],
            )


def rows_with_lineage(tables, feed):
    """Return (row, source file ID) pairs for a feed, and the row keys each workbook yields when loaded alone."""
    loader = runs.LOADERS_BY_FEED[feed]
    sources = {spec.source_name for spec in tables.sheet_specs if spec.feed == feed}
    books = sorted(
        (b for b in tables.workbooks if b.source_name in sources),
        key=lambda b: (b.fetched_at, b.file_id),
    )
    keys_by_file = {
        book.file_id: {
            runs.get_row_key(loader, row) for row in loader(tables.only([book]))
        }
        for book in books
    }
    lineage = {
        key: book.file_id
        for book in books
        if book.source_name != "sinter_stock"
        for key in keys_by_file[book.file_id]
    }
    if feed == "stock":
        sinter_files = {
            (day["site_id"], day["stock_day"]): day["file_id"]
            for day in feeds.sinter_stock_lookup(tables)
        }
        for (site, code, ts), (_, day) in feeds.stock_totals(tables).items():
            lineage |= (
                {(site, "raw_material_stock", code, ts): sinter_files[site, day]}
                if day
                else {}
            )
    return [
        (row, lineage[runs.get_row_key(loader, row)]) for row in loader(tables)
    ], keys_by_file


def feed_tables(tables, feed_names=tuple(runs.LOADERS_BY_FEED)):
    """Yield the feed tables in long format, one record per field, with the source workbook's file ID."""
    for feed in feed_names:
        for row, file_id in rows_with_lineage(tables, feed)[0]:
            for name, amount in runs.amounts(row).items() or [("", None)]:
                yield dict(
                    runs.identity(runs.LOADERS_BY_FEED[feed], row),
                    field_name=name,
                    amount=amount,
                    file_id=file_id,
                )


def partial_workbook_stream(tables):
    cells_by_file = group_by_key(tables.sheet_cells, lambda cell: cell.file_id)
    for feed in runs.LOADERS_BY_FEED:
        rows_by_file = group_by_key(
            rows_with_lineage(tables, feed)[0], lambda pair: pair[1]
        )
        sources = {spec.source_name for spec in tables.sheet_specs if spec.feed == feed}
        for book in (book for book in tables.workbooks if book.source_name in sources):
            cells, rows = cells_by_file[book.file_id], rows_by_file[book.file_id]
            yield dict(
                file_id=book.file_id,
                feed=feed,
                site_id=book.site_id,
                cell_count=len(cells),
                sheets=len({cell.sheet_idx for cell in cells}),
                rows_stored=len(rows),
                amount_sum=sum(sum(runs.amounts(row).values()) for row, _ in rows)
                + 0.0,
            )


def orphaned_rows(tables):
    non_empty_ids = {cell.file_id for cell in tables.sheet_cells}
    books = {book.file_id: book for book in tables.workbooks}
    versions = group_by_key(
        (books[file_id] for file_id in non_empty_ids),
        lambda b: (b.site_id, b.source_name, b.file_path),
    )
    for feed, loader in runs.LOADERS_BY_FEED.items():
        rows, keys_by_file = rows_with_lineage(tables, feed)
        for row, book in ((row, books[file_id]) for row, file_id in rows):
            latest = max(
                versions[book.site_id, book.source_name, book.file_path],
                key=lambda b: (b.mtime or 0, b.fetched_at, b.file_id),
            )
            is_superseded = (
                book.mtime is not None
                and book.source_name != "sinter_stock"
                and (latest.mtime or 0) > book.mtime
            )
            if (
                is_superseded
                and runs.get_row_key(loader, row) not in keys_by_file[latest.file_id]
            ):
                yield dict(
                    runs.identity(loader, row),
                    feed=feed,
                    file_id=book.file_id,
                    last_file_id=latest.file_id,
                    filled=len(runs.amounts(row)),
                    amount_sum=total(runs.amounts(row).values()),
                )


def restated_tonnages(before, after):
    old, new = (
        {(c.book.site_id, c.date_time): c for c in feeds.charges(tables)}
        for tables in (before, after)
    )
    for key in old | new:
        versions = old.get(key), new.get(key)
        snapshot_ids = [
            charge and charge.snapshot and charge.snapshot.snapshot_id
            for charge in versions
        ]
        for name in feeds.CHARGE_COLUMNS:
            old_mt, new_mt = (charge and charge.totals[name] for charge in versions)
            if old_mt != new_mt:
                yield dict(
                    site_id=key[0],
                    date_time=key[1],
                    field_name=name,
                    old_snapshot_id=snapshot_ids[0],
                    change_kind=(
                        "update"
                        if all(versions)
                        else "insert" if versions[1] else "delete"
                    ),
                    new_snapshot_id=snapshot_ids[1],
                    old_mt=old_mt,
                    new_mt=new_mt,
                    moved_mt=(new_mt or 0) - (old_mt or 0),
                )


def late_snapshot_restatement(tables):
    daytime = [
        snapshot
        for snapshot in tables.hopper_history
        if 6 <= (snapshot.date_time + LOCAL_UTC_OFFSET).hour < 22
    ]
    return restated_tonnages(changed(tables, hopper_history=daytime), tables)


def cast_period_changes(tables):
    def snapshot_casts(table):
        return {
            key: (
                str(local_day(row.date_time)) if row.date_time else "undated",
                row.date_time,
                dict(row.fields),
            )
            for key, (row,) in table.items()
            if key[1] == storing.CAST_TABLE
        }

    before = snapshot_casts({row.key: [row] for row in storing.live_rows(tables)})
    after = snapshot_casts(storing.merged_rows(tables))
    counts = defaultdict(Counter)
    change_kinds = ("inserted", "deleted", "moved_in", "moved_out", "corrected")
    for key in before | after:
        old, new = before.get(key), after.get(key)
        if old:
            counts[key[0], old[0]].update(
                casts_before=1,
                deleted=not new,
                moved_out=bool(new) and new[0] != old[0],
            )
        if new:
            same_period = bool(old) and new[0] == old[0]
            counts[key[0], new[0]].update(
                casts_after=1,
                inserted=not old,
                moved_in=bool(old) and not same_period,
                corrected=same_period and old != new,
            )
    for (site, period), count in counts.items():
        yield dict(
            {
                name: int(count[name])
                for name in (*change_kinds, "casts_before", "casts_after")
            },
            site_id=site,
            period=period,
            changed=any(count[name] for name in change_kinds),
        )


def replica_repair(tables):
    replicas_by_key = defaultdict(dict)
    for stored in sorted(tables.stored_rows, key=lambda row: row.row_id):
        row = storing.keyed_row(stored, stored.date_time)
        replicas_by_key[row.key][stored.target_name] = row
    repaired = []
    for (site, table, *_), replicas in replicas_by_key.items():
        edge, cloud = replicas.get("edge"), replicas.get("cloud")
        source = cloud or edge
        fields = {
            name: source.fields.get(name, amount)
            for name, amount in (edge or cloud).fields.items()
        }
        is_corrected = bool(edge) and (fields, source.date_time) != (
            edge.fields,
            edge.date_time,
        )
        day_key = site, table, local_day(source.date_time)
        repaired.append((("edge", *day_key), not edge, is_corrected, fields))
        repaired.append((("cloud", *day_key), not cloud, False, source.fields))
    for key, rows in group_by_key(repaired, lambda row: row[0]).items():
        amounts = [
            amount
            for *_, fields in rows
            for amount in fields.values()
            if amount is not None
        ]
        yield dict(
            zip(("target_name", "site_id", "table_name", "row_day"), key),
            row_count=len(rows),
            inserted=sum(row[1] for row in rows),
            corrected=sum(row[2] for row in rows),
            filled=len(amounts),
            amount_sum=total(amounts),
        )


def _alert_transitions(steps):
    is_down, streak, notified = False, 0, False
    for step in steps:
        streak = (
            streak + 1
            if step.observation == ("AVAILABLE" if is_down else "MISSING")
            else 0
        )
        if streak == (2 if is_down else 4):
            is_down, streak, notified = not is_down, 0, False
        yield (
            "shutdown"
            if is_down and not notified
            else "routine" if step.affected and not is_down else None
        )
        notified = notified or is_down and step.run.mail_ok


def alert_log(steps, arrival_times):
    """Build the alert change log by replaying, at each arrival time, all checks received so far for the site."""
    log = defaultdict(list)
    for site, site_steps in group_by_key(steps, lambda step: step.run.site_id).items():
        for known_at in sorted({arrival_times[step.run.run_id] for step in site_steps}):
            received = [
                step
                for step in site_steps
                if arrival_times[step.run.run_id] <= known_at
            ]
            for step, kind in zip(received, _alert_transitions(received)):
                entries = log[step.run.run_id]
                old_kind = entries[-1]["alert_kind"] if entries else None
                if kind != old_kind:
                    for entry in entries[-1:]:
                        entry["known_until"] = known_at
                    entries.append(
                        dict(
                            run_id=step.run.run_id,
                            known_at=known_at,
                            site_id=site,
                            checked_at=step.run.checked_at,
                            action=(
                                "raised"
                                if not old_kind
                                else "changed" if kind else "withdrawn"
                            ),
                            alert_kind=kind,
                            affected=step.affected if kind == "routine" else None,
                            old_kind=old_kind,
                            was_mailed=bool(old_kind) and step.run.mail_ok,
                            known_until=None,
                        )
                    )
    return [entry for entries in log.values() for entry in entries]


def _run_arrival_times(tables):
    receipts = group_by_key(tables.check_arrivals, lambda receipt: receipt.run_id)
    return {
        run.run_id: min(
            (receipt.received_at for receipt in receipts[run.run_id]),
            default=run.checked_at,
        )
        for run in tables.check_runs
    }


def late_check_replay(tables):
    return alert_log(watching.replay_checker(tables), _run_arrival_times(tables))


def daily_alert_restatement(tables):
    """Compare each day's alerts as of local midnight with its alerts after all checks have arrived."""
    arrival_times = _run_arrival_times(tables)
    steps_by_site = group_by_key(
        watching.replay_checker(tables), lambda step: step.run.site_id
    )

    def get_alerts(site, day, as_of):
        received = [
            step
            for step in steps_by_site[site]
            if arrival_times[step.run.run_id] <= as_of
        ]
        step_alerts = zip(received, _alert_transitions(received))
        return {
            step.run.run_id: kind
            for step, kind in step_alerts
            if kind and local_day(step.run.checked_at) == day
        }

    entries_by_day = group_by_key(
        late_check_replay(tables),
        lambda entry: (entry["site_id"], local_day(entry["checked_at"])),
    )
    for (site, day), entries in entries_by_day.items():
        midnight = (
            datetime(day.year, day.month, day.day)
            + timedelta(days=1)
            - LOCAL_UTC_OFFSET
        )
        old, new = get_alerts(site, day, midnight), get_alerts(site, day, datetime.max)
        yield dict(
            site_id=site,
            check_day=day,
            reported=len(old),
            standing=len(new),
            raised_later=len(new.keys() - old),
            changed_later=sum(old[run] != new[run] for run in old.keys() & new),
            withdrawn_later=len(old.keys() - new),
            settled_at=max(entry["known_at"] for entry in entries),
        )


def silent_checker_stream(tables, timeout=timedelta(minutes=70)):
    site_by_run = {
        run.run_id: run.site_id for run in tables.check_runs if not run.is_manual
    }
    heartbeats = {
        (site_by_run[row.run_id], row.received_at)
        for row in tables.check_arrivals
        if row.run_id in site_by_run
    }
    watermark = max(ts for _, ts in heartbeats)
    for site, site_heartbeats in group_by_key(
        sorted(heartbeats), lambda pair: pair[0]
    ).items():
        for last_seen, resumed_at in pairwise(
            [*(ts for _, ts in site_heartbeats), None]
        ):
            start, end = (
                last_seen + LOCAL_UTC_OFFSET,
                (resumed_at or watermark) + LOCAL_UTC_OFFSET,
            )
            if end - start > timeout:
                hours = range((end - start) // timedelta(hours=1) + 2)
                due_times = (
                    start.replace(minute=5, second=0, microsecond=0)
                    + timedelta(hours=hour)
                    for hour in hours
                )
                missed = [
                    due
                    for due in due_times
                    if start < due <= end - timedelta(minutes=10)
                ]
                windows_missed = sum(
                    due.hour in due_hours
                    for due in missed
                    for _, due_hours in watching.SCHEDULE.values()
                )
                yield dict(
                    site_id=site,
                    last_heard=last_seen,
                    silent_at=last_seen + timeout,
                    resumed_at=resumed_at,
                    windows_missed=windows_missed,
                )
