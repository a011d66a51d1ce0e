"""Reference models for sequential batch merges, audit event aggregation and exact-arithmetic sigma clipping."""

import json
import math
from collections import Counter
from types import SimpleNamespace

from tests.models import values as v
from tests.models.values import LOCAL_UTC_OFFSET, first, group_by_key

CAST_TABLE = "hot_metal_slag_analysis"


def keyed_row(source, date_time, **ids):
    key = (
        source.site_id,
        source.table_name,
        source.row_key,
        0 if source.table_name == CAST_TABLE else date_time,
    )
    fields = {entry["field_name"]: entry["amount"] for entry in source.payload}
    return SimpleNamespace(
        key=key,
        date_time=date_time,
        fields=fields,
        **({"row_id": None, "stage_id": None} | ids),
    )


def cloud_rows(tables):
    """Return the rows of the live (cloud) target grouped by key, oldest first."""
    rows = sorted(
        (row for row in tables.stored_rows if row.target_name == "cloud"),
        key=lambda row: row.row_id,
    )
    return group_by_key(
        (keyed_row(row, row.date_time, row_id=row.row_id) for row in rows),
        lambda row: row.key,
    )


def live_rows(tables):
    return [rows[-1] for rows in cloud_rows(tables).values()]


def batches(tables):
    """Yield (batch key, keys to delete, rows to load) for each batch, in batch order."""
    staged = sorted(
        {row.stage_id: row for row in tables.staged_rows}.values(),
        key=lambda row: row.stage_id,
    )
    for batch_key, records in sorted(
        group_by_key(
            staged, lambda row: (row.batch_no, row.site_id, row.table_name)
        ).items()
    ):
        delete_keys, valid_rows = [], []
        for record in records:
            row = keyed_row(
                record,
                record.local_ts and record.local_ts - LOCAL_UTC_OFFSET,
                stage_id=record.stage_id,
            )
            if None in row.key:
                continue
            if record.is_delete:
                delete_keys.append(row.key)
            elif (
                v.has_any_value(row.fields)
                or record.table_name == CAST_TABLE
                and row.date_time
            ):
                if record.table_name != "raw_material_strength_analysis":
                    row.fields = v.nullify_non_positive(row.fields)
                valid_rows.append(row)
        yield batch_key, delete_keys, valid_rows


def _upsert(table, rows):
    for key, row in {row.key: row for row in rows}.items():
        for stored in table.setdefault(key, [row]):
            stored.fields, stored.date_time = stored.fields | row.fields, row.date_time


def _explode_fields(table, *ids):
    for (site, table_name, row_key, _), rows in table.items():
        for row in rows:
            for field, amount in row.fields.items() or [(None, None)]:
                yield dict(
                    {column: getattr(row, column) for column in ids},
                    site_id=site,
                    table_name=table_name,
                    row_key=row_key,
                    date_time=row.date_time,
                    field_name=field,
                    amount=amount,
                )


def upsert_merge(tables):
    table = cloud_rows(tables)
    for _, _, rows in batches(tables):
        _upsert(table, rows)
    return _explode_fields(table, "row_id")


def strict_upsert(tables):
    existing_keys = set(cloud_rows(tables))
    for (batch_no, site, table_name), _, rows in batches(tables):
        key_counts = Counter(row.key for row in rows)
        duplicates = sum(count > 1 for count in key_counts.values())
        applied_keys = set() if duplicates else set(key_counts)
        if rows:
            yield dict(
                batch_no=batch_no,
                site_id=site,
                table_name=table_name,
                outcome="rejected" if duplicates else "applied",
                row_count=len(rows),
                repeated_keys=duplicates,
                inserted=len(applied_keys - existing_keys),
                updated=len(applied_keys & existing_keys),
            )
        existing_keys |= applied_keys


def replace_by_key(tables):
    table = cloud_rows(tables)
    for _, _, rows in batches(tables):
        table.update(group_by_key(rows, lambda row: row.key))
    return _explode_fields(table, "row_id", "stage_id")


def merged_rows(tables):
    table = {row.key: [row] for row in live_rows(tables)}
    for _, delete_keys, rows in batches(tables):
        for key in delete_keys:
            table.pop(key, None)
        _upsert(table, rows)
    return table


def merge_changes_stream(tables):
    return _explode_fields(merged_rows(tables))


def _metadata(event):
    try:
        parsed = json.loads(event.meta_json or "")
    except ValueError:
        return {}
    return (
        parsed
        if isinstance(parsed, dict)
        and all(isinstance(value, str) for value in parsed.values())
        else {}
    )


def import_batch_audit(tables):
    events = sorted(
        {e.event_id: e for e in tables.batch_events}.values(),
        key=lambda e: (e.event_ts, e.event_id),
    )
    for (batch_id, target), group in group_by_key(
        events, lambda event: (event.import_batch_id, event.target_name)
    ).items():
        start_idxs = [
            index for index, event in enumerate(group) if event.status == "running"
        ]
        if not start_idxs:
            continue
        last_attempt = group[start_idxs[-1] :]
        start, end = last_attempt[0], last_attempt[-1]
        metadata = {
            key: value
            for event in last_attempt
            for key, value in _metadata(event).items()
        }
        yield dict(
            import_batch_id=batch_id,
            target_name=target,
            site_id=start.site_id,
            feed=start.feed,
            file_path=start.file_path,
            file_sha256=start.file_sha256,
            status=end.status,
            attempts=len(start_idxs),
            started_at=start.event_ts,
            completed_at=None if end.status == "running" else end.event_ts,
            row_count=first(
                e.row_count for e in reversed(last_attempt) if e.row_count is not None
            ),
            error_count=first(
                e.error_count
                for e in reversed(last_attempt)
                if e.error_count is not None
            )
            or 0,
            run_date=metadata.get("run_date"),
            attempt=metadata.get("attempt"),
            meta_keys=len(metadata),
            error_text=metadata["error"][:1000] if "error" in metadata else None,
        )


def load_reliability(tables):
    all_loads = [SimpleNamespace(**row) for row in import_batch_audit(tables)]
    for (site, target), history in group_by_key(
        all_loads, lambda load: (load.site_id, load.target_name)
    ).items():
        successes = [
            load
            for load in history
            if load.status == "succeeded" and load.file_sha256 is not None
        ]
        for day, loads in group_by_key(
            history, lambda load: v.local_day(load.started_at)
        ).items():
            statuses = Counter(load.status for load in loads)
            durations = [
                (load.completed_at - load.started_at).total_seconds()
                for load in loads
                if load.completed_at
            ]
            yield dict(
                site_id=site,
                target_name=target,
                load_day=day,
                loads=len(loads),
                succeeded=statuses["succeeded"],
                failed=statuses["failed"],
                unfinished=statuses["running"],
                retried=sum(x.attempts > 1 for x in loads),
                reloads=sum(
                    any(
                        s.file_sha256 == x.file_sha256 and s.started_at < x.started_at
                        for s in successes
                    )
                    for x in loads
                ),
                rows_loaded=sum(
                    load.row_count or 0 for load in loads if load.status == "succeeded"
                ),
                mean_seconds=v.exact_mean(durations),
            )


def sigma_clip(amounts):
    sample, iterations = [v.exact(amount) for amount in amounts], 0
    while True:
        mean = sum(sample) / len(sample)
        variance = sum((value - mean) ** 2 for value in sample) / (len(sample) - 1)
        inliers = [value for value in sample if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(sample):
            three_sigma = 3 * math.sqrt(variance)
            return dict(
                value_count=len(amounts),
                kept=len(sample),
                rounds=iterations,
                centre=float(mean),
                lower_limit=mean - three_sigma,
                upper_limit=mean + three_sigma,
            )
        sample, iterations = inliers, iterations + 1


def clipped_control_limits(tables):
    chemistry_tables = {
        f"{kind}_chemistry" for kind in ("fuel", "flux", "ore", "sinter")
    }
    amounts = [
        (*row.key[:3], field, amount)
        for row in live_rows(tables)
        for field, amount in row.fields.items()
        if amount is not None and row.key[1] in chemistry_tables
    ]
    for (site, table, code, field), rows in group_by_key(
        amounts, lambda row: row[:4]
    ).items():
        if len(rows) > 1:
            yield dict(
                sigma_clip([row[4] for row in rows]),
                site_id=site,
                table_name=table,
                material_code=code,
                field_name=field,
            )
