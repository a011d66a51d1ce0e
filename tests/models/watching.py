"""Reference models of the file watcher and the freshness checker, replaying polls and runs sequentially."""

import re
from datetime import timedelta
from functools import cache
from types import SimpleNamespace

from tests.models import values as v
from tests.models.values import LOCAL_UTC_OFFSET, first, group_by_key, local_day

# Per table: the lookback window in hours and the local hours at which it is checked.
SCHEDULE = {
    "charge_data": (1, range(24)),
    "hot_metal_slag_analysis": (4, range(3, 24, 4)),
    "fuel_chemistry": (8, range(0, 24, 8)),
    "sinter_chemistry": (6, range(0, 24, 4)),
}


@cache
def clean(name):
    name = name.lower()
    for _ in range(3):
        name = re.sub(
            "&(amp|nbsp);", lambda match: "&" if match[1] == "amp" else "\xa0", name
        )
    return v.normalize_text(name.replace("&", " and "))


@cache
def contains(name, tag):
    return clean(tag) in clean(name) or v.contains_sublist(
        v.words(clean(name)), v.words(clean(tag))
    )


def is_excel(name):
    return name.lower().endswith(
        (".xls", ".xlsx", ".xlsm", ".xlsb")
    ) and not name.startswith("~$")


def specs_by_source(tables):
    return {spec.source_name: spec for spec in tables.sheet_specs}


def sources_by_feed(tables):
    return {
        feed: sorted({s.source_name for s in specs})
        for feed, specs in group_by_key(tables.sheet_specs, lambda s: s.feed).items()
    }


def candidates(entries, spec):
    return [
        e
        for e in entries
        if e.folder == spec.folder
        and not e.is_dir
        and is_excel(e.file_name)
        and contains(e.file_name, spec.file_tag)
    ]


def expected_file_name(spec, day):
    fy_start = day.year - (day.month < 4)
    suffixes = {
        "charge": f"_{day.day}_{day.month}_{day.year}",
        "ash": f" {fy_start % 100:02}-{(fy_start + 1) % 100:02}",
    }
    return (
        spec.file_tag + suffixes[spec.source_name]
        if spec.source_name in suffixes
        else None
    )


def revision(entry):
    return entry and (entry.file_path, entry.mtime, entry.size_bytes)


def revision_columns(file_revision):
    return dict(
        zip(("file_path", "mtime", "size_bytes"), file_revision or (None, None, None))
    )


@cache
def site_polls(tables):
    """Return each site's polls in time order, as (timestamp, file state by source) pairs."""
    polls_by_site = {}
    for (site, poll_ts), entries in sorted(
        group_by_key(tables.folder_listings, lambda e: (e.site_id, e.poll_ts)).items()
    ):
        history = polls_by_site.setdefault(site, [])
        poll = {}
        for source, spec in specs_by_source(tables).items():
            matches, expected_name = candidates(entries, spec), expected_file_name(
                spec, local_day(poll_ts)
            )
            expected = [
                entry
                for entry in matches
                if expected_name and contains(entry.file_name, expected_name)
            ]
            eligible = expected or ([] if source == "charge" else matches)
            current = revision(
                max(
                    eligible,
                    key=lambda entry: (entry.mtime or 0, entry.file_path),
                    default=None,
                )
            )
            previous = history[-1][1][source] if history else None
            since = (
                previous.since if previous and previous.revision == current else poll_ts
            )
            poll[source] = SimpleNamespace(
                revision=current,
                since=since,
                candidates=len({entry.file_path for entry in matches}),
                is_expected=bool(expected) if expected_name and current else None,
                is_steady=bool(current) and poll_ts - since >= timedelta(seconds=10),
                is_changed=bool(current and previous and previous.revision != current),
            )
        history.append((poll_ts, poll))
    return polls_by_site


def source_file_matches(tables):
    files = {
        (entry.site_id, entry.file_path, entry.is_dir): entry
        for entry in tables.folder_listings
    }.values()
    for source, spec in specs_by_source(tables).items():
        for entry in candidates(files, spec):
            name = clean(entry.file_name)
            yield dict(
                site_id=entry.site_id,
                file_path=entry.file_path,
                source_name=source,
                clean_name=name,
                match_kind="substring" if clean(spec.file_tag) in name else "words",
            )


def current_source_files(tables):
    for site, polls in site_polls(tables).items():
        for poll_ts, poll in polls:
            for source, state in poll.items():
                yield dict(
                    revision_columns(state.revision),
                    site_id=site,
                    poll_ts=poll_ts,
                    source_name=source,
                    candidates=state.candidates,
                    is_expected=state.is_expected,
                )


def expected_period_files(tables):
    for site, entries in group_by_key(
        tables.folder_listings, lambda entry: entry.site_id
    ).items():
        days = [local_day(entry.poll_ts) for entry in entries]
        names = {
            s: {e.file_name for e in candidates(entries, specs_by_source(tables)[s])}
            for s in ("charge", "ash")
        }
        for day in (
            min(days) + timedelta(n) for n in range((max(days) - min(days)).days + 1)
        ):
            fy_start = day.year - (day.month < 4)
            row = dict(
                site_id=site,
                report_day=day,
                fy_start=fy_start,
                fy_label=f"{fy_start}-{(fy_start + 1) % 100:02}",
            )
            for source in names:
                expected_name = row[f"{source}_name"] = expected_file_name(
                    specs_by_source(tables)[source], day
                )
                row[f"{source}_seen"] = any(
                    contains(name, expected_name) for name in names[source]
                )
            yield row


def changed_sources(tables):
    newest_first = sorted(
        tables.workbooks,
        key=lambda workbook: (workbook.fetched_at, workbook.file_id),
        reverse=True,
    )
    workbooks = group_by_key(
        newest_first, lambda workbook: (workbook.site_id, workbook.source_name)
    )
    for site, ((_, baseline), *polls) in site_polls(tables).items():
        for poll_ts, poll in polls:
            for source, state in poll.items():
                last_fetched = first(
                    workbook
                    for workbook in workbooks[site, source]
                    if workbook.fetched_at <= poll_ts
                )
                known_revision = revision(last_fetched) or baseline[source].revision
                if state.revision and state.revision != known_revision:
                    comparisons = zip(
                        ("path", "mtime", "size"), known_revision or (), state.revision
                    )
                    yield dict(
                        revision_columns(state.revision),
                        site_id=site,
                        poll_ts=poll_ts,
                        source_name=source,
                        reason=first(
                            reason for reason, old, new in comparisons if old != new
                        )
                        or "new",
                    )


def feed_readiness(tables):
    for site, polls in site_polls(tables).items():
        for feed, sources in sources_by_feed(tables).items():
            for poll_ts, poll in polls:
                revisions, blockers = [poll[s].revision for s in sources], [
                    s for s in sources if not poll[s].is_steady
                ]
                yield dict(
                    site_id=site,
                    poll_ts=poll_ts,
                    feed=feed,
                    status=(
                        "missing"
                        if None in revisions
                        else "settling" if blockers else "ready"
                    ),
                    blockers="|".join(blockers) or None,
                    changed=any(poll[s].is_changed for s in sources),
                    input_paths="|".join(sorted({rev[0] for rev in revisions if rev}))
                    or None,
                )


def stable_revisions_stream(tables):
    for site, polls in site_polls(tables).items():
        for source in specs_by_source(tables):
            confirmed = polls[0][1][source].revision
            for poll_ts, poll in polls:
                if poll[source].is_steady and poll[source].revision != confirmed:
                    confirmed = poll[source].revision
                    yield dict(
                        revision_columns(confirmed),
                        site_id=site,
                        source_name=source,
                        confirmed_at=poll_ts,
                        first_seen=poll[source].since,
                    )


def feed_runs(tables):
    """Yield each run with its input revisions, in time order within each site and feed."""
    for site, polls in site_polls(tables).items():
        for feed, sources in sources_by_feed(tables).items():
            loaded = [polls[0][1][source].revision for source in sources]
            for poll_ts, poll in polls:
                revisions = [poll[source].revision for source in sources]
                if (
                    all(poll[source].is_steady for source in sources)
                    and revisions != loaded
                ):
                    loaded = revisions
                    first_day = local_day(poll_ts) - timedelta(
                        0 if feed == "charge" else 2
                    )
                    yield dict(
                        site_id=site,
                        feed=feed,
                        poll_ts=poll_ts,
                        first_day=first_day,
                        last_day=local_day(poll_ts),
                    ), loaded


def watch_and_ingest_stream(tables):
    fetched = {(workbook.site_id, revision(workbook)) for workbook in tables.workbooks}
    for run, revisions in feed_runs(tables):
        yield dict(
            run,
            inputs=len(revisions),
            inputs_found=sum((run["site_id"], rev) in fetched for rev in revisions),
        )


def replay_checker(tables):
    """Yield every scheduled run with the resulting furnace state."""
    stored_rows = group_by_key(
        tables.stored_rows, lambda row: (row.site_id, row.table_name, row.target_name)
    )
    scheduled = sorted(
        (run for run in tables.check_runs if not run.is_manual),
        key=lambda r: (r.checked_at, r.run_id),
    )
    for site, runs in group_by_key(scheduled, lambda run: run.site_id).items():
        is_down = False
        streak = []
        notified = False
        shutdowns = 0
        for run in runs:
            local_hour, results = (run.checked_at + LOCAL_UTC_OFFSET).replace(
                minute=0, second=0, microsecond=0
            ), {}
            for table, (window_hours, due_hours) in SCHEDULE.items():
                for target in ("edge", "cloud") if local_hour.hour in due_hours else ():
                    start = (
                        local_hour - LOCAL_UTC_OFFSET - timedelta(hours=window_hours)
                    )
                    has_rows = any(
                        start <= row.date_time <= run.checked_at
                        for row in stored_rows[site, table, target]
                    )
                    failed = getattr(run, f"{target}_error") is not None
                    results.setdefault(table, set()).add(
                        "ERROR" if failed else "OK" if has_rows else "MISSING"
                    )
            charge_results = results["charge_data"]
            observation = (
                "AVAILABLE"
                if "OK" in charge_results
                else "MISSING" if charge_results == {"MISSING"} else "UNKNOWN"
            )
            streak = (
                [*streak, run]
                if observation == ("AVAILABLE" if is_down else "MISSING")
                else []
            )
            trigger = streak if len(streak) == (2 if is_down else 4) else None
            if trigger:
                is_down, streak, notified = not is_down, [], False
                shutdowns += is_down
            must_confirm = is_down and not notified
            notified = notified or is_down and run.mail_ok
            yield SimpleNamespace(
                run=run,
                observation=observation,
                status="SHUTDOWN" if is_down else "NORMAL",
                is_down=is_down,
                streak=len(streak),
                trigger=trigger,
                must_confirm=must_confirm,
                notified=notified,
                shutdowns=shutdowns,
                affected=",".join(
                    sorted(table for table in results if results[table] != {"OK"})
                ),
            )


def _run_columns(state):
    return dict(
        run_id=state.run.run_id,
        site_id=state.run.site_id,
        checked_at=state.run.checked_at,
    )


def furnace_state_history(tables):
    for state in replay_checker(tables):
        yield dict(
            _run_columns(state),
            observation=state.observation,
            status=state.status,
            missing_streak=4 if state.is_down else state.streak,
            available_streak=state.streak * state.is_down,
        )


def availability_monitor_run(tables):
    for state in replay_checker(tables):
        if state.must_confirm or state.affected and not state.is_down:
            yield dict(
                _run_columns(state),
                alert_kind="shutdown" if state.is_down else "routine",
                affected=None if state.is_down else state.affected,
                delivered=state.run.mail_ok,
            )


def outage_episodes(tables):
    for (site, episode_no), states in group_by_key(
        replay_checker(tables), lambda s: (s.run.site_id, s.shutdowns)
    ).items():
        if episode_no:
            down_runs, recovered_at = [s.run for s in states if s.is_down], first(
                s.run.checked_at for s in states if not s.is_down
            )
            yield dict(
                site_id=site,
                episode_no=episode_no,
                silent_since=states[0].trigger[0].checked_at,
                detected_at=down_runs[0].checked_at,
                confirmed_at=first(run.checked_at for run in down_runs if run.mail_ok),
                recovered_at=recovered_at,
                runs_down=len(down_runs),
                hours_down=recovered_at
                and (recovered_at - down_runs[0].checked_at) / timedelta(hours=1),
            )


def furnace_state_stream(tables):
    for site, state in {
        state.run.site_id: state for state in replay_checker(tables)
    }.items():
        yield dict(
            site_id=site,
            status=state.status,
            last_observation=state.observation,
            updated_at=state.run.checked_at,
            streak=state.streak,
            shutdowns=state.shutdowns,
            notified=state.notified,
        )
