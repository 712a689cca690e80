"""The register kept month after month, and the versions of its profiles."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import extracted
from registrar.functions import html
from registrar.operators.snapshot import PROFILE_COMPARED, PROFILE_SOURCES
from registrar.plans import register, runs
from registrar.sources.register_store import RegisterStore

LOGS = {"licenses": register.LICENSES, "ledger": register.LEDGER,
        "index_log": "run_month string, query_letter string, page int, seq long, pos int, license string, name string, detail_url string",
        "page_log": "run_month string, query_letter string, page int, status string, retry_count int",
        "failures": "license string, run_month string, error string"}


def contents(spark, out):
    """Everything the store holds, table by table."""
    store = RegisterStore(spark, str(out))
    tables = {name: store.read(name, schema) for name, schema in LOGS.items()} | {"profiles": store.read_parts("profiles", register.PROFILES)}
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def profile_states(folder):
    """license -> [(month, compared fields)] of the months whose page shows a profile."""
    groups = defaultdict(dict)
    for row in pq.read_table(f"{folder}/detail_fetches.parquet").to_pylist():
        if row["record_key"].startswith("LIC::") and row["http_status"] == 200 and 1 <= row["attempt"] <= 5:
            groups[row["record_key"][5:], row["run_month"]][row["attempt"], row["ingest_seq"]] = row
    states = defaultdict(list)
    for (license_, month), attempts in sorted(groups.items()):
        page = attempts[min(attempts)]
        record = extracted.detail_record(page["html"]) if page["html"] is not None else None
        if record and record["page_error_flag"] == "N":
            states[license_].append((month, tuple(record[PROFILE_SOURCES[c]] for c in PROFILE_COMPARED)))
    return states


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_profile_history_matches_plain_version(spark, request, which):
    folder = request.getfixturevalue(which)
    states = profile_states(folder)
    want = {}
    stored = {r["license"]: r for r in pq.read_table(f"{folder}/practitioner_profiles.parquet").to_pylist()}
    for license_ in states.keys() | stored.keys():
        row = stored.get(license_)
        first = [(f"{row['last_changed']:%Y-%m}", tuple(row[c] or "" for c in PROFILE_COMPARED))] if row else []
        versions = []
        for month, fields in first + states.get(license_, []):
            if not versions or versions[-1][2] != fields:
                changed = [c for c, a, b in zip(PROFILE_COMPARED, versions[-1][2], fields) if a != b] if versions else []
                versions.append((month, ",".join(changed), fields))
        for n, (month, changed, fields) in enumerate(versions, 1):
            want[license_, n] = (month, versions[n][0] if n < len(versions) else None, changed, *fields)
    got = {(r.license, r.version): tuple(r)[2:] for r in register.profile_history(spark, folder).collect()}
    assert got == want and any(n > 1 for _, n in got)


def test_ledger_matches_plain_rules(spark, sf01, tmp_path):
    ledger = {r.run_month: r for r in register.monthly_register_run(spark, sf01, str(tmp_path / "a")).collect()}
    listed = defaultdict(set)
    for r in runs.index_repair_run(spark, sf01, use_cursor=False).collect():
        listed[r.run_month].add(r.license)
    times = defaultdict(list)
    for table in ("listing_fetches", "detail_fetches"):
        for r in pq.read_table(f"{sf01}/{table}.parquet", columns=["run_month", "fetched_at"]).to_pylist():
            times[r["run_month"]].append(r["fetched_at"])
    assert set(ledger) == set(times)
    by_month = {m: {} for m in times}
    for license_, states in profile_states(sf01).items():
        by_month |= {m: by_month[m] | {license_: fields} for m, fields in states}
    known, last = set(), {}
    for month in sorted(times):
        new = listed[month] - known
        known |= new
        details = {lic: fields for lic, fields in by_month[month].items() if lic in known}
        want = (min(times[month]), max(times[month]), len(listed[month]), len(new), len(details), len(details.keys() - last.keys()),
                sum(lic in last and last[lic] != fields for lic, fields in details.items()))
        assert tuple(ledger[month])[1:] == want, month
        last |= details
    assert sum(r.changed_profiles for r in ledger.values()) > 0


def test_months_in_steps_stopped_and_repeated_give_the_same_register(spark, sf001, tmp_path, monkeypatch):
    register.monthly_register_run(spark, sf001, str(tmp_path / "once"))
    want = contents(spark, tmp_path / "once")
    months = sorted(r.run_month for r in RegisterStore(spark, str(tmp_path / "once")).read("ledger", register.LEDGER).collect())

    steps = str(tmp_path / "steps")
    register.monthly_register_run(spark, sf001, steps, months[:4])
    early = contents(spark, steps)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(RegisterStore, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            register.monthly_register_run(spark, sf001, steps, months[4:8])
    assert contents(spark, steps) == early
    register.monthly_register_run(spark, sf001, steps, months[4:8])
    assert set(early["ledger"]) < set(contents(spark, steps)["ledger"])
    for _ in range(2):
        register.monthly_register_run(spark, sf001, steps)
    assert contents(spark, steps) == want and len(RegisterStore(spark, steps).commits()) == 3
    with pytest.raises(RuntimeError):
        RegisterStore(spark, steps).commit(RegisterStore(spark, steps).begin(), ["2026-01"], {}, after=2)


def test_an_unreadable_page_is_a_failure_and_stops_nothing(spark, sf001, tmp_path, monkeypatch):
    read = html._read
    pages = [r["html"] for r in pq.read_table(f"{sf001}/detail_fetches.parquet").to_pylist() if r["html"] and r["http_status"] == 200]

    def refusing(text, bad=frozenset(pages[::2])):
        if text in bad:
            raise ValueError("unreadable page")
        return read(text)

    monkeypatch.setattr(html, "_read", refusing)
    found = runs.detail_scrape_run(spark, sf001, str(tmp_path / "d")).count()
    failures = runs.read_run_log(spark, str(tmp_path / "d"), "failures.csv").where("error = 'unreadable page'").count()
    monkeypatch.undo()
    assert failures > 0 and found + failures == runs.detail_scrape_run(spark, sf001, str(tmp_path / "e")).count()
