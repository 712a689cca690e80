"""The detail job's records and profile changes against plain-Python composition."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
import extracted
from registrar.plans import routing


def test_run_ledger_matches_plain_rules(spark, sf01):
    from helpers import rows_of_sql

    snap = rows_of_sql(sf01, routing.SNAPSHOT_UPSERT_SQL)  # run_month, license, name, url, first, last, seq
    changes = routing.profile_changes(spark, sf01).collect()
    first_month = {}
    for month, lic, *_ in snap:
        first_month[lic] = min(first_month.get(lic, month), month)
    want = {}
    for month, lic, _, _, first, last, _ in snap:
        w = want.setdefault(month, [first, last, set()])
        w[0], w[1] = min(w[0], first), max(w[1], last)
        w[2].add(lic)
    updated = {}
    for c in changes:
        if c["change"] in ("new", "changed"):
            m = c["last_changed"].strftime("%Y-%m")
            updated[m] = updated.get(m, 0) + 1
    expect = {
        m: (w[0], w[1], "", len(w[2]), sum(1 for lic in w[2] if first_month[lic] == m), updated.get(m, 0))
        for m, w in want.items()
    }
    got = {}
    for r in routing.run_ledger(spark, sf01).collect():
        got[r["run_month"]] = (
            r["started_at"].isoformat(sep=" "), r["finished_at"].isoformat(sep=" "), r["note"],
            r["total_indexed"], r["new_licenses"], r["updated_profiles"],
        )
    assert got == expect
