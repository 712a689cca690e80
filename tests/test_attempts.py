"""Page grading, stale pages, page work lists and capture gaps against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import hashlib

import pyarrow.parquet as pq
import pytest
import extracted
from registrar.operators import attempts
from registrar.plans import routing
from registrar.sources.tables import LISTING_FETCHES


def _rows(folder):
    cols = ["run_month", "query_letter", "page", "attempt", "http_status", "html", "ingest_seq", "fetched_at"]
    rows = pq.read_table(f"{folder}/listing_fetches.parquet", columns=cols).to_pylist()
    return list({r["ingest_seq"]: r for r in rows}.values())


def _order(r):
    return (r["attempt"], r["ingest_seq"])


def _run_totals(rows):
    totals = {}
    for r in sorted(rows, key=_order):
        if r["page"] == 1:
            key = (r["run_month"], r["query_letter"])
            if key not in totals:
                totals[key] = extracted.page_total(r["html"]) if r["html"] is not None else 1
    return totals


def grade(rows):
    totals = _run_totals(rows)
    pages = {}
    for r in rows:
        pages.setdefault((r["run_month"], r["query_letter"], r["page"]), []).append(r)
    out = {}
    for key, atts in pages.items():
        atts = sorted(atts, key=_order)
        total = totals.get(key[:2], 1)

        def items(a):
            raised = a["html"] is None or (a["http_status"] is not None and a["http_status"] >= 400)
            return None if raised else len(extracted.anchored(a["html"]))

        if key[2] == 1:
            n = items(atts[0]) or 0
            out[key] = (atts[0]["ingest_seq"], n, 0, "ok" if n > 0 else "weak")
            continue
        atts = atts[:4]
        need = 1 if key[2] == total else 10
        ok = next((a for a in atts if items(a) is not None and items(a) >= need), None)
        if ok:
            out[key] = (ok["ingest_seq"], items(ok), ok["attempt"] - 1, "ok")
            continue
        fine = [a for a in atts if items(a) is not None]
        if fine and items(fine[-1]) > 0:
            out[key] = (fine[-1]["ingest_seq"], items(fine[-1]), 4, "weak")
        else:
            out[key] = (None, 0, 4, "failed")
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_page_quality_matches_plain_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {
        (r["run_month"], r["query_letter"], r["page"]): (r["chosen_seq"], r["item_count"], r["retry_count"], r["status"])
        for r in routing.page_quality(spark, folder).collect()
    }
    assert got == grade(_rows(folder))


def test_worklist_and_gaps_match_plain_rules(spark, sf01):
    rows = _rows(sf01)
    totals = _run_totals(rows)
    cursor = max(pq.read_table(f"{sf01}/page_cursor.parquet").to_pylist(), key=lambda r: r["saved_at"])
    want = set()
    for (m, q), n in totals.items():
        for p in range(1, n + 1):
            if not ("A" <= cursor["letter"] <= "Z" and len(cursor["letter"]) == 1) or q > cursor["letter"] or (
                q == cursor["letter"] and p >= cursor["page"]
            ):
                want.add((m, q, p))
    got = {tuple(r) for r in routing.page_worklist(spark, sf01).collect()}
    assert got == want
    captured = {(r["run_month"], r["query_letter"], r["page"]) for r in rows}
    gaps = {(m, q, p, n) for (m, q), n in totals.items() for p in range(1, n + 1) if (m, q, p) not in captured}
    assert {tuple(r) for r in routing.capture_gaps(spark, sf01).collect()} == gaps


# Made-up listing pages for the grading cases: n items on a page of a 3-page run.
def _page(n, total=3):
    items = "".join(
        f'<div class="row">PERSON {chr(65 + i)} (M1000{i}A) <a href="/d?regNo=M1000{i}A">View more details</a></div>'
        for i in range(n)
    )
    pager = f'<a href="javascript:gotoPageDEFAULT({total})">Last</a>'
    return f"<html><body><p>Displaying 1 - {n} of 30 records</p>{items}{pager}</body></html>"


def _attempt_rows(page, spec):
    ts = dt.datetime(2025, 1, 1)
    rows = []
    for i, n in enumerate(spec, start=1):
        seq = page * 100 + i
        if n is None:
            rows.append(("2025-01", "A", page, i, 503, "HTTP 503", "u", "x", ts, seq))
        else:
            rows.append(("2025-01", "A", page, i, 200, None, "u", _page(n), ts, seq))
    return rows


@pytest.mark.parametrize(
    "spec,want",
    [
        ([9, 10], ("ok", 10, 1)),
        ([9, 4, None, None], ("weak", 4, 4)),
        ([9, 9, 9, 0], ("failed", 0, 4)),
        ([None, 10], ("ok", 10, 1)),
        ([3, 2, 1, 0, 10], ("failed", 0, 4)),
        ([3, 2, 1, None, 10], ("weak", 1, 4)),
    ],
)
def test_grading_cases(spark, spec, want):
    rows = _attempt_rows(1, [10]) + _attempt_rows(2, spec)
    df = spark.createDataFrame(rows, LISTING_FETCHES)
    got = {r["page"]: (r["status"], r["item_count"], r["retry_count"]) for r in attempts.page_quality(df).collect()}
    assert got[1] == ("ok", 10, 0)
    assert got[2] == want


def test_first_page_without_items_is_weak(spark):
    df = spark.createDataFrame(_attempt_rows(1, [0]), LISTING_FETCHES)
    (row,) = attempts.page_quality(df).collect()
    assert (row["status"], row["item_count"], row["retry_count"]) == ("weak", 0, 0)


def test_last_page_needs_one_item(spark):
    rows = _attempt_rows(1, [10]) + _attempt_rows(3, [1])
    got = {r["page"]: r["status"] for r in attempts.page_quality(spark.createDataFrame(rows, LISTING_FETCHES)).collect()}
    assert got[3] == "ok"


def test_worklist_cursor_example(spark):
    rows = []
    for letter, total in (("A", 3), ("B", 2), ("C", 1)):
        html = f'<a href="javascript:gotoPageDEFAULT({total})">Last</a>'
        rows.append(("2025-01", letter, 1, 1, 200, None, "u", html, dt.datetime(2025, 1, 1), ord(letter)))
    fetches = spark.createDataFrame(rows, LISTING_FETCHES)
    cursor = spark.createDataFrame([("B", 3, dt.datetime(2025, 1, 2))], "letter string, page int, saved_at timestamp_ntz")
    assert [tuple(r) for r in attempts.page_worklist(fetches, cursor).collect()] == [("2025-01", "C", 1)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_run_quality_summary_matches_plain_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = _rows(folder)
    totals = _run_totals(rows)
    graded = grade(rows)
    captured = {(r["run_month"], r["query_letter"], r["page"]) for r in rows}
    want = {}
    for (m, q, p), (_, items, _, status) in graded.items():
        n = totals.get((m, q), 1)
        w = want.setdefault((m, q), {"ok": 0, "weak": 0, "failed": 0, "beyond": 0, "items": 0})
        if p > n:
            w["beyond"] += 1
        else:
            w[status] += 1
            w["items"] += items
    expect = {}
    for (m, q), w in want.items():
        n = totals.get((m, q))
        missing = sum(1 for p in range(1, (n or 0) + 1) if (m, q, p) not in captured) if (m, q, 1) in captured else 1
        expect[(m, q)] = (n, w["ok"], w["weak"], w["failed"], missing, w["beyond"], w["items"])
    got = {(r[0], r[1]): tuple(r)[2:] for r in routing.run_quality_summary(spark, folder).collect()}
    assert got == expect
