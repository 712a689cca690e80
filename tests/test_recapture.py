"""Captures taken up in steps against grading everything at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from registrar.operators import attempts
from registrar.plans import recapture, runs
from registrar.sources.tables import Tables

PAGE = ("run_month", "query_letter", "page")


def graded_pages(fetches):
    """page -> (status, items, licenses) of the captured pages within their run's total."""
    graded = attempts.grade_pages(attempts.listing_attempts(fetches)).collect()
    totals = {r[:2]: r.total_pages for r in graded if r.page == 1}
    return {r[:3]: (r.status, r.item_count, {i.license for i in r["items"] or []}) for r in graded if r.page <= totals.get(r[:2], 0)}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_recaptures_correct_the_index(spark, request, tmp_path, which):
    folder, out = request.getfixturevalue(which), str(tmp_path / "store")
    fetches = Tables(spark, folder).listing_fetches
    early = fetches.where("attempt = 1")
    before, after = graded_pages(early), graded_pages(fetches)
    first = recapture.take_up_captures(spark, early, out).collect()
    assert {r[:3]: r[5:7] for r in first} == {page: x[:2] for page, x in before.items()}
    assert all(r[3:5] == ("missing", 0) and r.licenses_lost == 0 for r in first)

    again = {r[:3] for r in fetches.where("attempt > 1").select(*PAGE).collect()}
    want = {}
    for page, (status, n, licenses) in after.items():
        was = before.get(page, ("missing", 0, set()))
        if page in again or page not in before:
            want[page] = (*was[:2], status, n, len(licenses - was[2]), len(was[2] - licenses))
    assert {r[:3]: r[3:] for r in recapture.take_up_captures(spark, fetches, out).collect()} == want
    assert want or which == "odd"

    got, whole = recapture.recaptured_snapshot(spark, out), runs.index_repair_run(spark, folder, use_cursor=False)
    assert sorted(map(str, got.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))
    assert recapture.take_up_captures(spark, fetches.union(fetches), out).count() == 0


def test_pages_beyond_a_smaller_total_leave_the_index(spark, tmp_path):
    """Made-up captures: a late first attempt of page 1 tells a smaller page total."""
    def page(total, *items):
        links = "".join(f"<div>{n} ({lic}) <a href='/p?regNo={lic}'>View more details</a></div>" for n, lic in items)
        return f"<p>Displaying records</p>{links}<a href='javascript:gotoPageDEFAULT({total})'>Last</a>"

    rows = [("2025-01", "A", 1, 2, 200, page(2, ("ADA BIRCH", "M10001A")), 5), ("2025-01", "A", 2, 1, 200, page(2, ("CAI DELL", "M10002B")), 6),
            ("2025-01", "A", 1, 1, 200, page(1, ("EMI FINCH", "M10003C")), 7)]
    fetches = spark.createDataFrame(rows, "run_month string, query_letter string, page int, attempt int, http_status int, html string, ingest_seq long")
    fetches = fetches.withColumn("fetched_at", F.lit("2025-01-01 10:00:00").cast("timestamp_ntz"))
    out = str(tmp_path / "store")
    assert recapture.take_up_captures(spark, fetches.where("ingest_seq < 7"), out).count() == 2
    assert {r.license for r in recapture.recaptured_snapshot(spark, out).collect()} == {"M10001A", "M10002B"}
    assert [tuple(r) for r in recapture.take_up_captures(spark, fetches, out).collect()] == [("2025-01", "A", 1, "ok", 1, "ok", 1, 1, 1)]
    assert {r.license for r in recapture.recaptured_snapshot(spark, out).collect()} == {"M10003C"}
