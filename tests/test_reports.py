"""Reports on small rows made up for the tests and, where plain rules are short, on the tables."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from registrar.operators import reports as ops
from registrar.plans import reports
from test_attempts import _rows, _run_totals, grade


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_certificates_are_judged_on_the_run_date(spark):
    rows = [
        ("a", None, None, " 15/12/2025\n"), ("b", "B", "01/01/2026", "31/12/2026"), ("c", "C", "01/01/2020", "14/12/2025"),
        ("d", "D", "", "31/02/2026"), ("e", "E", "x", "1/1/2027"), ("f", "F", None, None), ("g", "G", "01/01/2026", "01/01/2024"),
    ]
    got = ops.certificate_status(spark.createDataFrame(rows, "license string, name string, pc_start string, pc_end string"), date(2025, 12, 15))
    assert {r.license: (r.name, r.status, r.days_left) for r in got.collect()} == {
        "a": ("", "valid", 0), "b": ("B", "upcoming", 381), "c": ("C", "lapsed", -1), "d": ("D", "unknown", None),
        "e": ("E", "unknown", None), "f": ("F", "unknown", None), "g": ("G", "lapsed", -714)}


def test_specialists_count_once_per_specialty(spark):
    rows = [("a", "Eye  surgery (1/2/2020) | EYE SURGERY", "1 Road Vantoria 123456"), ("b", "eye surgery (99/99/2020) |  | Skin", None), ("c", None, "")]
    got = ops.specialist_coverage(spark.createDataFrame(rows, "license string, specialist_entry string, address string"))
    assert _sorted(got) == [("EYE SURGERY", "", 1), ("EYE SURGERY", "12", 1), ("SKIN", "", 1)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_recapture_worklist_matches_plain_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = _rows(folder)
    totals, captured = _run_totals(rows), {(r["run_month"], r["query_letter"], r["page"]) for r in rows}
    want = [(*key, status, totals.get(key[:2]), len(items) if isinstance(items, list) else items)
            for key, (_, items, _, status) in grade(rows).items() if status != "ok"]
    for run in {key[:2] for key in captured}:
        missing = [p for p in range(1, (totals.get(run) or 0) + 1) if (*run, p) not in captured] if (*run, 1) in captured else [1]
        want += [(*run, p, "missing", totals.get(run), 0) for p in missing]
    assert _sorted(reports.recapture_worklist(spark, folder)) == sorted(want, key=str)
