"""The listing run jobs against a plain-Python composition of their rules."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
import extracted
from test_attempts import _order, _rows, _run_totals, grade
from registrar.plans import runs


def _cursor_pages(folder, rows):
    totals = _run_totals(rows)
    cursors = pq.read_table(f"{folder}/page_cursor.parquet").to_pylist()
    cur = max(cursors, key=lambda r: r["saved_at"]) if cursors else None
    keep = set()
    for (m, q), n in totals.items():
        for p in range(1, n + 1):
            if cur is None or not (len(cur["letter"]) == 1 and "A" <= cur["letter"] <= "Z"):
                keep.add((m, q, p))
            elif q > cur["letter"] or (q == cur["letter"] and p >= cur["page"]):
                keep.add((m, q, p))
    return keep


def _first(rows, pages, good):
    chosen = {}
    for r in sorted(rows, key=_order):
        key = (r["run_month"], r["query_letter"], r["page"])
        if key in pages and key not in chosen and good(r):
            chosen[key] = r
    return chosen


def _ok(r):
    return r["html"] is not None and not (r["http_status"] is not None and r["http_status"] >= 400)


def _sightings(chosen, extract):
    out = []
    for (m, q, _), r in chosen.items():
        for pos, (name, lic, url) in enumerate(extract(r["html"])):
            out.append(dict(run_month=m, query_letter=q, license=lic, name=name, detail_url=url,
                            seen_at=r["fetched_at"].replace(microsecond=0), seq=(r["ingest_seq"], pos)))
    return out


def _upsert(stored, sightings, keys, payload):
    table = {tuple(s[k] for k in keys): dict(s, seq=(s["last_seq"], -1), stored=True) for s in stored}
    result = {k: dict(v) for k, v in table.items()}
    for s in sorted(sightings, key=lambda s: s["seq"]):
        k = tuple(s[c] if c not in ("query_letter", "detail_url") else (s[c] or "") for c in keys)
        cur = result.get(k)
        if cur is None:
            cur = result[k] = {c: v for c, v in zip(keys, k)}
            cur["first_seen"] = s["seen_at"]
        for p in payload:
            cur[p] = s[p] or ""
        cur["last_seen"], cur["last_seq"], cur["seq"] = s["seen_at"], s["seq"][0], s["seq"]
    cols = list(keys) + list(payload) + ["first_seen", "last_seen", "last_seq"]
    return sorted(tuple(("" if (c in payload and v[c] is None) else v[c]) for c in cols) for v in result.values())


def _got(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


SNAP = ["run_month", "license", "name", "detail_url", "first_seen", "last_seen", "last_seq"]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_index_az_run(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = _rows(folder)
    chosen = _first(rows, _cursor_pages(folder, rows), _ok)
    stored = pq.read_table(f"{folder}/index_snapshot.parquet").to_pylist()
    want = _upsert(stored, _sightings(chosen, extracted.positional), ["run_month", "license"], ["name", "detail_url"])
    assert _got(runs.index_az_run(spark, folder), SNAP) == want


def _letter_pages(rows, letter):
    mine = [r for r in rows if r["query_letter"] == letter]
    totals = _run_totals(mine)
    return mine, {(m, q, p) for (m, q), n in totals.items() for p in range(1, n + 1)}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_index_single_letter_run(spark, request, which):
    folder = request.getfixturevalue(which)
    mine, pages = _letter_pages(_rows(folder), "A")
    stored = pq.read_table(f"{folder}/index_snapshot.parquet").to_pylist()
    want = _upsert(stored, _sightings(_first(mine, pages, _ok), extracted.positional), ["run_month", "license"],
                   ["name", "detail_url"])
    assert _got(runs.index_single_letter_run(spark, folder), SNAP) == want


def test_index_repair_run(spark, sf01):
    rows = _rows(sf01)
    pages = _cursor_pages(sf01, rows)
    graded = grade(rows)
    by_seq = {r["ingest_seq"]: r for r in rows}
    chosen = {k: by_seq[v[0]] for k, v in graded.items() if k in pages and v[0] is not None}
    want = _upsert([], _sightings(chosen, extracted.anchored), ["run_month", "license", "query_letter", "detail_url"],
                   ["name"])
    cols = ["run_month", "license", "query_letter", "detail_url", "name", "first_seen", "last_seen", "last_seq"]
    assert _got(runs.index_repair_run(spark, sf01), cols) == want


FLAT_FILLED = [
    "Full_name", "Reg_number", "Specialty", "Specialty_Entry_Date", "Entry_date_family_physician_register",
    "MedicalDegrees", "Practicing_cert_start_date", "Practicing_cert_end_date", "ParentHCO_Name", "ParentHCO_Address",
    "Primary_place_of_practice", "Postal_Code", "Tel", "Email", "Fax", "Type_of_first_registration_date",
    "Type_of_current_registration_date", "Type_of_register_medical_professional", "details", "final_detail_url",
    "page_error_flag",
]


def test_detail_run_repeats_no_key(spark, sf01):
    import tempfile

    from registrar.operators import worklist
    from registrar.sources.tables import Tables

    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = runs.detail_scrape_run(spark, sf01, state)
    again = runs.detail_scrape_run(spark, sf01, state)
    t = Tables(spark, sf01)
    assert first.count() == worklist.detail_enrich(t.detail_worklist, t.detail_fetches, t.done_keys).count() > 0
    assert again.count() == 0
    done = spark.read.parquet(f"{state}/runs/*/done_keys")
    assert done.where("run_month IS NULL").count() == 0
    assert done.groupBy("record_key").count().where("count > 1").count() == 0


def test_repair_run_restart_gives_same_rows(spark, sf01):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(tuple(r) for r in runs.index_repair_run(spark, sf01, out).collect())
    again = sorted(tuple(r) for r in runs.index_repair_run(spark, sf01, out).collect())
    assert first == again and first


@pytest.mark.parametrize("job", ["index_az_run", "index_repair_run", "index_single_letter_run", "monthly_update_run"])
def test_later_runs_keep_and_add_to_what_earlier_ones_stored(spark, sf001, tmp_path, job):
    run = getattr(runs, job)
    rows = spark.read.parquet(f"{sf001}/listing_fetches.parquet")
    months = sorted(r[0] for r in rows.select("run_month").distinct().collect())
    first = str(tmp_path / "first")
    for name in ("index_snapshot", "page_cursor"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0 if name == "page_cursor" else 10**6).write.parquet(f"{first}/{name}.parquet")
    rows.where(rows.run_month < months[-1]).write.parquet(f"{first}/listing_fetches.parquet")
    later = str(tmp_path / "later")
    for name in ("index_snapshot", "page_cursor"):
        spark.read.parquet(f"{first}/{name}.parquet").write.parquet(f"{later}/{name}.parquet")
    rows.write.parquet(f"{later}/listing_fetches.parquet")

    def keys(df):
        return sorted(tuple(r) for r in df.select("run_month", "license", "name", "first_seen").collect())

    out = str(tmp_path / "out")
    once = keys(run(spark, first, out=out))
    assert keys(run(spark, first, out=out)) == once
    assert keys(run(spark, later, out=out)) == keys(run(spark, later, out=str(tmp_path / "fresh")))


@pytest.mark.parametrize("job,log", [("index_az_run", "index_log.csv"), ("index_repair_run", "page_log.csv")])
def test_a_stopped_run_is_done_again_without_repeating_log_rows(spark, sf001, tmp_path, monkeypatch, job, log):
    run, out, fresh = getattr(runs, job), str(tmp_path / "out"), str(tmp_path / "fresh")

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(runs, "commit_run", stop)
        with pytest.raises(RuntimeError):
            run(spark, sf001, out=out)
    again = sorted(tuple(r) for r in run(spark, sf001, out=out).collect())
    assert again == sorted(tuple(r) for r in run(spark, sf001, out=fresh).collect())
    rows = sorted(tuple(r) for r in runs.read_run_log(spark, out, log).collect())
    assert rows and rows == sorted(tuple(r) for r in runs.read_run_log(spark, fresh, log).collect())
    run(spark, sf001, out=out)
    assert runs.read_run_log(spark, out, log).count() == len(rows)
