"""Edge cases of the column rules and page extractors, on small rows built here.

Names and licenses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from registrar.functions.text import normalize_space, postal_code, split_specialty
from registrar.operators import detail, listing, snapshot, worklist
from registrar.operators.dedup import dedup_first, duplicate_rows, duplicate_summary
from registrar.sources.tables import DETAIL_FETCHES, DETAIL_WORKLIST, LISTING_FETCHES


def _one(spark, col, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(col(F.col("v")).alias("r")).first()["r"]


def test_normalize_space(spark):
    assert _one(spark, normalize_space, "\ta\u00a0 b\n") == "a b"
    assert _one(spark, normalize_space, "x\u2003\u001cy\u3000") == "x y"
    assert _one(spark, normalize_space, None) == ""


@pytest.mark.parametrize(
    "text,want",
    [("1 Test Rd VANTORIA 012345", "012345"), ("Vantoria 1234567", "123456"), ("Vantoria | 123456", ""), (None, "")],
)
def test_postal_code(spark, text, want):
    assert _one(spark, postal_code, text) == want


@pytest.mark.parametrize(
    "text,want",
    [
        ("Cardiology (01/02/2010)", ("Cardiology", "01/02/2010")),
        ("Cardiology (1/2/2010)", ("Cardiology (1/2/2010)", "")),
        ("A (01/01/2010) | B (02/02/2012)", ("A (01/01/2010) | B", "02/02/2012")),
        (None, ("", "")),
    ],
)
def test_split_specialty(spark, text, want):
    r = _one(spark, split_specialty, text)
    assert (r["specialty"], r["entry_date"]) == want


LINK = '<a href="/1">View more details</a>'


def _listing(spark, *htmls):
    ts = dt.datetime(2025, 1, 1)
    rows = [("2025-01", "A", 1, 1, 200, None, "u", h, ts, i) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, LISTING_FETCHES)


def _items(df):
    return [(r["name"], r["license"]) for r in df.orderBy("ingest_seq", "pos").collect()]


@pytest.mark.parametrize(
    "html,positional,anchored,block",
    [
        (f"<div>JANE DOE (M12345A) {LINK}</div>", ["JANE DOE"], ["JANE DOE"], ["JANE DOE"]),
        (f"<div><b>JANE DOE</b><i>(M12345A)</i> {LINK}</div>", ["JANE DOE"], ["JANE DOE"], ["JANE DOE"]),
        (f"<div>JANE DOE (M12345A) {LINK}</div>" * 2, ["JANE DOE"], ["JANE DOE", "JANE DOE"], ["JANE DOE"]),
        (f"<div>DOE, JANE (M12345A) {LINK}</div>", ["JANE"], ["DOE, JANE"], ["JANE"]),
        (f"<h1>RESULTS</h1><div>JANE DOE (M12345A) {LINK}</div>", ["RESULTS\nJANE DOE"], ["JANE DOE"], ["JANE DOE"]),
        (f"<div>JANE DOE (M12345A)<div>{LINK}</div></div>", ["JANE DOE"], ["JANE DOE"], []),
        ('<div>JANE DOE (M12345A) <a href="/1"><i></i>View more details</a></div>', ["JANE DOE"], [], ["JANE DOE"]),
        ('<div>JANE DOE (M123A) <a href="#">View more details</a></div>', [], ["JANE DOE"], []),
        # Table cells: the block rule takes the link's own cell, which holds no license.
        (f"<table><tr><td>JANE DOE (M12345A)</td><td>{LINK}</td></tr></table>", ["JANE DOE"], ["JANE DOE"], []),
        (f"<div><table><tr><td>JANE DOE (M12345A)</td><td>{LINK}</td></tr></table></div>",
         ["JANE DOE"], ["JANE DOE"], ["JANE DOE"]),
    ],
)
def test_extractors_differ_as_designed(spark, html, positional, anchored, block):
    df = _listing(spark, html)
    assert [n for n, _ in _items(listing.listing_items_positional(df))] == positional
    assert [n for n, _ in _items(listing.listing_items_anchored(df))] == anchored
    assert [n for n, _ in _items(listing.listing_items_block(df))] == block


def test_unmatched_name_shifts_urls(spark):
    html = '<div>Jane Doe (M11111A) <a href="/1">View more details</a></div>' \
           '<div>JOHN ROE (M22222B) <a href="/2">View more details</a></div>'
    rows = listing.listing_items_positional(_listing(spark, html)).collect()
    assert [(r["name"], r["detail_url"]) for r in rows] == [("JOHN ROE", "https://registry.example/1")]
    anchored = listing.listing_items_anchored(_listing(spark, html)).collect()
    assert [r["name"] for r in anchored] == ["Jane Doe", "JOHN ROE"]


def test_dead_link_is_rebuilt(spark):
    html = '<div>JANE DOE (M123A) <a href="javascript:void(0)" onclick="open(\'M123A\')">View more details</a></div>'
    (row,) = listing.listing_items_anchored(_listing(spark, html)).collect()
    assert row["detail_url"] == "https://registry.example/register/profile/detail.action?regNo=M123A"


def test_look_alikes_in_comments_and_scripts_are_ignored(spark):
    html = '<!-- <div>OLD ONE (M00001A) <a href="/o">View more details</a></div> -->' \
           '<script>var x = "<div>FAKE (M00002A) <a href=\'/f\'>View more details</a></div>";</script>' \
           f"<div>JANE DOE (M12345A) {LINK}</div>"
    df = _listing(spark, html)
    for extract in (listing.listing_items_positional, listing.listing_items_anchored, listing.listing_items_block):
        assert _items(extract(df)) == [("JANE DOE", "M12345A")]


def test_page_count(spark):
    df = _listing(spark, "<p>no pager</p>", '<a href="javascript:gotoPageDEFAULT(7)"> Last </a>',
                  '<a href="x">Last</a>', '<a href="javascript:gotoPageDEFAULT(3)"><b>Last</b></a>')
    got = {r["ingest_seq"]: r["total_pages"] for r in listing.page_count(df).collect()}
    assert got == {0: 1, 1: 7, 2: 1, 3: 3}


def _detail_pages(spark, *line_lists):
    ts = dt.datetime(2025, 1, 1)
    rows = []
    for i, lines in enumerate(line_lists):
        body = "".join(f"<div>{x}</div>" for x in lines)
        rows.append(("2025-01", f"LIC::M{i}", 1, 200, None, "u", f"<html><body>{body}</body></html>", ts, i))
    return spark.createDataFrame(rows, DETAIL_FETCHES)


def test_header_takes_first_bracketed_line(spark):
    df = _detail_pages(spark, ["Register (REG)", "JANE DOE (M12345A)"], [f"line {i}" for i in range(30)] + ["X (M1A)"])
    got = {r["ingest_seq"]: (r["detail_name"], r["detail_license"]) for r in detail.detail_header(df).collect()}
    assert got == {0: ("Register", "REG"), 1: ("", "")}


def test_repeated_label_overwrites(spark):
    df = _detail_pages(spark, ["Tel", "111", "Tel", "222", "Footer"], ["Tel", "111", "Tel", "Fax", "9"])
    got = {r["ingest_seq"]: (r["tel"], r["fax"]) for r in detail.detail_fields(df).collect()}
    assert got == {0: ("222 | Footer", ""), 1: ("", "9")}


def test_affiliation_slots_keep_repeats(spark):
    lines = ["Department / Name of Practice Place", "Clinic A", "Address of Place of Practice", "1 Road",
             "Department / Name of Practice Place", "Clinic B", "Address of Place of Practice", "2 Road"]
    (row,) = detail.affiliation_slots(_detail_pages(spark, lines)).collect()
    assert (row["ParentHCO_Name_1"], row["ParentHCO_Name_2"], row["ParentHCO_Address_2"]) == ("Clinic A", "Clinic B", "2 Road")
    assert row["ParentHCO_Name_3"] == ""


def test_column_binding_by_alias_order(spark):
    bound = worklist.bind_columns(["License_No", " REGNO ", "Doctor_Name"])
    assert bound["license"] == " REGNO " and bound["name"] == "Doctor_Name" and bound["hpe"] is None
    with pytest.raises(worklist.MissingLicenseColumn):
        worklist.bind_columns(["name", "board"])


def test_record_keys(spark):
    rows = [(7, "  ", "A", "", "", "2025-01", "", ""), (8, " M1A ", "B", "", "", "2025-01", "", ""),
            (9, "m1a", "C", "", "", "2025-01", "", "")]
    df = spark.createDataFrame(rows, DETAIL_WORKLIST)
    got = {r["row_index"]: r["record_key"] for r in worklist.with_record_key(df).collect()}
    assert got == {7: "ROW::7", 8: "LIC::M1A", 9: "LIC::m1a"}


def test_duplicate_summary_example(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("",), (None,)], "license string")
    assert tuple(duplicate_summary(df).first()) == (5, 3, 2, 4)
    assert duplicate_rows(df).count() == 4


def test_dedup_is_idempotent_and_partition_free(spark, sf01):
    from registrar.sources.tables import Tables

    log = Tables(spark, sf01).index_log
    once = dedup_first(log)
    assert sorted(dedup_first(once).collect()) == sorted(once.collect())
    assert sorted(dedup_first(log.repartition(7, "name")).collect()) == sorted(once.collect())


def _sightings(spark, rows):
    return spark.createDataFrame(rows, "run_month string, license string, name string, detail_url string, "
                                       "seen_at timestamp_ntz, seq long")


def test_upsert_keeps_first_seen_and_takes_latest(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    s = _sightings(spark, [("2025-01", "M1A", "OLD", "u", t1, 1), ("2025-01", "M1A", "NEW", "", t2, 2),
                           ("2025-02", "M1A", "NEW", "u", t2, 3)])
    got = {(r["run_month"]): r for r in snapshot.snapshot_upsert(None, s).collect()}
    assert (got["2025-01"]["first_seen"], got["2025-01"]["last_seen"], got["2025-01"]["name"]) == (t1, t2, "NEW")
    assert got["2025-01"]["detail_url"] == ""
    assert got["2025-02"]["first_seen"] == t2


def test_upsert_replay_and_split_batches(spark, sf01):
    from registrar.sources.tables import Tables

    t = Tables(spark, sf01)
    sightings = snapshot.sightings_from_log(t.index_log)
    once = snapshot.snapshot_upsert(t.index_snapshot, sightings)
    twice = snapshot.snapshot_upsert(once, sightings)
    assert sorted(once.collect()) == sorted(twice.collect())
    cut = sightings.approxQuantile("seq", [0.5], 0)[0]
    first = snapshot.snapshot_upsert(t.index_snapshot, sightings.where(F.col("seq") <= cut))
    split = snapshot.snapshot_upsert(first, sightings.where(F.col("seq") > cut))
    assert sorted(split.collect()) == sorted(once.collect())


def test_normalize_space_agrees_with_python_on_random_text(spark):
    import random

    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    alphabet = spaces + list("abcXYZ,.'-()") + ["\u200b", "\ufeff", "\u00e9", "\u65e5"]
    rng = random.Random(7)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    once = df.select("i", normalize_space(F.col("t")).alias("n"))
    twice = once.select("i", "n", normalize_space(F.col("n")).alias("n2"))
    for r in twice.collect():
        want = " ".join(texts[r["i"]].split())
        assert r["n"] == want, repr(texts[r["i"]])
        assert r["n2"] == r["n"]
        assert not r["n"].startswith(" ") and not r["n"].endswith(" ") and "  " not in r["n"]


def test_first_success_reports_last_error(spark):
    from registrar.operators.attempts import first_success

    ts = dt.datetime(2025, 1, 1)
    rows = [("2025-01", "LIC::M1A", i, s, f"HTTP {s}", "u", "x", ts, i) for i, s in enumerate([500, 500, 500, 500, 503], 1)]
    rows += [("2025-01", "LIC::M2B", 1, None, "ReadTimeout: made-up timeout", "u", None, ts, 10),
             ("2025-01", "LIC::M2B", 2, 200, None, "u", "ok", ts, 11), ("2025-01", "LIC::M2B", 2, 200, None, "u", "ok", ts, 11)]
    rows += [("2025-01", "LIC::M3C", 1, None, "ConnectionError: made-up", "u", None, ts, 20)]
    got = {r["record_key"]: (r["outcome"], r["chosen_seq"], r["attempts"], r["error"])
           for r in first_success(spark.createDataFrame(rows, DETAIL_FETCHES)).collect()}
    assert got == {
        "LIC::M1A": ("failed", None, 5, "HTTP 503"),
        "LIC::M2B": ("success", 11, 2, ""),
        "LIC::M3C": ("failed", None, 1, "ConnectionError: made-up"),
    }


def test_stop_lines_end_the_last_value(spark):
    from registrar.config import SiteConfig

    df = _detail_pages(spark, ["Tel", "111", "Footer text", "More footer"])
    (plain,) = detail.detail_fields(df).collect()
    (stopped,) = detail.detail_fields(df, SiteConfig(stop_lines=("Footer text",))).collect()
    assert plain["tel"] == "111 | Footer text | More footer"
    assert stopped["tel"] == "111"
