"""Page extraction: Spark expressions against plain-Python rules, page by page."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import extracted
from registrar.functions.html import _tokenize_batches
from registrar.plans import pages


def _fetches(folder, table):
    t = pq.read_table(f"{folder}/{table}.parquet", columns=["ingest_seq", "url", "html"]).to_pylist()
    return {r["ingest_seq"]: r for r in t}


@pytest.mark.parametrize("query", ["listing_items_positional", "listing_items_anchored", "listing_items_block"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_extracted_items_are_on_their_pages(spark, request, which, query):
    folder = request.getfixturevalue(which)
    fetches = _fetches(folder, "listing_fetches")
    got = {}
    for r in getattr(pages, query)(spark, folder).collect():
        got.setdefault(r["ingest_seq"], []).append(r)
    assert got
    for seq, rows in got.items():
        assert sorted(r["pos"] for r in rows) == list(range(len(rows)))
        assert all(r["license"] in fetches[seq]["html"] for r in rows)
        assert all(r["name"] == r["name"].strip() for r in rows)
        if query == "listing_items_block":
            assert len({(r["license"], r["detail_url"]) for r in rows}) == len(rows)


def test_page_audit_counts_agree(spark, sf01):
    rows = pages.page_link_audit(spark, sf01).collect()
    fetches = _fetches(sf01, "listing_fetches")
    assert len(rows) == len(fetches)
    for r in rows:
        html = fetches[r["ingest_seq"]]["html"]
        items = extracted.anchored(html) if html is not None else []
        assert r["detail_links"] >= r["links_with_license"] == r["items_extracted"] == len(items)


def test_extractor_disagreements_match_plain_rules(spark, sf01):
    got = {r["ingest_seq"]: tuple(r)[1:] for r in pages.extractor_disagreements(spark, sf01).collect()}
    for seq, row in _fetches(sf01, "listing_fetches").items():
        if row["html"] is None:
            assert seq not in got
            continue
        p, a, b = extracted.positional(row["html"]), extracted.anchored(row["html"]), extracted.block(row["html"])
        assert got[seq] == (len(p), len(a), len(b), sorted(p) == sorted(a) == sorted(b)), seq


def test_extractor_agreement_by_run_sums_pages(spark, sf01):
    rows = {r["ingest_seq"]: r for r in pq.read_table(f"{sf01}/listing_fetches.parquet").to_pylist()}
    want = {}
    for seq, row in rows.items():
        if row["html"] is None:
            continue
        p, a, b = extracted.positional(row["html"]), extracted.anchored(row["html"]), extracted.block(row["html"])
        w = want.setdefault((row["run_month"], row["query_letter"]), [0, 0, 0, 0, 0])
        w[0] += 1
        w[1] += sorted(p) == sorted(a) == sorted(b)
        w[2] += len(p)
        w[3] += len(a)
        w[4] += len(b)
    got = {(r[0], r[1]): list(r)[2:] for r in pages.extractor_agreement_by_run(spark, sf01).collect()}
    assert got == want


def test_pages_leave_the_tokenizer_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "html": [f"<p>page <a href='x'>{i}</a></p>" for i in range(1000)]})
    got = list(_tokenize_batches("html", ["id"])(iter([batch])))
    assert max(b.num_rows for b in got) <= 64
    rows = [r for b in got for r in b.to_pylist()]
    assert [(r["id"], r["nodes"]) for r in rows] == [(i, ["page ", str(i)]) for i in range(1000)]
