"""Plan shape: no query pairs rows without a key, and key aggregations combine map-side."""

from __future__ import annotations

import pytest

from registrar.operators import captures, dedup, worklist
from registrar.plans import index_log, pages, routing
from registrar.sources.tables import Tables
from registrar.sources.workspace import materialize

QUERIES = [
    index_log.duplicate_rows, index_log.duplicate_summary, index_log.union_sources, index_log.merge_counts,
    pages.detail_parse, pages.listing_items_anchored, pages.listing_items_block, pages.extractor_disagreements,
    pages.page_link_audit, routing.page_quality, routing.first_success, routing.stale_pages, routing.capture_gaps,
    routing.page_worklist, routing.pending_records, routing.retry_failed_worklist, routing.detail_enrich,
    routing.snapshot_month_diff, routing.run_ledger, routing.run_quality_summary,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_keyless_joins(spark, sf01, query):
    plan = _plan(query(spark, sf01))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_keep_first_aggregates_before_the_shuffle(spark, sf01):
    plan = _plan(dedup.dedup_first(Tables(spark, sf01).index_log))
    assert "partial_min" in plan
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning")


@pytest.mark.parametrize("held", [captures.HELD_KEYS, 0], ids=["filtered in the scan", "joined after parsing"])
def test_chosen_pages_are_never_shuffled(spark, sf01, monkeypatch, held):
    monkeypatch.setattr(captures, "HELD_KEYS", held)
    fetches = Tables(spark, sf01).detail_fetches
    keys = ["run_month", "ingest_seq"]
    chosen = materialize(fetches.where("attempt = 2 and http_status = 200").select(*keys).distinct())
    pages = captures.read_chosen(fetches, chosen, keys, lambda f: worklist.parsed_pages(f, keep=("run_month",)))
    steps = spark._jvm.PythonSQLUtils.explainString(pages._jdf.queryExecution(), "formatted").split("\n\n")
    shuffles = [s for s in steps if ") Exchange" in s]
    assert shuffles and not any("html#" in s for s in shuffles)
    assert any("html#" in s for s in steps) and pages.count() == chosen.count() > 0
