"""Queries against DuckDB SQL over the same tables, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows
from registrar.plans import files, index_log, pages, reports, routing, streams

CASES = [
    (index_log.dedup_first, index_log.FIRST_ROW_PER_LICENSE_SQL, False),
    (index_log.duplicate_rows, index_log.DUPLICATE_ROWS_SQL, False),
    (index_log.duplicate_summary, index_log.DUPLICATE_SUMMARY_SQL, False),
    (index_log.duplicate_review, index_log.DUPLICATE_REVIEW_SQL, True),
    (index_log.union_sources, index_log.UNION_SOURCES_SQL, False),
    (index_log.merge_dedup, index_log.MERGE_DEDUP_SQL, False),
    (index_log.merge_counts, index_log.MERGE_COUNTS_SQL, False),
    (index_log.normalize_names, index_log.NAME_CLEAN_SQL, False),
    (index_log.unique_licenses_run, index_log.FIRST_ROW_PER_LICENSE_SQL, False),
    (index_log.merge_dedupe_run, index_log.MERGE_DEDUP_SQL, False),
    (index_log.duplicate_audit_run, index_log.DUPLICATE_REVIEW_SQL, True),
    (pages.error_page_flag, pages.ERROR_PAGE_FLAG_SQL, False),
    (pages.postal_codes, pages.POSTAL_CODE_SQL, False),
    (routing.first_success, routing.FIRST_SUCCESS_SQL, False),
    (routing.record_key, routing.RECORD_KEY_SQL, False),
    (routing.pending_records, routing.PENDING_RECORDS_SQL, False),
    (routing.retry_failed_worklist, routing.RETRY_FAILED_SQL, False),
    (routing.resolve_columns, routing.RESOLVE_COLUMNS_SQL, False),
    (routing.stamp_run, routing.STAMP_RUN_SQL, False),
    (routing.snapshot_upsert, routing.SNAPSHOT_UPSERT_SQL, False),
    (routing.snapshot_upsert_by_source, routing.SNAPSHOT_BY_SOURCE_SQL, False),
    (routing.snapshot_month_diff, routing.SNAPSHOT_MONTH_DIFF_SQL, False),
    (reports.register_tenure, reports.REGISTER_TENURE_SQL, False),
    (routing.detail_failures, routing.DETAIL_FAILURES_SQL, False),
    (routing.run_counters, routing.RUN_COUNTERS_SQL, False),
    (index_log.license_found, index_log.LICENSE_FOUND_SQL, False),
    (pages.split_specialties, pages.SPLIT_SPECIALTY_SQL, False),
    (routing.detail_requests, routing.DETAIL_REQUESTS_SQL, False),
    (files.appended_index_log, files.APPENDED_LOG_SQL, False),
    (files.unique_licenses_csv, files.UNIQUE_LICENSES_TEXT_SQL, False),
    (files.stored_snapshot, files.STORED_SNAPSHOT_SQL, False),
    (streams.stream_unique_licenses, index_log.FIRST_ROW_PER_LICENSE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_query_matches_sql(spark, request, which, query, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql, ordered=ordered)
