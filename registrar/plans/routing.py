"""Queries over fetch attempts, the detail work list and the monthly snapshots.

Each function takes a SparkSession and the folder holding the captured tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import attempts, snapshot, worklist
from registrar.sources.files import csv_append
from registrar.sources.snapshot_store import SnapshotStore
from registrar.sources.tables import BY_SOURCE_SNAPSHOT, INDEX_SNAPSHOT, Tables
from registrar.sources.workspace import materialize, new_run_folder, replace_table

# The clock reading a detail run stamps its rows with, unless another is given.
RUN_TS = datetime(2025, 12, 15, 8, 30, 15, 750000)
PROFILE_RUN_TS = datetime(2025, 12, 15, 8, 30, 15)

# Per (run_month, record_key): the first 200 among attempts 1..5, else the last error.
FIRST_SUCCESS_SQL = """
WITH a AS (SELECT DISTINCT * FROM detail_fetches WHERE attempt BETWEEN 1 AND 5)
SELECT run_month, record_key,
       CASE WHEN count(*) FILTER (WHERE http_status = 200) > 0 THEN 'success' ELSE 'failed' END AS outcome,
       arg_min(ingest_seq, (attempt, ingest_seq)) FILTER (WHERE http_status = 200) AS chosen_seq,
       CAST(count(DISTINCT ingest_seq) AS INTEGER) AS attempts,
       CASE WHEN count(*) FILTER (WHERE http_status = 200) > 0 THEN ''
            ELSE arg_max(CASE WHEN http_status IS NOT NULL THEN 'HTTP ' || http_status
                              ELSE coalesce(error, '') END, (attempt, ingest_seq)) END AS error
FROM a GROUP BY run_month, record_key
"""

RECORD_KEY_SQL = r"""
SELECT row_index,
       CASE WHEN trim(regexp_replace(coalesce(regNo, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ') <> ''
            THEN 'LIC::' || trim(regexp_replace(coalesce(regNo, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')
            ELSE 'ROW::' || CAST(row_index AS VARCHAR) END AS record_key
FROM detail_worklist
"""

PENDING_RECORDS_SQL = f"""
WITH k AS ({RECORD_KEY_SQL})
SELECT min(row_index) AS row_index, record_key FROM k
WHERE record_key NOT IN (SELECT record_key FROM done_keys)
GROUP BY record_key
"""

RETRY_FAILED_SQL = f"""
WITH k AS ({RECORD_KEY_SQL})
SELECT min(row_index) AS row_index, record_key,
       record_key IN (SELECT record_key FROM done_keys WHERE outcome = 'failed') AS retry
FROM k
WHERE record_key NOT IN (SELECT record_key FROM done_keys WHERE outcome = 'success')
GROUP BY record_key
"""

_CLEAN = r"trim(regexp_replace(coalesce({}, ''), '[\s\p{{Z}}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')"

# Latest-month fetch group per record key, from the first-success groups.
LATEST_GROUP_SQL = f"""
WITH g AS ({FIRST_SUCCESS_SQL})
SELECT record_key, arg_max(outcome, run_month) AS outcome, arg_max(error, run_month) AS error,
       max(run_month) AS run_month
FROM g GROUP BY record_key
"""

DETAIL_FAILURES_SQL = f"""
WITH p AS ({PENDING_RECORDS_SQL}), lg AS ({LATEST_GROUP_SQL})
SELECT p.row_index, {_CLEAN.format("w.regNo")} AS license, {_CLEAN.format("w.practitioner_name")} AS name, lg.error
FROM p JOIN lg USING (record_key) JOIN detail_worklist w ON w.row_index = p.row_index
WHERE lg.outcome = 'failed'
"""

RUN_COUNTERS_SQL = f"""
WITH p AS ({PENDING_RECORDS_SQL}), lg AS ({LATEST_GROUP_SQL}),
now AS (SELECT p.row_index, lg.outcome FROM p JOIN lg USING (record_key))
SELECT CAST((SELECT count(*) FROM now) AS BIGINT) AS processed_this_run,
       CAST((SELECT count(*) FROM done_keys) + (SELECT count(*) FROM now) AS BIGINT) AS total_processed,
       CAST((SELECT count(*) FROM done_keys WHERE outcome = 'success')
            + (SELECT count(*) FROM now WHERE outcome = 'success') AS BIGINT) AS total_success,
       CAST((SELECT count(*) FROM done_keys WHERE outcome = 'failed')
            + (SELECT count(*) FROM now WHERE outcome = 'failed') AS BIGINT) AS total_failed,
       CAST(coalesce((SELECT max(row_index) FROM now), -1) AS BIGINT) AS last_index
"""

DETAIL_REQUESTS_SQL = f"""
WITH c AS (
  SELECT row_index, {_CLEAN.format("regNo")} AS lic, {_CLEAN.format("practitioner_name")} AS nm,
         {_CLEAN.format("search_letter")} AS letter, {_CLEAN.format("board")} AS board
  FROM detail_worklist)
SELECT row_index,
       CASE WHEN board <> '' THEN board ELSE 'MRB' END AS post_hpe,
       lic AS post_regNo,
       'eng' AS post_psearchParamVO_language,
       'N' AS post_psearchParamVO_searchBy,
       lower(CASE WHEN letter <> '' THEN letter ELSE substr(nm, 1, 1) END) AS post_psearchParamVO_name,
       '' AS post_psearchParamVO_pracPlaceName,
       'all' AS post_psearchParamVO_rbtnRegister,
       '' AS post_g_recaptcha_response,
       '' AS post_psearchParamVO_regNo,
       'all' AS post_selectType
FROM c
"""

RESOLVE_COLUMNS_SQL = """
SELECT row_index, coalesce(regNo, '') AS license, coalesce(practitioner_name, '') AS name,
       coalesce(search_letter, '') AS query_letter, coalesce(board, '') AS hpe
FROM detail_worklist
"""

STAMP_RUN_SQL = """
SELECT row_index, '2025-12' AS run_month, TIMESTAMP '2025-12-15 08:30:15' AS seen_at FROM detail_worklist
"""

# Sightings of index_log upserted into index_snapshot on (run_month, license).
SNAPSHOT_UPSERT_SQL = """
WITH s AS (SELECT * FROM index_log WHERE coalesce(license, '') <> ''),
w AS (
  SELECT run_month, license, coalesce(name, '') AS name, coalesce(detail_url, '') AS detail_url,
         NULL::TIMESTAMP AS stored_first, seen_at AS ts, ingest_seq AS seq FROM s
  UNION ALL
  SELECT run_month, license, name, detail_url, first_seen, last_seen, last_seq FROM index_snapshot
)
SELECT run_month, license,
       coalesce(arg_max(name, seq), '') AS name, coalesce(arg_max(detail_url, seq), '') AS detail_url,
       coalesce(max(stored_first), arg_min(ts, seq) FILTER (WHERE stored_first IS NULL)) AS first_seen,
       arg_max(ts, seq) AS last_seen, max(seq) AS last_seq
FROM w GROUP BY run_month, license
"""

SNAPSHOT_BY_SOURCE_SQL = """
WITH s AS (
  SELECT run_month, license, coalesce(query_letter, '') AS query_letter, coalesce(detail_url, '') AS detail_url,
         coalesce(name, '') AS name, seen_at, ingest_seq
  FROM index_log WHERE coalesce(license, '') <> '')
SELECT run_month, license, query_letter, detail_url, arg_max(name, ingest_seq) AS name,
       arg_min(seen_at, ingest_seq) AS first_seen, arg_max(seen_at, ingest_seq) AS last_seen,
       max(ingest_seq) AS last_seq
FROM s GROUP BY run_month, license, query_letter, detail_url
"""

SNAPSHOT_MONTH_DIFF_SQL = f"""
WITH snap AS ({SNAPSHOT_UPSERT_SQL}),
m AS (SELECT run_month, lag(run_month) OVER (ORDER BY run_month) AS prev FROM (SELECT DISTINCT run_month FROM snap))
SELECT m.run_month, m.prev AS previous_month,
  (SELECT count(*) FROM snap a WHERE a.run_month = m.run_month
     AND NOT EXISTS (SELECT 1 FROM snap b WHERE b.run_month = m.prev AND b.license = a.license)) AS added,
  (SELECT count(*) FROM snap b WHERE b.run_month = m.prev
     AND NOT EXISTS (SELECT 1 FROM snap a WHERE a.run_month = m.run_month AND a.license = b.license)) AS dropped,
  (SELECT count(*) FROM snap a WHERE a.run_month = m.run_month
     AND EXISTS (SELECT 1 FROM snap b WHERE b.run_month = m.prev AND b.license = a.license)) AS kept
FROM m
"""


def page_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing page's chosen attempt and grade."""
    return attempts.page_quality(Tables(spark, folder).listing_fetches)


def page_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The page log: expected total, items indexed, retries and status per page,
    appended to the page log table."""
    path = (out or new_run_folder(spark, "page_log")) + "/page_log"
    log = attempts.page_log(attempts.grade_pages(attempts.listing_attempts(Tables(spark, folder).listing_fetches)))
    log.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def first_success(spark: SparkSession, folder: str) -> DataFrame:
    """Per detail record and month: first success or last error."""
    return attempts.first_success(Tables(spark, folder).detail_fetches)


def stale_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Listing fetches repeating the previous page or lacking a result count."""
    return attempts.stale_pages(Tables(spark, folder).listing_fetches)


def page_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages still to process after the saved cursor."""
    t = Tables(spark, folder)
    return attempts.page_worklist(t.listing_fetches, t.page_cursor)


def capture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages a run should have that were never captured."""
    return attempts.capture_gaps(Tables(spark, folder).listing_fetches)


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The work list's columns bound to the license, name, letter and board roles."""
    return worklist.resolve_columns(Tables(spark, folder).detail_worklist)


def record_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each work-list row's record key."""
    return worklist.with_record_key(Tables(spark, folder).detail_worklist).select("row_index", "record_key")


def stamp_run(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Every work-list row stamped with the run month and whole-second time."""
    return worklist.stamp_run(Tables(spark, folder).detail_worklist, run_ts)


def detail_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lookup fields of each work-list row."""
    return worklist.detail_requests(Tables(spark, folder).detail_worklist)


def pending_records(spark: SparkSession, folder: str) -> DataFrame:
    """Work-list records still to fetch (done keys skipped, repeats dropped)."""
    t = Tables(spark, folder)
    return worklist.pending_records(t.detail_worklist, t.done_keys).select("row_index", "record_key")


def retry_failed_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Pending records when failed keys are retried."""
    t = Tables(spark, folder)
    return worklist.pending_records(t.detail_worklist, t.done_keys, retry_failed=True)


def detail_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Detail records of pending rows whose latest fetch group succeeded."""
    t = Tables(spark, folder)
    return worklist.detail_enrich(t.detail_worklist, t.detail_fetches, t.done_keys)


def detail_failures(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Dead-letter rows of pending rows whose fetches all failed, appended to the failure log."""
    path = (out or new_run_folder(spark, "detail_failures")) + "/failures.csv"
    t = Tables(spark, folder)
    failures = worklist.detail_failures(t.detail_worklist, t.detail_fetches, t.done_keys)
    stored = replace_table(failures, path + ".parquet")
    csv_append(stored, path, ["row_index", "license", "name", "error"])
    return stored


def run_counters(spark: SparkSession, folder: str, out: str | None = None, run_ts: datetime = RUN_TS) -> DataFrame:
    """This run's processed, success and failed counts added to earlier totals, saved with
    the keys this run finished as the run state."""
    out = out or new_run_folder(spark, "run_counters")
    t = Tables(spark, folder)
    routed = worklist.routed(t.detail_worklist, t.detail_fetches, t.done_keys)
    replace_table(routed.select("record_key", "outcome", "run_month", F.lit(run_ts).cast("timestamp_ntz").alias("done_at")),
                  f"{out}/new_done_keys")
    # Records are the routed successes (each one's chosen page always parses), so the
    # counts need no page parsing.
    ok = routed.where(F.col("outcome") == "success").select("row_index")
    bad = routed.where(F.col("outcome") == "failed").select("row_index")
    return replace_table(worklist.run_counters(t.done_keys, ok, bad), f"{out}/counters")


def updated_snapshot(t: Tables) -> DataFrame:
    """The stored snapshot with the A-Z log's sightings upserted."""
    return snapshot.snapshot_upsert(t.index_snapshot, snapshot.sightings_from_log(t.index_log))


def snapshot_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stored monthly snapshot with the A-Z log's sightings upserted, published as a
    new snapshot version (the stored table is only read)."""
    root = (out or new_run_folder(spark, "snapshot_upsert")) + "/snapshot"
    return SnapshotStore(spark, root, INDEX_SNAPSHOT).open().write(updated_snapshot(Tables(spark, folder)))


def snapshot_upsert_by_source(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The per-source snapshot of the A-Z log's sightings, written as its own table."""
    root = (out or new_run_folder(spark, "snapshot_by_source")) + "/by_source_snapshot"
    rows = snapshot.snapshot_upsert_by_source(None, snapshot.sightings_from_log(Tables(spark, folder).index_log))
    return SnapshotStore(spark, root, BY_SOURCE_SNAPSHOT).open().write(rows)


def snapshot_month_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses added, dropped and kept per snapshot month."""
    return snapshot.snapshot_month_diff(updated_snapshot(Tables(spark, folder)))


def updated_profiles(t: Tables, run_ts: datetime = PROFILE_RUN_TS) -> DataFrame:
    """The stored profiles with this run's detail records merged in."""
    records = worklist.detail_enrich(t.detail_worklist, t.detail_fetches, t.done_keys)
    bound = worklist.bind_columns(t.detail_worklist.columns)
    batch = snapshot.profile_batch(records, bound["license"])
    return snapshot.profile_changes(t.practitioner_profiles, batch, run_ts)


def profile_changes(spark: SparkSession, folder: str, run_ts: datetime = PROFILE_RUN_TS,
                    out: str | None = None) -> DataFrame:
    """Stored profiles updated from this run's detail records, written as a new profile
    table version (the stored profiles are only read)."""
    path = (out or new_run_folder(spark, "profile_changes")) + "/profiles"
    return replace_table(updated_profiles(Tables(spark, folder), run_ts), path)


def run_ledger(spark: SparkSession, folder: str, run_ts: datetime = PROFILE_RUN_TS) -> DataFrame:
    """One ledger row per snapshot month."""
    t = Tables(spark, folder)
    return snapshot.run_ledger(updated_snapshot(t), updated_profiles(t, run_ts))


def run_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Capture quality per listing run: pages ok, weak, failed, missing and beyond the
    expected total, and items indexed; it shows which runs are worth capturing again."""
    fetches = Tables(spark, folder).listing_fetches
    graded = attempts.grade_pages(attempts.listing_attempts(fetches))
    totals = materialize(attempts.run_page_totals(fetches))
    return attempts.run_quality(graded, totals, attempts.gaps_in(fetches, totals))
