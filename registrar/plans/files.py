"""Queries that exercise the file sinks and the snapshot store on the captured tables.

Each writes under a fresh folder below the session's shared checkpoint folder and
returns what a reader of the written output sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import detail, worklist
from registrar.operators.dedup import dedup_first
from registrar.plans.runs import JSON_KEYS
from registrar.sources.files import csv_append, csv_read_strings, csv_write, jsonl_append, jsonl_read
from registrar.sources.snapshot_store import SnapshotStore
from registrar.sources.tables import INDEX_SNAPSHOT, Tables
from registrar.sources.workspace import new_run_folder

LOG_COLUMNS = ["run_month", "license", "name", "detail_url", "query_letter"]

# Both logs appended to one five-column text log: nulls and missing columns as ''.
APPENDED_LOG_SQL = """
SELECT coalesce(run_month, '') AS run_month, coalesce(license, '') AS license, coalesce(name, '') AS name,
       coalesce(detail_url, '') AS detail_url, '' AS query_letter
FROM letter_index_log
UNION ALL
SELECT coalesce(run_month, ''), coalesce(license, ''), coalesce(name, ''), coalesce(detail_url, ''),
       coalesce(query_letter, '')
FROM index_log
"""

# The unique-license rows as the written CSV reads back: text, nulls as '', whole seconds.
UNIQUE_LICENSES_TEXT_SQL = """
SELECT coalesce(license, '') AS license, coalesce(run_month, '') AS run_month, coalesce(name, '') AS name,
       coalesce(detail_url, '') AS detail_url, coalesce(query_letter, '') AS query_letter,
       coalesce(strftime(seen_at, '%Y-%m-%d %H:%M:%S'), '') AS seen_at, CAST(ingest_seq AS VARCHAR) AS ingest_seq
FROM index_log
QUALIFY row_number() OVER (PARTITION BY coalesce(license, '') ORDER BY ingest_seq) = 1
"""

# A store holding the monthly snapshot returns it unchanged.
STORED_SNAPSHOT_SQL = """
SELECT run_month, license, name, detail_url, first_seen, last_seen, last_seq FROM index_snapshot
"""


def unique_licenses_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Overwrite a CSV target with the unique-license rows (byte-order mark, skip when
    empty) and return the target read back as text."""
    target = (out or new_run_folder(spark, "csv_write")) + "/unique_licenses.csv"
    rows = dedup_first(Tables(spark, folder).index_log).select(
        "license", "run_month", "name", "detail_url", "query_letter", "seen_at", "ingest_seq"
    )
    if not csv_write(rows, target, bom=True, skip_empty=True):
        return spark.createDataFrame([], "license string, run_month string, name string, detail_url string, "
                                         "query_letter string, seen_at string, ingest_seq string")
    return csv_read_strings(spark, target)


def appended_index_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append both index logs to a new five-column CSV log and read it back as text."""
    target = (out or new_run_folder(spark, "csv_append")) + "/index_log.csv"
    t = Tables(spark, folder)
    csv_append(t.letter_index_log, target, LOG_COLUMNS)
    csv_append(t.index_log, target, LOG_COLUMNS)
    return csv_read_strings(spark, target).select(*LOG_COLUMNS)


def detail_records_jsonl(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append this run's detail records to a JSON Lines log and read it back."""
    target = (out or new_run_folder(spark, "jsonl_append")) + "/records.jsonl"
    t = Tables(spark, folder)
    records = worklist.detail_enrich(t.detail_worklist, t.detail_fetches, t.done_keys)
    jsonl_append(records, target, JSON_KEYS)
    return jsonl_read(spark, target, records.schema, JSON_KEYS)


def stored_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Create an absent snapshot store, store the monthly snapshot, reopen it, read it."""
    root = (out or new_run_folder(spark, "snapshot_store")) + "/snapshot"
    store = SnapshotStore(spark, root, INDEX_SNAPSHOT).open()
    store.write(Tables(spark, folder).index_snapshot)
    return SnapshotStore(spark, root, INDEX_SNAPSHOT).open(reset=False).read()


def flat_export(spark: SparkSession, folder: str) -> DataFrame:
    """This run's detail records as the 37-column flat export."""
    t = Tables(spark, folder)
    records = worklist.detail_enrich(t.detail_worklist, t.detail_fetches, t.done_keys)
    bound = worklist.bind_columns(t.detail_worklist.columns)
    return detail.flat_export(records, worklist.role(records, bound, "name"), worklist.role(records, bound, "license"))
