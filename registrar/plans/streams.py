"""Stream queries over a folder of captured tables: each table is read as a file stream
to the end (available-now trigger) and the maintained table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import worklist
from registrar.sources.tables import Tables, table_path
from registrar.sources.workspace import new_run_folder
from registrar.streaming import ingest


def stream_unique_licenses(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The unique-license table maintained while index-log rows stream in."""
    out = out or new_run_folder(spark, "stream_unique_licenses")
    ingest.unique_licenses_stream(spark, table_path(folder, "index_log"), out)
    return ingest.read_unique_licenses(spark, out)


def stream_index_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The by-source snapshot maintained while listing captures stream in."""
    out = out or new_run_folder(spark, "stream_index_ingest")
    ingest.index_ingest_stream(spark, table_path(folder, "listing_fetches"), out)
    return ingest.read_by_source_snapshot(spark, out)


def stream_detail_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The detail records emitted while detail captures stream in."""
    out = out or new_run_folder(spark, "stream_detail_ingest")
    t = Tables(spark, folder)
    ingest.detail_ingest_stream(spark, table_path(folder, "detail_fetches"), t.detail_worklist, t.done_keys, out)
    columns = worklist.detail_enrich(t.detail_worklist, t.detail_fetches, t.done_keys).columns
    records = ingest.read_stream_records(spark, out, columns)
    if records is None:
        return worklist.detail_enrich(t.detail_worklist, t.detail_fetches, t.done_keys).limit(0)
    return records
