"""Declared schemas of the register's captured tables and a reader for them.

Reading with a declared schema keeps types stable across files and lets Catalyst
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


INDEX_LOG = _schema(
    ("run_month", S), ("license", S), ("name", S), ("detail_url", S), ("query_letter", S),
    ("seen_at", TS), ("ingest_seq", L),
)
LETTER_INDEX_LOG = _schema(
    ("run_month", S), ("license", S), ("name", S), ("detail_url", S), ("seen_at", TS),
    ("ingest_seq", L),
)
LISTING_FETCHES = _schema(
    ("run_month", S), ("query_letter", S), ("page", I), ("attempt", I), ("http_status", I),
    ("error", S), ("url", S), ("html", S), ("fetched_at", TS), ("ingest_seq", L),
)
DETAIL_WORKLIST = _schema(
    ("row_index", L), ("regNo", S), ("practitioner_name", S), ("search_letter", S), ("board", S),
    ("run_month", S), ("detail_url", S), ("remarks", S),
)
DETAIL_FETCHES = _schema(
    ("run_month", S), ("record_key", S), ("attempt", I), ("http_status", I), ("error", S),
    ("url", S), ("html", S), ("fetched_at", TS), ("ingest_seq", L),
)
DONE_KEYS = _schema(("record_key", S), ("outcome", S), ("run_month", S), ("done_at", TS))
INDEX_SNAPSHOT = _schema(
    ("run_month", S), ("license", S), ("name", S), ("detail_url", S), ("first_seen", TS),
    ("last_seen", TS), ("last_seq", L),
)
BY_SOURCE_SNAPSHOT = _schema(
    ("run_month", S), ("license", S), ("query_letter", S), ("detail_url", S), ("name", S), ("first_seen", TS),
    ("last_seen", TS), ("last_seq", L),
)
PRACTITIONER_PROFILES = _schema(
    ("license", S), ("name", S), ("detail_url", S), ("qualifications", S),
    ("first_registration", S), ("current_registration", S), ("pc_start", S), ("pc_end", S),
    ("type_of_register", S), ("specialist_entry", S), ("family_physician_entry", S),
    ("department_or_place_name", S), ("address", S), ("tel", S), ("map_url", S),
    ("first_seen", TS), ("last_seen", TS), ("last_changed", TS),
)
PAGE_CURSOR = _schema(("letter", S), ("page", I), ("saved_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "index_log": INDEX_LOG,
    "letter_index_log": LETTER_INDEX_LOG,
    "listing_fetches": LISTING_FETCHES,
    "detail_worklist": DETAIL_WORKLIST,
    "detail_fetches": DETAIL_FETCHES,
    "done_keys": DONE_KEYS,
    "index_snapshot": INDEX_SNAPSHOT,
    "practitioner_profiles": PRACTITIONER_PROFILES,
    "page_cursor": PAGE_CURSOR,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one captured table from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the captured tables of one folder: ``Tables(spark, folder).index_log``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name == "detail_worklist":
            # A hand-kept list comes with headers of its own, which the jobs bind by alias.
            return self.spark.read.parquet(table_path(self.folder, name))
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
