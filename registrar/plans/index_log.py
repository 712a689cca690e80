"""Queries over the index logs: unique licenses, duplicate audits and the merged log.

Each function takes a SparkSession and the folder holding the captured tables and
returns a DataFrame. The ``*_run`` jobs also write their files, under a fresh folder
below the session's shared checkpoint folder, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions.text import license_extract, normalize_space
from registrar.operators import dedup as ops
from registrar.sources.files import csv_write
from registrar.sources.tables import SCHEMAS, Tables, table_path
from registrar.sources.workspace import new_run_folder, replace_table

DEDUP_COLUMNS = ["license", "run_month", "name", "detail_url", "query_letter", "seen_at", "ingest_seq"]
REVIEW_COLUMNS = ["ingest_seq", "run_month", "license", "name", "detail_url", "query_letter", "seen_at"]
MERGED_COLUMNS = [
    "license", "source_rank", "ingest_seq", "run_month", "name", "detail_url", "query_letter", "seen_at",
]

# First row per license in load order, null and '' as one key.
FIRST_ROW_PER_LICENSE_SQL = """
SELECT coalesce(license, '') AS license, run_month, name, detail_url, query_letter, seen_at, ingest_seq
FROM index_log
QUALIFY row_number() OVER (PARTITION BY coalesce(license, '') ORDER BY ingest_seq) = 1
"""

# Every row whose license (null and '' as one key) occurs at least twice.
DUPLICATE_ROWS_SQL = """
SELECT ingest_seq, run_month, license, name, detail_url, query_letter, seen_at
FROM index_log
QUALIFY count(*) OVER (PARTITION BY coalesce(license, '')) >= 2
"""

DUPLICATE_SUMMARY_SQL = """
WITH k AS (SELECT coalesce(license, '') AS k, count(*) AS n FROM index_log GROUP BY 1)
SELECT CAST(sum(n) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS unique_licenses,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS duplicate_groups,
       CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT) AS duplicate_rows
FROM k
"""

DUPLICATE_REVIEW_SQL = """
SELECT ingest_seq, run_month, coalesce(license, '') AS license, name, detail_url, query_letter, seen_at
FROM index_log
QUALIFY count(*) OVER (PARTITION BY coalesce(license, '')) >= 2
ORDER BY license, ingest_seq
"""

UNION_SOURCES_SQL = """
SELECT 1 AS source_rank, ingest_seq, run_month, license, name, detail_url, '' AS query_letter, seen_at
FROM letter_index_log
UNION ALL
SELECT 2, ingest_seq, run_month, license, name, detail_url, query_letter, seen_at FROM index_log
"""

MERGE_DEDUP_SQL = f"""
SELECT coalesce(license, '') AS license, source_rank, ingest_seq, run_month, name, detail_url,
       query_letter, seen_at
FROM ({UNION_SOURCES_SQL})
QUALIFY row_number() OVER (PARTITION BY coalesce(license, '') ORDER BY source_rank, ingest_seq) = 1
"""

MERGE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM letter_index_log) AS letter_rows,
       (SELECT count(*) FROM index_log) AS az_rows,
       (SELECT count(*) FROM letter_index_log) + (SELECT count(*) FROM index_log) AS combined_rows,
       (SELECT count(DISTINCT coalesce(license, '')) FROM ({UNION_SOURCES_SQL})) AS unique_licenses
"""

# First M + 4-6 digits + capital letter in license, else detail_url, else name.
LICENSE_FOUND_SQL = r"""
SELECT ingest_seq,
       coalesce(nullif(regexp_extract(license, 'M[0-9]{4,6}[A-Z]'), ''),
                nullif(regexp_extract(detail_url, 'M[0-9]{4,6}[A-Z]'), ''),
                nullif(regexp_extract(name, 'M[0-9]{4,6}[A-Z]'), ''), '') AS license_found
FROM index_log
"""

NAME_CLEAN_SQL = r"""
SELECT ingest_seq,
       trim(regexp_replace(coalesce(name, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS name_clean
FROM index_log
"""


def dedup_first(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The distinct practitioners of the A-Z log and where each was first listed,
    written as the unique-license table."""
    out = out or new_run_folder(spark, "dedup_first")
    return replace_table(ops.dedup_first(Tables(spark, folder).index_log).select(*DEDUP_COLUMNS), f"{out}/unique_licenses")


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every index-log row whose license occurs more than once."""
    return ops.duplicate_rows(Tables(spark, folder).index_log).select(*REVIEW_COLUMNS)


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct licenses, duplicated licenses and rows in them."""
    return ops.duplicate_summary(Tables(spark, folder).index_log)


def duplicate_review(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The duplicate rows sorted by license then load order, written for review when any.

    The review file carries a byte-order mark; nothing is written without duplicates.
    """
    review = ops.duplicate_review(Tables(spark, folder).index_log).select(*REVIEW_COLUMNS)
    target = out or new_run_folder(spark, "duplicate_review") + "/review.csv"
    csv_write(review, target, bom=True, skip_empty=True)
    return review


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Both index logs stacked by name, each row tagged with its source rank."""
    t = Tables(spark, folder)
    return ops.union_sources(t.letter_index_log, t.index_log).select(
        "source_rank", "ingest_seq", "run_month", "license", "name", "detail_url", "query_letter", "seen_at"
    )


def merge_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per license over both logs; the single-letter log wins. Writes the combined
    raw table and the clean deduplicated table."""
    out = out or new_run_folder(spark, "merge_dedup")
    t = Tables(spark, folder)
    replace_table(ops.union_sources(t.letter_index_log, t.index_log), f"{out}/combined_raw")
    return replace_table(ops.merge_dedup(t.letter_index_log, t.index_log).select(*MERGED_COLUMNS), f"{out}/clean_unique")


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each log, of their union and of the merged result."""
    t = Tables(spark, folder)
    return ops.merge_counts(t.letter_index_log, t.index_log)


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Practitioner names of the A-Z log with white space collapsed and trimmed."""
    log = Tables(spark, folder).index_log
    return log.select("ingest_seq", normalize_space(F.col("name")).alias("name_clean"))


def license_found(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's license, tried in the license, detail URL and name columns in order."""
    log = Tables(spark, folder).index_log
    return log.select(
        "ingest_seq", license_extract(F.col("license"), F.col("detail_url"), F.col("name")).alias("license_found")
    )


def unique_licenses_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read the A-Z log with inferred types, keep the first row per license, write the file
    and, beside it, the numbers of raw and unique rows (``counts.csv``).

    Returns the written unique-license rows, read back with their types.
    """
    out = out or new_run_folder(spark, "unique_licenses")
    log = spark.read.parquet(table_path(folder, "index_log"))
    unique = ops.dedup_first(log).select(*DEDUP_COLUMNS)
    written = replace_table(unique, f"{out}/unique_licenses.parquet")
    csv_write(written, f"{out}/unique_licenses.csv", bom=True)
    one, none = F.lit(1), F.lit(0)
    counted = log.select(one.alias("raw_rows"), none.alias("unique_rows")).union(written.select(none, one))
    csv_write(counted.agg(F.sum("raw_rows").alias("raw_rows"), F.sum("unique_rows").alias("unique_rows")), f"{out}/counts.csv")
    return written


def _with_trimmed_headers(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A log under its own headers, trimmed; declared columns it lacks are null."""
    raw = spark.read.parquet(table_path(folder, name))
    log = raw.toDF(*[c.strip() for c in raw.columns])
    return log.select(*[(F.col(f.name) if f.name in log.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])


def merge_dedupe_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge both logs, write the raw union and the clean deduplicated file, with counts.

    Header names are trimmed before the merge. The counts (``merge_counts``) are written beside the files as ``counts.csv``.
    """
    out = out or new_run_folder(spark, "merge_dedupe")
    letter, az = (_with_trimmed_headers(spark, folder, name) for name in ("letter_index_log", "index_log"))
    raw = ops.union_sources(letter, az)
    csv_write(raw, f"{out}/raw_combined.csv", bom=True)
    clean = ops.merge_dedup(letter, az).select(*MERGED_COLUMNS)
    written = replace_table(clean, f"{out}/clean_unique.parquet")
    csv_write(written, f"{out}/clean_unique.csv", bom=True)
    csv_write(ops.merge_counts(letter, az), f"{out}/counts.csv")
    return written


def duplicate_audit_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit license duplication: the summary file and a sorted review of duplicate rows.

    The log's header names are trimmed and the job fails when no column is named
    ``license``. No duplicates: no review file and no rows.
    """
    out = out or new_run_folder(spark, "duplicate_audit")
    raw = spark.read.parquet(table_path(folder, "index_log"))
    log = raw.toDF(*[c.strip() for c in raw.columns])
    if "license" not in log.columns:
        raise ValueError("the index log has no license column")
    csv_write(ops.duplicate_summary(log), f"{out}/summary.csv")
    review = ops.duplicate_review(log).select(*REVIEW_COLUMNS)
    written = replace_table(review, f"{out}/review.parquet").orderBy("license", "ingest_seq")
    csv_write(written, f"{out}/review.csv", bom=True, skip_empty=True)
    return written
