"""Reports over the captured tables of a folder; see ``registrar.operators.reports``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import attempts, reports
from registrar.plans import routing
from registrar.sources.tables import Tables
from registrar.sources.workspace import materialize

#: The day on which certificates are judged, unless another is given.
RUN_DATE = date(2025, 12, 15)

# Unbroken stretches of neighbouring snapshot months per license.
REGISTER_TENURE_SQL = f"""
WITH snap AS ({routing.SNAPSHOT_UPSERT_SQL}),
m AS (SELECT run_month, row_number() OVER (ORDER BY run_month) AS n FROM (SELECT DISTINCT run_month FROM snap)),
r AS (SELECT license, run_month, n, n - row_number() OVER (PARTITION BY license ORDER BY n) AS run FROM snap JOIN m USING (run_month)),
s AS (SELECT license, min(run_month) AS first_month, max(run_month) AS last_month, min(n) AS a, max(n) AS b, count(*) AS months
      FROM r GROUP BY license, run)
SELECT license, CAST(row_number() OVER w AS INTEGER) AS stretch, first_month, last_month, CAST(months AS INTEGER) AS months,
       CAST(a - lag(b) OVER w - 1 AS INTEGER) AS months_away,
       CASE WHEN b = (SELECT max(n) FROM m) THEN 'listed' WHEN lead(a) OVER w IS NOT NULL THEN 'returned' ELSE 'left' END AS outcome
FROM s WINDOW w AS (PARTITION BY license ORDER BY a)
"""


def recapture_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages worth capturing again, with the reason."""
    fetches = Tables(spark, folder).listing_fetches
    totals = materialize(attempts.run_page_totals(fetches))
    graded = attempts.grade_pages(attempts.listing_attempts(fetches))
    return reports.recapture_worklist(graded, totals, attempts.gaps_in(fetches, totals))


def register_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of months in which the updated snapshot lists each license."""
    return reports.register_tenure(routing.updated_snapshot(Tables(spark, folder)))


def certificate_status(spark: SparkSession, folder: str, run_date: date = RUN_DATE) -> DataFrame:
    """Practising certificates of the updated profiles, judged on ``run_date``."""
    return reports.certificate_status(routing.updated_profiles(Tables(spark, folder)), run_date)


def specialist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Specialists of the updated profiles per specialty and postal sector."""
    return reports.specialist_coverage(routing.updated_profiles(Tables(spark, folder)))


def practice_place_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Practice places of all practitioners' current pages."""
    return reports.practice_place_directory(Tables(spark, folder).detail_fetches)


def register_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where each license got lost between index log and stored profile."""
    t = Tables(spark, folder)
    return reports.register_reconciliation(t.index_log, t.detail_worklist, t.detail_fetches, t.done_keys, t.practitioner_profiles)
