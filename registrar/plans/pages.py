"""Queries over captured pages: detail records and listing extraction, per fetch.

Each function takes a SparkSession and the folder holding the captured tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions.text import blank, postal_code, split_specialty
from registrar.operators import detail, listing
from registrar.sources.tables import Tables

# Error-page flag from the raw HTML, lower-cased, one row per distinct fetch with HTML.
ERROR_PAGE_FLAG_SQL = """
SELECT DISTINCT ingest_seq,
       CASE WHEN contains(lower(html), 'the system encountered an error processing your request')
              OR contains(lower(html), 'please email us at registry_helpdesk') THEN 'Y' ELSE 'N' END
         AS page_error_flag
FROM detail_fetches WHERE html IS NOT NULL
"""

# Postal code: six digits after the country word, any case, white space between.
POSTAL_CODE_SQL = r"""
SELECT license, coalesce(address, '') AS address_full,
       coalesce(regexp_extract(address, '(?i)Vantoria[\s\p{Z}\x0b\x1c-\x1f\x85]+([0-9]{6})', 1), '')
         AS postal_code
FROM practitioner_profiles
"""

# A final (dd/mm/yyyy) split off the cleaned specialty entry.
SPLIT_SPECIALTY_SQL = r"""
WITH c AS (
  SELECT license,
         trim(regexp_replace(coalesce(specialist_entry, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS t
  FROM practitioner_profiles)
SELECT license,
       CASE WHEN regexp_matches(t, '^(.*?)\s*\(([0-9]{2}/[0-9]{2}/[0-9]{4})\)$')
            THEN trim(regexp_replace(regexp_extract(t, '^(.*?)\s*\(([0-9]{2}/[0-9]{2}/[0-9]{4})\)$', 1),
                                     '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')
            ELSE t END AS specialty,
       CASE WHEN regexp_matches(t, '^(.*?)\s*\(([0-9]{2}/[0-9]{2}/[0-9]{4})\)$')
            THEN regexp_extract(t, '^(.*?)\s*\(([0-9]{2}/[0-9]{2}/[0-9]{4})\)$', 2) ELSE '' END
         AS specialty_entry_date
FROM c
"""


def page_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered, cleaned, non-empty text lines of each detail page."""
    return detail.page_text_lines(Tables(spark, folder).detail_fetches)


def page_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Final URL, title and a snapshot of the first lines of each detail page."""
    return detail.page_summary(Tables(spark, folder).detail_fetches)


def error_page_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Detail pages whose raw HTML carries one of the register's error phrases."""
    return detail.error_page_flag(Tables(spark, folder).detail_fetches)


def detail_header(spark: SparkSession, folder: str) -> DataFrame:
    """Practitioner name and license from the first bracketed header line."""
    return detail.detail_header(Tables(spark, folder).detail_fetches)


def detail_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen labelled fields of each detail page."""
    return detail.detail_fields(Tables(spark, folder).detail_fetches)


def detail_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each captured detail page as the 22-field practitioner record."""
    return detail.detail_parse(Tables(spark, folder).detail_fetches)


def affiliation_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Up to seven practice name and address slots per detail page."""
    return detail.affiliation_slots(Tables(spark, folder).detail_fetches)


def specialty_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five specialty and entry-date slots per detail page."""
    return detail.specialty_slots(Tables(spark, folder).detail_fetches)


def postal_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Postal code of each stored practice address."""
    p = Tables(spark, folder).practitioner_profiles
    return p.select("license", blank(F.col("address")).alias("address_full"), postal_code(F.col("address")).alias("postal_code"))


def split_specialties(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored specialty entry split into text and trailing entry date."""
    p = Tables(spark, folder).practitioner_profiles
    s = split_specialty(F.col("specialist_entry"))
    return p.select("license", s["specialty"].alias("specialty"), s["entry_date"].alias("specialty_entry_date"))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Detail links of each listing page with position, href and onclick."""
    return listing.page_links(Tables(spark, folder).listing_fetches)


def resolve_url(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute detail URL of every detail link; dead links rebuilt from the license."""
    return listing.resolve_urls(Tables(spark, folder).listing_fetches)


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total result pages read from each listing page's Last link."""
    return listing.page_count(Tables(spark, folder).listing_fetches)


def listing_items_positional(spark: SparkSession, folder: str) -> DataFrame:
    return listing.listing_items_positional(Tables(spark, folder).listing_fetches)


def listing_items_anchored(spark: SparkSession, folder: str) -> DataFrame:
    return listing.listing_items_anchored(Tables(spark, folder).listing_fetches)


def listing_items_block(spark: SparkSession, folder: str) -> DataFrame:
    return listing.listing_items_block(Tables(spark, folder).listing_fetches)


def name_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Names before bracketed licenses on listing page lines."""
    return listing.name_extract(Tables(spark, folder).listing_fetches)


def results_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each listing page shows a result list, strictly and leniently."""
    return listing.results_ready(Tables(spark, folder).listing_fetches)


def page_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing fetch: detail links, links with a license, items extracted."""
    return listing.page_link_audit(Tables(spark, folder).listing_fetches)


def extractor_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Pages where the three listing extractors disagree."""
    return listing.extractor_disagreements(Tables(spark, folder).listing_fetches)


def extractor_agreement_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing run: how often the three extractors agree and how many items each finds."""
    return listing.extractor_agreement_by_run(Tables(spark, folder).listing_fetches)
