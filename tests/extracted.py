"""Items that the library's extractors find on each listing page of the test tables.

The extractors are tested by themselves, on pages with written-out results; tests of jobs
built on them look the items up here.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from registrar.operators import detail, listing, worklist


@functools.cache
def _items(extractor: str) -> dict[str, list[tuple[str, str, str]]]:
    spark = SparkSession.getActiveSession()
    paths = [os.path.join(os.environ["TEST_DATA_DIR"], f, "listing_fetches.parquet") for f in ("sf0.001", "sf0.01", "odd")]
    pages = [r[0] for r in spark.read.parquet(*paths).select("html").where(F.col("html").isNotNull()).distinct().collect()]
    found = getattr(listing, extractor)(spark.createDataFrame(list(enumerate(pages)), "ingest_seq long, html string"))
    out = {page: [] for page in pages}
    for row in found.orderBy("ingest_seq", "pos").collect():
        out[pages[row["ingest_seq"]]].append((row["name"], row["license"], row["detail_url"]))
    return out


def anchored(html: str) -> list[tuple[str, str, str]]:
    return _items("listing_items_anchored")[html]


def block(html: str | None) -> list[tuple[str, str, str]]:
    return _items("listing_items_block")[html] if html else []


def positional(html: str) -> list[tuple[str, str, str]]:
    return _items("listing_items_positional")[html]


@functools.cache
def _answers(table: str) -> dict[str, dict]:
    """Per distinct page of a table, what ``page_count`` or ``detail_parse`` reads off it."""
    spark = SparkSession.getActiveSession()
    paths = [os.path.join(os.environ["TEST_DATA_DIR"], f, f"{table}.parquet") for f in ("sf0.001", "sf0.01", "odd")]
    pages = [r[0] for r in spark.read.parquet(*paths).select("html").where(F.col("html").isNotNull()).distinct().collect()]
    numbered = spark.createDataFrame([(i, "", page) for i, page in enumerate(pages)], "ingest_seq long, url string, html string")
    found = listing.page_count(numbered) if table == "listing_fetches" else detail.detail_parse(numbered)
    return {pages[row["ingest_seq"]]: row.asDict() for row in found.collect()}


def page_total(html: str) -> int:
    return _answers("listing_fetches")[html]["total_pages"]


def detail_record(html: str, url: str | None = "") -> dict:
    """The record of a detail page; '' stands for a missing page."""
    empty = dict.fromkeys(worklist.PARSED_COLUMNS, "") | {"page_error_flag": "N"}
    found = {k: v for k, v in _answers("detail_fetches")[html].items() if k != "ingest_seq"} if html else empty
    return found | {"final_detail_url": url or ""}
