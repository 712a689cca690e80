"""Choosing among fetch attempts: page grading, page log, first success, stale pages,
page work lists and capture gaps.

A listing page is ``(run_month, query_letter, page)``; a detail group is
``(run_month, record_key)``. Attempts are ordered by ``(attempt, ingest_seq)``.
Stored copies of an attempt (same ``ingest_seq``) are identical, so every choice here
is made with copy-insensitive aggregates (``min_by``, ``max_by``, distinct counts,
``dense_rank``) and no separate de-duplication pass is needed.

Scale: all groupings are by page, run or record key and aggregate partially before
the shuffle. Two windows remain: ``dense_rank() <= 4`` over a page's attempts, which
Spark trims per partition before shuffling (window group limit), and ``lag`` over the
pages of one run for the stale test, bounded by the run's page total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.config import DEFAULT, SiteConfig
from registrar.functions.page import last_page_total, page_text
from registrar.operators.listing import anchored_items, tokenized_listings
from registrar.sources.workspace import materialize

PAGE_KEY = ["run_month", "query_letter", "page"]
RUN_KEY = ["run_month", "query_letter"]


def attempt_order() -> Column:
    """The order of attempts: attempt number, then load order."""
    return F.struct(F.col("attempt"), F.col("ingest_seq"))


def raised(http_status: Column, html_present: Column) -> Column:
    """A listing attempt raised when no response came or its status is 400 or more."""
    return (~html_present) | F.coalesce(http_status >= 400, F.lit(False))


def listing_attempts(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Per fetch row: page key, attempt, ingest_seq, fetched_at, ``raised``, ``items``
    (anchored items of a non-raised attempt, as an array) and ``total_pages``."""
    keep = PAGE_KEY + ["attempt", "ingest_seq", "fetched_at", "http_status", "has_html"]
    src = fetches.withColumn("has_html", F.col("html").isNotNull())
    pages = tokenized_listings(src, keep, with_null_html=True)
    is_raised = raised(F.col("http_status"), F.col("has_html"))
    return pages.select(
        *PAGE_KEY,
        "attempt",
        "ingest_seq",
        "fetched_at",
        is_raised.alias("raised"),
        F.when(is_raised, F.array().cast("array<struct<name:string,license:string,detail_url:string>>"))
        .otherwise(anchored_items(F.col("nodes"), F.col("links"), cfg))
        .alias("items"),
        last_page_total(F.col("nodes"), F.col("links"), cfg).alias("total_pages"),
    )


def run_page_totals(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Per run that has a page 1: N = page total of page 1's first attempt."""
    first_pages = fetches.where(F.col("page") == 1)
    pages = tokenized_listings(first_pages, RUN_KEY + ["attempt", "ingest_seq"], with_null_html=True)
    totals = pages.select(
        *RUN_KEY, "attempt", "ingest_seq", last_page_total(F.col("nodes"), F.col("links"), cfg).alias("total_pages")
    )
    return totals.groupBy(*RUN_KEY).agg(F.min_by("total_pages", attempt_order()).alias("total_pages"))


def grade_pages(attempts: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Grade each page from its attempts (``listing_attempts`` output).

    Returns the page key, ``total_pages`` of its run, ``chosen_seq``, ``item_count``,
    ``retry_count``, ``status`` and the chosen attempt's ``items`` and ``fetched_at``.
    """
    attempts = materialize(attempts)
    totals = attempts.where(F.col("page") == 1).groupBy(*RUN_KEY).agg(
        F.min_by("total_pages", attempt_order()).alias("run_total")
    )
    rank = F.dense_rank().over(Window.partitionBy(*PAGE_KEY).orderBy("attempt", "ingest_seq"))
    counted = attempts.withColumn("rank", rank).where(F.col("rank") <= cfg.listing_attempts)
    with_total = counted.join(totals, RUN_KEY, "left").withColumn(
        "run_total", F.coalesce(F.col("run_total"), F.lit(1))
    )
    need = F.when(F.col("page") == F.col("run_total"), F.lit(1)).otherwise(F.lit(cfg.full_page_items))
    n_items = F.size("items")
    pick = F.struct("attempt", "ingest_seq", "items", "fetched_at", "raised")
    good = ~F.col("raised") & (n_items >= need)
    grouped = with_total.groupBy(*PAGE_KEY).agg(
        F.first("run_total").alias("total_pages"),
        F.min_by(pick, attempt_order()).alias("first"),
        F.min_by(pick, F.when(good, attempt_order())).alias("ok"),
        F.max_by(pick, F.when(~F.col("raised"), attempt_order())).alias("last_ok"),
    )
    first, ok, last_ok = F.col("first"), F.col("ok"), F.col("last_ok")
    page_one = F.col("page") == 1
    weak = last_ok.isNotNull() & (F.size(last_ok["items"]) > 0)
    chosen = (
        F.when(page_one, first).when(ok.isNotNull(), ok).when(weak, last_ok).otherwise(F.lit(None))
    )
    status = (
        F.when(page_one, F.when(F.size(first["items"]) > 0, F.lit("ok")).otherwise(F.lit("weak")))
        .when(ok.isNotNull(), F.lit("ok"))
        .when(weak, F.lit("weak"))
        .otherwise(F.lit("failed"))
    )
    retries = (
        F.when(page_one, F.lit(0))
        .when(ok.isNotNull(), ok["attempt"] - 1)
        .otherwise(F.lit(cfg.listing_attempts))
    )
    return grouped.select(
        *PAGE_KEY,
        F.col("total_pages").cast("int").alias("total_pages"),
        chosen["ingest_seq"].alias("chosen_seq"),
        F.coalesce(F.size(chosen["items"]), F.lit(0)).cast("int").alias("item_count"),
        retries.cast("int").alias("retry_count"),
        status.alias("status"),
        chosen["items"].alias("items"),
        chosen["fetched_at"].alias("fetched_at"),
    )


def page_quality(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """One row per listing page: the chosen attempt, its item count, retries and grade."""
    graded = grade_pages(listing_attempts(fetches, cfg), cfg)
    return graded.select(*PAGE_KEY, "chosen_seq", "item_count", "retry_count", "status")


def page_log(graded: DataFrame) -> DataFrame:
    """The page log rows of graded pages (``grade_pages`` output)."""
    return graded.select(
        *PAGE_KEY,
        F.col("total_pages").alias("expected_total_pages"),
        F.col("item_count").alias("indexed_count"),
        "retry_count",
        "status",
    )


def first_success(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Per (run_month, record_key): the first HTTP 200 attempt, else the last attempt's error."""
    counted = F.col("attempt").between(1, cfg.detail_attempts)
    ok = counted & (F.col("http_status") == 200)
    err = F.when(F.col("http_status").isNotNull(), F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))).otherwise(
        F.coalesce(F.col("error"), F.lit(""))
    )
    grouped = fetches.groupBy("run_month", "record_key").agg(
        F.min_by("ingest_seq", F.when(ok, attempt_order())).alias("chosen_seq"),
        F.max_by(err, F.when(counted, attempt_order())).alias("last_error"),
        F.count_distinct(F.when(counted, F.col("ingest_seq"))).alias("attempts"),
    )
    success = F.col("chosen_seq").isNotNull()
    return grouped.select(
        "run_month",
        "record_key",
        F.when(success, F.lit("success")).otherwise(F.lit("failed")).alias("outcome"),
        "chosen_seq",
        F.col("attempts").cast("int").alias("attempts"),
        F.when(success, F.lit("")).otherwise(F.coalesce(F.col("last_error"), F.lit(""))).alias("error"),
    )


def latest_group(groups: DataFrame) -> DataFrame:
    """Per record key, the ``first_success`` group of the latest run_month."""
    packed = F.struct(*[F.col(c) for c in groups.columns if c != "record_key"])
    latest = groups.groupBy("record_key").agg(F.max_by(packed, F.col("run_month")).alias("g"))
    return latest.select("record_key", "g.*")


def text_features(pages: DataFrame) -> Column:
    """Columns of a tokenized listing fetch that the stale test needs."""
    body = page_text(F.col("nodes"))
    return [F.sha2(body, 256).alias("body_hash"), (~body.contains("Displaying")).alias("lacks_displaying")]


def stale_flags(per_fetch: DataFrame) -> DataFrame:
    """Add ``same_as_previous`` and ``stale`` to per-fetch rows holding the page key,
    attempt, ingest_seq, ``body_hash`` and ``lacks_displaying``.

    A fetch is stale when its body equals the final attempt's body of the nearest lower
    page present in the same run, or when it shows no result count. ``per_fetch`` is
    read twice (finals and flags), so pass a materialized frame.
    """
    finals = per_fetch.groupBy(*PAGE_KEY).agg(F.max_by("body_hash", attempt_order()).alias("final_hash"))
    prev = finals.select(
        *PAGE_KEY,
        F.lag("final_hash").over(Window.partitionBy(*RUN_KEY).orderBy("page")).alias("prev_hash"),
    )
    same = F.coalesce(F.col("body_hash") == F.col("prev_hash"), F.lit(False))
    return (
        per_fetch.join(prev, PAGE_KEY, "left")
        .withColumn("same_as_previous", same)
        .withColumn("stale", same | F.col("lacks_displaying"))
        .drop("prev_hash")
    )


def stale_pages(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Flag fetches repeating the previous page's final text or lacking a result count."""
    keep = PAGE_KEY + ["attempt", "ingest_seq"]
    pages = tokenized_listings(fetches, keep, with_null_html=True)
    per_fetch = materialize(pages.select(*keep, *text_features(pages)))
    out = stale_flags(per_fetch).select(
        "ingest_seq", *PAGE_KEY, "attempt", "same_as_previous", "lacks_displaying", "stale"
    )
    return out.dropDuplicates(["ingest_seq"])


def current_cursor(cursor: DataFrame) -> tuple[str, int] | None:
    """The saved cursor with the latest ``saved_at`` (a single state row), or None."""
    latest = cursor.agg(F.max_by(F.struct("letter", "page"), "saved_at").alias("c")).first()["c"]
    return (latest["letter"], latest["page"]) if latest is not None else None


def expand_pages(totals: DataFrame) -> DataFrame:
    """One row per run and page 1..N (``total_pages``)."""
    return totals.select(
        *RUN_KEY,
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("total_pages"), F.lit(1)))).alias("page"),
        "total_pages",
    ).where(F.col("page") <= F.col("total_pages"))


def after_cursor(pages: DataFrame, cursor: tuple[str, int] | None) -> DataFrame:
    """Pages at or after the cursor: later letters, or the cursor letter from its page on.

    No cursor, or a cursor letter outside A..Z, keeps every page.
    """
    if cursor is None:
        return pages
    letter, page = cursor
    if letter is None or len(letter) != 1 or not ("A" <= letter <= "Z"):
        return pages
    later = F.col("query_letter") > F.lit(letter)
    same = (F.col("query_letter") == F.lit(letter)) & (F.col("page") >= F.lit(page))
    return pages.where(later | same)


def page_worklist(fetches: DataFrame, cursor: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The listing pages still to process after the saved cursor."""
    pages = expand_pages(run_page_totals(fetches, cfg))
    return after_cursor(pages, current_cursor(cursor)).select(*PAGE_KEY)


def capture_gaps(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Pages 1..N of each run that have no captured attempt at all."""
    return gaps_in(fetches, run_page_totals(fetches, cfg))


def gaps_in(fetches: DataFrame, totals: DataFrame) -> DataFrame:
    """``capture_gaps`` with the run totals already at hand."""
    expected = expand_pages(totals)
    captured = fetches.select(*PAGE_KEY).distinct()
    missing = expected.join(captured, PAGE_KEY, "left_anti")
    return missing.select(*PAGE_KEY, F.col("total_pages").cast("int").alias("expected_total_pages"))


def run_quality(graded: DataFrame, totals: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per listing run: expected pages, graded pages by status, pages never captured,
    captured pages beyond the expected total and items indexed. A run that lost its page 1
    has no expected total; that page counts as missing, so such a run shows up.

    ``graded`` is ``grade_pages`` output, ``totals`` ``run_page_totals`` output and
    ``gaps`` ``capture_gaps`` output; every input is already one row per page or run.
    """
    beyond = F.col("page") > F.col("total_pages")
    counts = graded.groupBy(*RUN_KEY).agg(
        F.count_if(~beyond & (F.col("status") == "ok")).cast("long").alias("pages_ok"),
        F.count_if(~beyond & (F.col("status") == "weak")).cast("long").alias("pages_weak"),
        F.count_if(~beyond & (F.col("status") == "failed")).cast("long").alias("pages_failed"),
        F.count_if(beyond).cast("long").alias("pages_beyond_total"),
        F.max(F.col("page") == 1).alias("has_first"),
        F.coalesce(F.sum(F.when(~beyond, F.col("item_count"))), F.lit(0)).cast("long").alias("items_indexed"),
    )
    missing = gaps.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).cast("long").alias("pages_missing"))
    return (
        counts.join(totals, RUN_KEY, "left")
        .join(missing, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            F.col("total_pages").cast("int").alias("expected_total_pages"),
            "pages_ok",
            "pages_weak",
            "pages_failed",
            F.coalesce(F.col("pages_missing"), F.when(F.col("has_first"), F.lit(0)).otherwise(F.lit(1))).cast("long").alias("pages_missing"),
            "pages_beyond_total",
            "items_indexed",
        )
    )
