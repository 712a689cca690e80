"""The register's run jobs: listing pages to the index snapshot, the detail job, the flat
export and the end-to-end build.

Each job reads the captured tables from ``folder``, writes its outputs under ``out``
(default: a fresh folder below the session's shared checkpoint folder) and returns its
main result as stored. A job writes a run's outputs into its own folder and publishes
snapshots as new versions, so re-running or restarting after a failure never leaves
half-written state behind and never rewrites what it reads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.config import DEFAULT, POST_FIELDS, SiteConfig
from registrar.functions.text import blank, normalize_space
from registrar.operators import attempts, detail, listing, snapshot, worklist
from registrar.operators.captures import read_chosen
from registrar.operators.dedup import dedup_first
from registrar.plans.index_log import unique_licenses_run
from registrar.sources.files import (csv_append, csv_read_strings, csv_write, jsonl_append, numbered_by, schema_union_append,
                                     schema_union_read)
from registrar.sources.snapshot_store import SnapshotStore
from registrar.sources.tables import BY_SOURCE_SNAPSHOT, DONE_KEYS, INDEX_SNAPSHOT, Tables
from registrar.sources.workspace import commit_run, committed_runs, materialize, new_run, new_run_folder, replace_table

PAGE_KEY = attempts.PAGE_KEY
RAW_LOG_COLUMNS = ["run_month", "license", "name", "detail_url", "query_letter"]
LETTER_LOG_COLUMNS = ["run_month", "license", "name", "detail_url"]
PAGE_LOG_COLUMNS = ["run_month", "query_letter", "page", "expected_total_pages", "indexed_count", "retry_count", "status"]


def sightings_of(pages: DataFrame) -> DataFrame:
    """Items of each page's chosen attempt as sightings: page run and letter, license,
    name, URL, seen_at (fetch time to the second), seq (the attempt) and pos."""
    return pages.select(
        "run_month",
        "query_letter",
        "page",
        F.col("chosen_seq").alias("seq"),
        F.date_trunc("second", F.col("fetched_at")).cast("timestamp_ntz").alias("seen_at"),
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "run_month", "query_letter", "page", "seq", "seen_at", "pos",
        "item.license", "item.name", "item.detail_url",
    )


def _save_cursor(totals: DataFrame, path: str) -> None:
    """Record every run (month and letter) known so far as finished: its page total + 1."""
    totals.select("run_month", "query_letter", (F.col("total_pages") + 1).cast("int").alias("next_page")).write.parquet(path)


def read_run_log(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A log (such as ``index_log.csv``) of all committed runs under ``out``, as text."""
    return csv_read_strings(spark, [f"{run}/{name}" for run in committed_runs(spark, out)])


def _open_pages(spark: SparkSession, t: Tables, out: str, totals: DataFrame) -> DataFrame:
    """Pages still to process. A first run starts at the given cursor. Later runs into the
    same ``out`` take up every run where they left it, and months they have not seen from page 1."""
    pages = attempts.expand_pages(totals)
    after = attempts.after_cursor(pages, attempts.current_cursor(t.page_cursor))
    earlier = committed_runs(spark, out)
    if not earlier:
        return after
    saved = materialize(spark.read.schema("run_month string, query_letter string, next_page int")
                        .parquet(*[f"{run}/page_cursor" for run in earlier])
                        .groupBy("run_month", "query_letter").agg(F.max("next_page").alias("next_page")))
    seen = saved.select("run_month").distinct()
    pages = after.join(seen, "run_month", "left_semi").unionByName(pages.join(seen, "run_month", "left_anti"))
    return pages.join(saved, ["run_month", "query_letter"], "left").where(
        F.col("page") >= F.coalesce("next_page", F.lit(1))).drop("next_page")


def _with_first_pages(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """The given pages, plus every page 1 (page totals come from it), as a stored table."""
    return materialize(pages.select(*PAGE_KEY).unionByName(fetches.where(F.col("page") == 1).select(*PAGE_KEY)).distinct())


def _repair_index(spark: SparkSession, t: Tables, out: str, reset: bool, use_cursor: bool,
                  cfg: SiteConfig) -> tuple[DataFrame, DataFrame]:
    fetches = t.listing_fetches
    if use_cursor:
        # Totals first (page-1 captures only), so pages before the cursor are never parsed.
        totals = materialize(attempts.run_page_totals(fetches, cfg))
        pages = _open_pages(spark, t, out, totals)
        graded = attempts.grade_pages(
            read_chosen(fetches, _with_first_pages(fetches, pages), PAGE_KEY, lambda f: attempts.listing_attempts(f, cfg)), cfg)
    else:
        # Every page is processed: one pass grades them all and yields the run totals.
        graded = materialize(attempts.grade_pages(attempts.listing_attempts(fetches, cfg), cfg))
        totals = graded.where(F.col("page") == 1).select("run_month", "query_letter", "total_pages")
        pages = attempts.expand_pages(totals)
    graded = materialize(graded.join(pages.select(*PAGE_KEY), PAGE_KEY, "left_semi"))
    sightings = sightings_of(graded)
    run = new_run(out)
    csv_append(sightings, f"{run}/raw_index_log.csv", RAW_LOG_COLUMNS)
    csv_append(attempts.page_log(graded), f"{run}/page_log.csv", PAGE_LOG_COLUMNS)
    store = SnapshotStore(spark, f"{out}/by_source_snapshot", BY_SOURCE_SNAPSHOT).open(reset=reset)
    result = upsert_into_store(store, sightings, by_source=True)
    _save_cursor(totals, f"{run}/page_cursor")
    commit_run(spark, run)
    return sightings, result


def index_repair_run(spark: SparkSession, folder: str, out: str | None = None, reset: bool = False,
                     use_cursor: bool = True, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The A-Z listing job with repair: grade pages, upsert the by-source snapshot,
    append the raw index log and the page log, save the cursor.

    Logs and cursor of a run count once it is committed (``read_run_log``); a run that
    stopped earlier is done again in full, and upserting its rows twice changes nothing.
    Only pages at or after the saved cursor are processed (all pages without
    ``use_cursor``). Returns the by-source snapshot as published.
    """
    out = out or new_run_folder(spark, "index_repair")
    return _repair_index(spark, Tables(spark, folder), out, reset, use_cursor, cfg)[1]


def _first_good_attempt(fetches: DataFrame, pages: DataFrame, items_of, cfg: SiteConfig) -> DataFrame:
    """Per page of ``pages``, the first attempt (by attempt, ingest_seq) with HTML and status below 400,
    with ``items_of(nodes, links)`` as its items."""
    ok = fetches.where(F.col("html").isNotNull() & ~F.coalesce(F.col("http_status") >= 400, F.lit(False)))
    keep = PAGE_KEY + ["attempt", "ingest_seq", "fetched_at"]

    def items(some: DataFrame) -> DataFrame:
        return listing.tokenized_listings(some, keep).select(*keep, items_of(F.col("nodes"), F.col("links"), cfg).alias("items"))

    per = read_chosen(ok, materialize(pages.select(*PAGE_KEY)), PAGE_KEY, items)
    pick = F.struct("ingest_seq", "fetched_at", "items")
    first = per.groupBy(*PAGE_KEY).agg(F.min_by(pick, attempts.attempt_order()).alias("p"))
    return first.select(*PAGE_KEY, F.col("p.ingest_seq").alias("chosen_seq"), "p.fetched_at", "p.items")


def sighted_months(sightings: DataFrame) -> list[str]:
    """The months a batch of sightings touches (one value per month: a short list)."""
    return [r[0] for r in sightings.select("run_month").distinct().collect()]


def upsert_into_store(store: SnapshotStore, sightings: DataFrame, by_source: bool = False) -> DataFrame:
    """Upsert sightings into a store, rewriting only the months they touch."""
    months = sighted_months(sightings)
    upsert = snapshot.snapshot_upsert_by_source if by_source else snapshot.snapshot_upsert
    return store.merge(upsert(store.read(months), sightings), months)


def _upsert_into_copy(spark: SparkSession, out: str, stored: DataFrame, sightings: DataFrame) -> DataFrame:
    store = SnapshotStore(spark, f"{out}/snapshot", INDEX_SNAPSHOT)
    if store.current_version() is None:
        # Only a new store imports the given snapshot; later runs build on what it holds.
        # Imported rows follow the upsert's own rule for payload: null reads as ''.
        store.write(stored.withColumns({c: blank(F.col(c)) for c in ("name", "detail_url")}))
    return upsert_into_store(store, sightings)


def index_az_run(spark: SparkSession, folder: str, out: str | None = None, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The A-Z listing job with positional extraction, resuming from the saved cursor:
    upsert the month-and-license snapshot and append the A-Z index log."""
    out = out or new_run_folder(spark, "index_az")
    t = Tables(spark, folder)
    fetches = t.listing_fetches
    totals = materialize(attempts.run_page_totals(fetches, cfg))
    pages = _open_pages(spark, t, out, totals)
    chosen = _first_good_attempt(fetches, pages, listing.positional_items, cfg)
    sightings = materialize(sightings_of(chosen))
    run = new_run(out)
    csv_append(sightings, f"{run}/index_log.csv", RAW_LOG_COLUMNS)
    result = _upsert_into_copy(spark, out, t.index_snapshot, sightings)
    _save_cursor(totals, f"{run}/page_cursor")
    commit_run(spark, run)
    return result


def _log_and_upsert(spark: SparkSession, out: str, stored: DataFrame, sightings: DataFrame) -> DataFrame:
    run = new_run(out)
    csv_append(sightings, f"{run}/index_log.csv", LETTER_LOG_COLUMNS)
    result = _upsert_into_copy(spark, out, stored, sightings)
    commit_run(spark, run)
    return result


def index_single_letter_run(spark: SparkSession, folder: str, letter: str = "A", out: str | None = None,
                            cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The one-letter listing job with positional extraction; no cursor."""
    out = out or new_run_folder(spark, "index_single_letter")
    t = Tables(spark, folder)
    mine = t.listing_fetches.where(F.col("query_letter") == letter)
    pages = attempts.expand_pages(attempts.run_page_totals(mine, cfg))
    sightings = materialize(sightings_of(_first_good_attempt(mine, pages, listing.positional_items, cfg)))
    return _log_and_upsert(spark, out, t.index_snapshot, sightings)


def monthly_update_run(spark: SparkSession, folder: str, letter: str = "A", out: str | None = None,
                       cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The browser-style one-letter job: per page the first attempt that is not stale,
    items by enclosing block, upserted into the month-and-license snapshot."""
    out = out or new_run_folder(spark, "monthly_update")
    t = Tables(spark, folder)
    fetches = t.listing_fetches.where(F.col("query_letter") == letter)
    pages = attempts.expand_pages(attempts.run_page_totals(fetches, cfg)).select(*PAGE_KEY)
    keep = PAGE_KEY + ["attempt", "ingest_seq", "fetched_at"]
    tok = listing.tokenized_listings(fetches, keep, with_null_html=True)
    per_fetch = materialize(
        tok.select(*keep, *attempts.text_features(tok), listing.block_items(F.col("nodes"), F.col("links"), cfg).alias("items"))
    )
    flagged = attempts.stale_flags(per_fetch).where(~F.col("stale")).join(pages, PAGE_KEY, "left_semi")
    pick = F.struct("ingest_seq", "fetched_at", "items")
    chosen = flagged.groupBy(*PAGE_KEY).agg(F.min_by(pick, attempts.attempt_order()).alias("p")).select(
        *PAGE_KEY, F.col("p.ingest_seq").alias("chosen_seq"), "p.fetched_at", "p.items"
    )
    sightings = materialize(sightings_of(chosen))
    return _log_and_upsert(spark, out, t.index_snapshot, sightings)


# ---- detail job -----------------------------------------------------------------------

JSON_KEYS = {col: "post_" + form for form, col in POST_FIELDS}


def finished_keys(spark: SparkSession, done: DataFrame, state: str) -> DataFrame:
    """Done keys of the given table plus those of every committed run under ``state``."""
    earlier = [f"{run}/done_keys" for run in committed_runs(spark, state)]
    return done.unionByName(spark.read.schema(DONE_KEYS).parquet(*earlier)) if earlier else done


def read_detail_log(spark: SparkSession, state: str) -> DataFrame:
    """The records of all committed detail runs under ``state``, under the sorted union of their columns."""
    return schema_union_read(spark, *[f"{run}/records" for run in committed_runs(spark, state)])


def detail_scrape_run(spark: SparkSession, folder: str, out: str | None = None, retry_failed: bool = False,
                      run_ts: datetime | None = None, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The detail job: bind the work list, skip done keys, route fetched pages to records
    or failures and save the run state.

    ``out`` is the job's state folder; each run writes into its own folder there: ``records`` (Parquet log under the sorted union of column names) and
    its CSV copy, ``records.jsonl``, ``failures.csv``, ``done_keys`` (the keys this run
    finished) and ``counters.csv``. ``_COMMITTED`` is written last; keys of committed
    runs count as done for later runs, so re-running or restarting repeats no key, and
    a run stopped before its commit leaves its keys pending.
    """
    t = Tables(spark, folder)
    return _run_details(t, t.detail_worklist, out or new_run_folder(spark, "detail_scrape"), retry_failed, run_ts, cfg)


def license_file_detail_run(spark: SparkSession, folder: str, out: str | None = None, retry_failed: bool = False,
                            run_ts: datetime | None = None, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The detail job on the unique-license file of the A-Z index log, under the file's own headers."""
    listed = new_run_folder(spark, "license_file")
    unique_licenses_run(spark, folder, listed)
    rows = csv_read_strings(spark, f"{listed}/unique_licenses.csv")
    return _run_details(Tables(spark, folder), numbered_by(rows, F.col("ingest_seq").cast("long")),
                        out or new_run_folder(spark, "license_file_detail"), retry_failed, run_ts, cfg)


def _run_details(t: Tables, wl: DataFrame, state: str, retry_failed: bool, run_ts: datetime | None, cfg: SiteConfig) -> DataFrame:
    spark, fetches = t.spark, t.detail_fetches
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    worklist.bind_columns(wl.columns, cfg)
    run = new_run(state)
    done = materialize(finished_keys(spark, t.done_keys, state))
    parsed = materialize(worklist.parsed_rows(wl, fetches, done, retry_failed, cfg))
    records = parsed.where("page_problem is null").drop("page_problem")
    schema_union_append(records, f"{run}/records")
    stored = schema_union_read(spark, f"{run}/records")
    csv_write(stored, f"{run}/records.csv")
    jsonl_append(spark.read.parquet(f"{run}/records"), f"{run}/records.jsonl", JSON_KEYS)
    bound = worklist.bind_columns(wl.columns, cfg)
    unreadable = parsed.where("page_problem is not null").select(
        "row_index", normalize_space(worklist.role(parsed, bound, "license")).alias("license"),
        normalize_space(worklist.role(parsed, bound, "name")).alias("name"), F.col("page_problem").alias("error"))
    failures = materialize(worklist.detail_failures(wl, fetches, done, retry_failed, cfg).unionByName(unreadable))
    csv_append(failures, f"{run}/failures.csv", ["row_index", "license", "name", "error"])
    recs = spark.read.parquet(f"{run}/records")
    handled = recs.select("row_index", F.lit("success").alias("outcome")).unionByName(
        failures.select("row_index", F.lit("failed").alias("outcome")))
    finished = (
        worklist.routed(wl, fetches, done, retry_failed, cfg).drop("outcome")
        .join(handled, "row_index")
        .select("record_key", "outcome", "run_month", F.lit(run_ts).cast("timestamp_ntz").alias("done_at"))
    )
    finished.write.mode("errorifexists").parquet(f"{run}/done_keys")
    csv_write(worklist.run_counters(done, recs, failures), f"{run}/counters.csv")
    commit_run(spark, run)
    return spark.read.parquet(f"{run}/records").select(*records.columns)


def flat_export_run(spark: SparkSession, folder: str, out: str | None = None, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The detail job followed by the 37-column flat export (UTF-8 with byte-order mark)."""
    out = out or new_run_folder(spark, "flat_export")
    records = detail_scrape_run(spark, folder, f"{out}/detail", cfg=cfg)
    bound = worklist.bind_columns(Tables(spark, folder).detail_worklist.columns, cfg)
    flat = detail.flat_export(records, worklist.role(records, bound, "name"), worklist.role(records, bound, "license"))
    written = replace_table(flat, f"{out}/flat_export.parquet").select(*detail.EXPORT_COLUMNS)
    csv_write(written, f"{out}/flat_export.csv", bom=True)
    return written


def registry_end_to_end(spark: SparkSession, folder: str, out: str | None = None, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """From captured listing and detail pages to the flat export, in one run: index with
    repair over all pages, the first sighting per license, detail parse, flatten."""
    out = out or new_run_folder(spark, "registry")
    t = Tables(spark, folder)
    sightings, _ = _repair_index(spark, t, f"{out}/index", reset=False, use_cursor=False, cfg=cfg)
    first = F.struct("seq", "pos", "name")
    unique = sightings.groupBy("license").agg(F.min(first).alias("f")).select("license", F.col("f.name").alias("name"))
    unique = replace_table(unique, f"{out}/unique_licenses").withColumn("record_key", F.concat(F.lit("LIC::"), "license"))
    groups = attempts.latest_group(attempts.first_success(t.detail_fetches, cfg))
    routed = materialize(unique.join(groups, "record_key"))
    succeeded = routed.where(F.col("outcome") == "success")
    parsed = materialize(succeeded.join(worklist.parsed_successes(t.detail_fetches, succeeded, cfg), "chosen_seq"))
    unreadable = parsed.where("page_problem is not null").select("license", "name", F.col("page_problem").alias("error"))
    replace_table(routed.where(F.col("outcome") == "failed").select("license", "name", "error").unionByName(unreadable), f"{out}/failures")
    records = replace_table(parsed.where("page_problem is null").drop("page_problem"), f"{out}/records")
    flat = detail.flat_export(records, F.col("name"), F.col("license"))
    written = replace_table(flat, f"{out}/flat_export.parquet").select(*detail.EXPORT_COLUMNS)
    csv_write(written, f"{out}/flat_export.csv", bom=True)
    return written


def stage_funnel(spark: SparkSession, folder: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Rows at each stage of the register build: raw index, after dedup, final output."""
    t = Tables(spark, folder)
    raw = t.index_log.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("Raw Index").alias("stage"), "rows")
    dedup = dedup_first(t.index_log).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("After Dedup").alias("stage"), "rows"
    )
    # Every successful group's chosen attempt yields a record, so the final rows are the
    # routed successes: counting them needs no page parsing.
    routed = worklist.routed(t.detail_worklist, t.detail_fetches, t.done_keys, cfg=cfg)
    final = routed.where(F.col("outcome") == "success").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("Final Output").alias("stage"), "rows"
    )
    return raw.unionByName(dedup).unionByName(final).select("stage", F.col("rows").cast("long").alias("rows"))
