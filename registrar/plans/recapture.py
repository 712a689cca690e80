"""Take up listing captures as they come in, also pages captured again after their run was finished.

The store remembers every capture it has handled, in short form: its items, not its page.
A run parses only captures it hasn't seen, grades the listing runs (month and letter) they
belong to again, and replaces what the index held of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.config import DEFAULT, SiteConfig
from registrar.operators import attempts, snapshot
from registrar.operators.attempts import PAGE_KEY, RUN_KEY
from registrar.operators.captures import read_chosen
from registrar.plans.runs import sightings_of
from registrar.sources.register_store import RegisterStore
from registrar.sources.tables import BY_SOURCE_SNAPSHOT
from registrar.sources.workspace import materialize

ITEMS = "array<struct<name:string,license:string,detail_url:string>>"
PAGE = "run_month string, query_letter string, page int"
CAPTURES = f"{PAGE}, attempt int, ingest_seq long, fetched_at timestamp_ntz, raised boolean, items {ITEMS}, total_pages int"
PAGES = (f"listing_run string, {PAGE}, total_pages int, chosen_seq long, item_count int, retry_count int, status string, items {ITEMS}, "
         "fetched_at timestamp_ntz")
SNAPSHOT = ", ".join(["listing_run string", *[f"{f.name} {f.dataType.simpleString()}" for f in BY_SOURCE_SNAPSHOT]])
REPORT = (f"{PAGE}, status_before string, items_before int, status_after string, items_after int, licenses_added long, licenses_lost long")


def _with_listing_run(df: DataFrame) -> DataFrame:
    """``df`` with the key of its listing run as first column."""
    return df.select(F.concat_ws("|", *RUN_KEY).alias("listing_run"), "*")


def take_up_captures(spark: SparkSession, fetches: DataFrame, out: str, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Take up the listing captures that the store under ``out`` hasn't handled, and tell what each page gained or lost.

    One row per captured page (within its run's page total) that is new or has new
    captures: its status and number of items before and after ('missing' and 0 if it wasn't
    processed before), and how many distinct licenses were added and lost. The store's
    index (``recaptured_snapshot``) afterwards equals that of a repair run over all captures. Repeated rows
    change nothing, and a run without new captures takes up no page.
    """
    store = RegisterStore(spark, out)
    runs = len(store.commits())
    handled = store.read("captures", CAPTURES)
    new = materialize(fetches.select("run_month", "ingest_seq").distinct().join(handled.select("ingest_seq"), "ingest_seq", "left_anti"))
    if new.isEmpty():
        return spark.createDataFrame([], REPORT)
    run = store.begin()
    read_chosen(fetches, new, ["run_month", "ingest_seq"], lambda f: attempts.listing_attempts(f, cfg)).dropDuplicates(
        ["ingest_seq"]).write.parquet(f"{run}/captures")
    captures = spark.read.schema(CAPTURES).parquet(f"{run}/captures")

    touched = materialize(_with_listing_run(captures.select(*RUN_KEY).distinct()))
    graded = attempts.grade_pages(handled.unionByName(captures).join(touched.select(*RUN_KEY), RUN_KEY, "left_semi"), cfg)
    # Like every listing run, this one covers pages 1 to N of runs that have a page 1.
    graded = materialize(graded)
    first = graded.where("page = 1").select(*RUN_KEY)
    after = materialize(_with_listing_run(graded.where("page <= total_pages").join(first, RUN_KEY, "left_semi")))
    before = store.read_parts("pages", PAGES).join(touched.select("listing_run"), "listing_run", "left_semi")

    def licenses(of: str):
        return F.array_distinct(F.coalesce(F.col(f"{of}.items.license"), F.array().cast("array<string>")))

    recaptured = captures.select(*PAGE_KEY, F.lit(True).alias("recaptured")).distinct()
    same_page = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in PAGE_KEY]
    pages = after.alias("a").join(before.alias("b"), same_page, "left").join(
        recaptured.alias("r"), [F.col(f"a.{c}") == F.col(f"r.{c}") for c in PAGE_KEY], "left").where("recaptured or b.status is null")
    report = pages.select(
        *[F.col(f"a.{c}") for c in PAGE_KEY],
        F.coalesce("b.status", F.lit("missing")).alias("status_before"), F.coalesce("b.item_count", F.lit(0)).alias("items_before"),
        F.col("a.status").alias("status_after"), F.col("a.item_count").alias("items_after"),
        F.size(F.array_except(licenses("a"), licenses("b"))).cast("long").alias("licenses_added"),
        F.size(F.array_except(licenses("b"), licenses("a"))).cast("long").alias("licenses_lost"))
    report.write.parquet(f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    attempts.page_log(after.join(report.select(*PAGE_KEY), PAGE_KEY, "left_semi")).write.parquet(f"{run}/page_log")
    index = materialize(_with_listing_run(snapshot.snapshot_upsert_by_source(None, sightings_of(after))))
    rewritten = {"pages": store.rewrite_parts(run, "pages", after, PAGES, "listing_run", touched),
                 "snapshot": store.rewrite_parts(run, "snapshot", index, SNAPSHOT, "listing_run", touched)}
    store.commit(run, [], rewritten, runs)
    return report


def recaptured_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The index by month, license, letter and URL, as the last run left it."""
    return RegisterStore(spark, out).read_parts("snapshot", SNAPSHOT).drop("listing_run")
