"""The register kept month after month: listings, practitioner details, profiles and a ledger.

``monthly_register_run`` takes up all months that are captured but not yet in its store, in
one pass over their pages. A month's rows depend on that month and on earlier ones only, so it makes
no difference whether months are taken up one at a time or together, and later runs change no earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.config import DEFAULT, SiteConfig
from registrar.operators import attempts, history, snapshot
from registrar.operators.snapshot import PROFILE_COMPARED, PROFILE_FIELDS
from registrar.plans.runs import sightings_of
from registrar.sources.register_store import RegisterStore
from registrar.sources.tables import Tables
from registrar.sources.workspace import materialize, new_run_folder, replace_table

LICENSES = "license string, run_month string, name string, detail_url string"
PROFILES = ", ".join(f"{c} string" for c in ["license", "run_month", *PROFILE_FIELDS])
LEDGER = ("run_month string, started_at timestamp_ntz, finished_at timestamp_ntz, total_indexed long, new_licenses long, "
          "details long, new_profiles long, changed_profiles long")


def monthly_register_run(spark: SparkSession, folder: str, out: str | None = None, months: list[str] | None = None,
                         cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Take up every captured month that the store under ``out`` lacks (or only ``months`` of them) and return the ledger.

    One commit adds to all tables of the store: ``index_log`` and ``page_log`` (every item
    and page once), ``snapshot`` (by month, license, letter and URL), ``licenses`` (each
    license with the month that first listed it), ``records`` and ``failures`` of the
    listed practitioners' detail pages, ``cursor`` (pages done per month and letter), ``profiles`` (the latest
    state per license, of which only parts with a change are rewritten) and ``ledger``.
    """
    store = RegisterStore(spark, out or new_run_folder(spark, "monthly_register"))
    t = Tables(spark, folder)
    spans = t.listing_fetches.select("run_month", "fetched_at").unionByName(t.detail_fetches.select("run_month", "fetched_at")).groupBy(
        "run_month").agg(F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("finished_at"))
    # One row per captured month comes to the driver.
    captured = spans.collect()
    finished, runs = store.months(), len(store.commits())
    todo = sorted(r.run_month for r in captured if r.run_month not in finished and (months is None or r.run_month in months))
    if finished and todo and todo[0] < max(finished):
        raise ValueError(f"{todo[0]} comes before months that are finished already")
    if todo:
        _take_up(spark, t, store, runs, todo, spark.createDataFrame([r for r in captured if r.run_month in todo], spans.schema), cfg)
    return store.read("ledger", LEDGER)


def _take_up(spark: SparkSession, t: Tables, store: RegisterStore, runs: int, months: list[str], spans: DataFrame, cfg: SiteConfig) -> None:
    run = store.begin()
    in_months = F.col("run_month").isin(months)

    graded = materialize(attempts.grade_pages(attempts.listing_attempts(t.listing_fetches.where(in_months), cfg), cfg))
    totals = graded.where("page = 1").select("run_month", "query_letter", "total_pages")
    pages = graded.join(totals.select("run_month", "query_letter"), attempts.RUN_KEY, "left_semi").where("page <= total_pages")
    sightings_of(pages).write.parquet(f"{run}/index_log")
    sightings = spark.read.parquet(f"{run}/index_log")
    attempts.page_log(pages).write.parquet(f"{run}/page_log")
    totals.withColumn("next_page", F.col("total_pages") + 1).write.parquet(f"{run}/cursor")
    snapshot.snapshot_upsert_by_source(None, sightings).write.parquet(f"{run}/snapshot")

    known = store.read("licenses", LICENSES)
    first = F.min(F.struct("run_month", "seq", "pos", "name", "detail_url")).alias("f")
    sightings.groupBy("license").agg(first).select("license", "f.run_month", "f.name", "f.detail_url").join(
        known.select("license"), "license", "left_anti").write.parquet(f"{run}/licenses")
    new = spark.read.schema(LICENSES).parquet(f"{run}/licenses")

    # A month's details are those of licenses listed by then.
    listed = known.unionByName(new).select("license", F.col("run_month").alias("since"))
    fetches = t.detail_fetches.where(in_months)
    groups = materialize(history.license_groups(fetches, cfg).join(listed, "license").where("since <= run_month"))
    history.month_details(fetches, groups, cfg).write.parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")
    groups.where("outcome = 'failed'").select("license", "run_month", "error").unionByName(
        records.where("page_problem is not null").select("license", "run_month", F.col("page_problem").alias("error"))
    ).write.parquet(f"{run}/failures")

    states = history.profile_states(records)
    stored = store.read_parts("profiles", PROFILES).join(states.select("license").distinct(), "license", "left_semi")
    in_time = Window.partitionBy("license").orderBy("taken_up", "run_month")
    before = F.lag(F.struct(*PROFILE_COMPARED)).over(in_time)
    compared = materialize(
        stored.withColumn("taken_up", F.lit(False)).unionByName(states.withColumn("taken_up", F.lit(True)))
        .withColumn("before", before).where("taken_up")
        .withColumn("change", F.when(F.col("before").isNull(), "new").when(F.size(history.differing(F.col("before"))) > 0, "changed")
                    .otherwise("same")).drop("before", "taken_up"))
    state = F.struct("run_month", *PROFILE_FIELDS)
    latest = materialize(compared.where("change <> 'same'").groupBy("license").agg(F.max_by(state, "run_month").alias("s")).select("license", "s.*"))
    rewritten = store.rewrite_parts(run, "profiles", latest, PROFILES, "license")

    def count(df: DataFrame, **columns) -> DataFrame:
        return df.groupBy("run_month").agg(*[c.cast("long").alias(name) for name, c in columns.items()])

    ledger = (
        spans.join(count(sightings, total_indexed=F.count_distinct("license")), "run_month", "left")
        .join(count(new, new_licenses=F.count(F.lit(1))), "run_month", "left")
        .join(count(compared, details=F.count(F.lit(1)), new_profiles=F.count_if(F.col("change") == "new"),
                    changed_profiles=F.count_if(F.col("change") == "changed")), "run_month", "left"))
    ledger.fillna(0).write.parquet(f"{run}/ledger")
    store.commit(run, months, {"profiles": rewritten}, runs)


def profile_history(spark: SparkSession, folder: str, out: str | None = None, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Every version of each practitioner's profile, written as the history table."""
    path = (out or new_run_folder(spark, "profile_history")) + "/profile_history"
    t = Tables(spark, folder)
    groups = materialize(history.license_groups(t.detail_fetches, cfg))
    states = history.profile_states(history.month_details(t.detail_fetches, groups, cfg))
    return replace_table(history.profile_history(t.practitioner_profiles, states), path)
