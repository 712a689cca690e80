"""Reports on the register's state: who is listed when, which certificates hold, where
specialists and practice places are, and where licenses or pages got lost."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.config import DEFAULT, SiteConfig
from registrar.functions.text import blank, normalize_space, postal_code
from registrar.operators import attempts, detail, worklist
from registrar.operators.attempts import PAGE_KEY, RUN_KEY
from registrar.operators.captures import read_chosen
from registrar.sources.workspace import materialize


def recapture_worklist(graded: DataFrame, totals: DataFrame, gaps: DataFrame) -> DataFrame:
    """Listing pages worth capturing again and why: never captured, failed or weak.

    Takes graded pages, run totals and capture gaps. A run without a page 1 has no known
    total; its page 1 is reported as missing.
    """
    columns = [*PAGE_KEY, "reason", "expected_total_pages", "item_count"]
    # One row per run: months times letters, however many pages there are.
    known = F.broadcast(totals.select(*RUN_KEY, F.col("total_pages").cast("int").alias("expected_total_pages"), F.lit(True).alias("known")))
    pages = graded.drop("total_pages").join(known, RUN_KEY, "left")
    poor = pages.where(F.col("status") != "ok").withColumn("reason", F.col("status")).select(columns)
    headless = pages.where("known IS NULL").select(*RUN_KEY).distinct().select(
        *RUN_KEY, F.lit(1).alias("page"), F.lit(None).cast("int").alias("expected_total_pages"))
    missing = gaps.unionByName(headless).withColumns({"reason": F.lit("missing"), "item_count": F.lit(0)})
    return poor.unionByName(missing.select(columns))


def register_tenure(snapshot: DataFrame) -> DataFrame:
    """The unbroken stretches of months in which the register listed each license.

    Months are neighbours when no other month of the snapshot lies between them.
    """
    # One row per month present, so a single ordered window and a broadcast are cheap.
    months = snapshot.select("run_month").distinct().select(
        "run_month", F.row_number().over(Window.orderBy("run_month")).alias("n"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("last_n"))
    by_license = Window.partitionBy("license")
    listed = snapshot.select("license", "run_month").join(F.broadcast(months), "run_month").withColumn(
        "run", F.col("n") - F.row_number().over(by_license.orderBy("n")))
    stretches = listed.groupBy("license", "run").agg(
        F.min("run_month").alias("first_month"), F.max("run_month").alias("last_month"), F.min("n").alias("first_n"),
        F.max("n").alias("n"), F.max("last_n").alias("last_n"))
    in_order = by_license.orderBy("first_n")
    return stretches.select(
        "license",
        F.row_number().over(in_order).alias("stretch"),
        "first_month",
        "last_month",
        (F.col("n") - F.col("first_n") + 1).cast("int").alias("months"),
        (F.col("first_n") - F.lag("n").over(in_order) - 1).cast("int").alias("months_away"),
        F.when(F.col("n") == F.col("last_n"), F.lit("listed"))
        .when(F.lead("n").over(in_order).isNotNull(), F.lit("returned"))
        .otherwise(F.lit("left"))
        .alias("outcome"),
    )


def day_of(text: Column) -> Column:
    """The date written as dd/mm/yyyy, null for anything else."""
    trimmed = normalize_space(text)
    return F.when(trimmed.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_timestamp(trimmed, F.lit("dd/MM/yyyy"))).cast("date")


def certificate_status(profiles: DataFrame, run_date: date) -> DataFrame:
    """Whether each practitioner's practising certificate is valid, lapsed or upcoming on ``run_date``."""
    today = F.lit(run_date)
    dated = profiles.select("license", blank(F.col("name")).alias("name"), day_of(F.col("pc_start")).alias("starts_on"),
                            day_of(F.col("pc_end")).alias("ends_on"))
    status = (
        F.when(F.col("ends_on").isNull(), F.lit("unknown"))
        .when(F.col("ends_on") < today, F.lit("lapsed"))
        .when(F.col("starts_on") > today, F.lit("upcoming"))
        .otherwise(F.lit("valid"))
    )
    return dated.withColumns({"status": status, "days_left": F.date_diff("ends_on", today)})


def specialist_coverage(profiles: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Specialists per specialty and postal sector (first two digits of the postal code).

    ``profiles`` holds one row per license, so specialties are made distinct within the row.
    """
    dated = r"\([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\)\z"
    parts = F.transform(F.split(blank(F.col("specialist_entry")), r" \| "),
                        lambda p: F.upper(normalize_space(F.regexp_replace(normalize_space(p), dated, ""))))
    return profiles.select(
        F.explode(F.array_distinct(F.filter(parts, lambda p: p != ""))).alias("specialty"),
        F.substring(postal_code(F.col("address"), cfg), 1, 2).alias("postal_sector"),
    ).groupBy("specialty", "postal_sector").agg(F.count(F.lit(1)).alias("specialists"))


def practice_place_directory(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Every practice place with its practitioners, those who practise nowhere else, and its postal codes.

    A practitioner counts with the latest month whose page was captured and is no error page.
    """
    readable = fetches.where(F.col("html").isNotNull() & (detail.error_flag(F.col("html"), cfg) == "N")).select(
        F.col("ingest_seq").alias("chosen_seq"))
    groups = attempts.first_success(fetches, cfg).where(F.col("record_key").startswith("LIC::"))
    current = attempts.latest_group(groups.join(readable, "chosen_seq", "left_semi"))
    pages = read_chosen(
        fetches, materialize(current.select("run_month", F.col("chosen_seq").alias("ingest_seq"))), ["run_month", "ingest_seq"],
        lambda f: detail.with_label_values(detail.tokenized_pages(f, ["run_month", "ingest_seq"], cfg).select("run_month", "ingest_seq", "lines"), cfg))

    def values_of(field: str) -> Column:
        return F.filter("values", lambda v: v["f"] == field)

    paired = pages.select(
        "ingest_seq", values_of("department_name_of_practice_place").alias("names"),
        values_of("address_of_place_of_practice").alias("addresses"))
    places = F.transform("names", lambda v, i: F.struct(
        F.upper(normalize_space(v["v"])).alias("place"),
        postal_code(F.try_element_at("addresses", i + 1)["v"], cfg).alias("code")))
    # Repeated fetch rows and repeated places of one page count once.
    distinct = paired.select("ingest_seq", F.array_distinct(F.filter(places, lambda p: p["place"] != "")).alias("places")).dropDuplicates(
        ["ingest_seq"])
    rows = distinct.withColumn("names", F.col("places.place")).select(
        F.posexplode("places").alias("i", "p"), "names", F.size(F.array_distinct("names")).alias("n"))
    first = F.array_position("names", F.col("p.place")) == F.col("i") + 1
    return rows.select("p.place", "p.code", first.alias("first"), "n").groupBy("place").agg(
        F.count_if("first").alias("practitioners"),
        F.count_if(F.col("first") & (F.col("n") == 1)).alias("only_place"),
        F.count_distinct(F.when(F.col("code") != "", F.col("code"))).alias("postal_codes"))


def register_reconciliation(index_log: DataFrame, listed: DataFrame, fetches: DataFrame, done: DataFrame, profiles: DataFrame,
                            cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Every license seen anywhere, the stages that hold it, and the first that doesn't (``lost_at``)."""
    marks = ["indexed", "listed", "profiled", "tried", "succeeded", "other_license"]

    def marked(df: DataFrame, license_col: Column, **found: Column) -> DataFrame:
        return df.select(normalize_space(license_col).alias("license"), *[found.get(m, F.lit(False)).alias(m) for m in marks])

    yes = F.lit(True)
    of_key = F.substr("record_key", F.lit(len("LIC::") + 1))
    by_license = F.col("record_key").startswith("LIC::")
    succeeded = F.col("outcome") == "success"
    groups = attempts.first_success(fetches, cfg).where(by_license)
    chosen = materialize(groups.where("chosen_seq is not null").select(F.col("chosen_seq").alias("ingest_seq")))
    headers = read_chosen(fetches, chosen, ["ingest_seq"], lambda f: detail.detail_header(f, cfg)).withColumnRenamed("ingest_seq", "chosen_seq")
    shown = F.coalesce((F.col("detail_license") != "") & (F.col("detail_license") != normalize_space(of_key)), F.lit(False))
    rows = (
        marked(index_log, F.col("license"), indexed=yes)
        .unionByName(marked(listed, worklist.role(listed, worklist.bind_columns(listed.columns, cfg), "license"), listed=yes))
        .unionByName(marked(profiles, F.col("license"), profiled=yes))
        .unionByName(marked(done.where(by_license), of_key, tried=yes, succeeded=succeeded))
        .unionByName(marked(groups.join(headers, "chosen_seq", "left"), of_key, tried=yes, succeeded=succeeded, other_license=shown))
    )
    found = rows.where("license <> ''").groupBy("license").agg(*[F.max(m).alias(m) for m in marks])
    outcome = F.when(F.col("succeeded"), F.lit("success")).when(F.col("tried"), F.lit("failed")).otherwise(F.lit("none"))
    lost = (
        F.when(~F.col("indexed"), F.lit("index")).when(~F.col("listed"), F.lit("worklist"))
        .when(~F.col("succeeded"), F.lit("detail")).when(~F.col("profiled"), F.lit("profile")).otherwise(F.lit(""))
    )
    return found.select("license", "indexed", "listed", outcome.alias("detail_outcome"), "other_license", "profiled", lost.alias("lost_at"))
