"""The detail job's work list: column binding, record keys, lookup fields, what is still
pending, and routing fetched pages to records or failures.

Scale: a work list repeats licenses and a done-key table only grows, so everything
here is an equi-join or a key aggregation. Anti and semi joins against done keys are
left to adaptive execution (broadcast when the key table is small at run time,
otherwise a sort-merge join with skewed partitions split).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.config import DEFAULT, POST_FIELDS, SiteConfig
from registrar.functions.text import blank, normalize_space
from registrar.operators.attempts import first_success, latest_group
from registrar.operators.captures import read_chosen
from registrar.operators.detail import parse_records, tokenized_pages
from registrar.sources.workspace import materialize

ROLES = ("license", "name", "query_letter", "hpe")
PARSED_COLUMNS = [
    "final_detail_url", "page_title", "page_error_flag", "raw_text_snapshot", "detail_name", "detail_license",
    "qualifications", "type_of_first_registration_date", "type_of_current_registration_date",
    "practising_certificate_start_date", "practising_certificate_end_date",
    "type_of_register_medical_professional", "specialty_entry_date_register_of_specialists",
    "entry_date_into_register_of_family_physicians", "primary_place_of_practice",
    "department_name_of_practice_place", "address_of_place_of_practice", "tel", "fax", "email",
    "practice_address_full", "practice_postal_code",
]
POST_COLUMNS = [c for _, c in POST_FIELDS]


class MissingLicenseColumn(ValueError):
    """The work list has no column that can be bound to the license role."""


def bind_columns(columns: list[str], cfg: SiteConfig = DEFAULT, required: tuple[str, ...] = ("license",)) -> dict[str, str | None]:
    """Role -> column name. A column matches an alias when its trimmed name equals the
    alias ignoring case; alias order decides, not column order."""
    by_name = {}
    for c in columns:
        by_name.setdefault(c.strip().lower(), c)
    bound: dict[str, str | None] = {}
    for role, aliases in cfg.aliases.items():
        bound[role] = next((by_name[a.lower()] for a in aliases if a.lower() in by_name), None)
    for role in required:
        if bound.get(role) is None:
            raise MissingLicenseColumn(f"no column can be bound to the {role} role")
    return bound


def role(df: DataFrame, bound: dict[str, str | None], name: str) -> Column:
    """The raw value of a bound role (null as ''); '' when the role is unbound."""
    col = bound.get(name)
    return blank(F.col(f"`{col}`")) if col else F.lit("")


def resolve_columns(worklist: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """row_index and the four roles' raw values."""
    bound = bind_columns(worklist.columns, cfg)
    return worklist.select("row_index", *[role(worklist, bound, r).alias(r) for r in ROLES])


def record_key(license_col: Column, row_index: Column) -> Column:
    """``LIC::<cleaned license>``, or ``ROW::<row_index>`` when the license is blank."""
    lic = normalize_space(license_col)
    return F.when(lic != "", F.concat(F.lit("LIC::"), lic)).otherwise(
        F.concat(F.lit("ROW::"), row_index.cast("string"))
    )


def with_record_key(worklist: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    bound = bind_columns(worklist.columns, cfg)
    return worklist.withColumn("record_key", record_key(role(worklist, bound, "license"), F.col("row_index")))


def stamp_run(worklist: DataFrame, run_ts: datetime) -> DataFrame:
    """Run month ('YYYY-MM') and whole-second seen-at, from one clock reading per run."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return worklist.select(
        "row_index",
        F.date_format(ts, "yyyy-MM").alias("run_month"),
        F.date_trunc("second", ts).cast("timestamp_ntz").alias("seen_at"),
    )


def detail_requests(worklist: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """row_index and the ten ``post_`` lookup fields."""
    bound = bind_columns(worklist.columns, cfg)
    return worklist.select("row_index", *request_columns(worklist, bound, cfg))


def request_columns(worklist: DataFrame, bound: dict[str, str | None], cfg: SiteConfig = DEFAULT) -> list[Column]:
    board = normalize_space(role(worklist, bound, "hpe"))
    lic = normalize_space(role(worklist, bound, "license"))
    letter = normalize_space(role(worklist, bound, "query_letter"))
    name = normalize_space(role(worklist, bound, "name"))
    search = F.lower(F.when(letter != "", letter).otherwise(F.substring(name, 1, 1)))
    values = {
        "post_hpe": F.when(board != "", board).otherwise(F.lit(cfg.default_board)),
        "post_regNo": lic,
        "post_psearchParamVO_language": F.lit("eng"),
        "post_psearchParamVO_searchBy": F.lit("N"),
        "post_psearchParamVO_name": search,
        "post_psearchParamVO_pracPlaceName": F.lit(""),
        "post_psearchParamVO_rbtnRegister": F.lit("all"),
        "post_g_recaptcha_response": F.lit(""),
        "post_psearchParamVO_regNo": F.lit(""),
        "post_selectType": F.lit("all"),
    }
    return [values[c].alias(c) for c in POST_COLUMNS]


def pending_records(worklist: DataFrame, done: DataFrame, retry_failed: bool = False, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Work-list rows still to fetch: key not done (or done as failed when retrying), and
    only the first row (smallest row_index) of a key repeated within the list.

    Returns row_index, record_key and ``retry`` (key was done as failed).
    """
    keyed = with_record_key(worklist, cfg).select("row_index", "record_key")
    done_keys = done.select("record_key", "outcome")
    skip = done_keys if not retry_failed else done_keys.where(F.col("outcome") == "success")
    open_rows = keyed.join(skip.select("record_key"), "record_key", "left_anti")
    first = open_rows.groupBy("record_key").agg(F.min("row_index").alias("row_index"))
    failed = done_keys.where(F.col("outcome") == "failed").select("record_key").distinct().withColumn("retry", F.lit(True))
    return first.join(failed, "record_key", "left").select(
        "row_index", "record_key", F.coalesce(F.col("retry"), F.lit(False)).alias("retry")
    )


def routed(worklist: DataFrame, fetches: DataFrame, done: DataFrame, retry_failed: bool = False,
           cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Pending work-list rows with the outcome of their latest-month fetch group.

    Rows without any fetch are left out: they are neither successes nor failures.
    """
    pending = pending_records(worklist, done, retry_failed, cfg)
    groups = latest_group(first_success(fetches, cfg))
    return pending.join(groups, "record_key", "inner")


def parsed_pages(fetches: DataFrame, cfg: SiteConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed records of every HTTP 200 attempt, keyed by ingest_seq.

    A 200 response succeeds whatever its body, so one stored without a body is parsed as
    an empty page. ``keep`` may name ``problem``, which tells why a page can't be read.
    """
    ok = fetches.where(F.col("http_status") == 200).withColumn("html", F.coalesce(F.col("html"), F.lit("")))
    own = [c for c in keep if c != "problem"]
    drop = () if "problem" in keep else ("problem",)
    return parse_records(tokenized_pages(ok, ["ingest_seq", "url", *own], cfg), cfg, drop).dropDuplicates(["ingest_seq"])


def parsed_successes(fetches: DataFrame, chosen: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Parsed records of the ``chosen`` attempts (a stored table with run_month and
    chosen_seq), keyed by chosen_seq, with ``page_problem``: why a page can't be read.

    Pages are chosen before they are parsed, so a run's cost follows its own records.
    """
    wanted = chosen.select("run_month", F.col("chosen_seq").alias("ingest_seq"))
    pages = read_chosen(fetches, wanted, ["run_month", "ingest_seq"], lambda f: parsed_pages(f, cfg, ("run_month", "problem")))
    return pages.drop("run_month").withColumnsRenamed({"ingest_seq": "chosen_seq", "problem": "page_problem"})


def detail_enrich(worklist: DataFrame, fetches: DataFrame, done: DataFrame, retry_failed: bool = False,
                  cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The detail record of each pending row whose latest fetch group succeeded:
    work-list columns (null as ''), run stamps, lookup fields and the parsed page.
    Rows whose page can't be read have no record; ``parsed_rows`` tells why."""
    return parsed_rows(worklist, fetches, done, retry_failed, cfg).where("page_problem is null").drop("page_problem")


def parsed_rows(worklist: DataFrame, fetches: DataFrame, done: DataFrame, retry_failed: bool = False,
                cfg: SiteConfig = DEFAULT) -> DataFrame:
    """``detail_enrich`` rows, those of unreadable pages included, with ``page_problem``."""
    bound = bind_columns(worklist.columns, cfg)
    outcomes = materialize(routed(worklist, fetches, done, retry_failed, cfg).where(F.col("outcome") == "success").select(
        "row_index", "run_month", "chosen_seq"))
    rows = worklist.join(outcomes.withColumnRenamed("run_month", "__month"), "row_index", "inner")
    records = parsed_successes(fetches, outcomes, cfg)
    joined = rows.join(records, "chosen_seq", "inner")
    later = set(["scrape_status", "detail_post_url"] + POST_COLUMNS + PARSED_COLUMNS)
    own = []
    for c in worklist.columns:
        if c == "row_index":
            own.append(F.col("row_index"))
        elif c == "run_month":
            own.append(F.col("__month").alias("run_month"))
        elif c not in later:
            own.append(blank(F.col(f"`{c}`").cast("string")).alias(c))
    if "run_month" not in worklist.columns:
        own.append(F.col("__month").alias("run_month"))
    return joined.select(
        *own,
        F.lit("success").alias("scrape_status"),
        F.lit(cfg.detail_post_url).alias("detail_post_url"),
        *request_columns(joined, bound, cfg),
        *[F.col(c) for c in PARSED_COLUMNS],
        "page_problem",
    )


def detail_failures(worklist: DataFrame, fetches: DataFrame, done: DataFrame, retry_failed: bool = False,
                    cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Dead-letter rows: pending rows whose latest fetch group failed on every attempt."""
    bound = bind_columns(worklist.columns, cfg)
    failed = routed(worklist, fetches, done, retry_failed, cfg).where(F.col("outcome") == "failed")
    rows = worklist.join(failed.select("row_index", "error"), "row_index", "inner")
    return rows.select(
        "row_index",
        normalize_space(role(rows, bound, "license")).alias("license"),
        normalize_space(role(rows, bound, "name")).alias("name"),
        "error",
    )


def run_counters(done: DataFrame, successes: DataFrame, failures: DataFrame) -> DataFrame:
    """This run's processed, success and failed counts added to the earlier totals."""
    earlier = done.agg(
        F.count(F.lit(1)).alias("p0"),
        F.count_if(F.col("outcome") == "success").alias("s0"),
        F.count_if(F.col("outcome") == "failed").alias("f0"),
    )
    now = (
        successes.select("row_index", F.lit(1).alias("s"), F.lit(0).alias("f"))
        .unionByName(failures.select("row_index", F.lit(0).alias("s"), F.lit(1).alias("f")))
        .agg(
            F.coalesce(F.sum("s"), F.lit(0)).alias("s1"),
            F.coalesce(F.sum("f"), F.lit(0)).alias("f1"),
            F.coalesce(F.max("row_index"), F.lit(-1)).alias("last_index"),
        )
    )
    both = earlier.unionByName(now, allowMissingColumns=True)
    totals = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("p0", "s0", "f0", "s1", "f1")],
                      F.max("last_index").alias("last_index"))
    return totals.select(
        (F.col("s1") + F.col("f1")).cast("long").alias("processed_this_run"),
        (F.col("p0") + F.col("s1") + F.col("f1")).cast("long").alias("total_processed"),
        (F.col("s0") + F.col("s1")).cast("long").alias("total_success"),
        (F.col("f0") + F.col("f1")).cast("long").alias("total_failed"),
        F.coalesce(F.col("last_index"), F.lit(-1)).cast("long").alias("last_index"),
    )
