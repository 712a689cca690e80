"""What the register's detail pages said month by month: profile states and versions.

A license has one state per month at most, so windows over a license stay short however
often its pages were captured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.config import DEFAULT, SiteConfig
from registrar.functions.text import blank
from registrar.operators import attempts, worklist
from registrar.operators.captures import read_chosen
from registrar.operators.snapshot import PROFILE_COMPARED, PROFILE_SOURCES
from registrar.sources.workspace import materialize

LICENSE_KEY = "LIC::"


def license_groups(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """``first_success`` groups of record keys that hold a license, with the license."""
    groups = attempts.first_success(fetches, cfg).where(F.col("record_key").startswith(LICENSE_KEY))
    return groups.withColumn("license", F.substr("record_key", F.lit(len(LICENSE_KEY) + 1)))


def month_details(fetches: DataFrame, groups: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Parsed pages of the succeeded ``groups`` (a stored table), by license and run_month.

    A success stored without a page has no row. ``page_problem`` tells why a page can't be read.
    """
    chosen = groups.where("chosen_seq is not null")
    pages = worklist.parsed_successes(fetches.where("html is not null"), chosen, cfg)
    return chosen.select("license", "run_month", "chosen_seq").join(pages, "chosen_seq")


def profile_states(details: DataFrame) -> DataFrame:
    """license, run_month and profile fields of the details that show a profile, not an error page."""
    shown = details.where((F.col("page_error_flag") == "N") & F.col("page_problem").isNull())
    return shown.select("license", "run_month", *[blank(F.col(source)).alias(field) for field, source in PROFILE_SOURCES.items()])


def differing(before: Column) -> Column:
    """Names of the compared fields whose value isn't that of the state ``before``, in column order."""
    names = F.array(*[F.when(F.col(c) != before[c], F.lit(c)) for c in PROFILE_COMPARED])
    return F.filter(names, lambda name: name.isNotNull())


def profile_history(stored: DataFrame, states: DataFrame) -> DataFrame:
    """Every version of each practitioner's profile with the months in which it held.

    The stored profile, dated by the month of its last change, comes first, then the
    ``states`` by month. A version opens only where a compared field differs from the
    state before, so repeated captures add none. ``valid_to`` is the month in which the next
    version opens, null for the last one.
    """
    first = stored.select("license", F.lit(0).alias("source"), F.date_format("last_changed", "yyyy-MM").alias("valid_from"),
                          *[blank(F.col(c)).alias(c) for c in PROFILE_COMPARED])
    later = states.select("license", F.lit(1).alias("source"), F.col("run_month").alias("valid_from"), *PROFILE_COMPARED)
    in_time = Window.partitionBy("license").orderBy("source", "valid_from")
    before = F.lag(F.struct(*PROFILE_COMPARED)).over(in_time)
    compared = first.unionByName(later).withColumn("before", before)
    changed = compared.withColumn("changed", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(differing(F.col("before"))))
    versions = changed.where(F.col("before").isNull() | (F.size("changed") > 0))
    return versions.select(
        "license",
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.array_join("changed", ",").alias("changed_fields"),
        *PROFILE_COMPARED,
    )
