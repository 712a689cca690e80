"""Monthly index snapshots and stored profiles: upserts, month-over-month change, ledger.

An upsert treats the stored rows and the new sightings as writes ordered by sequence
(``last_seq`` for stored rows, ``ingest_seq`` for sightings): per key it keeps the
first-seen time and lets the latest write set everything else. It is a single
aggregation by key over the union, partially aggregated before the shuffle, so a
listing that appears in a large share of the sightings does not hold up one task.
Replaying the same sightings yields the same rows, because the latest write wins and
``first_seen`` comes from the stored row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions.text import blank, is_blank, normalize_space

SNAPSHOT_KEY = ["run_month", "license"]
SOURCE_KEY = ["run_month", "license", "query_letter", "detail_url"]
SNAPSHOT_COLUMNS = ["run_month", "license", "name", "detail_url", "first_seen", "last_seen", "last_seq"]
SOURCE_COLUMNS = ["run_month", "license", "query_letter", "detail_url", "name", "first_seen", "last_seen", "last_seq"]


def sightings_from_log(log: DataFrame, seq: str = "ingest_seq") -> DataFrame:
    """Index-log rows with a non-blank license as sightings: keys, payload, seen_at, seq."""
    return log.where(~is_blank(F.col("license"))).select(
        "run_month",
        "license",
        F.col("name"),
        F.col("detail_url"),
        *([F.col("query_letter")] if "query_letter" in log.columns else []),
        "seen_at",
        F.col(seq).alias("seq"),
    )


def upsert(stored: DataFrame | None, sightings: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Upsert ``sightings`` (keys, payload, seen_at, seq and optionally pos) into
    ``stored`` (keys, payload, first_seen, last_seen, last_seq).

    Writes are ordered by (seq, pos): items of one fetched page share its sequence and
    are ordered by their position on the page.

    Per key: first_seen is the stored one if the key was stored, else the seen_at of
    its earliest sighting; the write with the largest sequence sets the payload (null
    as ''), last_seen and last_seq. Stored keys without sightings stay as they were.
    """
    key_cols = [blank(F.col(k)).alias(k) if k in ("query_letter", "detail_url") else F.col(k) for k in keys]
    pos = F.col("pos").cast("long") if "pos" in sightings.columns else F.lit(0).cast("long")
    new = sightings.select(
        *key_cols,
        *[blank(F.col(p)).alias(p) for p in payload],
        F.lit(None).cast("timestamp_ntz").alias("stored_first"),
        F.col("seen_at").alias("ts"),
        F.col("seq"),
        pos.alias("pos"),
    )
    writes = new
    if stored is not None:
        old = stored.select(
            *[F.col(k) for k in keys],
            *[F.col(p) for p in payload],
            F.col("first_seen").alias("stored_first"),
            F.col("last_seen").alias("ts"),
            F.col("last_seq").alias("seq"),
            F.lit(-1).cast("long").alias("pos"),
        )
        writes = old.unionByName(new)
    latest = F.struct(*[F.col(p) for p in payload], F.col("ts"), F.col("seq"))
    order = F.struct(F.col("seq"), F.col("pos"))
    grouped = writes.groupBy(*keys).agg(
        F.max("stored_first").alias("stored_first"),
        F.min_by("ts", F.when(F.col("stored_first").isNull(), order)).alias("first_sighting"),
        F.max_by(latest, order).alias("w"),
    )
    return grouped.select(
        *keys,
        *[blank(F.col("w")[p]).alias(p) for p in payload],
        F.coalesce(F.col("stored_first"), F.col("first_sighting")).alias("first_seen"),
        F.col("w.ts").alias("last_seen"),
        F.col("w.seq").alias("last_seq"),
    )


def snapshot_upsert(stored: DataFrame | None, sightings: DataFrame) -> DataFrame:
    """Upsert sightings into the month-and-license snapshot."""
    out = upsert(stored, sightings, SNAPSHOT_KEY, ["name", "detail_url"])
    return out.select(*SNAPSHOT_COLUMNS)


def snapshot_upsert_by_source(stored: DataFrame | None, sightings: DataFrame) -> DataFrame:
    """Upsert sightings into the per-source snapshot (month, license, letter, URL)."""
    out = upsert(stored, sightings, SOURCE_KEY, ["name"])
    return out.select(*SOURCE_COLUMNS)


def snapshot_month_diff(snapshot: DataFrame) -> DataFrame:
    """Per month: licenses added, dropped and kept against the previous month present.

    Each month's licenses are also shifted to the following month present; one
    aggregation by (month, license) then tells which side each license was on.
    """
    months = snapshot.select("run_month").distinct()
    # One row per month present: ordering the months in a single window is cheap.
    chain = months.select(
        "run_month", F.lead("run_month").over(Window.orderBy("run_month")).alias("next_month")
    )
    current = snapshot.select("run_month", "license", F.lit(1).alias("is_now"), F.lit(0).alias("was"))
    shifted = (
        snapshot.select("run_month", "license")
        .join(chain, "run_month")
        .where(F.col("next_month").isNotNull())
        .select(F.col("next_month").alias("run_month"), "license", F.lit(0).alias("is_now"), F.lit(1).alias("was"))
    )
    flags = current.unionByName(shifted).groupBy("run_month", "license").agg(
        F.max("is_now").alias("is_now"), F.max("was").alias("was")
    )
    counts = flags.groupBy("run_month").agg(
        F.count_if((F.col("is_now") == 1) & (F.col("was") == 0)).cast("long").alias("added"),
        F.count_if((F.col("is_now") == 0) & (F.col("was") == 1)).cast("long").alias("dropped"),
        F.count_if((F.col("is_now") == 1) & (F.col("was") == 1)).cast("long").alias("kept"),
    )
    prev = months.select("run_month", F.lag("run_month").over(Window.orderBy("run_month")).alias("previous_month"))
    return prev.join(counts, "run_month").select("run_month", "previous_month", "added", "dropped", "kept")


PROFILE_FIELDS = [
    "name", "detail_url", "qualifications", "first_registration", "current_registration", "pc_start", "pc_end",
    "type_of_register", "specialist_entry", "family_physician_entry", "department_or_place_name", "address", "tel",
]
PROFILE_COMPARED = [f for f in PROFILE_FIELDS if f != "detail_url"]
PROFILE_COLUMNS = ["license"] + PROFILE_FIELDS + ["map_url", "first_seen", "last_seen", "last_changed"]

# Detail record field feeding each stored profile field.
PROFILE_SOURCES = {
    "name": "detail_name",
    "detail_url": "final_detail_url",
    "qualifications": "qualifications",
    "first_registration": "type_of_first_registration_date",
    "current_registration": "type_of_current_registration_date",
    "pc_start": "practising_certificate_start_date",
    "pc_end": "practising_certificate_end_date",
    "type_of_register": "type_of_register_medical_professional",
    "specialist_entry": "specialty_entry_date_register_of_specialists",
    "family_physician_entry": "entry_date_into_register_of_family_physicians",
    "department_or_place_name": "department_name_of_practice_place",
    "address": "address_of_place_of_practice",
    "tel": "tel",
}


def profile_batch(records: DataFrame, license_col: str) -> DataFrame:
    """One profile row per cleaned license of this run's detail records (smallest row_index)."""
    lic = normalize_space(F.col(f"`{license_col}`"))
    keyed = records.where(lic != "").withColumn("__lic", lic)
    packed = F.struct(F.col("row_index"), *[F.col(src).alias(dst) for dst, src in PROFILE_SOURCES.items()])
    first = keyed.groupBy("__lic").agg(F.min(packed).alias("p"))
    return first.select(F.col("__lic").alias("license"), *[F.col("p")[f].alias(f) for f in PROFILE_FIELDS])


def profile_changes(stored: DataFrame, batch: DataFrame, run_ts: datetime) -> DataFrame:
    """Merge a batch of profiles into the stored ones, keeping first_seen and moving
    last_changed only when a compared field differs (null compared as '')."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    s = stored.select("license", *[F.col(c).alias("s_" + c) for c in PROFILE_COLUMNS if c != "license"])
    b = batch.select("license", F.lit(True).alias("in_batch"), *[F.col(c).alias("b_" + c) for c in PROFILE_FIELDS])
    j = s.withColumn("in_store", F.lit(True)).join(b, "license", "full_outer")
    in_batch = F.coalesce(F.col("in_batch"), F.lit(False))
    in_store = F.coalesce(F.col("in_store"), F.lit(False))
    differs = F.lit(False)
    for c in PROFILE_COMPARED:
        differs = differs | (blank(F.col("s_" + c)) != blank(F.col("b_" + c)))
    change = (
        F.when(~in_store, F.lit("new"))
        .when(~in_batch, F.lit("absent"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    fields = [F.when(in_batch, F.col("b_" + c)).otherwise(F.col("s_" + c)).alias(c) for c in PROFILE_FIELDS]
    return j.select(
        "license",
        *fields,
        F.when(in_store, F.col("s_map_url")).otherwise(F.lit("")).alias("map_url"),
        F.when(in_store, F.col("s_first_seen")).otherwise(ts).alias("first_seen"),
        F.when(in_batch, ts).otherwise(F.col("s_last_seen")).alias("last_seen"),
        F.when(change.isin("new", "changed"), ts).otherwise(F.col("s_last_changed")).alias("last_changed"),
        change.alias("change"),
    )


def run_ledger(snapshot: DataFrame, changes: DataFrame | None) -> DataFrame:
    """One row per snapshot month: start, finish, licenses, new licenses, profiles changed."""
    per_month = snapshot.groupBy("run_month").agg(
        F.min("first_seen").alias("started_at"),
        F.max("last_seen").alias("finished_at"),
        F.count_distinct("license").cast("long").alias("total_indexed"),
    )
    first_month = snapshot.groupBy("license").agg(F.min("run_month").alias("run_month"))
    new = first_month.groupBy("run_month").agg(F.count(F.lit(1)).cast("long").alias("new_licenses"))
    out = per_month.join(new, "run_month", "left")
    if changes is not None:
        upd = (
            changes.where(F.col("change").isin("new", "changed"))
            .groupBy(F.date_format("last_changed", "yyyy-MM").alias("run_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("updated_profiles"))
        )
        out = out.join(upd, "run_month", "left")
    else:
        out = out.withColumn("updated_profiles", F.lit(0).cast("long"))
    return out.select(
        "run_month",
        "started_at",
        "finished_at",
        F.lit("").alias("note"),
        "total_indexed",
        F.coalesce(F.col("new_licenses"), F.lit(0)).cast("long").alias("new_licenses"),
        F.coalesce(F.col("updated_profiles"), F.lit(0)).cast("long").alias("updated_profiles"),
    )
