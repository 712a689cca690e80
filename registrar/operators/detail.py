"""Extraction jobs over captured detail pages: lines, header, labelled fields, record.

Input is a fetch table with ``ingest_seq``, ``url`` and ``html``. Pages are tokenized
once (a narrow Arrow stage), then every field is an array expression over the page's
``lines``; nothing here shuffles except the final de-duplication of stored copies
(rows with the same ``ingest_seq`` are identical, so any copy may stand for it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.config import DEFAULT, SiteConfig
from registrar.functions.html import tokenize_html
from registrar.functions.page import lines_of, title_text
from registrar.functions.text import (
    java_pattern,
    normalize_space,
    postal_code,
    split_specialty,
)

EXPORT_SLOTS_SPECIALTY = 5
EXPORT_SLOTS_AFFILIATION = 7


def error_flag(html: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """'Y' when the lower-cased raw HTML holds one of the error phrases, else 'N'."""
    low = F.lower(html)
    hit = F.lit(False)
    for phrase in cfg.error_phrases:
        hit = hit | low.contains(phrase)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))


def tokenized_pages(fetches: DataFrame, keep: list[str] | None = None, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Fetches with HTML, tokenized: ``keep`` columns plus ``error_flag``, ``nodes``,
    ``title_start``, ``title_len``, ``problem`` and ``lines``. Stored copies are not yet removed."""
    keep = keep or ["ingest_seq", "url"]
    src = fetches.where(F.col("html").isNotNull()).select(
        *keep, error_flag(F.col("html"), cfg).alias("error_flag"), "html"
    )
    parsed = tokenize_html(src, "html", keep + ["error_flag"])
    return parsed.select(
        *keep, "error_flag", "nodes", "title_start", "title_len", "problem", lines_of(F.col("nodes")).alias("lines")
    )


def distinct_pages(df: DataFrame) -> DataFrame:
    """One row per ``ingest_seq``; copies are identical, so any one is kept."""
    return df.dropDuplicates(["ingest_seq"])


def header(lines: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """``struct(name, license)`` from the first bracketed line among the first lines."""
    pat = java_pattern(r"^(.*?)\s*\(([A-Za-z0-9]+)\)$")
    first = F.try_element_at(F.filter(F.slice(lines, 1, cfg.header_lines), lambda x: x.rlike(pat)), F.lit(1))
    return F.struct(
        normalize_space(F.regexp_extract(F.coalesce(first, F.lit("")), pat, 1)).alias("name"),
        F.coalesce(F.regexp_extract(first, pat, 2), F.lit("")).alias("license"),
    )


def label_marks(lines: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """Positions of label lines: array of ``struct(i, f)`` (0-based line, field name).

    Stop lines are marks with an empty field name: they end the value before them and
    fill no field."""
    pairs = list(cfg.labels) + [(line, "") for line in cfg.stop_lines if line not in dict(cfg.labels)]
    label_map = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    marked = F.transform(lines, lambda x, i: F.struct(i.alias("i"), F.try_element_at(label_map, x).alias("f")))
    return F.filter(marked, lambda m: m["f"].isNotNull())


def label_values(lines: Column, marks: Column) -> Column:
    """Every label occurrence with its value: the lines up to the next label, joined by ' | '."""

    def value(m: Column, j: Column) -> Column:
        nxt = F.coalesce(F.try_element_at(marks, j + 2)["i"], F.size(lines))
        seg = F.slice(lines, m["i"] + 2, nxt - m["i"] - 1)
        return F.struct(m["f"].alias("f"), F.array_join(seg, " | ").alias("v"))

    return F.transform(marks, value)


def field_value(values: Column, field: str) -> Column:
    """The value of the last occurrence of ``field`` ('' when absent): a repeat overwrites."""
    last = F.try_element_at(F.filter(values, lambda v: v["f"] == field), F.lit(-1))
    return F.coalesce(last["v"], F.lit(""))


def nth_value(values: Column, field: str, n: int) -> Column:
    """The value of the n-th occurrence (1-based) of ``field``, '' when missing."""
    hit = F.try_element_at(F.filter(values, lambda v: v["f"] == field), F.lit(n))
    return F.coalesce(hit["v"], F.lit(""))


def with_label_values(df: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Add ``values`` (all label occurrences with values) from ``lines``."""
    marked = df.withColumn("marks", label_marks(F.col("lines"), cfg))
    return marked.withColumn("values", label_values(F.col("lines"), F.col("marks"))).drop("marks")


def detail_field_columns(cfg: SiteConfig = DEFAULT) -> list[Column]:
    fields = list(dict.fromkeys(f for _, f in cfg.labels))
    return [field_value(F.col("values"), f).alias(f) for f in fields]


def page_text_lines(fetches: DataFrame) -> DataFrame:
    """One row per line of each distinct page: ingest_seq, pos, line."""
    pages = distinct_pages(tokenized_pages(fetches, ["ingest_seq"]).select("ingest_seq", "lines"))
    return pages.select("ingest_seq", F.posexplode("lines").alias("pos", "line"))


def page_summary(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Per page: final URL, title and the first lines joined by ' | '."""
    pages = tokenized_pages(fetches, ["ingest_seq", "url"], cfg)
    out = pages.select(
        "ingest_seq",
        F.col("url").alias("final_detail_url"),
        title_text(F.col("nodes"), F.col("title_start"), F.col("title_len")).alias("page_title"),
        F.array_join(F.slice("lines", 1, cfg.snapshot_lines), " | ").alias("raw_text_snapshot"),
    )
    return distinct_pages(out)


def error_page_flag(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Per page with HTML: 'Y' when the raw HTML carries an error phrase."""
    out = fetches.where(F.col("html").isNotNull()).select(
        "ingest_seq", error_flag(F.col("html"), cfg).alias("page_error_flag")
    )
    return distinct_pages(out)


def detail_header(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    pages = tokenized_pages(fetches, ["ingest_seq"], cfg)
    h = header(F.col("lines"), cfg)
    return distinct_pages(pages.select("ingest_seq", h["name"].alias("detail_name"), h["license"].alias("detail_license")))


def detail_fields(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """The fourteen labelled fields of each page."""
    pages = with_label_values(tokenized_pages(fetches, ["ingest_seq"], cfg).select("ingest_seq", "lines"), cfg)
    return distinct_pages(pages.select("ingest_seq", *detail_field_columns(cfg)))


def parse_records(pages: DataFrame, cfg: SiteConfig = DEFAULT, drop: tuple[str, ...] = ("problem",)) -> DataFrame:
    """The 22-field record from tokenized pages (``tokenized_pages`` output), all text.

    Other columns of the pages are kept, except those in ``drop``."""
    valued = with_label_values(pages, cfg)
    h = header(F.col("lines"), cfg)
    addr = field_value(F.col("values"), "address_of_place_of_practice")
    return valued.select(
        *[c for c in pages.columns if c not in ("error_flag", "nodes", "title_start", "title_len", "lines", "url", *drop)],
        F.coalesce(F.col("url"), F.lit("")).alias("final_detail_url"),
        title_text(F.col("nodes"), F.col("title_start"), F.col("title_len")).alias("page_title"),
        F.col("error_flag").alias("page_error_flag"),
        F.array_join(F.slice("lines", 1, cfg.snapshot_lines), " | ").alias("raw_text_snapshot"),
        h["name"].alias("detail_name"),
        h["license"].alias("detail_license"),
        *detail_field_columns(cfg),
        addr.alias("practice_address_full"),
        postal_code(addr, cfg).alias("practice_postal_code"),
    )


def detail_parse(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Each distinct captured page as the 22-field practitioner record."""
    return distinct_pages(parse_records(tokenized_pages(fetches, ["ingest_seq", "url"], cfg), cfg))


def affiliation_slots(fetches: DataFrame, cfg: SiteConfig = DEFAULT, slots: int = EXPORT_SLOTS_AFFILIATION) -> DataFrame:
    """Practice name and address slots 1..n from repeated labels, in page order."""
    pages = with_label_values(tokenized_pages(fetches, ["ingest_seq"], cfg).select("ingest_seq", "lines"), cfg)
    cols = []
    for i in range(1, slots + 1):
        cols.append(nth_value(F.col("values"), "department_name_of_practice_place", i).alias(f"ParentHCO_Name_{i}"))
        cols.append(nth_value(F.col("values"), "address_of_place_of_practice", i).alias(f"ParentHCO_Address_{i}"))
    return distinct_pages(pages.select("ingest_seq", *cols))


def specialty_parts(value: Column) -> Column:
    """The parts of a multi-valued specialty: split on ' | ', cleaned, empty ones dropped."""
    parts = F.transform(F.split(F.coalesce(value, F.lit("")), r" \| "), lambda p: normalize_space(p))
    return F.filter(parts, lambda p: p != "")


def specialty_slots(fetches: DataFrame, cfg: SiteConfig = DEFAULT, slots: int = EXPORT_SLOTS_SPECIALTY) -> DataFrame:
    """Specialty and entry-date slots 1..n from the specialty field of each page."""
    fields = detail_fields(fetches, cfg)
    parts = fields.select(
        "ingest_seq", specialty_parts(F.col("specialty_entry_date_register_of_specialists")).alias("parts")
    )
    cols = []
    for i in range(1, slots + 1):
        part = F.try_element_at(F.col("parts"), F.lit(i))
        split = split_specialty(part)
        cols.append(F.when(part.isNull(), F.lit("")).otherwise(split["specialty"]).alias(f"Specialty_{i}"))
        cols.append(F.when(part.isNull(), F.lit("")).otherwise(split["entry_date"]).alias(f"Specialty_Entry_Date_{i}"))
    return parts.select("ingest_seq", *cols)


# Export columns filled from record fields, in export order; None marks an always-blank slot.
def _export_plan() -> list[tuple[str, str | None]]:
    plan: list[tuple[str, str | None]] = [
        ("Full_name", "__name"),
        ("Reg_number", "__license"),
        ("Specialty", "__specialty"),
        ("Specialty_Entry_Date", "__specialty_date"),
    ]
    plan += [(f"Specialty_{i}", None) for i in range(2, EXPORT_SLOTS_SPECIALTY + 1)]
    plan += [
        ("Entry_date_family_physician_register", "entry_date_into_register_of_family_physicians"),
        ("MedicalDegrees", "qualifications"),
        ("Practicing_cert_start_date", "practising_certificate_start_date"),
        ("Practicing_cert_end_date", "practising_certificate_end_date"),
        ("ParentHCO_Name", "department_name_of_practice_place"),
        ("ParentHCO_Address", "address_of_place_of_practice"),
    ]
    for i in range(2, EXPORT_SLOTS_AFFILIATION + 1):
        plan += [(f"ParentHCO_Name_{i}", None), (f"ParentHCO_Address_{i}", None)]
    plan += [
        ("Primary_place_of_practice", "primary_place_of_practice"),
        ("Postal_Code", "practice_postal_code"),
        ("Tel", "tel"),
        ("Email", "email"),
        ("Fax", "fax"),
        ("Type_of_first_registration_date", "type_of_first_registration_date"),
        ("Type_of_current_registration_date", "type_of_current_registration_date"),
        ("Type_of_register_medical_professional", "type_of_register_medical_professional"),
        ("details", "raw_text_snapshot"),
        ("final_detail_url", "final_detail_url"),
        ("page_error_flag", "page_error_flag"),
    ]
    return plan


EXPORT_PLAN = _export_plan()
EXPORT_COLUMNS = [name for name, _ in EXPORT_PLAN]


def flat_export(records: DataFrame, name: Column, license_col: Column) -> DataFrame:
    """The 37-column export of detail records, every value cleaned, in the fixed order.

    ``name`` and ``license_col`` give Full_name and Reg_number (the work list's own
    values). A record lacking a source field gets '' there.
    """
    spec = split_specialty(
        F.col("specialty_entry_date_register_of_specialists")
        if "specialty_entry_date_register_of_specialists" in records.columns
        else F.lit("")
    )
    prepared = records.select(
        "*",
        name.alias("__name"),
        license_col.alias("__license"),
        spec["specialty"].alias("__specialty"),
        spec["entry_date"].alias("__specialty_date"),
    )
    cols = []
    for out, src in EXPORT_PLAN:
        if src is None or src not in prepared.columns:
            cols.append(F.lit("").alias(out))
        else:
            cols.append(normalize_space(F.col(src)).alias(out))
    return prepared.select(*cols)
