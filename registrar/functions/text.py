"""Column -> Column text rules shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage codegen
on the executors. Patterns are written with Python's ``\\s`` and converted to a Java
pattern whose white space is Unicode white space plus U+001C..U+001F, which is what
the register's text treats as space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from registrar.config import DEFAULT, SiteConfig

# Body of a character class holding every white-space character the text may carry.
_WS_CLASS = r"\s\x{1c}-\x{1f}"


def java_pattern(pattern: str, dotall_lines: bool = False) -> str:
    """Convert a pattern written with Python's ``\\s`` to the Unicode-aware Java form.

    ``dotall_lines`` makes ``.`` stop only at ``\\n``, as Python's ``.`` does.
    """
    out: list[str] = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "s":
                out.append(_WS_CLASS if in_class else f"[{_WS_CLASS}]")
            else:
                out.append(ch + nxt)
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    flags = "(?Ud)" if dotall_lines else "(?U)"
    return flags + "".join(out)


def blank(c: Column) -> Column:
    """Null as ''."""
    return F.coalesce(c, F.lit(""))


def normalize_space(c: Column) -> Column:
    """Collapse every white-space run to one space and trim; null gives ''."""
    return F.trim(F.regexp_replace(blank(c), f"(?U)[{_WS_CLASS}]+", " "))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space only (inner text is untouched)."""
    return F.regexp_replace(c, f"(?U)^[{_WS_CLASS}]+|[{_WS_CLASS}]+$", "")


def rx_extract(c: Column, pattern: Column, group: int) -> Column:
    """``regexp_extract`` with a per-row pattern column."""
    return F.call_function("regexp_extract", c, pattern, F.lit(group))


def rx_like(c: Column, pattern: Column) -> Column:
    """``regexp_like`` with a per-row pattern column."""
    return F.call_function("regexp_like", c, pattern)


def before_first(c: Column, marker: Column) -> Column:
    """Text before the first occurrence of a per-row ``marker`` (all of it when absent)."""
    return F.call_function("substring_index", c, marker, F.lit(1))


def is_blank(c: Column) -> Column:
    """True for null or ''."""
    return c.isNull() | (c == "")


def first_match(c: Column, pattern: str, group: int = 0) -> Column:
    """First match of a Python-style pattern (group ``group``), '' when none; null stays null."""
    return F.regexp_extract(c, java_pattern(pattern), group)


def license_extract(*cols: Column, pattern: str | None = None, cfg: SiteConfig = DEFAULT) -> Column:
    """The first license found, trying the columns in order; '' when none holds one."""
    pat = java_pattern(pattern or cfg.strict_license)
    tries = [F.nullif(F.regexp_extract(c, pat, 0), F.lit("")) for c in cols]
    return F.coalesce(*tries, F.lit(""))


def _item_pattern_for(license_col: Column) -> Column:
    """Per-row pattern: an upper-case name run right before ``(LICENSE)``."""
    head = java_pattern(r"([A-Z][A-Z\s.'-]+)\s*\(")
    return F.concat(F.lit(head), license_col, F.lit(r"\)"))


def name_upper(text: Column, license_col: Column) -> Column:
    """Upper-case name run before ``(LICENSE)``, trimmed; '' when none.

    Guarded by ``contains`` so the per-row pattern only runs where it can match.
    """
    hit = rx_extract(text, _item_pattern_for(license_col), 1)
    return F.when(
        text.contains(F.concat(F.lit("("), license_col, F.lit(")"))), strip_space(hit)
    ).otherwise(F.lit(""))


def name_prefix(text: Column, license_col: Column) -> Column:
    """Text before the first ``(LICENSE)``, white space collapsed, spaces and commas stripped."""
    marker = F.concat(F.lit("("), license_col, F.lit(")"))
    before = before_first(text, marker)
    cleaned = normalize_space(before)
    return F.when(text.contains(marker), F.regexp_replace(cleaned, r"^[ ,]+|[ ,]+$", "")).otherwise(
        F.lit("")
    )


def lazy_name_before(text: Column, license_col: Column) -> Column:
    """Shortest non-empty run before ``\\s*(LICENSE)`` on one line, at the leftmost start.

    This is ``(.+?)\\s*\\(LICENSE\\)`` with ``.`` not crossing a line break; the result is
    white-space collapsed with spaces and commas stripped, '' without a match.
    """
    head = java_pattern(r"(.+?)\s*\(", dotall_lines=True)
    pat = F.concat(F.lit(head), license_col, F.lit(r"\)"))
    marker = F.concat(F.lit("("), license_col, F.lit(")"))
    raw = F.when(text.contains(marker), rx_extract(text, pat, 1))
    return F.regexp_replace(normalize_space(raw), r"^[ ,]+|[ ,]+$", "")


def has_lazy_name(text: Column, license_col: Column) -> Column:
    """Whether ``(.+?)\\s*\\(LICENSE\\)`` matches on one line of ``text``."""
    head = java_pattern(r"(.+?)\s*\(", dotall_lines=True)
    pat = F.concat(F.lit(head), license_col, F.lit(r"\)"))
    marker = F.concat(F.lit("("), license_col, F.lit(")"))
    return F.coalesce(text.contains(marker) & rx_like(text, pat), F.lit(False))


def resolve_url(href: Column, license_col: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """Absolute detail URL: root-relative links get the base URL; dead links are rebuilt."""
    h = blank(href)
    lic = blank(license_col)
    dead = (h == "") | (h == "#") | h.startswith("javascript")
    return (
        F.when(h.startswith("/"), F.concat(F.lit(cfg.base_url), h))
        .when(dead & (lic != ""), F.concat(F.lit(cfg.rebuilt_link_prefix), lic))
        .when(dead, F.lit(""))
        .otherwise(h)
    )


def postal_code(address: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """Six digits after the country word (any case, white space between); '' when none."""
    pat = "(?i)" + java_pattern(cfg.country_word + r"\s+(\d{6})")
    return F.regexp_extract(blank(address), pat, 1)


_SPECIALTY_DATE = java_pattern(r"^(.*?)\s*\((\d{2}/\d{2}/\d{4})\)$")


def split_specialty(c: Column) -> Column:
    """``struct(specialty, entry_date)``: a final ``(dd/mm/yyyy)`` split off the cleaned text."""
    cleaned = normalize_space(c)
    hit = cleaned.rlike(_SPECIALTY_DATE)
    return F.struct(
        F.when(hit, normalize_space(F.regexp_extract(cleaned, _SPECIALTY_DATE, 1)))
        .otherwise(cleaned)
        .alias("specialty"),
        F.when(hit, F.regexp_extract(cleaned, _SPECIALTY_DATE, 2))
        .otherwise(F.lit(""))
        .alias("entry_date"),
    )
