"""Spark expressions over a tokenized page (``nodes``, ``title_*``, ``links``).

These turn the token arrays of ``registrar.functions.html`` into lines, link texts,
licenses and names. They are higher-order array functions evaluated in the JVM, one
page at a time, so no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from registrar.config import DEFAULT, SiteConfig
from registrar.functions.text import (
    before_first,
    has_lazy_name,
    java_pattern,
    lazy_name_before,
    name_upper,
    normalize_space,
    strip_space,
)


def node_range(nodes: Column, start: Column, length: Column) -> Column:
    """The text nodes ``[start, start + length)`` of a page (0-based start)."""
    return F.when(length > 0, F.slice(nodes, start + 1, length)).otherwise(
        F.array().cast("array<string>")
    )


def lines_of(nodes: Column) -> Column:
    """Normalized, non-empty text nodes in order: the page's lines."""
    return F.filter(F.transform(nodes, lambda x: normalize_space(x)), lambda x: x != "")


def stripped_join(nodes: Column, sep: str) -> Column:
    """Nodes stripped of surrounding white space, empty ones dropped, joined by ``sep``."""
    return F.array_join(F.filter(F.transform(nodes, lambda x: strip_space(x)), lambda x: x != ""), sep)


def page_text(nodes: Column) -> Column:
    """The page's lines joined by newlines."""
    return F.array_join(lines_of(nodes), "\n")


def title_text(nodes: Column, title_start: Column, title_len: Column) -> Column:
    """Text of the first title element joined by one space and normalized; '' without one."""
    joined = F.array_join(node_range(nodes, title_start, title_len), " ")
    return F.when(title_start.isNull(), F.lit("")).otherwise(normalize_space(joined))


def link_nodes(nodes: Column, link: Column) -> Column:
    return node_range(nodes, link["node_start"], link["node_len"])


def link_text_concat(nodes: Column, link: Column) -> Column:
    """Descendant text of a link, concatenated then normalized."""
    return normalize_space(F.array_join(link_nodes(nodes, link), ""))


def link_text_stripped(nodes: Column, link: Column) -> Column:
    """Descendant text nodes of a link, each trimmed, joined by one space."""
    return stripped_join(link_nodes(nodes, link), " ")


def link_text_lines(nodes: Column, link: Column) -> Column:
    """Descendant lines of a link joined by one space."""
    return F.array_join(lines_of(link_nodes(nodes, link)), " ")


def attr(link: Column, name: str) -> Column:
    """An attribute trimmed of white space, '' when absent."""
    return strip_space(F.coalesce(link[name], F.lit("")))


def ancestor_text(nodes: Column, ancestor: Column) -> Column:
    """An ancestor's text nodes, each trimmed, non-empty ones joined by one space."""
    return stripped_join(node_range(nodes, ancestor["node_start"], ancestor["node_len"]), " ")


def anchored_item(nodes: Column, link: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """``struct(license, name)`` for one link by the anchored rules; license null when none.

    License: first loose license in href, else onclick, else the first bracketed one in
    the nearest of the link's closest ancestors that has one. Name: in the nearest
    ancestor (from that one outwards) where ``(.+?)\\s*\\(LICENSE\\)`` matches on one line.
    Ancestor texts are only built until the name is found.
    """
    loose = java_pattern(cfg.loose_license)
    bracketed = java_pattern(r"\((" + cfg.loose_license + r")\)")
    from_attrs = F.coalesce(
        F.nullif(F.regexp_extract(attr(link, "href"), loose, 0), F.lit("")),
        F.nullif(F.regexp_extract(attr(link, "onclick"), loose, 0), F.lit("")),
    )
    init = F.struct(from_attrs.alias("license"), F.lit(None).cast("string").alias("name"))

    def step(acc: Column, ancestor: Column) -> Column:
        def with_text(t: Column) -> Column:
            lic = F.coalesce(acc["license"], F.nullif(F.regexp_extract(t, bracketed, 1), F.lit("")))
            found = lic.isNotNull() & has_lazy_name(t, lic)
            return F.struct(
                lic.alias("license"),
                F.when(found, lazy_name_before(t, lic)).alias("name"),
            )

        computed = F.element_at(F.transform(F.array(ancestor_text(nodes, ancestor)), with_text), 1)
        return F.when(acc["name"].isNotNull(), acc).otherwise(computed)

    ancestors = F.slice(link["ancestors"], 1, cfg.ancestor_depth)
    return F.aggregate(ancestors, init, step)


def is_anchored_link(link: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """A link whose whole content is one string holding the detail-link phrase."""
    return F.coalesce(link["string"].contains(cfg.detail_link_phrase), F.lit(False))


def block_of(link: Column) -> Column:
    """The enclosing block of a link: nearest div, else nearest td, else nearest tr."""
    anc = link["ancestors"]

    def nearest(tag: str) -> Column:
        return F.try_element_at(F.filter(anc, lambda a: a["tag"] == tag), F.lit(1))

    return F.coalesce(nearest("div"), nearest("td"), nearest("tr"))


def block_item(nodes: Column, link: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """``struct(license, name)`` for one link by the block rules; license '' when none."""
    block = block_of(link)
    text = F.array_join(lines_of(node_range(nodes, block["node_start"], block["node_len"])), "\n")
    strict = java_pattern(r"\((" + cfg.strict_license + r")\)")
    lic = F.regexp_extract(text, strict, 1)
    upper = name_upper(text, lic)
    before = strip_space(before_first(text, F.concat(F.lit("("), lic, F.lit(")"))))
    name = F.when(upper != "", upper).otherwise(before)
    return F.struct(
        F.when(block.isNull(), F.lit("")).otherwise(F.coalesce(lic, F.lit(""))).alias("license"),
        F.coalesce(name, F.lit("")).alias("name"),
    )


def last_page_total(nodes: Column, links: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """Page total from the first link whose only string is ``Last``; 1 when absent."""
    last = F.try_element_at(
        F.filter(links, lambda l: strip_space(F.coalesce(l["string"], F.lit("\u0000"))) == cfg.last_link_text),
        F.lit(1),
    )
    num = F.regexp_extract(F.coalesce(last["href"], F.lit("")), cfg.last_page_pattern, 1)
    return F.coalesce(F.nullif(num, F.lit("")).try_cast("int"), F.lit(1))
