"""Extraction jobs over captured listing pages: links, page totals and listing items.

Three extractors read the same tokenized page with different rules:

- positional: the n-th distinct ``NAME (LICENSE)`` match of the page text paired with
  the n-th detail link (one unmatched name shifts every later URL);
- anchored: per detail link, license from the link or its nearest ancestors, name
  from the nearest ancestor holding ``(LICENSE)``;
- block: per detail link, license and name from its enclosing ``div``/``td``/``tr``,
  distinct on (license, URL) within a page.

Each is a per-page array expression followed by ``posexplode``: narrow, no shuffle.
Stored copies of a fetch (same ``ingest_seq``) are removed on the compact per-page
result, never on the raw HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.config import DEFAULT, SiteConfig
from registrar.functions.html import tokenize_html
from registrar.functions.page import (
    anchored_item,
    attr,
    block_item,
    is_anchored_link,
    last_page_total,
    lines_of,
    link_text_concat,
    link_text_lines,
    link_text_stripped,
    page_text,
    stripped_join,
)
from registrar.functions.text import (
    first_match,
    java_pattern,
    name_prefix,
    name_upper,
    resolve_url,
    strip_space,
)


def tokenized_listings(fetches: DataFrame, keep: list[str] | None = None, with_null_html: bool = False) -> DataFrame:
    """Listing fetches tokenized; ``keep`` columns plus ``nodes``, ``title_*`` and ``links``.

    Pages without HTML are dropped unless ``with_null_html`` (they then have no nodes
    and no links).
    """
    keep = keep or ["ingest_seq"]
    src = fetches if with_null_html else fetches.where(F.col("html").isNotNull())
    return tokenize_html(src.select(*keep, "html"), "html", keep)


def distinct_fetches(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["ingest_seq"])


def _explode_items(df: DataFrame, items: Column, keep: list[str]) -> DataFrame:
    per_page = distinct_fetches(df.select(*keep, items.alias("items")))
    return per_page.select(*keep, F.posexplode("items").alias("pos", "item")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "item.name", "item.license", "item.detail_url"
    )


def _root_relative(href: Column, cfg: SiteConfig) -> Column:
    return F.when(href.startswith("/"), F.concat(F.lit(cfg.base_url), href)).otherwise(href)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


# ---- per-page item arrays -------------------------------------------------------------


def detail_links(nodes: Column, links: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """Links whose concatenated, normalized text holds the detail-link phrase."""
    return F.filter(links, lambda l: link_text_concat(nodes, l).contains(cfg.detail_link_phrase))


def positional_items(nodes: Column, links: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """array<struct(name, license, detail_url)> by pairing distinct matches with links."""
    text = stripped_join(nodes, "\n")
    item = java_pattern(cfg.item_pattern)
    names = F.regexp_extract_all(text, F.lit(item), 1)
    lics = F.regexp_extract_all(text, F.lit(item), 2)
    first_of_license = _bound(F.arrays_zip(names.alias("n"), lics.alias("l")), lambda matches: F.filter(
        matches, lambda m, i: ~F.exists(F.slice(matches, 1, i), lambda p: p["l"] == m["l"])))
    with_href = F.filter(
        links,
        lambda l: l["href"].isNotNull() & link_text_stripped(nodes, l).contains(cfg.detail_link_phrase),
    )
    urls = F.transform(with_href, lambda l: _root_relative(l["href"], cfg))
    pairs = F.arrays_zip(first_of_license.alias("m"), urls.alias("u"))
    both = F.filter(pairs, lambda p: p["m"].isNotNull() & p["u"].isNotNull())
    return F.transform(both, lambda p: F.struct(
        strip_space(p["m"]["n"]).alias("name"), p["m"]["l"].alias("license"), p["u"].alias("detail_url")))


def anchored_link_items(nodes: Column, links: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """array<struct(name, license, detail_url)> for anchored links; license null when none."""
    considered = F.filter(links, lambda l: is_anchored_link(l, cfg))

    def one(l: Column) -> Column:
        found = anchored_item(nodes, l, cfg)
        return F.struct(
            F.coalesce(found["name"], F.lit("")).alias("name"),
            found["license"].alias("license"),
            resolve_url(attr(l, "href"), found["license"], cfg).alias("detail_url"),
        )

    return F.transform(considered, one)


def anchored_items(nodes: Column, links: Column, cfg: SiteConfig = DEFAULT) -> Column:
    return F.filter(anchored_link_items(nodes, links, cfg), lambda x: x["license"].isNotNull())


def block_items(nodes: Column, links: Column, cfg: SiteConfig = DEFAULT) -> Column:
    """array<struct(name, license, detail_url)> by enclosing block, first per (license, URL)."""
    chosen = F.filter(
        links,
        lambda l: link_text_lines(nodes, l).contains(cfg.detail_link_phrase) & (attr(l, "href") != ""),
    )

    def one(l: Column) -> Column:
        found = block_item(nodes, l, cfg)
        return F.struct(
            found["name"].alias("name"),
            found["license"].alias("license"),
            _root_relative(attr(l, "href"), cfg).alias("detail_url"),
        )

    raw = F.filter(F.transform(chosen, one), lambda x: x["license"] != "")
    return _bound(raw, lambda items: F.filter(items, lambda x, i: ~F.exists(
        F.slice(items, 1, i), lambda p: (p["license"] == x["license"]) & (p["detail_url"] == x["detail_url"]))))


# ---- jobs ------------------------------------------------------------------------------


def page_links(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Detail links of each page in document order: ingest_seq, pos, href, onclick."""
    links = F.transform(detail_links(F.col("nodes"), F.col("links"), cfg), lambda l: F.struct(
        attr(l, "href").alias("href"), attr(l, "onclick").alias("onclick")))
    found = distinct_fetches(tokenized_listings(fetches).select("ingest_seq", links.alias("l")))
    return found.select("ingest_seq", F.posexplode("l").alias("pos", "link")).select(
        "ingest_seq", F.col("pos").cast("int").alias("pos"), "link.href", "link.onclick")


def resolve_urls(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Absolute URL of every detail link, rebuilt from the license for dead links."""
    links = page_links(fetches, cfg)
    loose = cfg.loose_license
    lic = F.coalesce(
        F.nullif(first_match(F.col("href"), loose), F.lit("")),
        F.nullif(first_match(F.col("onclick"), loose), F.lit("")),
        F.lit(""),
    )
    return links.select(
        "ingest_seq", "pos", lic.alias("license"), resolve_url(F.col("href"), lic, cfg).alias("detail_url")
    )


def page_count(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Page total from each fetch's ``Last`` link; 1 without HTML or link."""
    pages = tokenized_listings(fetches, with_null_html=True)
    return distinct_fetches(
        pages.select("ingest_seq", last_page_total(F.col("nodes"), F.col("links"), cfg).alias("total_pages"))
    )


def listing_items_positional(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    pages = tokenized_listings(fetches)
    return _explode_items(pages, positional_items(F.col("nodes"), F.col("links"), cfg), ["ingest_seq"])


def listing_items_anchored(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    pages = tokenized_listings(fetches)
    return _explode_items(pages, anchored_items(F.col("nodes"), F.col("links"), cfg), ["ingest_seq"])


def listing_items_block(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    pages = tokenized_listings(fetches)
    return _explode_items(pages, block_items(F.col("nodes"), F.col("links"), cfg), ["ingest_seq"])


def name_extract(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Per line holding a bracketed license: the license, the upper-case name and the prefix."""
    bracketed = java_pattern(r"\((" + cfg.strict_license + r")\)")
    numbered = F.transform(lines_of(F.col("nodes")), lambda line, i: F.struct(i.alias("pos"), line.alias("line")))
    named = F.filter(numbered, lambda x: F.regexp_like(x["line"], F.lit(bracketed)))
    pages = distinct_fetches(tokenized_listings(fetches).select("ingest_seq", named.alias("lines")))
    lines = pages.select("ingest_seq", F.inline("lines"))
    lic = F.regexp_extract(F.col("line"), bracketed, 1)
    return (
        lines.withColumn("license", lic)
        .where(F.col("license") != "")
        .select(
            "ingest_seq",
            F.col("pos").cast("int").alias("pos"),
            "license",
            name_upper(F.col("line"), F.col("license")).alias("name_upper"),
            name_prefix(F.col("line"), F.col("license")).alias("name_prefix"),
        )
    )


def results_ready(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Whether each page shows a result list (strict), or at least detail links (lenient)."""
    pages = tokenized_listings(fetches, with_null_html=True)
    text = page_text(F.col("nodes"))
    ready = text.contains("Displaying") & text.contains("records")
    return distinct_fetches(
        pages.select(
            "ingest_seq",
            ready.alias("ready"),
            (ready | text.contains(cfg.detail_link_phrase)).alias("ready_lenient"),
        )
    )


def page_link_audit(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Per fetch: detail links considered, links with a license, items extracted."""
    pages = tokenized_listings(fetches, with_null_html=True)
    considered = F.filter(F.col("links"), lambda l: is_anchored_link(l, cfg))
    items = anchored_link_items(F.col("nodes"), F.col("links"), cfg)
    with_lic = F.size(F.filter(items, lambda x: x["license"].isNotNull())).cast("int")
    return distinct_fetches(
        pages.select(
            "ingest_seq",
            F.size(considered).cast("int").alias("detail_links"),
            with_lic.alias("links_with_license"),
            with_lic.alias("items_extracted"),
        )
    )


def extractor_disagreements(fetches: DataFrame, cfg: SiteConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per page with HTML: item counts of the three extractors and whether their sorted
    (name, license, detail_url) lists agree. ``keep`` carries fetch columns along."""
    pages = tokenized_listings(fetches, ["ingest_seq", *keep])
    n, l = F.col("nodes"), F.col("links")
    per = distinct_fetches(pages.select(
        "ingest_seq",
        *keep,
        positional_items(n, l, cfg).alias("p"),
        anchored_items(n, l, cfg).alias("a"),
        block_items(n, l, cfg).alias("b"),
    ))

    def canon(c: Column) -> Column:
        return F.array_sort(F.transform(c, lambda x: F.struct(x["name"], x["license"], x["detail_url"])))

    return per.select(
        "ingest_seq",
        *keep,
        F.size("p").cast("int").alias("positional_items"),
        F.size("a").cast("int").alias("anchored_items"),
        F.size("b").cast("int").alias("block_items"),
        ((canon(F.col("p")) == canon(F.col("a"))) & (canon(F.col("a")) == canon(F.col("b")))).alias("agree"),
    )


def extractor_agreement_by_run(fetches: DataFrame, cfg: SiteConfig = DEFAULT) -> DataFrame:
    """Per listing run: fetches compared, fetches where all three extractors agree, and
    each extractor's item total, to choose the extractor a run's markup suits."""
    per = extractor_disagreements(fetches, cfg, keep=("run_month", "query_letter"))
    return per.groupBy("run_month", "query_letter").agg(
        F.count(F.lit(1)).cast("long").alias("fetches"),
        F.count_if("agree").cast("long").alias("agreeing_fetches"),
        F.sum("positional_items").cast("long").alias("positional_items"),
        F.sum("anchored_items").cast("long").alias("anchored_items"),
        F.sum("block_items").cast("long").alias("block_items"),
    )
