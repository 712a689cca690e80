"""Extract the main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where links hold much of
its text. An element's density sum adds up the densities of its children; the element
with the largest sum holds the body of the article. The lowest density on the path from
it up to ``<body>`` is the page's threshold: parts beside that path that reach it belong to
the article as well, and so do short sections among them, but not lists of links. Elements that by their kind can't be part of an article (menus, footers,
forms, ...) are left out from the start, and so are those whose name says so (adverts,
comments, ...), unless they are a wrapper that holds the densest part of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from math import e, log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.sources.tables import table_path

#: A comment, declaration or tag; a quoted attribute value may hold ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)", re.S)
#: Elements whose content is not markup; it runs to their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "noembed", "noframes", "xmp", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold article text.
LEFT_OUT = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "option", "svg", "canvas", "object", "audio",
                  "video", "dialog", "menu", "datalist", "label", "fieldset", "applet", "map"}
#: Elements that stay within a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr", "img"}
#: Elements of running text.
FLOW = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "section", "blockquote", "pre", "ul", "ol", "dl", "figure"}
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "details", "div", "dl", "fieldset", "figcaption", "figure",
                  "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre",
                  "section", "table", "ul"}
#: Start tags that end an open sibling of these kinds.
ENDS_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
KEEPS_SIBLINGS = {"ul", "ol", "dl", "table"}
#: Words in a class, id or role that name parts around an article.
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|banner|breadcrumbs?|comments?|commentlist|contentinfo|cookies?|consent|"
    r"disqus|footer|hidden|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|alert|pagination|pager|popup|"
    r"promo|promotion|recommended|related|replies|reply|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|"
    r"toolbar|topbar|widget|complementary|responses|discussion|disclaimer|skip|login)(?:$|[\s_-]|\d)"
    r"|(?:^|\s)(?:site|page|main|global|top)?[_-]?header(?:$|\s)", re.I)
#: Names of readers' comments, which can be longer than the article; "no-comments" or "comments-open" only tell a state.
DISCUSSION = re.compile(
    r"(?:^|\s)(?!(?:no|has|with|without|hide|show)[_-])(?:\S*[_-])?(?:comments?|commentlist|disqus|replies|reply|responses|discussion)"
    r"(?![_-](?:open|closed|on|off|enabled|disabled)(?:$|\s))(?:$|[\s_-]|\d)", re.I)
NAMES = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
MAIN = {"article", "main", "body", "html"}
#: Elements that are left out, unless the page's article stands within them: what shows that, up to their end tag.
WRAPPERS = {"form": re.compile(r"<(?:article|main|h1)\b", re.I)} | dict.fromkeys(
    ("nav", "aside", "footer", "fieldset", "menu", "dialog"), re.compile(r"<(?:article|main)\b", re.I))


def left_out(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element can't be part of the article, by its kind or because it isn't shown."""
    if name in LEFT_OUT or (name == "header" and not in_article):
        return True
    if not attributes or name in MAIN:
        return False
    for key, *values in NAMES.findall(attributes):
        value, key = "".join(values), key.lower()
        if key == "hidden" or (key == "aria-hidden" and value.lower() == "true"):
            return True
        if key == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


def named(pattern: re.Pattern, attributes: str) -> bool:
    """Whether the class, id or role of an element matches."""
    return any(key.lower() in ("class", "id", "role") and pattern.search("".join(values)) for key, *values in NAMES.findall(attributes))


def may_hold_article(html: str, name: str, at: int) -> bool:
    """Whether an element that starts at ``at`` holds an article, or lacks its end tag and so may hold anything."""
    if name not in WRAPPERS:
        return False
    end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
    return end is None or WRAPPERS[name].search(html, at, end.start()) is not None


class Page:
    """Elements in page order with their parents, and the pieces of text with their elements."""

    def __init__(self, html: str):
        self.parent, self.names = [-1], ["body"]
        self.texts: list[tuple[int, str, int]] = []  # element, text, number of its block
        self.links: set[int] = set()
        self.around: list[int] = []  # elements named like parts around an article
        self.discussions: list[int] = []  # those of them named like readers' comments
        self.heads: list[int] = []  # articles, main parts and titles that aren't comments
        self._read(html)

    def _read(self, html: str) -> None:
        stack, at, block, skipped, size = [0], 0, 0, 0, len(html)
        skip_from = 0  # depth of the outermost left-out element, 0: none
        while at < size:
            tag = MARKUP.search(html, at)
            stop = tag.start() if tag else size
            if stop > at and not skip_from:
                self.texts.append((stack[-1], html[at:stop], block))
            if not tag:
                break
            at = tag.end()
            name = (tag["name"] or "").lower()
            if not name:  # a comment, a declaration or a tag that the page's end cuts off
                continue
            if name not in INLINE:
                block += 1
            if tag["close"]:
                depth = next((d for d in range(len(stack) - 1, 0, -1) if self.names[stack[d]] == name), 0)
                if depth:
                    del stack[depth:]
                    if skip_from and depth <= skip_from:
                        skip_from = 0
                continue
            if name in ("html", "body"):
                continue
            depth = self._implied_end(stack, name)
            if depth:
                del stack[depth:]
                if skip_from and depth <= skip_from:
                    skip_from = 0
            self.parent.append(stack[-1])
            self.names.append(name)
            element = len(self.names) - 1
            if name == "a":
                self.links.add(element)
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = end.end() if end else size
            elif name not in VOID and not tag["attributes"].endswith("/"):
                stack.append(element)
                inside = any(self.names[x] in ("article", "main") for x in stack[1:-1]) if name == "header" or tag["attributes"] else False
                if not skip_from and left_out(name, tag["attributes"], inside):
                    if may_hold_article(html, name, at):
                        self.around.append(element)
                    else:
                        skip_from = len(stack) - 1
                if not skip_from:
                    self._note_name(element, name, tag["attributes"], inside)

    def _note_name(self, element: int, name: str, attributes: str, in_article: bool) -> None:
        if name in ("article", "main", "h1") and not (attributes and named(DISCUSSION, attributes)):
            self.heads.append(element)
        if attributes and name not in MAIN and not (in_article and name == "header") and named(AROUND, attributes):
            self.around.append(element)
            if named(DISCUSSION, attributes):
                self.discussions.append(element)

    def _implied_end(self, stack: list[int], name: str) -> int:
        """Depth of the open element that a start tag ends, 0 if none."""
        if name in ENDS_PARAGRAPH:
            for d in range(len(stack) - 1, 0, -1):
                if self.names[stack[d]] == "p":
                    return d
                if self.names[stack[d]] not in INLINE:
                    break
        elif name in ENDS_SIBLING:
            found = 0
            for d in range(len(stack) - 1, 0, -1):
                if self.names[stack[d]] in ENDS_SIBLING[name]:
                    found = d
                elif self.names[stack[d]] in KEEPS_SIBLINGS:
                    break
            return found
        return 0


class Measures(NamedTuple):
    """Per element: composite density, sum of its children's densities, last descendant, characters, and those in links."""

    density: list[float]
    sums: list[float]
    last: list[int]
    chars: list[int]
    link_chars: list[int]


def measures(page: Page) -> Measures:
    n = len(page.names)
    chars, tags, link_chars, link_tags, last = [0] * n, [0] * n, [0] * n, [0] * n, list(range(n))
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = i in page.links or in_link[page.parent[i]]
    for element, text, _ in page.texts:
        length = len("".join(text.split()))
        chars[element] += length
        link_chars[element] += length * in_link[element]
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        chars[up] += chars[i]
        tags[up] += tags[i] + 1
        link_chars[up] += link_chars[i]
        link_tags[up] += link_tags[i] + (i in page.links)
        last[up] = max(last[up], last[i])
    share = link_chars[0] / max(1, chars[0])
    out = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
        if not c:
            out.append(0.0)
            continue
        t, lc, lt = max(1, t), max(1, lc), max(1, lt)
        base = log(c / max(1, c - lc) * lc + share * c + e)
        out.append(c / t * log(max(1.0, c / lc * t / lt) + e - 1) / base)
    sums = [0.0] * n
    for i in range(1, n):
        if page.names[i] not in INLINE:
            sums[page.parent[i]] += out[i]
    return Measures(out, sums, last, chars, link_chars)


def marked(size: int, last: list[int], parts: Iterable[int]) -> bytearray:
    """1 for every element within the parts."""
    marks = bytearray(size)
    for i in parts:
        marks[i:last[i] + 1] = b"\1" * (last[i] + 1 - i)
    return marks


def drop_parts_around(page: Page) -> None:
    """Drop the text of elements named like parts around an article, but not of those that hold the densest part."""
    if not page.around:
        return
    m, n = measures(page), len(page.names)
    comments = marked(n, m.last, [i for i in page.discussions if not any(i < head <= m.last[i] for head in page.heads)])
    others = [text for text in page.texts if not comments[text[0]]]
    if len(others) < len(page.texts) and any(text.strip() for _, text, _ in others):
        page.texts = others
        m = measures(page)
    # The densest part is looked for in articles first.
    around = marked(n, m.last, page.around)
    articles = marked(n, m.last, [i for i in page.heads if page.names[i] != "h1" and not around[i]])
    best = max(range(n), key=lambda i: (articles[i] and m.sums[i] > 0, m.sums[i], -i))
    # A wrapper may also stand within the element whose children are densest, with most of its text.
    holds = [i for i in page.around if i <= best <= m.last[i] or (best < i <= m.last[best] and 2 * m.chars[i] > m.chars[best])]
    gone = marked(n, m.last, set(page.around).difference(holds))
    page.texts = [text for text in page.texts if not gone[text[0]]]


def article_parts(page: Page) -> bytearray:
    """1 for every element of the article."""
    density, sums, last, chars, link_chars = measures(page)
    n = len(density)
    children: dict[int, list[int]] = {}
    for i in range(1, n):
        if chars[i] and page.names[i] not in INLINE:
            children.setdefault(page.parent[i], []).append(i)

    def is_links(i: int) -> bool:
        return 3 * link_chars[i] > chars[i]

    best = max(range(n), key=lambda i: (sums[i], -i))
    # Beside lists of links, one part with most of the text is the article; the element around them is a frame.
    while any(map(is_links, children.get(best, ()))):
        largest = max(children[best], key=lambda i: chars[i])
        if page.names[largest] in FLOW or is_links(largest) or 2 * chars[largest] <= chars[best]:
            break
        best = largest
    threshold, up, top = density[best], best, best
    while up:
        threshold = min(threshold, density[up])
        top = up if page.names[up] == "article" else top
        up = page.parent[up]
    # Only what stands beside the path can add to the article: parts as dense as the path, and the
    # short sections between and after them. Where lists of links stand there too, short parts
    # may be side columns, so only running text counts.
    parts, at, lowest = [top], top, page.names[top] != "article"
    while at:
        up = page.parent[at]
        beside = [i for i in children.get(up, ()) if i != at]
        texts = [i for i in beside if not is_links(i)]
        dense = [i for i in texts if sums[i] > 0 and density[i] >= threshold]
        if dense or lowest:
            if up and len(texts) == len(beside):
                parts = [up]
            else:
                parts += dense + [i for i in texts if page.names[i] in FLOW]
        at, lowest = up, False
    article = marked(n, last, parts)
    # A title may stand above the element that holds the article, with a few lines of text after it.
    titles = [i for i in range(1, n) if page.names[i] == "h1" and chars[i]]
    above = [i for i in titles if i < min(parts)]
    if above and not any(article[i] for i in titles):
        beside = [i for i in children[page.parent[above[-1]]] if above[-1] < i < min(parts) and page.names[i] in FLOW and not is_links(i)]
        for i in (above[-1], *beside):
            article[i:last[i] + 1] = b"\1" * (last[i] + 1 - i)
    return article


def main_text(html: str | None) -> str:
    """The article of a page: white space in a block as one space, blocks joined by one space."""
    if not html:
        return ""
    page = Page(html)
    drop_parts_around(page)
    article = article_parts(page)
    blocks: dict[int, list[str]] = {}
    for element, text, block in page.texts:
        if article[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return " ".join(filter(None, lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages`` (page_id, url, html).

    A page without html, or without text, gives an empty text. Other columns are ignored.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = list(map(main_text, frame.pop("html")))
            yield frame.assign(text=texts, n_chars=list(map(len, texts)))

    # As text, ids stay what they are beside a null id.
    kept = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html")
    return kept.mapInPandas(extract, "page_id string, url string, text string, n_chars long").withColumn(
        "page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder."""
    return extract_main_text(spark.read.parquet(table_path(folder, "pages")))
