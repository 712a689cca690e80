"""Tokenize captured HTML into text nodes and link context, one Arrow batch at a time.

Spark has no HTML tree builder that survives unclosed or stray tags, so this is the one
place where Python runs per page. It is a narrow ``mapInArrow`` stage: no shuffle, the
page never leaves its partition, and the output is compact:

- ``nodes``: the page's text nodes in document order, raw. A text node is a maximal
  run of character data between tags; comments, declarations, processing
  instructions and the content of ``script`` and ``style`` are not text. Character
  references are decoded.
- ``problem``: why the page can't be read, null for a readable page. Such a page has no
  nodes and no links, and stops nothing.
- ``title_start``/``title_len``: the node range of the first ``title`` element.
- ``links``: every ``a`` element in document order with its ``href`` and ``onclick``
  (decoded; null when absent), its node range, its ``string`` (the text of its single
  child, followed through single-child elements, else null) and its ancestors,
  nearest first, each as ``(tag, node_start, node_len)``; the document itself is the
  outermost ancestor with tag ``#document``.

Every rule built on top (lines, link text, licenses, names, blocks) is a Spark
expression over these arrays, see ``registrar.functions.page``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's code with the task, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never hold content, closed as soon as they open.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr "
    "basefont bgsound command frame image isindex menuitem nextid spacer".split()
)
# Elements whose content is raw text that never counts as page text.
RAW_TEXT_ELEMENTS = frozenset({"script", "style"})
#: Pages parsed before their results leave the Python worker.
PAGES_AT_ONCE = 64

ANCESTOR_TYPE = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("node_start", T.IntegerType()),
        T.StructField("node_len", T.IntegerType()),
    ]
)
LINK_TYPE = T.StructType(
    [
        T.StructField("href", T.StringType()),
        T.StructField("onclick", T.StringType()),
        T.StructField("node_start", T.IntegerType()),
        T.StructField("node_len", T.IntegerType()),
        T.StructField("string", T.StringType()),
        T.StructField("ancestors", T.ArrayType(ANCESTOR_TYPE)),
    ]
)
PARSED_FIELDS = [
    T.StructField("nodes", T.ArrayType(T.StringType())),
    T.StructField("title_start", T.IntegerType()),
    T.StructField("title_len", T.IntegerType()),
    T.StructField("links", T.ArrayType(LINK_TYPE)),
    T.StructField("problem", T.StringType()),
]

_ARROW_ANCESTOR = pa.struct(
    [("tag", pa.string()), ("node_start", pa.int32()), ("node_len", pa.int32())]
)
_ARROW_LINK = pa.struct(
    [
        ("href", pa.string()),
        ("onclick", pa.string()),
        ("node_start", pa.int32()),
        ("node_len", pa.int32()),
        ("string", pa.string()),
        ("ancestors", pa.list_(_ARROW_ANCESTOR)),
    ]
)


class _Element:
    __slots__ = ("tag", "attrs", "parent", "start", "end", "children")

    def __init__(self, tag: str, attrs: dict, parent: "_Element | None", start: int):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.start = start
        self.end = -1
        # Children in order: an _Element, or a str for a string child (text or comment).
        self.children: list = []


class _PageTokenizer(HTMLParser):
    """Builds the element tree with html.parser rules: void elements close at once, an
    end tag closes the nearest open element of its name (or is ignored), and anything
    still open closes at the end of the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[str] = []
        self.root = _Element("#document", {}, None, 0)
        self.stack = [self.root]
        self.anchors: list[_Element] = []
        self.title: _Element | None = None
        self._pending: list[str] = []

    def _flush(self) -> None:
        if not self._pending:
            return
        text = "".join(self._pending)
        self._pending = []
        top = self.stack[-1]
        top.children.append(text)
        if top.tag not in RAW_TEXT_ELEMENTS:
            self.nodes.append(text)

    def _open(self, tag: str, attrs: list) -> _Element:
        self._flush()
        parent = self.stack[-1]
        el = _Element(tag, dict(attrs), parent, len(self.nodes))
        parent.children.append(el)
        if tag == "a":
            self.anchors.append(el)
        elif tag == "title" and self.title is None:
            self.title = el
        return el

    def handle_starttag(self, tag, attrs):
        el = self._open(tag, attrs)
        if tag in VOID_ELEMENTS:
            el.end = len(self.nodes)
        else:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = self._open(tag, attrs)
        el.end = len(self.nodes)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                end = len(self.nodes)
                for el in self.stack[i:]:
                    el.end = end
                del self.stack[i:]
                return

    def handle_data(self, data):
        self._pending.append(data)

    def handle_comment(self, data):
        self._flush()
        self.stack[-1].children.append(data)

    def handle_decl(self, decl):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def finish(self) -> None:
        self.close()
        self._flush()
        end = len(self.nodes)
        for el in self.stack:
            el.end = end
        self.stack = [self.root]


def _single_string(el: _Element) -> str | None:
    while True:
        if len(el.children) != 1:
            return None
        child = el.children[0]
        if isinstance(child, str):
            return child
        el = child


def _attribute(el: _Element, name: str) -> str | None:
    """An attribute's value; '' for a bare attribute, None when absent."""
    if name not in el.attrs:
        return None
    return el.attrs[name] or ""


def _read(html: str) -> _PageTokenizer:
    """Read a whole page. Unknown ``<![...>`` declarations, which the parser refuses, count as comments;
    a page that is still unreadable raises a ValueError instead of passing as a shorter one."""
    for text in (html, re.sub(r"<!\[[^>]*>?", "", html)):
        tok = _PageTokenizer()
        try:
            tok.feed(text)
            tok.finish()
            return tok
        except AssertionError as e:
            error = e
    raise ValueError(f"unreadable page: {html[:100]!r}") from error


def tokenize_page(html: str | None) -> dict:
    """Tokenize one page into the fields of ``PARSED_FIELDS`` (as Python values)."""
    nothing = {"nodes": [], "title_start": None, "title_len": None, "links": [], "problem": None}
    if html is None:
        return nothing
    try:
        tok = _read(html)
    except (ValueError, RecursionError) as error:
        return nothing | {"problem": str(error)}
    links = []
    for a in tok.anchors:
        ancestors = []
        p = a.parent
        while p is not None:
            ancestors.append({"tag": p.tag, "node_start": p.start, "node_len": p.end - p.start})
            p = p.parent
        links.append(
            {
                "href": _attribute(a, "href"),
                "onclick": _attribute(a, "onclick"),
                "node_start": a.start,
                "node_len": a.end - a.start,
                "string": _single_string(a),
                "ancestors": ancestors,
            }
        )
    title = tok.title
    return {
        "nodes": tok.nodes,
        "title_start": title.start if title is not None else None,
        "title_len": (title.end - title.start) if title is not None else None,
        "links": links,
        "problem": None,
    }


def _tokenize_batches(html_col: str, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A parsed page takes many times its text's memory, so only a few are held at once.
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                yield parsed(batch.slice(start, PAGES_AT_ONCE))

    def parsed(batch: pa.RecordBatch) -> pa.RecordBatch:
        pages = [tokenize_page(h) for h in batch.column(html_col).to_pylist()]
        arrays = [batch.column(name) for name in keep]
        arrays.append(pa.array([p["nodes"] for p in pages], type=pa.list_(pa.string())))
        arrays.append(pa.array([p["title_start"] for p in pages], type=pa.int32()))
        arrays.append(pa.array([p["title_len"] for p in pages], type=pa.int32()))
        arrays.append(pa.array([p["links"] for p in pages], type=pa.list_(_ARROW_LINK)))
        arrays.append(pa.array([p["problem"] for p in pages], type=pa.string()))
        return pa.RecordBatch.from_arrays(arrays, names=keep + ["nodes", "title_start", "title_len", "links", "problem"])

    return run


def tokenize_html(df: DataFrame, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Replace ``html_col`` by the parsed columns, keeping ``keep`` (default: all others).

    Select only the columns you need before calling: Catalyst cannot prune through
    ``mapInArrow``.
    """
    if keep is None:
        keep = [c for c in df.columns if c != html_col]
    src = df.select(*keep, html_col)
    schema = T.StructType([src.schema[c] for c in keep] + PARSED_FIELDS)
    return src.mapInArrow(_tokenize_batches(html_col, keep), schema)
