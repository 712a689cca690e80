"""Sharding, mixing, packing, scoring and page text, by the laws that their results obey."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from registrar.llm import main_text, mixing, packing, quality_model, sharding
from registrar.sources.workspace import materialize

ODD = [None, "", " ", "one", "éß", "word " * 3000, "a  b\n\n c", "<|endoftext|> x"]


def many(n=300, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices("abc de", k=rng.randint(1, 900))) for _ in range(n)] + ["same text"] * 40 + ODD


@pytest.mark.parametrize("sizes", [[5, 1, 1, 1, 7, 2], [1] * 9, [100, 1, 1], [3], [0, 0, 4, 4]])
def test_smallest_capacity_is_feasible_and_least(sizes):
    def runs(capacity):
        used, room = 1, capacity
        for s in sizes:
            if s > capacity:
                return 99
            used, room = (used, room - s) if s <= room else (used + 1, capacity - s)
        return used

    for shards in (1, 2, 3):
        capacity = sharding.smallest_capacity(np.array(sizes), shards)
        assert runs(capacity) <= shards < (runs(capacity - 1) if capacity else 99)


def test_shards_are_even_and_whole(corpus):
    rows = many()
    got = sharding.shard_documents(corpus(rows), 7).collect()
    assert len(got) == len(rows)
    shards, of_text = defaultdict(list), defaultdict(set)
    for r in got:
        text = (rows[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        shards[r.shard].append(r)
        of_text[text].add(r.shard)
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    totals = [sum(r.size for r in s) for s in shards.values()]
    assert len(totals) == 7 and max(totals) < 1.2 * sum(totals) / 7
    assert sharding.shard_documents(corpus([])).count() == 0


def test_mix_meets_targets(corpus):
    docs = corpus([t for t in many() if len(t or "") < 1000], ("c", "b", "a", None, "b", "b", "b", "b", "b"))
    got = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    by_source = defaultdict(list)
    for r in got:
        assert r.taken == r.size * len(r.shards) <= 3 * r.size
        by_source[r.source].append(r)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(sum(r.size for r in got))
    for rows in by_source.values():
        assert sum(r.size for r in rows) == rows[0].source_size and rows[0].target <= 3 * rows[0].source_size
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(5, 0.03 * rows[0].target)
    again = {r.doc_id: r.shards for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.shards for r in got}


def test_mix_fills_the_gap_that_a_very_long_document_leaves(corpus):
    texts = ["w " * (4_000 if i % 200 == 0 else 9 + i % 3) for i in range(1000)] + ["w " * 200] * 300
    docs = corpus(texts, ["a"] * 1000 + ["b"] * 300)
    rows = mixing.mix_sources(docs, weights=(1, 9)).where("doc_id < 1000").collect()
    assert rows[0].target < 0.5 * rows[0].source_size
    assert 0 <= rows[0].target - sum(r.taken for r in rows) < 9


def test_split_hands_out_every_block(spark):
    quotas = spark.createDataFrame([([50, 0, 7, 200],)], "quotas array<long>")
    rows = [r.quotas for r in mixing.split_quotas(quotas, 3, 1).collect()]
    assert len(rows) == 8 and [sum(c) for c in zip(*rows)] == [50, 0, 7, 200]
    assert max(map(sum, rows)) - min(map(sum, rows)) <= 3


def test_packed_ids_equal_the_tokenizers_library(corpus):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = many(60)
    pieces = packing.pack_documents(corpus(rows), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(rows):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for k, p in enumerate(sorted(by_doc[i], key=lambda p: p.piece)):
            assert (p.piece, p.start, p.ids_crc32) == (k, at, zlib.crc32(ids[at:at + p.length].tobytes()))
            assert k == 0 or p.length == 1024
            at += p.length
        assert at == len(ids)
    for s in sequences.values():
        s.sort(key=lambda p: p.offset)
        assert [p.offset for p in s] == np.cumsum([0, *(p.length for p in s[:-1])]).tolist() and s[-1].offset + s[-1].length <= 1024
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / 1024 + 1


def test_packing_respects_every_limit():
    lengths = np.random.default_rng(0).integers(1, 60, 400)
    sequence, _ = packing.best_fit(lengths, 100, 4, 3000)
    for s in np.unique(sequence):
        part = lengths[sequence == s]
        assert part.sum() <= 100 and len(part) <= 4 and (part**2).sum() <= max(3000, part.max() ** 2)


def test_model_tells_held_out_junk(spark):
    """Made-up good and bad texts: sentences against symbol runs."""
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices("aeiounrst", k=5)) + ("#$%" if i % 2 else "") for _ in range(80))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.select("doc_id", ((F.col("doc_id") + 1) % 2).cast("int").alias("quality"))
    model = quality_model.fit_quality_model(docs, labels)
    got = quality_model.score_quality(docs, model).collect()
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.held_out and r.doc_id < 900]
    assert sum(r.predicted == (r.doc_id + 1) % 2 for r in tested) >= 0.97 * len(tested) > 50


TEXT = "Made-up sentences fill this paragraph of the test article, and there are quite a few of them. "
PAGES = {
    f"<body><nav><a>Home</a></nav><article><h1>T&amp;T</h1><p>{TEXT}</p><p>sh<b>or</b>t</p></article><footer>f</footer>":
        f"T&T {TEXT.strip()} short",
    f"<div class='menu'><a>x</a></div><div><p>{TEXT}<p>{TEXT}<script>var a='<p>';</script></div><div id=comments><p>{TEXT}no</div>":
        f"{TEXT}{TEXT}".strip(),
    "plain &lt; text": "plain < text", "": "", None: "", "<!-- only": "",
}


def test_main_text(spark):
    rows = [(i, "u", page) for i, page in enumerate(PAGES)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == list(PAGES.values())
    assert all(r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize("name", ["site has-sidebar", "overflow-hidden", "elementor-widget-container", "no-comments entry-content"])
def test_wrappers_named_like_parts_around_an_article_keep_it(name):
    text, comment = TEXT.strip(), "<li><p>A made-up comment of a reader that goes on for a while.</p></li>" * 20
    body = f"<p>{TEXT}</p><p>{TEXT}</p>"
    for inner in (body, f"<article>{body}</article>", f"{body}<div class='share'>Share this</div>", f"{TEXT}<br>{TEXT}"):
        assert main_text.main_text(f"<body><div class='{name}'>{inner}</div></body>") == f"{text} {text}"
        page = f"<body><div class='{name}'>{inner}</div><ol id='comments' class='comment-list'>{comment}</ol><div class='ad'>Buy</div></body>"
        assert main_text.main_text(page) == f"{text} {text}"


def test_unnamed_columns_in_one_wrapper_stay_out():
    links = "<ul>" + "<li><a href='/x'>Some other page</a></li>" * 8 + "</ul>"
    side = f"<div><h3>About</h3><p>A short note.</p>{links}</div>"
    long, end = f"<p>{TEXT * 3}</p>" * 3, "<h2>End</h2><p>Thanks.</p>"
    want = " ".join([(TEXT * 3).strip()] * 3)
    for article, text in {
        f"<div>{long}</div>": want, f"<div><h1>Title</h1>{long}{end}</div>": f"Title {want} End Thanks.",
        f"<div><p>{TEXT * 3}</p></div>": (TEXT * 3).strip(),
        f"<div><section>{long}</section><section>{long}</section><section>{end}</section></div>": f"{want} {want} End Thanks.",
        f"<div><div>{long}</div><div>{long}</div><div>{end}</div></div>": f"{want} {want} End Thanks.",
        f"<div><h1>Title</h1><div>{long}</div><div>{end}</div></div>": f"Title {want} End Thanks.",
        f"<article><h1>Title</h1><div>{long}</div><div>{end}</div></article>": f"Title {want} End Thanks.",
    }.items():
        for page in (f"<div>{links}</div>{article}{side}", f"<div><div>{links}</div></div><div>{article}{side}</div>"):
            assert main_text.main_text(f"<body><div>{page}</div></body>") == text
            assert main_text.main_text(f"<body>{page}</body>") == text


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint() if spark.sparkContext.getCheckpointDir() else stage(spark, docs, sf001)
        assert docs.columns == columns and docs.count() > 50, name


def test_pipeline_takes_odd_rows(spark, sf001):
    """Null ids, null texts, repeated rows, and columns that stages name themselves, through all five stages."""
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    first = docs.limit(40)
    odd = docs.union(first).union(first.withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.concat("text", F.lit(" more"))))
    odd = odd.union(first.withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.col("doc_id") + 10**9))
    docs = materialize(odd.withColumns({c: F.lit("own") for c in ("shard", "copy", "position", "size", "n_lines", "score")}))
    columns, without_id = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001))
        assert docs.columns == columns and docs.where("shard <> 'own' or copy <> 'own' or size <> 'own'").count() == 0, name
        without_id.append(docs.where("doc_id is null").count())
    assert without_id[1] == without_id[2] > 0 and without_id[3] > 0
    assert corpus_pipeline.pack_sequences(spark, docs, sf001).count() >= docs.count()


def test_articles_within_a_form_or_an_open_menu():
    text = TEXT.strip()
    menu = "<ul>" + "<li><a href='/x'>Some page</a></li>" * 9 + "</ul>"
    article = f"<div><h1>Title</h1><p>{TEXT}</p><p>&nbsp;</p><p>{TEXT}</p></div>"
    form = f"<form id='page' action='/'><input name='state' value='1'><div>{menu}</div>{article}</form>"
    assert main_text.main_text(f"<body>{form}</body>") == f"Title {text} {text}"
    assert main_text.main_text(f"<body><nav>{menu}<article>{article}</article></body>") == f"Title {text} {text}"
    comment = "<form><label>Your comment</label><textarea></textarea><p>Stay polite, please.</p></form>"
    assert main_text.main_text(f"<body><article>{article}</article>{comment}<nav>{menu}</nav></body>") == f"Title {text} {text}"


def test_near_copies_go_by_row_where_ids_repeat_or_lack(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "no id"), (3, "another text")], "doc_id long, text string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "no id"), (1, text), (3, "another text")]
