"""Copy finding, passages, counts and sets against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from registrar.llm import key_filters, near_copies, near_vectors, quality_rules, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "One", "a b c d", " ", "one two three four five", "x " * 5000, "\n" * 50]


def texts(n=60, seed=3):
    """Invented sentences; some texts repeat, some differ from another by a word or two."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéfgß", k=rng.randint(2, 7))) for _ in range(400)]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 120))).replace(vocabulary[0], "\n") for _ in range(n)]
    for i in range(n // 2):
        words = rng.choice(out).split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out.append(" ".join(words))
    return out + ODD


def smallest_linked(n, links):
    group = list(range(n))
    for _ in range(n):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_copies_match_all_pairs(corpus):
    rows = texts()
    sets = []
    for text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = near_copies.group_near_copies(corpus(rows), 85).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.component_id for r in got] == smallest_linked(len(rows), links)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_copies.group_near_copies(corpus([])).count() == 0


def test_texts_apart_from_the_first_are_still_linked(corpus):
    words = [f"w{i}" for i in range(60)]
    chain = [" ".join(words[k:k + 40]) for k in range(0, 12, 2)]
    got = near_copies.group_near_copies(corpus(chain), 85).collect()
    assert {r.component_id for r in got} == {0}


def test_passages_match_every_string(corpus):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcd é", k=450))
    filler = ["".join(rng.choices("efgh ", k=700)) for _ in range(6)]
    rows = [filler[0][:300] + passage + filler[0][300:], passage + filler[1], filler[2], filler[2], filler[3] + passage[:390],
            "xyz" * 300, passage[20:] + filler[4], *ODD]
    raw = [(t or "").encode() for t in rows]
    seen = {}
    for b in raw:
        for i in range(len(b) - 399):
            seen[b[i:i + 400]] = seen.get(b[i:i + 400], 0) + 1
    got = repeated_passages.remove_repeated_passages(corpus(rows)).orderBy("doc_id").collect()
    for b, r in zip(raw, got, strict=True):
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_rows_named_by_a_small_table_are_found_without_a_shuffle(spark):
    keys = spark.createDataFrame([(i * 2**40, -i) for i in range(500)], "a long, b long")
    rows = spark.range(-5, 20_000).selectExpr("nullif(id, 3) * 1099511627776L as a", "-id as b")
    found = rows.where(key_filters.may_be_among(keys, F.col("a"), F.col("b")))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    got = {-r.b for r in found.collect()}
    assert got >= set(range(500)) - {3} and 3 not in got and len(got) < 520


def test_counts_match_plain_rules(corpus):
    rows = [*texts(20), "a b c a b c", "# $ <x>\n# $ <x>\n\n", "w " * 49, " ".join(f"v{i}" for i in range(60))]
    got = quality_rules.apply_quality_rules(corpus(rows)).orderBy("doc_id").collect()
    for text, r in zip(rows, got, strict=True):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else set(range(len(words)))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert got[-1].kept and not got[-2].kept


def test_small_sources_are_judged_by_their_own_texts(corpus):
    plain = [" ".join(f"word{i}x{k}" for k in range(60)) for i in range(250)]
    code = [" ".join(f"$v{i}x{k}<&>" for k in range(60)) for i in range(40)]
    got = quality_rules.apply_quality_rules(corpus(plain + code, ["text"] * 250 + ["code"] * 40))
    assert got.where("kept").count() == 290


def test_vectors_match_all_cosines(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((12, 16))
    vectors = [(base[i % 12] + rng.standard_normal(16) * 0.05).tolist() for i in range(60)] + [[0.0] * 16, base[0].tolist(), base[0].tolist()]
    rows = list(enumerate(vectors)) + [(63, None), (64, [float("nan")] * 16), (65, [None] + [1.0] * 15), (66, [])]
    unit = np.array([np.array(v) / (np.linalg.norm(v) or 1) for v in vectors])
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    got = near_vectors.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == [*near.sum(1), 0, 0, 0, 0]
    assert [r.component_id for r in got] == [*smallest_linked(63, np.argwhere(near).tolist()), 63, 64, 65, 66]


def test_texts_without_repeated_anchors_give_no_phrases():
    text = " ".join(f"word{i}" for i in range(300))
    found = repeated_passages.anchors(np.frombuffer(text.encode(), np.uint8))[0]
    docs = pd.DataFrame({"row": [1], "text": [text]})
    none, all_ = (np.full((1, key_filters.PART // 8), bits, np.uint8) for bits in (0, 255))
    assert len(found) and not len(next(repeated_passages._phrases(none)(iter([docs]))))
    phrases = next(repeated_passages._phrases(all_)(iter([docs])))
    assert phrases["n"].sum() == len(text) - repeated_passages.LENGTH + 1
