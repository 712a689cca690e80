"""Token counts and token alignment against plain versions that encode whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from registrar.llm import token_counts, token_links

TEXTS = [
    None, "", " ", "   ", "a", "a ", "one two  three   ", "same text", "same text", "éß 東京 ไทย 🙂🙂", "tab\tand\r\nline\n\n", "\x00 nul",
    "<s> </s> <unk> <|endoftext|> <0x0A>", "a▁b", "▁", "=" * 3000, "x" * 1099, "http://registry.example/a?b=1&c=2",
    " ".join(random.Random(3).choices(["the", "register", "M04417K", "anaesthesia", "(", "12,345", "'s"], k=700)),
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return {name: os.path.join(folder, name) for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model")}


@pytest.fixture(scope="module")
def pieces(files):
    return sentencepiece.SentencePieceProcessor(model_file=files["piece_bpe_32k.model"])


def table(spark, texts):
    """Documents with a null id, and columns whose names the operators use themselves."""
    rows = [(i or None, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_tokens int")


def test_counts_equal_encoding_whole_texts(spark, files, pieces):
    got = token_counts.count_tokens(table(spark, TEXTS).repartition(3), files["piece_bpe_32k.model"], limit=1000).collect()
    want = {i or None: (len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in enumerate(TEXTS)}
    assert len(got) == len(TEXTS) and {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 1000) for r in got)
    assert token_counts.count_tokens(table(spark, TEXTS).limit(0), files["piece_bpe_32k.model"]).count() == 0


def test_whole_tokens_are_those_that_encode_as_themselves(pieces, files):
    whole = token_counts.whole_tokens(token_counts.load_model(files["piece_bpe_32k.model"]))
    assert "▁the" in whole and len(whole) > 10_000
    for word in random.Random(1).sample(sorted(whole), 300):
        assert word == "▁" or len(pieces.encode(word[1:])) == 1


def letter_bytes() -> dict[str, int]:
    """The byte that each letter of the byte-level vocabulary file stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def plain_groups(text, level, pieces, letters):
    """Groups of (A ids, B ids), cut wherever both sides have a token end."""
    if not text:
        return []
    a = level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    bytes_a = [bytes(letters[c] for c in level.id_to_token(i)) for i in a]
    names = [pieces.id_to_piece(i) for i in b]
    bytes_b = [bytes.fromhex(n[3:-1]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
    if b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return []
    ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
    groups, start = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(a, ends_a) if start < e <= end], [i for i, e in zip(b, ends_b) if start < e <= end]))
        start = end
    return groups


@pytest.mark.parametrize("frequent", [1 << 19, 40], ids=["all pairs held", "most pairs joined"])
def test_alignment_equals_brute_force(spark, files, pieces, monkeypatch, frequent):
    monkeypatch.setattr(token_links, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(token_links, "RUN", 1000)
    level, letters = Tokenizer.from_file(files["byte_bpe_50k.json"]), letter_bytes()
    level.encode_special_tokens = True
    groups = [plain_groups(t, level, pieces, letters) for t in TEXTS]
    links = [Counter((p, q) for a, b in g for p in a for q in b) for g in groups]
    count = Counter(pair for found in links for pair in found)
    highest = {p: max(n for (q, _), n in count.items() if q == p) for p, _ in count}
    want = {}
    for i, (g, found) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want[i or None] = (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
            sum(n for pair, n in found.items() if count[pair] == highest[pair[0]]), sum(n * count[pair] for pair, n in found.items()),
            hashlib.sha256(written.encode()).hexdigest() if g else "")
    got = token_links.link_tokens(table(spark, TEXTS).repartition(3), files["byte_bpe_50k.tiktoken"], files["piece_bpe_32k.model"]).collect()
    assert len(got) == len(TEXTS) and {r.doc_id: tuple(r)[1:] for r in got} == want
    assert want[13][0] == 0 and want[12][0] > 0


def test_alignment_of_no_rows(spark, files):
    assert token_links.link_tokens(table(spark, TEXTS).limit(0), files["byte_bpe_50k.tiktoken"], files["piece_bpe_32k.model"]).count() == 0


def test_a_group_of_many_tokens_links_all_of_them():
    doc = np.zeros(3, np.int64)
    runs = list(token_links.linked_pairs(doc, np.array([100, 200, 100]), doc, np.array([1, 2]), np.zeros(2, np.int64), 1))
    assert {int(p): int(t) for _, pair, times in runs for p, t in zip(pair, times)} == {101: 2, 102: 2, 201: 1, 202: 1}
