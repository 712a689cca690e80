"""Words of many texts at once, as hashes: the input of shingles, windows and line sets."""

from __future__ import annotations

import numpy as np

from registrar.llm.hashing import U, running_sums, span_hashes, word_spans


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every word; words are runs of bytes other than ASCII white space."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = word_spans(data)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return span_hashes(running_sums(data), starts, ends), np.searchsorted(text_ends, starts, "right")


_STEPS = np.random.default_rng(7).integers(0, 2**63, 16, dtype=np.uint64) * U(2) + U(1)


def ngram_hashes(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's index of every run of ``n`` words within one text."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = words[:count] * _STEPS[0]
    for k in range(1, n):
        out = (out ^ (out >> U(29))) * _STEPS[k] + words[k:k + count]
    first = np.flatnonzero(owner[:count] == owner[n - 1:])
    out = out[first]
    return out ^ (out >> U(31)), first
