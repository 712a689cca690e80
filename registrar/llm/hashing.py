"""Fast fingerprints of byte windows and words, for many texts at a time, in numpy.

A window's fingerprint is a polynomial over random 64-bit values of its bytes, modulo
2**64, taken from running sums: every window of a text costs the same few vector
operations whatever its length. All values depend on the text alone, so any executor
computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Texts are worked on in blocks of about this many bytes, which stay in the CPU's cache.
BLOCK_BYTES = 1 << 18

_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * U(2) + U(1)
_POWERS: dict[str, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    key = str(base)
    if key not in _POWERS or len(_POWERS[key]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        out = np.full(size, base, np.uint64)
        out[0] = 1
        _POWERS[key] = np.multiply.accumulate(out)
    return _POWERS[key][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so any bit range is usable."""
    h = h ^ (h >> U(32))
    h *= U(0xD6E8FEB86659FD93)
    h ^= h >> U(32)
    h *= U(0xD6E8FEB86659FD93)
    h ^= h >> U(32)
    return h


def running_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of byte value times power of its position; one longer than ``data``."""
    out = np.empty(len(data) + 1, np.uint64)
    out[0] = 0
    np.cumsum(_BYTE_VALUES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte spans ``[start, end)``; equal bytes give equal values."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def window_hashes(sums: np.ndarray, width: int, start: int = 0, end: int | None = None) -> np.ndarray:
    """Fingerprints of all ``width``-byte windows that start in ``[start, end)``."""
    last = len(sums) - width if end is None else min(end, len(sums) - width)
    if last <= start:
        return np.empty(0, np.uint64)
    return mix((sums[start + width:last + width] - sums[start:last]) * powers(INVERSE, last)[start:])


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def blocks(texts: Iterable[str | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 (null: empty), in lists of about ``size`` bytes.

    Yields the index of a list's first text and the list; a longer text comes alone.
    """
    first, held, total = 0, [], 0
    i = -1
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if held and total + len(data) > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(data)
        total += len(data)
    if held:
        yield first, held


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's ``long``."""
    return h.view(np.int64)
