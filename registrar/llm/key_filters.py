"""Bit maps that tell which rows of a large table a smaller one may name.

A join with a few texts would send all texts over the network. A bit map (a Bloom filter) of
their keys goes to every task instead, which lets through all rows with one of the keys and
hardly any others. Where those matter, a join of what is left drops them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.hashing import U, mix, signed

#: Bits that each key sets, and bits of the map for each key.
HASHES, BITS = 5, 16
#: Bits of a part of the map. One task makes a part.
PART = 1 << 20
#: A map has at most this many parts (64 MB). With more keys it lets more rows through.
MOST_PARTS = 512


def _hashes(columns: list[np.ndarray]) -> np.ndarray:
    out = np.zeros(len(columns[0]), U)
    for column in columns:
        out = mix(out * U(0x9E3779B97F4A7C15) + np.ascontiguousarray(column, np.int64).view(U) + U(1))
    return out


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> U(32) & U(parts - 1)).astype(np.int64)


def _bit(hashes: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th bit that each key sets in its part."""
    return (mix(hashes + U(k)) & U(PART - 1)).astype(np.int64)


def key_filter(keys: DataFrame) -> np.ndarray:
    """The bit map of all rows of ``keys``, whose columns are longs without nulls."""
    parts = 1
    needed = min(-(-keys.count() * BITS // PART), MOST_PARTS)
    while parts < needed:
        parts *= 2

    def dealt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes = _hashes([frame[c].to_numpy() for c in frame])
            yield pd.DataFrame({"part": _part(hashes, parts), "hash": signed(hashes)})

    def mapped(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(PART, bool)
        for k in range(HASHES):
            found[_bit(rows["hash"].to_numpy().view(U), k)] = True
        return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [np.packbits(found, bitorder="little").tobytes()]})

    made = keys.mapInPandas(dealt, "part int, hash long").groupBy("part").applyInPandas(mapped, "part int, bits binary").toArrow()
    out = np.zeros((parts, PART // 8), np.uint8)
    for part, bits in zip(made.column("part").to_pylist(), made.column("bits")):
        out[part] = np.frombuffer(bits.as_py(), np.uint8)
    return out


def may_hold(held: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Which rows the bit map lets through: all that it was made of, and few others."""
    hashes = _hashes(list(columns))
    out, left = np.zeros(len(hashes), bool), np.arange(len(hashes))
    for k in range(HASHES):
        # Most rows fail at the first bit or two and aren't looked at again.
        bits = _bit(hashes, k)
        found = np.flatnonzero(held[_part(hashes, len(held)), bits >> 3] >> (bits & 7) & 1)
        hashes, left = hashes[found], left[found]
    out[left] = True
    return out


def may_be_among(keys: DataFrame, *columns: Column) -> Column:
    """A condition that holds for every row whose columns are a row of ``keys``, and for few others. Nulls are never among them."""
    held = key_filter(keys)

    @F.pandas_udf("boolean")
    def among(*values: pd.Series) -> pd.Series:
        return pd.Series(may_hold(held, *(v.to_numpy() for v in values)))

    known = [c.isNotNull() for c in columns]
    found = among(*(F.coalesce(c.cast("long"), F.lit(0)) for c in columns))
    for condition in known:
        found = found & condition
    return found
