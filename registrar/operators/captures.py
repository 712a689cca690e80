"""Read the pages of chosen captures without moving page text between executors.

Captured tables are nearly all HTML, so a join that shuffles them costs more than all
other work. Here the choice is made first, on small columns, and then decides in the scan
which pages are parsed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many chosen keys are held on every executor; more are matched after parsing.
HELD_KEYS = 1 << 21


def read_chosen(fetches: DataFrame, chosen: DataFrame, keys: list[str], parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``parse(fetches)`` for the captures whose ``keys`` occur in ``chosen``, a stored table.

    ``parse`` is a narrow stage that keeps the key columns. The range of each key limits
    what the scan reads. Up to HELD_KEYS keys filter pages before they are parsed; beyond
    that all pages in range are parsed, and only their small results are joined.
    """
    ranges = chosen.agg(F.count(F.lit(1)).alias("n"), *[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    in_range = reduce(lambda a, b: a & b, [F.col(k).between(F.lit(ranges[f"min_{k}"]), F.lit(ranges[f"max_{k}"])) for k in keys])
    wanted = chosen.select(*keys)
    if ranges["n"] <= HELD_KEYS:
        return parse(fetches.where(in_range).join(F.broadcast(wanted), keys, "left_semi"))
    return parse(fetches.where(in_range)).join(wanted.hint("shuffle_hash"), keys, "left_semi")
