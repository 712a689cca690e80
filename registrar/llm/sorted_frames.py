"""Groups of rows from partitions that are sorted by key and read in batches."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys``, regrouped so that no group is torn between two frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        start = int(last.argmax())
        if held and start == 0 and (held[-1][keys].iloc[-1] == frame[keys].iloc[0]).all():
            held.append(frame)
            continue
        done = pd.concat([*held, frame.iloc[:start]])
        held = [frame.iloc[start:]]
        if len(done):
            yield done
    if held:
        yield pd.concat(held)
