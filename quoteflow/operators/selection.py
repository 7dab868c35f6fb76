"""Taking signals that don't overlap, earliest first, in parallel.

Which signals are taken depends on all before them, yet a chunk of positions
needs to know only one thing of the past: how far into it the last taken one
still holds. That is fewer than ``hold`` rows, so each chunk is first walked
for every such start; chaining these outcomes gives each chunk's true start,
and a second walk takes the signals. No run of signals needs one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 100_000


def _walk(places: np.ndarray, start: int, hold: int) -> tuple[np.ndarray, int]:
    """Indexes taken from ``start`` on, and the first position free after them."""
    after = np.searchsorted(places, places + hold)
    at, taken = int(np.searchsorted(places, start)), []
    while at < len(places):
        taken.append(at)
        at = int(after[at])
    return np.array(taken, int), int(places[taken[-1]]) + hold if taken else start


def take_in_turn(
    signals: DataFrame, keys: Sequence[str], place: str, hold: int, usable: str | None = None, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add ``taken`` and ``free`` to rows that have a whole-number position ``place`` within ``keys``.

    Walking up the positions, a signal is taken if at least ``hold`` positions
    have passed since the last taken one. ``free`` tells that no taken signal
    held at that position. Where ``usable`` names a column, only rows with it
    true can be taken; the others still learn whether they were free.
    """
    keys, chunk_rows = list(keys), max(chunk_rows, hold)
    rows = signals.withColumn("_chunk", F.floor(F.col(place) / chunk_rows).cast("bigint"))
    can = F.col(usable) if usable else F.lit(True)

    def outcomes(chunk: pd.DataFrame) -> pd.DataFrame:
        places = np.sort(chunk[place].to_numpy())
        first = int(chunk["_chunk"].iloc[0]) * chunk_rows
        left = [max(0, _walk(places, first + late, hold)[1] - first - chunk_rows) for late in range(hold)]
        return pd.DataFrame({**{k: [chunk[k].iloc[0]] for k in keys}, "_chunk": [chunk["_chunk"].iloc[0]], "_left": [left]})

    kinds = {f.name: f.dataType.simpleString() for f in signals.schema}
    key_schema = ", ".join(f"`{k}` {kinds[k]}" for k in keys)
    chunks = rows.where(can).select(*keys, "_chunk", place).groupBy(*keys, "_chunk").applyInPandas(
        outcomes, f"{key_schema}, _chunk bigint, _left array<bigint>"
    )

    def chain(outcomes: pd.DataFrame) -> pd.DataFrame:
        starts: dict[int, int] = {}
        for chunk, left in sorted(zip(outcomes["_chunk"], outcomes["_left"])):
            starts[chunk + 1] = int(left[starts.setdefault(chunk, 0)])
        return pd.DataFrame({**{k: outcomes[k].iloc[0] for k in keys}, "_chunk": list(starts), "_late": list(starts.values())})

    # One short list per chunk is left to put in order.
    starts = chunks.groupBy(*keys).applyInPandas(chain, f"{key_schema}, _chunk bigint, _late bigint")
    started = rows.join(starts, [*keys, "_chunk"], "left")

    def take(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(place)
        start = int(chunk["_chunk"].iloc[0]) * chunk_rows + int(chunk["_late"].fillna(0).iloc[0])
        places = chunk[place].to_numpy()
        can_take = chunk[usable].to_numpy(bool) if usable else np.ones(len(chunk), bool)
        own = np.flatnonzero(can_take)
        chosen = own[_walk(places[own], start, hold)[0]]
        taken = np.zeros(len(chunk), bool)
        taken[chosen] = True
        last = np.searchsorted(places[chosen], places, side="left") - 1
        held = (last >= 0) & (places < places[chosen][last] + hold) if len(chosen) else np.zeros(len(chunk), bool)
        return chunk.assign(taken=taken, free=~held & (places >= start)).drop(columns=["_chunk", "_late"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    return started.groupBy(*keys, "_chunk").applyInPandas(take, f"{schema}, taken boolean, free boolean")
