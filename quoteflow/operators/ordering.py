"""Row positions, sessions and trailing/leading frames without one task per key.

A naive ``Window.partitionBy("symbol").orderBy(time)`` sends a symbol's whole
history to one task. A busy symbol can hold a large share of all rows, so
every ordered computation here is done in two levels instead:

1. Rows are cut into (key, time bucket) slices, an hour by default. Inside a
   slice a window gives the local row number, the previous row and local
   session breaks. Slices are bounded by time, not by the size of the key.
2. A per-slice summary (one row per key and bucket: counts, first and last
   time, breaks) is prefix-summed across buckets. It is tiny, so the window
   over it is cheap, and it is joined back to turn local numbers into
   global ones.

Sliding frames over rows (rolling statistics, forward labels) then run on
fixed-size chunks of each session's rows, each chunk carrying copies of the
rows just before and after it, and only the chunk's own rows are kept. The
answer is exactly that of one window over the whole session.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
SESSION_GAP_US = 5_000_000


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("timestamp_exchange_us", "last_update_id"),
    time_col: str = "timestamp_exchange_us",
    gap_us: int | None = SESSION_GAP_US,
    session_col: str | None = None,
    bucket_us: int = HOUR_US,
) -> DataFrame:
    """Number rows within ``keys`` in ``order`` and split them into sessions.

    Adds ``pos`` (0-based within the keys), ``prev_time`` (``time_col`` of
    the previous row, null on the first) and ``is_break`` (the row starts
    a new session, false on the very first row). Sessions are split either
    where the time step is strictly greater than ``gap_us`` or, when
    ``session_col`` is given, where that column changes. Adds ``session_id``
    (0-based running count of breaks; only when splitting by gap) and
    ``session_pos`` (0-based position within the session).

    ``time_col`` must be the leading order column: buckets are time ranges,
    so a row's bucket never precedes that of an earlier row.
    """
    keys = list(keys)
    bucket = F.floor(F.col(time_col) / F.lit(bucket_us)).cast("bigint")
    rows = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*_cols(order))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_rn", F.row_number().over(w) - 1).withColumn(
        "_prev_in", F.lag(time_col).over(w)
    )
    if session_col is None:
        brk = (F.col(time_col) - F.col("_prev_in")) > F.lit(gap_us)
    else:
        brk = F.col(session_col) != F.lag(session_col).over(w)
    rows = rows.withColumn("_brk_in", F.coalesce(brk, F.lit(False)))
    rows = rows.withColumn(
        "_brk_cum", F.sum(F.col("_brk_in").cast("bigint")).over(upto)
    ).withColumn("_last_brk_rn", F.max(F.when(F.col("_brk_in"), F.col("_rn"))).over(upto))

    first_session = F.min_by(F.col(session_col), F.col("_rn")) if session_col else F.lit(None)
    last_session = F.max_by(F.col(session_col), F.col("_rn")) if session_col else F.lit(None)
    buckets = rows.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col(time_col), F.col("_rn")).alias("_first_t"),
        F.max_by(F.col(time_col), F.col("_rn")).alias("_last_t"),
        first_session.alias("_first_s"),
        last_session.alias("_last_s"),
        F.sum(F.col("_brk_in").cast("bigint")).alias("_n_brk"),
        F.max(F.when(F.col("_brk_in"), F.col("_rn"))).alias("_bucket_last_brk_rn"),
    )
    bw = Window.partitionBy(*keys).orderBy("_bucket")
    before = bw.rowsBetween(Window.unboundedPreceding, -1)
    if session_col is None:
        first_brk = (F.col("_first_t") - F.lag("_last_t").over(bw)) > F.lit(gap_us)
    else:
        first_brk = F.col("_first_s") != F.lag("_last_s").over(bw)
    buckets = buckets.withColumn("_first_brk", F.coalesce(first_brk, F.lit(False)))
    buckets = buckets.withColumn(
        "_row_off", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint")
    ).withColumn("_prev_last_t", F.lag("_last_t").over(bw))
    buckets = buckets.withColumn(
        "_sess_before",
        F.coalesce(
            F.sum(F.col("_n_brk") + F.col("_first_brk").cast("bigint")).over(before), F.lit(0)
        ).cast("bigint"),
    )
    bucket_last_start = F.coalesce(
        F.col("_row_off") + F.col("_bucket_last_brk_rn"),
        F.when(F.col("_first_brk"), F.col("_row_off")),
    )
    buckets = buckets.withColumn("_bls", bucket_last_start).withColumn(
        "_carry_start", F.coalesce(F.max("_bls").over(before), F.lit(0)).cast("bigint")
    )
    buckets = buckets.select(
        *keys, "_bucket", "_row_off", "_prev_last_t", "_sess_before", "_first_brk", "_carry_start"
    )

    out = rows.join(buckets, [*keys, "_bucket"], "left")
    first_row = F.col("_rn") == 0
    pos = F.col("_row_off") + F.col("_rn")
    start = F.greatest(
        F.col("_carry_start"),
        F.when(F.col("_first_brk"), F.col("_row_off")),
        F.col("_row_off") + F.col("_last_brk_rn"),
    )
    out = out.withColumns(
        {
            "pos": pos,
            "prev_time": F.when(first_row, F.col("_prev_last_t")).otherwise(F.col("_prev_in")),
            "is_break": F.col("_brk_in") | (first_row & F.col("_first_brk")),
            "session_pos": pos - start,
        }
    )
    if session_col is None:
        out = out.withColumn(
            "session_id",
            F.col("_sess_before") + F.col("_first_brk").cast("bigint") + F.col("_brk_cum"),
        )
    return out.drop(
        "_bucket", "_rn", "_prev_in", "_brk_in", "_brk_cum", "_last_brk_rn",
        "_row_off", "_prev_last_t", "_sess_before", "_first_brk", "_carry_start",
    )


def chunked_frames(
    df: DataFrame,
    keys: Sequence[str],
    pos_col: str,
    compute: Callable[[DataFrame, Window], DataFrame],
    lookback: int,
    lookahead: int,
    chunk_rows: int = 50_000,
) -> DataFrame:
    """Run row-framed window computations on overlapping chunks of each key.

    ``pos_col`` is a contiguous 0-based position within ``keys``. Each chunk
    of ``chunk_rows`` positions is extended with copies of the ``lookback``
    rows before it and the ``lookahead`` rows after it (from the same key),
    ``compute(frame, w)`` adds columns using ``w`` (partitioned by the keys
    and the chunk, ordered by position), and only the chunk's own rows are
    returned. Results equal one window over the whole key as long as no
    expression reaches further back than ``lookback`` rows or further
    ahead than ``lookahead`` rows. Partitions stay bounded by
    ``chunk_rows + lookback + lookahead`` however long a key is.
    """
    chunk_rows = max(chunk_rows, 2 * (lookback + lookahead) + 1)
    pos = F.col(pos_col)
    chunk = F.floor(pos / F.lit(chunk_rows)).cast("bigint")
    offset = pos - chunk * F.lit(chunk_rows)
    core = df.withColumns({"_chunk": chunk, "_core": F.lit(True)})
    parts = [core]
    if lookback > 0:
        parts.append(
            df.where(offset >= F.lit(chunk_rows - lookback)).withColumns(
                {"_chunk": chunk + 1, "_core": F.lit(False)}
            )
        )
    if lookahead > 0:
        parts.append(
            df.where((offset < F.lit(lookahead)) & (chunk > 0)).withColumns(
                {"_chunk": chunk - 1, "_core": F.lit(False)}
            )
        )
    framed = parts[0]
    for p in parts[1:]:
        framed = framed.unionByName(p)
    w = Window.partitionBy(*keys, "_chunk").orderBy(pos_col)
    return compute(framed, w).where(F.col("_core")).drop("_chunk", "_core")


def trailing(w: Window, rows: int) -> Window:
    """The last ``rows`` rows of ``w`` up to and including the current one."""
    return w.rowsBetween(-(rows - 1), 0)
