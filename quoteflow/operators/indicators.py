"""Bar indicators: adjusted EMA, Wilder RSI and a volatility ratio.

Bars are numbered within each (symbol, interval) series with the two-level
``ordering.sequence_rows`` and every indicator runs on overlapping chunks
(``ordering.chunked_frames``), so a long series is never one task.

The EMA and RSI are recurrences over the whole history whose weights
decay geometrically, by (1 - 2/(span + 1)) and 13/14 per bar. They are
computed as running geometric sums within chunks of bars plus the sums
carried from earlier chunks (``geometric_sums``): linear in the number of bars, and
equal to the full recurrence to double precision.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.ordering import chunked_frames, sequence_rows, trailing

SERIES = ("symbol", "interval")
EPS = 1e-9


def number_bars(bars: DataFrame) -> DataFrame:
    """Add ``pos``, the 0-based bar number within its series by open time."""
    seq = sequence_rows(
        bars, keys=SERIES, order=("timestamp_us",), time_col="timestamp_us", gap_us=2**62,
        bucket_us=30 * 86_400_000_000,
    )
    return seq.drop("prev_time", "is_break", "session_pos", "session_id")


GEOMETRIC_CHUNK = 1000


def geometric_sums(seq: DataFrame, value: str, beta: float, chunk: int = GEOMETRIC_CHUNK) -> DataFrame:
    """Add ``gs_num`` = sum(beta^(t-j) * x_j) and ``gs_den`` = sum(beta^(t-j)) over bars j <= t.

    Bars are cut into chunks of ``chunk`` bars. Inside a chunk both sums are
    running sums of terms rescaled by beta^-(offset), so each costs one
    ordered pass. The decayed sums of earlier chunks are folded in a small
    per-chunk table and added, as far back as a double can tell. Chunks are
    kept short enough for the rescaling to stay within a double. Null values
    count as no term.
    """
    chunk = max(1, min(chunk, int(600 / -math.log(beta))))
    c = F.floor(F.col("pos") / chunk).cast("bigint")
    off = F.col("pos") - c * chunk
    rows = seq.withColumns({"_c": c, "_off": off.cast("double")})
    w = Window.partitionBy(*SERIES, "_c").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    up = F.pow(F.lit(1 / beta), F.col("_off"))
    down = F.pow(F.lit(beta), F.col("_off"))
    x = F.col(value)
    rows = rows.withColumns(
        {
            "_s": F.sum(F.when(x.isNotNull(), x * up)).over(w) * down,
            "_d": F.sum(F.when(x.isNotNull(), up)).over(w) * down,
        }
    )
    ends = rows.groupBy(*SERIES, "_c").agg(F.max_by("_s", "pos").alias("_es"), F.max_by("_d", "pos").alias("_ed"))
    # What lies further back has decayed to zero, even in a double.
    reach = math.ceil(746 / (-math.log(beta) * chunk))
    earlier = Window.partitionBy(*SERIES).orderBy("_c").rowsBetween(-reach, -1)

    def carried(end: str):
        sums = F.collect_list(F.coalesce(end, F.lit(0.0))).over(earlier)
        return F.aggregate(sums, F.lit(0.0), lambda total, x: total * F.lit(beta**chunk) + x)

    ends = ends.select(*SERIES, "_c", carried("_es").alias("_ps"), carried("_ed").alias("_pd"))
    rows = rows.join(ends, [*SERIES, "_c"], "left")
    carry = F.pow(F.lit(beta), F.col("_off") + 1)
    return rows.withColumns(
        {
            "gs_num": F.coalesce("_s", F.lit(0.0)) + carry * F.coalesce("_ps", F.lit(0.0)),
            "gs_den": F.coalesce("_d", F.lit(0.0)) + carry * F.coalesce("_pd", F.lit(0.0)),
        }
    ).drop("_c", "_off", "_s", "_d", "_ps", "_pd")


def ema(bars: DataFrame, span: int = 20) -> DataFrame:
    """Adjusted EMA of closes: weights (1 - a)^i over all earlier bars, a = 2/(span+1)."""
    beta = 1 - 2 / (span + 1)
    name = f"ema_{span}"
    out = geometric_sums(number_bars(bars), "close", beta)
    return out.select("symbol", "interval", "timestamp_us", "close", (F.col("gs_num") / F.col("gs_den")).alias(name))


def rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """Wilder RSI: simple means over the first ``period`` changes, then (n-1)/n smoothing.

    Unrolled, avg[t] = beta^(t-n) * seed + sum over n < j <= t of beta^(t-j) * x[j] / n
    with beta = (n-1)/n, so it is a seed term plus two geometric sums.
    """
    n = period
    beta = (n - 1) / n
    seq = number_bars(bars)
    name = f"rsi_{n}"

    def changes(frame, w):
        d = F.col("close") - F.lag("close").over(w)
        return frame.withColumns({"gain": F.greatest(d, F.lit(0.0)), "loss": F.greatest(-d, F.lit(0.0))})

    moves = chunked_frames(seq, SERIES, "pos", changes, 1, 0, chunk_rows=20_000)
    first = moves.where((F.col("pos") >= 1) & (F.col("pos") <= n)).groupBy(*SERIES).agg(
        F.avg("gain").alias("g0"), F.avg("loss").alias("l0"), F.count(F.lit(1)).alias("k0")
    )
    after_seed = F.col("pos") > n
    moves = moves.join(first, list(SERIES), "left").withColumns(
        {"g_in": F.when(after_seed, F.col("gain") / n), "l_in": F.when(after_seed, F.col("loss") / n)}
    )
    decay = F.pow(F.lit(beta), (F.col("pos") - n).cast("double"))
    gains = geometric_sums(moves, "g_in", beta).withColumn("avg_g", F.col("gs_num") + decay * F.col("g0"))
    both = geometric_sums(gains.drop("gs_num", "gs_den"), "l_in", beta).withColumn(
        "avg_l", F.col("gs_num") + decay * F.col("l0")
    )
    value = F.when(F.col("avg_l") == 0, F.lit(100.0)).otherwise(
        100 - 100 / (1 + F.col("avg_g") / F.col("avg_l"))
    )
    ready = (F.col("pos") >= n) & (F.col("k0") == n)
    return both.select("symbol", "interval", "timestamp_us", F.when(ready, value).alias(name))


def volatility_ratio(bars: DataFrame, window: int = 20, median_window: int = 100) -> DataFrame:
    """Rolling std of log returns over ``window`` bars, over its rolling median."""

    def compute(frame, w):
        frame = frame.withColumn("r", F.log(F.try_divide(F.col("close"), F.lag("close").over(w))))
        f = trailing(w, window)
        frame = frame.withColumn(f"rv_{window}", F.when(F.count("r").over(f) >= 2, F.stddev_samp("r").over(f)))
        m = trailing(w, median_window)
        rv = F.col(f"rv_{window}")
        ratio = rv / (F.percentile(rv, 0.5).over(m) + EPS)
        return frame.withColumn("vol_ratio", F.when((F.count(rv).over(m) >= 2) & rv.isNotNull(), ratio))

    out = chunked_frames(number_bars(bars), SERIES, "pos", compute, window + median_window, 0, chunk_rows=20_000)
    return out.select("symbol", "interval", "timestamp_us", f"rv_{window}", "vol_ratio")
