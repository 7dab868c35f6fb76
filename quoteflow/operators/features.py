"""Microstructure features and forward labels over book rows, bounded by sessions.

Arrays are reduced to scalars first (best quotes, imbalances, top-five
depth), so the shuffles that follow move a few doubles per row instead of
eighty. Rows are then numbered within sessions (``ordering.sequence_rows``)
and the rolling and forward expressions run on overlapping chunks of each
session (``ordering.chunked_frames``), so a long session never becomes one
task. Every rolling frame ends at the current row, which is why a row's
features never depend on later rows; only labels look ahead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import quotes as Q
from quoteflow.operators.ordering import HOUR_US, SESSION_GAP_US, chunked_frames, sequence_rows, trailing

IMBALANCE_DEPTHS = (1, 3, 5, 10)
LABEL_HORIZONS = (5, 10, 50)
OFI_WINDOW = 100
DEPTH_DROP_WINDOW = 100
EPS = 1e-9

# The ten model inputs, in the order models store their coefficients.
MODEL_FEATURES = [
    "imbalance_1", "imbalance_3", "imbalance_5", "imbalance_10", "microprice",
    "spread_bps", "ofi_z", "realised_vol_1s", "realised_vol_5s", "depth_drop_5",
]

ROW_KEY = ["symbol", "last_update_id", "timestamp_local_us"]


def book_scalars(book: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Scalar columns of each book row: quotes, imbalances and top-five depth.

    Keeps the row identity and date columns; drops the level arrays.
    """
    cols = {
        "bp": Q.bid_price(), "bq": Q.bid_qty(), "ap": Q.ask_price(), "aq": Q.ask_qty(),
        **Q.quote_columns(),
        **{f"imbalance_{k}": Q.book_imbalance(k) for k in IMBALANCE_DEPTHS},
        "depth_5": Q.top_quantity("bid_quantities", 5) + Q.top_quantity("ask_quantities", 5),
    }
    keep = [
        "timestamp_exchange_us", "timestamp_local_us", "symbol", "last_update_id",
        "is_clean", "date", *extra,
    ]
    return book.select(*keep, *[c.alias(n) for n, c in cols.items()])


def sessionise(rows: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Add ``session_id``, ``session_pos``, ``pos``, ``prev_time`` and ``is_break`` per symbol.

    Order is (timestamp_exchange_us, last_update_id); a new session starts
    where the time step is strictly greater than ``gap_us``.
    """
    return sequence_rows(rows, keys=("symbol",), gap_us=gap_us)


def session_summary(sessioned: DataFrame) -> DataFrame:
    """Start, end and row count of every session."""
    return sessioned.groupBy("symbol", "session_id").agg(
        F.min("timestamp_exchange_us").alias("start_us"),
        F.max("timestamp_exchange_us").alias("end_us"),
        F.count(F.lit(1)).alias("rows"),
    )


# --- window feature groups ------------------------------------------------


def _count_ok(col: str, w: Window, n: int = 2):
    return F.count(col).over(w) >= n


def _ofi(frame: DataFrame, w: Window) -> DataFrame:
    frame = frame.withColumns(
        {
            "spread_change": F.col("spread_bps") - F.lag("spread_bps").over(w),
            "ofi_raw": (F.col("bq") - F.lag("bq").over(w)) - (F.col("aq") - F.lag("aq").over(w)),
        }
    )
    f = trailing(w, OFI_WINDOW)
    z = (F.col("ofi_raw") - F.avg("ofi_raw").over(f)) / (F.stddev_samp("ofi_raw").over(f) + EPS)
    return frame.withColumn("ofi_z", F.when(_count_ok("ofi_raw", f), z))


def _vol(frame: DataFrame, w: Window) -> DataFrame:
    frame = frame.withColumn("mp_return", F.try_divide(F.col("microprice"), F.lag("microprice").over(w)) - 1)
    out = {}
    for name, n in (("realised_vol_1s", 10), ("realised_vol_5s", 50)):
        f = trailing(w, n)
        out[name] = F.when(_count_ok("mp_return", f), F.stddev_samp("mp_return").over(f))
    return frame.withColumns(out)


def _depth_drop(frame: DataFrame, w: Window) -> DataFrame:
    f = trailing(w, DEPTH_DROP_WINDOW)
    ratio = F.col("depth_5") / (F.max("depth_5").over(f) + EPS)
    return frame.withColumn("depth_drop_5", F.when(F.count(F.lit(1)).over(f) >= 2, ratio))


def forward_return(h: int, w: Window):
    """(mp h rows later - mp) / mp within the window's partition."""
    return F.try_divide(F.lead("microprice", h).over(w) - F.col("microprice"), F.col("microprice"))


def direction_label(ret) -> object:
    """1 for a rise, 0 for a fall, null for no change or no return."""
    return F.when(ret > 0, F.lit(1)).when(ret < 0, F.lit(0)).cast("tinyint")


def _labels(frame: DataFrame, w: Window) -> DataFrame:
    frame = frame.withColumns({f"ret_{h}": forward_return(h, w) for h in LABEL_HORIZONS})
    return frame.withColumns({f"label_{h}rows": direction_label(F.col(f"ret_{h}")) for h in LABEL_HORIZONS})


def _full_ofi(frame: DataFrame, w: Window) -> DataFrame:
    bp, bq, ap, aq = (F.col(c) for c in ("bp", "bq", "ap", "aq"))
    pbp, pbq, pap, paq = (F.lag(c).over(w) for c in ("bp", "bq", "ap", "aq"))

    def ind(cond):
        return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))

    e = ind(bp >= pbp) * bq - ind(bp <= pbp) * pbq - ind(ap <= pap) * aq + ind(ap >= pap) * paq
    inputs_ok = bp.isNotNull() & bq.isNotNull() & ap.isNotNull() & aq.isNotNull()
    prev_ok = pbp.isNotNull() & pbq.isNotNull() & pap.isNotNull() & paq.isNotNull()
    return frame.withColumn("ofi_full", F.when(inputs_ok & prev_ok, e))


def _vol_of_vol(frame: DataFrame, w: Window) -> DataFrame:
    frame = _vol(frame, w)
    f = trailing(w, 100)
    v = F.col("realised_vol_1s")
    enough = _count_ok("realised_vol_1s", f)
    return frame.withColumns(
        {
            "vol_of_vol": F.when(enough, F.stddev_samp(v).over(f)),
            "vol_ratio": F.when(enough & v.isNotNull(), v / (F.percentile(v, 0.5).over(f) + EPS)),
        }
    )


BARRIER_BPS = 5.0
BARRIER_HORIZON = 50


def _barrier(frame: DataFrame, w: Window) -> DataFrame:
    ahead = w.rowsBetween(1, BARRIER_HORIZON)
    frame = frame.withColumn("_ahead", F.collect_list(F.struct(F.col("microprice").alias("m"))).over(ahead))
    up = F.col("microprice") * (1 + BARRIER_BPS / 10000)
    dn = F.col("microprice") * (1 - BARRIER_BPS / 10000)
    touches = F.transform(
        "_ahead", lambda s: F.when(s["m"] >= up, 1).when(s["m"] <= dn, -1).otherwise(0)
    )
    hit = F.array_position(F.transform(touches, lambda t: t != 0), True)
    first = F.when(hit > 0, F.get(touches, (hit - 1).cast("int")))
    label = (
        F.when(F.col("microprice").isNull(), F.lit(None))
        .when(hit > 0, first)
        .when(F.size("_ahead") >= BARRIER_HORIZON, F.lit(0))
    )
    return frame.withColumns(
        {
            "barrier_label": label.cast("tinyint"),
            "hit_offset": F.when(F.col("microprice").isNotNull() & (hit > 0), hit.cast("int")),
        }
    ).drop("_ahead")


DECAY_HORIZONS = (1, 10, 50, 100, 300, 600)


def _decay(frame: DataFrame, w: Window) -> DataFrame:
    return frame.withColumns({f"ret_h{h}": forward_return(h, w) for h in DECAY_HORIZONS})


@dataclass(frozen=True)
class FeatureGroup:
    compute: Callable[[DataFrame, Window], DataFrame]
    lookback: int
    lookahead: int


GROUPS = {
    "ofi": FeatureGroup(_ofi, OFI_WINDOW, 0),
    "vol": FeatureGroup(_vol, 50, 0),
    "depth_drop": FeatureGroup(_depth_drop, DEPTH_DROP_WINDOW, 0),
    "labels": FeatureGroup(_labels, 0, max(LABEL_HORIZONS)),
    "full_ofi": FeatureGroup(_full_ofi, 1, 0),
    "vol_of_vol": FeatureGroup(_vol_of_vol, 110, 0),
    "barrier": FeatureGroup(_barrier, 0, BARRIER_HORIZON),
    "decay": FeatureGroup(_decay, 0, max(DECAY_HORIZONS)),
}


def session_windows(sessioned: DataFrame, groups: Sequence[str], chunk_rows: int = 50_000) -> DataFrame:
    """Apply the named feature groups within sessions, chunk by chunk."""
    chosen = [GROUPS[g] for g in groups]

    def compute(frame: DataFrame, w: Window) -> DataFrame:
        for g in chosen:
            frame = g.compute(frame, w)
        return frame

    return chunked_frames(
        sessioned,
        keys=("symbol", "session_id"),
        pos_col="session_pos",
        compute=compute,
        lookback=max(g.lookback for g in chosen),
        lookahead=max(g.lookahead for g in chosen),
        chunk_rows=chunk_rows,
    )


FEATURE_MATRIX_COLUMNS = [
    "timestamp_exchange_us", "timestamp_local_us", "symbol", "last_update_id", "is_clean", "date",
    "session_id", "mid_price", "microprice", "spread_bps", "spread_change", "ofi_raw", "ofi_z",
    "realised_vol_1s", "realised_vol_5s", "depth_drop_5", "imbalance_1", "imbalance_3",
    "imbalance_5", "imbalance_10", "best_bid", "best_ask", "label_5rows", "label_10rows",
    "label_50rows",
]


def feature_matrix(book: DataFrame, gap_us: int = SESSION_GAP_US, extra_groups: Sequence[str] = ()) -> DataFrame:
    """One row per book row with session id, features and labels; arrays dropped."""
    sessioned = sessionise(book_scalars(book), gap_us)
    out = session_windows(sessioned, ["ofi", "vol", "depth_drop", "labels", *extra_groups])
    extra = [c for c in out.columns if c.startswith("ret_h")]
    return out.select(*FEATURE_MATRIX_COLUMNS, "session_pos", *extra)


def label_null_counts(features: DataFrame) -> DataFrame:
    """Rows and null labels per symbol, in one pass."""
    return features.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.count_if(F.col(f"label_{h}rows").isNull()).alias(f"null_label_{h}rows")
            for h in LABEL_HORIZONS
        ],
    )


def correlations(rows: DataFrame, keys: Sequence[str], features: Sequence[str], returns: dict) -> DataFrame:
    """Pearson correlation of each feature with each return column: keys, ``feature``, ``horizon``, ``n``, ``corr``.

    ``returns`` names the column of each horizon. All pairs are aggregated in a
    single pass with stable (co)variance aggregates; fewer than two rows or a
    constant side give null.
    """
    aggs = []
    for f in features:
        for h, name in returns.items():
            x, y = F.col(f), F.col(name)
            both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
            xs, ys = F.when(both, x), F.when(both, y)
            tag = f"{f}__{name}"
            aggs += [
                F.count_if(both).alias(f"n__{tag}"),
                F.covar_pop(xs, ys).alias(f"c__{tag}"),
                F.var_pop(xs).alias(f"vx__{tag}"),
                F.var_pop(ys).alias(f"vy__{tag}"),
            ]
    pairs = []
    for f in features:
        for h, name in returns.items():
            tag = f"{f}__{name}"
            n = F.col(f"n__{tag}")
            denom = F.sqrt(F.col(f"vx__{tag}") * F.col(f"vy__{tag}"))
            corr = F.when((n >= 2) & (denom > 0), F.col(f"c__{tag}") / denom)
            pairs.append(F.struct(F.lit(f).alias("feature"), F.lit(h).alias("horizon"), n.alias("n"), corr.alias("corr")))
    return rows.groupBy(*keys).agg(*aggs).select(*keys, F.inline(F.array(*pairs)))


def signal_decay(features: DataFrame, horizons: Sequence[int] = DECAY_HORIZONS) -> DataFrame:
    """Correlation of each model input with returns ``h`` rows ahead, across all symbols.

    ``features`` must carry ``ret_h{h}`` for each horizon (the ``decay`` group).
    """
    return correlations(features, [], MODEL_FEATURES, {h: f"ret_h{h}" for h in horizons}).withColumnRenamed("horizon", "horizon_rows")


HALF_LIFE_HORIZONS_S = (0.1, 0.5, 1.0, 2.0, 5.0, 10.0, 30.0, 60.0)


def returns_after(rows: DataFrame, seconds: Sequence[float] = HALF_LIFE_HORIZONS_S, bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``after_0``, ``after_1``...: the microprice's return so many seconds later within the session.

    The later price is that of the session's last row at or before that time;
    null once the session has ended. Sessions are worked on by the hour, each
    with copies of the rows that follow within the longest horizon.
    """
    at, session = F.col("timestamp_exchange_us"), ["symbol", "session_id"]
    ends = rows.groupBy(*session).agg(F.max("timestamp_exchange_us").alias("_end"))
    longest = int(max(seconds) * 1_000_000)
    own = F.floor(at / bucket_us)
    copied = rows.withColumn("_hour", F.explode(F.sequence(F.floor((at - longest) / bucket_us), own))).withColumn("_own", F.col("_hour") == own)
    tied = Window.partitionBy(*session, "_hour", "timestamp_exchange_us").orderBy("last_update_id")
    last = F.last("microprice").over(tied.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    frame = copied.withColumn("_last", last)
    by_time = Window.partitionBy(*session, "_hour").orderBy("timestamp_exchange_us")
    later = {
        f"_{i}": F.last("_last").over(by_time.rangeBetween(Window.unboundedPreceding, int(s * 1_000_000))) for i, s in enumerate(seconds)
    }
    found = frame.withColumns(later).where("_own").join(ends, session)
    out = {
        f"after_{i}": F.when(F.col("_end") >= at + int(s * 1_000_000), F.try_divide(f"_{i}", "microprice") - 1) for i, s in enumerate(seconds)
    }
    return found.withColumns(out).drop("_hour", "_own", "_last", "_end", *later)


def half_lives(correlated: DataFrame) -> DataFrame:
    """Fit ln|corr| = a - k * horizon per symbol and feature, weighted by corr**2: ``horizons`` fitted and ``half_life_s``."""
    h, r = F.col("horizon"), F.when(F.col("corr") != 0, F.col("corr"))
    w, y = r * r, F.log(F.abs(r))
    sums = {"w": w, "wh": w * h, "wy": w * y, "whh": w * h * h, "why": w * h * y}
    fitted = correlated.groupBy("symbol", "feature").agg(
        F.count(r).cast("int").alias("horizons"), *[F.sum(x).alias(name) for name, x in sums.items()]
    )
    k = F.expr("-try_divide(why - wh * wy / w, whh - wh * wh / w)")
    life = F.when((F.col("horizons") >= 2) & (k > 0), F.log(F.lit(2.0)) / k)
    return fitted.select("symbol", "feature", "horizons", life.alias("half_life_s"))
