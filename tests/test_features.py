"""Book-row formulas on hand-computed rows, and session features against pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteflow.functions import quotes as Q
from quoteflow.operators import features as FE
from quoteflow.operators.normalise import Normalisation
from quoteflow.sources.feed import read_feed_lines

from conftest import data_dir

NAN = float("nan")
SCHEMA = (
    "timestamp_exchange_us bigint, timestamp_local_us bigint, symbol string, last_update_id bigint, "
    "bid_prices array<double>, bid_quantities array<double>, ask_prices array<double>, "
    "ask_quantities array<double>, is_clean boolean, date date"
)


def _pad(xs, n=5):
    return [float(x) for x in xs] + [NAN] * (n - len(xs))


def _book(spark, rows):
    import datetime

    d = datetime.date(2030, 1, 1)
    return spark.createDataFrame(
        [(t, t, "KELPEURQ", i, _pad(bp), _pad(bq), _pad(ap), _pad(aq), True, d) for t, i, bp, bq, ap, aq in rows],
        SCHEMA,
    )


# Made-up books: the bid side is deeper, then the best ask moves up and a side runs dry.
DEEP_BID = (1893502800000000, 41, [20.0, 19.5, 19.0], [6, 2, 1], [20.4, 20.5], [2, 1])
ASK_UP = (1893502800250000, 42, [20.0, 19.5, 19.0], [6, 2, 1], [20.8, 21.0], [2, 3])
SAME_AGAIN = (1893502800500000, 43, [20.0], [6], [20.8], [2])
NO_ASK = (1893502800750000, 44, [20.0], [6], [], [])


def test_quote_formulas(spark):
    r = _book(spark, [DEEP_BID]).select(
        Q.mid_price().alias("mid"), Q.microprice().alias("mp"), Q.spread_bps().alias("sp"),
        *[Q.book_imbalance(n).alias(f"i{n}") for n in (1, 2, 3, 10)],
    ).first()
    assert r.mid == pytest.approx(20.2)
    # Six wait to buy and two to sell, so the price leans three quarters of the way to the ask.
    assert r.mp == pytest.approx(20.3)
    assert r.sp == pytest.approx(0.4 / 20.2 * 10_000)
    assert (r.i1, r.i2) == (pytest.approx(4 / 8), pytest.approx(5 / 11))
    assert r.i3 == r.i10 == pytest.approx(6 / 12)


def test_an_empty_side_has_no_price(spark):
    r = _book(spark, [NO_ASK]).select(
        Q.mid_price().alias("mid"), Q.microprice().alias("mp"), Q.spread_bps().alias("sp"), Q.book_imbalance(3).alias("i3")
    ).first()
    assert (r.mid, r.mp, r.sp, r.i3) == (None, None, None, 1.0)


def test_label_of_the_next_row(spark):
    seq = FE.sessionise(FE.book_scalars(_book(spark, [DEEP_BID, ASK_UP, SAME_AGAIN, NO_ASK])))

    def one_ahead(frame, w):
        return frame.withColumn("lab", FE.direction_label(FE.forward_return(1, w)))

    from quoteflow.operators.ordering import chunked_frames

    got = chunked_frames(seq, ("symbol", "session_id"), "session_pos", one_ahead, 0, 1).orderBy("last_update_id").collect()
    # Up, a tie, nothing to compare with, the end.
    assert [r.lab for r in got] == [1, None, None, None]


def _pandas_features(book_pdf: pd.DataFrame) -> pd.DataFrame:
    """Session features the slow, obvious way, one session at a time."""

    def lv(a, i):
        v = a[i] if i < len(a) else NAN
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    df = book_pdf.sort_values(["symbol", "timestamp_exchange_us", "last_update_id"]).reset_index(drop=True)
    df["bq"] = [lv(a, 0) for a in df.bid_quantities]
    df["aq"] = [lv(a, 0) for a in df.ask_quantities]
    bp = [lv(a, 0) for a in df.bid_prices]
    ap = [lv(a, 0) for a in df.ask_prices]
    df["mp"] = [
        (a * bq + b * aq) / (bq + aq) if None not in (a, b, bq, aq) and bq + aq != 0 else None
        for a, b, bq, aq in zip(ap, bp, df.bq, df.aq)
    ]
    df["d5"] = [
        sum(x for x in list(b[:5]) + list(a[:5]) if not math.isnan(x))
        for b, a in zip(df.bid_quantities, df.ask_quantities)
    ]
    out = []
    for _, g in df.groupby("symbol", sort=False):
        sess = (g.timestamp_exchange_us.diff() > 5_000_000).cumsum()
        for _, s in g.groupby(sess, sort=False):
            s = s.copy()
            mp = s.mp.astype(float)
            bq, aq = s.bq.astype(float), s.aq.astype(float)
            s["ofi_raw"] = (bq - bq.shift(1)) - (aq - aq.shift(1))
            roll = s.ofi_raw.rolling(100, min_periods=2)
            s["ofi_z"] = (s.ofi_raw - roll.mean()) / (roll.std() + 1e-9)
            r = mp / mp.shift(1) - 1
            s["rv10"] = r.rolling(10, min_periods=2).std()
            s["dd"] = s.d5 / (s.d5.rolling(100, min_periods=2).max() + 1e-9)
            ret = (mp.shift(-10) - mp) / mp
            s["lab10"] = np.where(ret > 0, 1.0, np.where(ret < 0, 0.0, np.nan))
            out.append(s)
    return pd.concat(out)


def test_session_features_match_pandas(spark):
    lines = read_feed_lines(spark, f"{data_dir('sf0.001')}/feed_lines.parquet")
    book = Normalisation(lines).book
    got = {
        (r.symbol, r.last_update_id, r.timestamp_local_us): r
        for r in FE.feature_matrix(book).collect()
    }
    want = _pandas_features(book.toPandas())
    assert len(got) == len(want)

    def close(a, b):
        if a is None or (isinstance(a, float) and math.isnan(a)):
            return b is None or (isinstance(b, float) and math.isnan(b))
        return b is not None and not math.isnan(b) and a == pytest.approx(b, rel=1e-7, abs=1e-12)

    for w in want.itertuples(index=False):
        g = got[(w.symbol, w.last_update_id, w.timestamp_local_us)]
        assert close(w.ofi_raw, g.ofi_raw)
        assert close(w.ofi_z, g.ofi_z)
        assert close(w.rv10, g.realised_vol_1s)
        assert close(w.dd, g.depth_drop_5)
        assert close(w.lab10, None if g.label_10rows is None else float(g.label_10rows))


def test_signal_decay_correlations_are_bounded(spark):
    lines = read_feed_lines(spark, f"{data_dir('sf0.001')}/feed_lines.parquet")
    fm = FE.feature_matrix(Normalisation(lines).book, extra_groups=["decay"])
    rows = FE.signal_decay(fm).collect()
    assert len(rows) == len(FE.MODEL_FEATURES) * len(FE.DECAY_HORIZONS)
    assert all(r.corr is None or -1 - 1e-9 <= r.corr <= 1 + 1e-9 for r in rows)


def test_label_null_counts(spark):
    book = _book(spark, [DEEP_BID, ASK_UP, NO_ASK])
    fm = FE.feature_matrix(book)
    r = FE.label_null_counts(fm).first()
    assert (r.rows, r.null_label_5rows, r.null_label_10rows, r.null_label_50rows) == (3, 3, 3, 3)
    assert fm.where(F.col("session_id") != 0).count() == 0
