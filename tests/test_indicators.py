"""Bar loading and indicators against pandas and plain loops."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from quoteflow.operators import indicators as I
from quoteflow.sources.bars import load_bars

SCHEMA = (
    "symbol string, interval string, open_time_ms bigint, close_time_ms bigint, open string, "
    "high string, low string, close string, volume string, trade_count bigint"
)


def _bars(spark, closes, symbol="TESTUSDQ", interval="1m"):
    rows = [
        (symbol, interval, 60_000 * i, 60_000 * i + 59_999, str(c), str(c), str(c), str(c), "1.0", 5)
        for i, c in enumerate(closes)
    ]
    return load_bars(spark.createDataFrame(rows, SCHEMA))


def test_revisions_and_repeats_resolve_to_one_bar(spark):
    # Rows are made up for the test: one bar exported twice and once revised.
    rows = [
        ("TESTUSDQ", "1m", 0, 59_999, "1", "2", "0.5", "1.5", "10", 3),
        ("TESTUSDQ", "1m", 0, 59_999, "1", "2", "0.5", "1.5", "10", 3),
        ("TESTUSDQ", "1m", 0, 59_999, "1", "2", "0.5", "1.7", "12", 4),
        ("TESTUSDQ", "1m", 60_000, 119_999, "1.7", "1.8", "1.6", "1.65", None, 2),
    ]
    got = load_bars(spark.createDataFrame(rows, SCHEMA)).orderBy("timestamp_us").collect()
    assert [(r.timestamp_us, r.close, r.volume) for r in got] == [(0, 1.7, 12.0), (60_000_000, 1.65, None)]


def test_ema_matches_pandas_adjusted_ewm(spark):
    rng = np.random.default_rng(1)
    closes = list(np.round(100 + np.cumsum(rng.normal(size=900)), 4))
    got = I.ema(_bars(spark, closes)).orderBy("timestamp_us").toPandas()
    want = pd.Series(closes).ewm(span=20, adjust=True).mean()
    assert np.allclose(got.ema_20.to_numpy(), want.to_numpy(), rtol=1e-12)


def _wilder(closes, n=14):
    out = [None] * len(closes)
    d = np.diff(closes)
    gains, losses = np.maximum(d, 0), np.maximum(-d, 0)
    if len(d) < n:
        return out
    ag, al = gains[:n].mean(), losses[:n].mean()
    for t in range(n, len(closes)):
        if t > n:
            ag = (ag * (n - 1) + gains[t - 1]) / n
            al = (al * (n - 1) + losses[t - 1]) / n
        out[t] = 100.0 if al == 0 else 100 - 100 / (1 + ag / al)
    return out


def test_rsi_matches_wilder_loop(spark):
    rng = np.random.default_rng(2)
    closes = list(np.round(50 + np.cumsum(rng.normal(size=800)), 3))
    got = I.rsi(_bars(spark, closes)).orderBy("timestamp_us").collect()
    want = _wilder(np.array(closes))
    for g, w in zip(got, want):
        if w is None:
            assert g.rsi_14 is None
        else:
            assert g.rsi_14 == pytest.approx(w, rel=1e-9)
            assert 0 <= g.rsi_14 <= 100


def test_volatility_ratio_matches_pandas(spark):
    rng = np.random.default_rng(3)
    closes = list(np.round(20 + np.cumsum(rng.normal(scale=0.1, size=400)), 4))
    got = I.volatility_ratio(_bars(spark, closes)).orderBy("timestamp_us").toPandas()
    r = np.log(pd.Series(closes) / pd.Series(closes).shift(1))
    rv = r.rolling(20, min_periods=2).std()
    med = rv.rolling(100, min_periods=2).median()
    ratio = rv / (med + 1e-9)
    for g, w in zip(got.vol_ratio, ratio):
        if w is None or math.isnan(w):
            assert g is None or math.isnan(g)
        else:
            assert g == pytest.approx(w, rel=1e-9)


def test_geometric_sums_cross_chunks(spark):
    rng = np.random.default_rng(4)
    xs = list(rng.normal(size=350))
    df = spark.createDataFrame(
        [("TESTUSDQ", "1m", i, float(x)) for i, x in enumerate(xs)], "symbol string, interval string, pos bigint, x double"
    )
    got = I.geometric_sums(df, "x", 0.5, chunk=100).orderBy("pos").collect()
    num = den = 0.0
    for g, x in zip(got, xs):
        num, den = 0.5 * num + x, 0.5 * den + 1
        assert g.gs_num == pytest.approx(num, rel=1e-12, abs=1e-12)
        assert g.gs_den == pytest.approx(den, rel=1e-12)


def test_long_flat_stretches_and_long_spans_keep_their_history(spark):
    rng = np.random.default_rng(4)
    moving = list(np.round(100 + np.cumsum(rng.normal(size=500)), 4))
    closes = moving + [moving[-1]] * 2500 + list(np.round(moving[-1] + np.cumsum(rng.normal(size=500)), 4))
    bars = _bars(spark, closes)
    want = pd.Series(closes).ewm(span=500, adjust=True).mean()
    got = I.ema(bars, span=500).orderBy("timestamp_us").toPandas()
    assert np.allclose(got.ema_500.to_numpy(), want.to_numpy(), rtol=1e-10)
    rsi = I.rsi(bars).orderBy("timestamp_us").toPandas().rsi_14.to_numpy()
    assert np.allclose(rsi[14:], np.array(_wilder(closes)[14:], float), rtol=1e-6)


def test_stored_intervals_stay_text(spark, tmp_path):
    from quoteflow.plans.bars import load_kline_bars

    rows = [("TESTUSDQ", "1d", 0, 59_999, "1", "2", "0.5", "1.5", "10", 3)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/kline_bars.parquet")
    assert [r.interval for r in load_kline_bars(spark, str(tmp_path)).collect()] == ["1d"]
