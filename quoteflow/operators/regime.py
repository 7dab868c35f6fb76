"""The market regime at a point in time, taken from candles that had closed by then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.asof import asof_latest
from quoteflow.operators.indicators import SERIES, ema, rsi, volatility_ratio
from quoteflow.session import materialise

MINUTE_US = 60_000_000
INTERVALS_US = {"1m": MINUTE_US, "5m": 5 * MINUTE_US, "15m": 15 * MINUTE_US, "1h": 60 * MINUTE_US}
CONTEXT = ["bar_us", "trend", "rsi_14", "vol_ratio"]


def regimes(bars: DataFrame) -> DataFrame:
    """Trend, RSI and volatility ratio of each bar, with the time at which it closes."""
    key = [*SERIES, "timestamp_us"]
    known = ema(bars).join(rsi(bars), key).join(volatility_ratio(bars), key)
    length = F.create_map(*[F.lit(x) for pair in INTERVALS_US.items() for x in pair])[F.col("interval")]
    return known.select(
        *SERIES, F.col("timestamp_us").alias("bar_us"), (F.col("timestamp_us") + length).alias("closes_us"),
        (F.try_divide("close", "ema_20") - 1).alias("trend"), "rsi_14", "vol_ratio",
    )


def add_regime_context(rows: DataFrame, bars: DataFrame) -> DataFrame:
    """Each row once for each interval its symbol has bars of, with the last bar closed by then.

    Bars that close after a row never change it. The context is null before
    the first bar has closed. A row whose symbol has no bars stays, with a
    null interval.
    """
    bars = materialise(bars.where(F.col("interval").isin(*INTERVALS_US)), "regime-bars")
    intervals = bars.groupBy("symbol").agg(F.collect_set("interval").alias("intervals"))
    each = rows.join(intervals, "symbol", "left").withColumn("interval", F.explode_outer("intervals")).drop("intervals")
    # The look-up reads both sides twice.
    each, closed = materialise(each, "rows-by-interval"), materialise(regimes(bars), "regimes")
    at = F.col("timestamp_exchange_us")
    found = asof_latest(each, closed, SERIES, at, "closes_us", ["bar_us"], {c: F.col(c) for c in CONTEXT}, out="_regime")
    return found.select(*each.columns, *[F.col(f"_regime.{c}").alias(c) for c in CONTEXT])
