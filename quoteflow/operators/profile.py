"""Descriptive profiles of book rows and trades: spreads, depth, latency, activity.

All of these are grouped aggregates with map-side partial aggregation. Exact
percentiles come from counts per distinct value (``ranks``), so no task holds
a group's values; the ``approx_*`` variants use ``percentile_approx`` with a
rank error of at most one part in ``APPROX_ACCURACY``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import quotes as Q
from quoteflow.operators.ranks import exact_percentiles

NOMINAL_ROWS_PER_DAY = 864_000  # 10 updates a second for a whole day
APPROX_ACCURACY = 10_000  # rank error at most rows / 10,000


def _with_percentiles(rows: DataFrame, value: str, probs, approx: bool, *aggs: Column) -> DataFrame:
    """Aggregates per symbol, with the percentiles of ``value`` in ``q``."""
    if approx:
        points = F.array(*[F.lit(p) for p in probs])
        return rows.groupBy("symbol").agg(*aggs, F.percentile_approx(value, points, APPROX_ACCURACY).alias("q"))
    return rows.groupBy("symbol").agg(*aggs).join(exact_percentiles(rows, ["symbol"], value, probs), "symbol", "left")


def _spread_rows(book: DataFrame) -> DataFrame:
    return book.where(F.col("is_clean")).select(
        "symbol",
        (Q.ask_price() - Q.bid_price()).alias("spread"),
        Q.mid_price().alias("mid"),
    ).where(F.col("spread").isNotNull())


def spread_distribution(book: DataFrame, approx: bool = False) -> DataFrame:
    """Mean and p50/p95/p99 of the absolute spread, each over the mean mid, in bp."""
    probs = (0.5, 0.95, 0.99)
    agg = _with_percentiles(
        _spread_rows(book), "spread", probs, approx,
        F.count(F.lit(1)).alias("rows"),
        F.avg("mid").alias("mean_mid"),
        F.avg("spread").alias("mean_spread"),
    )
    scale = F.lit(10000.0) / F.col("mean_mid")
    return agg.select(
        "symbol", "rows", "mean_mid",
        (F.col("mean_spread") * scale).alias("mean_bps"),
        *[(F.col("q")[i] * scale).alias(f"p{int(p * 100)}_bps") for i, p in enumerate(probs)],
    )


def book_depth_summary(book: DataFrame) -> DataFrame:
    """Per symbol and date over clean rows: rows and mean best bid and ask quantity."""
    return book.where(F.col("is_clean")).groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(Q.bid_qty()).alias("mean_bid_qty"),
        F.avg(Q.ask_qty()).alias("mean_ask_qty"),
    )


MULTI_LEVEL_DEPTHS = (1, 5, 10, 20)


def multi_level_depth(book: DataFrame) -> DataFrame:
    """Per symbol and date over clean rows: mean quantity within the top k levels per side."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for side, arr in (("bid", "bid_quantities"), ("ask", "ask_quantities")):
        for k in MULTI_LEVEL_DEPTHS:
            aggs.append(F.avg(Q.top_quantity(arr, k)).alias(f"{side}_depth_{k}"))
    return book.where(F.col("is_clean")).groupBy("symbol", "date").agg(*aggs)


def clean_fraction_by_date(book: DataFrame) -> DataFrame:
    """Per symbol and date: total rows, clean rows and percent clean."""
    agg = book.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_clean")).alias("clean_rows"),
    )
    return agg.withColumn("pct_clean", F.col("clean_rows") * 100.0 / F.col("total_rows"))


def daily_coverage(book: DataFrame) -> DataFrame:
    """Per symbol and date: rows, time span and share of a nominal 10 Hz day."""
    agg = book.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp_exchange_us").alias("first_us"),
        F.max("timestamp_exchange_us").alias("last_us"),
    )
    return agg.withColumns(
        {
            "span_s": (F.col("last_us") - F.col("first_us")) / 1e6,
            "coverage_pct": F.col("rows") * 100.0 / NOMINAL_ROWS_PER_DAY,
        }
    )


def latency_profile(book: DataFrame) -> DataFrame:
    """Per symbol: receipt delay (local minus exchange time) mean, p50/p90/p99 and max."""
    delay = F.col("timestamp_local_us") - F.col("timestamp_exchange_us")
    agg = _with_percentiles(
        book.select("symbol", delay.alias("delay_us")), "delay_us", (0.5, 0.9, 0.99), False,
        F.count(F.lit(1)).alias("rows"),
        F.avg("delay_us").alias("mean_us"),
        F.max("delay_us").alias("max_us"),
    )
    return agg.select(
        "symbol", "rows", "mean_us",
        F.col("q")[0].alias("p50_us"), F.col("q")[1].alias("p90_us"), F.col("q")[2].alias("p99_us"),
        "max_us",
    )


def trade_arrival_by_hour(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC hour of day: trade count and volume, summed over all dates."""
    hour = F.hour(F.timestamp_micros("timestamp_exchange_us"))
    return trades.groupBy("symbol", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").alias("volume")
    )


TRADE_SIZE_PROBS = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def trade_size_distribution(trades: DataFrame, approx: bool = False) -> DataFrame:
    """Per symbol: trade count, quantity percentiles (interpolated or approximate), max and mean."""
    agg = _with_percentiles(
        trades, "quantity", TRADE_SIZE_PROBS, approx,
        F.count(F.lit(1)).alias("trades"),
        F.max("quantity").alias("max"),
        F.avg("quantity").alias("mean"),
    )
    return agg.select(
        "symbol", "trades",
        *[F.col("q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(TRADE_SIZE_PROBS)],
        "max", "mean",
    )


# The documented ad-hoc query over the registered views: daily rows and mean
# absolute spread, no clean filter, NaN best prices left out of the mean.
DAILY_SPREAD_SQL = """
SELECT symbol,
       date,
       count(*) AS rows,
       avg(CASE WHEN NOT isnan(get(ask_prices, 0)) AND NOT isnan(get(bid_prices, 0))
                THEN get(ask_prices, 0) - get(bid_prices, 0) END) AS mean_spread
FROM lob_snapshots
GROUP BY symbol, date
"""


def depth_curve(book: DataFrame, depth: int = 20) -> DataFrame:
    """One row per book row, side and level: price, quantity and cumulative quantity."""

    def side(name: str, prices: str, qtys: str) -> Column:
        levels = F.sequence(F.lit(0), F.lit(depth - 1))
        q = F.transform(levels, lambda i: F.coalesce(F.nanvl(F.get(F.col(qtys), i), F.lit(0.0)), F.lit(0.0)))
        # One pass over the side; each level adds to the one before.
        start = F.array().cast("array<struct<qty: double, cum: double>>")
        sums = F.aggregate(
            q,
            start,
            lambda done, x: F.concat(
                done, F.array(F.struct(x.alias("qty"), (x + F.coalesce(F.get(done, F.size(done) - 1)["cum"], F.lit(0.0))).alias("cum")))
            ),
        )
        return F.transform(
            sums,
            lambda s, i: F.struct(
                F.lit(name).alias("side"),
                (i + 1).alias("level"),
                Q.level(F.col(prices), i).alias("price"),
                s["qty"].alias("qty"),
                s["cum"].alias("cum_qty"),
            ),
        )

    levels = F.concat(side("bid", "bid_prices", "bid_quantities"), side("ask", "ask_prices", "ask_quantities"))
    return book.select("symbol", "last_update_id", "timestamp_local_us", F.inline(levels))


def liquidity_heatmap(book: DataFrame, levels: int = 10, bucket_us: int = 1_000_000) -> DataFrame:
    """Resting quantity by time bucket, side and price from each bucket's last book row."""
    bucket = (F.floor(F.col("timestamp_exchange_us") / bucket_us) * bucket_us).cast("bigint")
    order = F.struct("timestamp_exchange_us", "last_update_id")
    last = book.groupBy("symbol", bucket.alias("bucket_us")).agg(
        F.max_by(
            F.struct(
                F.slice("bid_prices", 1, levels).alias("bp"),
                F.slice("bid_quantities", 1, levels).alias("bq"),
                F.slice("ask_prices", 1, levels).alias("ap"),
                F.slice("ask_quantities", 1, levels).alias("aq"),
            ),
            order,
        ).alias("b")
    )

    def side(name, p, q):
        return F.transform(
            F.arrays_zip(F.col(f"b.{p}").alias("price"), F.col(f"b.{q}").alias("qty")),
            lambda s: F.struct(F.lit(name).alias("side"), s["price"].alias("price"), s["qty"].alias("qty")),
        )

    cells = F.filter(
        F.concat(side("bid", "bp", "bq"), side("ask", "ap", "aq")),
        lambda s: ~F.isnan(s["price"]) & ~F.isnan(s["qty"]),
    )
    return last.select("symbol", "bucket_us", F.inline(cells))


def spread_by_volume_regime(rows: DataFrame, trades: DataFrame) -> DataFrame:
    """Mean spread in busy, normal and quiet minutes, classed by traded volume.

    ``rows`` are book rows with ``spread_bps``. Minutes are those holding a
    book row; a minute is busy above the 75th percentile of the symbol's
    minute volumes and quiet below the 25th.
    """
    minute = F.floor(F.col("timestamp_exchange_us") / 60_000_000).cast("bigint")
    book_min = rows.groupBy("symbol", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("spread_bps").isNotNull(), F.col("spread_bps"))).alias("spread_sum"),
        F.count("spread_bps").alias("spread_n"),
    )
    vol_min = trades.groupBy("symbol", minute.alias("minute")).agg(F.sum("quantity").alias("volume"))
    mins = book_min.join(vol_min, ["symbol", "minute"], "left").withColumn(
        "volume", F.coalesce("volume", F.lit(0.0))
    )
    cuts = mins.groupBy("symbol").agg(
        F.percentile("volume", F.array(F.lit(0.25), F.lit(0.75))).alias("q")
    )
    classed = mins.join(cuts, "symbol").withColumn(
        "regime",
        F.when(F.col("volume") > F.col("q")[1], "busy")
        .when(F.col("volume") < F.col("q")[0], "quiet")
        .otherwise("normal"),
    )
    agg = classed.groupBy("symbol", "regime").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum("rows").alias("rows"),
        F.sum("spread_sum").alias("s"),
        F.sum("spread_n").alias("n"),
    )
    return agg.select("symbol", "regime", "minutes", "rows", F.try_divide("s", "n").alias("mean_spread_bps"))


def ofi_by_bucket(rows: DataFrame, bucket_us: int = 1_000_000) -> DataFrame:
    """Full order-flow imbalance summed per symbol and time bucket."""
    bucket = (F.floor(F.col("timestamp_exchange_us") / bucket_us) * bucket_us).cast("bigint")
    return rows.groupBy("symbol", bucket.alias("bucket_us")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("ofi_full"), F.lit(0.0)).alias("ofi_sum"),
    )


def daily_report(book: DataFrame, trades: DataFrame) -> DataFrame:
    """Per symbol and date: spread, first, highest, lowest and last trade price, volume and the buyers' part of it."""
    spreads = book.groupBy("symbol", "date").agg(F.count("*").alias("book_rows"), F.avg(Q.spread_bps()).alias("mean_spread_bps"))
    place = F.struct("timestamp_exchange_us", "file_name", "line_no")
    quantity = F.col("quantity")
    days = trades.groupBy("symbol", "date").agg(
        F.count("*").alias("trades"),
        F.min_by("price", place).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", place).alias("close"),
        F.sum("quantity").alias("volume"),
        F.sum(F.when(F.col("side") == "buy", quantity).otherwise(0.0)).alias("buy_volume"),
        F.sum(F.col("price") * quantity).alias("value"),
    )
    both = spreads.join(days, ["symbol", "date"], "full").withColumn("vwap", F.try_divide("value", "volume")).drop("value")
    return both.fillna(0, ["book_rows", "trades", "volume", "buy_volume"])
