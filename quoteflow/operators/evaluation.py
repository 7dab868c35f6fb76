"""Signal evaluation after spread and fees, as table operators.

Orders are priced against the book in force at submission with an as-of
lookup. Model signals become long round trips: every scored row over the
threshold whose row ``h`` positions later is in the same session is a
candidate, and the trips actually taken are the greedy non-overlapping
subset (earliest first, the next at least ``h`` rows after the last entry).

The greedy selection is a recurrence. ``operators.selection`` resolves it in
chunks of positions, so no session is ever one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import quotes as Q
from quoteflow.operators.asof import book_quotes_at
from quoteflow.operators.ordering import HOUR_US, chunked_frames, sequence_rows
from quoteflow.operators.selection import take_in_turn

DEFAULT_FEE_BPS = 10.0
THRESHOLD = 0.55
HOLDING_ROWS = 10
LATENCIES_MS = (0, 10, 50, 100, 500)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders with the fee defaulted; ``way`` is the side without white space or capitals."""
    return orders.distinct().select(
        "order_id", "symbol", "submit_local_us",
        "side",
        F.lower(F.regexp_replace("side", r"^\s+|\s+$", "")).alias("way"),
        "quantity",
        F.coalesce(F.col("fee_bps"), F.lit(DEFAULT_FEE_BPS)).alias("fee_bps"),
    )


def _order_status(quote_price):
    bad = F.col("way").isNull() | ~F.col("way").isin("buy", "sell") | F.col("quantity").isNull() | (F.col("quantity") <= 0)
    return F.when(bad, "rejected").when(F.col("quote").isNull() | quote_price.isNull(), "no_quote").otherwise("filled")


def taker_fills(orders: DataFrame, book: DataFrame) -> DataFrame:
    """Each order priced as a taker at the best opposite quote in force at submission."""
    quoted = book_quotes_at(clean_orders(orders), book, F.col("submit_local_us"), by_local=True)
    price = F.when(F.col("way") == "buy", F.col("quote.best_ask")).otherwise(F.col("quote.best_bid"))
    status = _order_status(price)
    filled = status == "filled"
    return quoted.select(
        "order_id", "symbol", "submit_local_us", "side", "quantity",
        status.alias("status"),
        F.when(filled, price).alias("price"),
        F.when(filled, price * F.col("quantity")).alias("notional"),
        "fee_bps",
        F.col("quote.update_id").alias("quote_update_id"),
    )


def cost_and_impact(orders: DataFrame, book: DataFrame) -> DataFrame:
    """Average fill price, spread cost, fee and impact of walking the visible book."""
    levels = {
        "bid_prices": F.col("bid_prices"), "bid_quantities": F.col("bid_quantities"),
        "ask_prices": F.col("ask_prices"), "ask_quantities": F.col("ask_quantities"),
        "mid": Q.mid_price(),
    }
    quoted = book_quotes_at(clean_orders(orders), book, F.col("submit_local_us"), by_local=True, extra=levels)
    buy = F.col("way") == "buy"
    price = F.when(buy, F.col("quote.best_ask")).otherwise(F.col("quote.best_bid"))
    quoted = quoted.where(_order_status(price) == "filled")
    prices = F.when(buy, F.col("quote.ask_prices")).otherwise(F.col("quote.bid_prices"))
    qtys = F.when(buy, F.col("quote.ask_quantities")).otherwise(F.col("quote.bid_quantities"))
    real = F.filter(F.arrays_zip(prices.alias("p"), qtys.alias("q")), lambda s: ~F.isnan(s["p"]) & ~F.isnan(s["q"]))
    start = F.struct(F.lit(0.0).alias("filled"), F.lit(0.0).alias("cost"))

    def take(acc, lv):
        t = F.least(lv["q"], F.greatest(F.col("quantity") - acc["filled"], F.lit(0.0)))
        return F.struct((acc["filled"] + t).alias("filled"), (acc["cost"] + t * lv["p"]).alias("cost"))

    walked = quoted.withColumn("w", F.aggregate(real, start, take))
    filled = F.col("w.filled")
    vwap = F.try_divide(F.col("w.cost"), filled)
    mid = F.col("quote.mid")
    return walked.select(
        "order_id", "symbol", "submit_local_us", "side", "quantity",
        filled.alias("filled_qty"),
        (F.col("quantity") - filled).alias("unfilled_qty"),
        vwap.alias("vwap"),
        F.when(buy, (vwap - mid) * filled).otherwise((mid - vwap) * filled).alias("spread_cost"),
        (vwap * filled * F.col("fee_bps") / 10000).alias("fee"),
        F.when(buy, (vwap / F.col("quote.best_ask") - 1) * 10000)
        .otherwise((1 - vwap / F.col("quote.best_bid")) * 10000)
        .alias("impact_bps"),
    )


def sequence_scored(scored: DataFrame) -> DataFrame:
    """Number scored rows per symbol (``pos``) and within their session (``session_pos``)."""
    return sequence_rows(scored.drop("session_pos", "pos"), keys=("symbol",), session_col="session_id")


TRIP_COLUMNS = ["symbol", "session_id", "entry_us", "entry_update_id", "exit_us", "entry_price", "exit_price", "net"]


def round_trip_candidates(seq: DataFrame, threshold: float = THRESHOLD, holding_rows: int = HOLDING_ROWS,
                          fee_bps: float = DEFAULT_FEE_BPS) -> DataFrame:
    """Rows over the threshold priced as one-unit long trips held ``holding_rows`` rows.

    ``seq`` is ``sequence_scored`` output. Keeps ``entry_pos`` (position
    within the session) for the selection step.
    """
    if holding_rows < 1:
        raise ValueError("holding_rows must be at least 1")
    h = holding_rows

    def compute(frame, w):
        return frame.withColumns(
            {
                "exit_us": F.lead("timestamp_exchange_us", h).over(w),
                "exit_price": F.lead("best_bid", h).over(w),
            }
        )

    # Exit rows are any scored rows, so the lead runs over all of them.
    led = chunked_frames(seq, ("symbol", "session_id"), "session_pos", compute, 0, h)
    cand = led.where(
        (F.col("prob_up") >= threshold) & F.col("exit_us").isNotNull()
        & F.col("best_ask").isNotNull() & F.col("exit_price").isNotNull()
    )
    entry, exit_ = F.col("best_ask"), F.col("exit_price")
    net = exit_ - entry - (entry + exit_) * F.lit(fee_bps) / 10000
    return cand.select(
        "symbol", "session_id",
        F.col("timestamp_exchange_us").alias("entry_us"),
        F.col("last_update_id").alias("entry_update_id"),
        "exit_us",
        entry.alias("entry_price"),
        exit_.alias("exit_price"),
        net.alias("net"),
        F.col("session_pos").alias("entry_pos"),
    )


def round_trips(candidates: DataFrame, holding_rows: int = HOLDING_ROWS) -> DataFrame:
    """The non-overlapping candidates of each session, taken earliest first."""
    chosen = take_in_turn(candidates, ["symbol", "session_id"], "entry_pos", holding_rows)
    return chosen.where("taken").select(*candidates.columns)


def boundary_skips(seq: DataFrame, trips: DataFrame, threshold: float = THRESHOLD,
                   holding_rows: int = HOLDING_ROWS) -> DataFrame:
    """Per symbol: signals met while flat whose exit would fall in another session.

    Such a row lies in the last ``h`` rows of its session, outside the
    symbol's final ``h`` rows, at or after the session's last taken exit.
    """
    h = holding_rows
    sizes = seq.groupBy("symbol", "session_id").agg(F.count(F.lit(1)).alias("session_rows"))
    totals = seq.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    exits = trips.groupBy("symbol", "session_id").agg(F.max(F.col("entry_pos") + h).alias("last_exit"))
    rows = (
        seq.where(F.col("prob_up") >= threshold)
        .join(sizes, ["symbol", "session_id"])
        .join(totals, "symbol")
        .join(exits, ["symbol", "session_id"], "left")
    )
    skip = (
        (F.col("pos") < F.col("n") - h)
        & (F.col("session_pos") + h > F.col("session_rows") - 1)
        & (F.col("last_exit").isNull() | (F.col("session_pos") >= F.col("last_exit")))
    )
    counted = rows.groupBy("symbol").agg(F.count_if(skip).alias("skips"))
    return totals.select("symbol").join(counted, "symbol", "left").select(
        "symbol", F.coalesce("skips", F.lit(0)).cast("bigint").alias("skips")
    )


def pnl_summary(scored: DataFrame, trips: DataFrame, skips: DataFrame) -> DataFrame:
    """Per symbol: rows scored, trades, total and mean net, win rate and boundary skips."""
    rows = scored.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_scored"))
    t = trips.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("net").alias("total_net"),
        F.avg("net").alias("mean_net"),
        F.avg(F.when(F.col("net") > 0, 1.0).otherwise(0.0)).alias("win_rate"),
    )
    return rows.join(t, "symbol", "left").join(skips, "symbol", "left").select(
        "symbol", "rows_scored",
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce("total_net", F.lit(0.0)).alias("total_net"),
        "mean_net", "win_rate",
        F.coalesce("skips", F.lit(0)).cast("bigint").alias("boundary_skips"),
    )


def equity_curve(trips: DataFrame) -> DataFrame:
    """Running profit, drawdown from the running peak (at least 0) and per-symbol Sharpe ratio.

    Both run within each hour of entries first. What earlier hours add comes
    from a table with one row per hour, so no task holds all trips of a symbol.
    """
    w = Window.partitionBy("symbol", "hour").orderBy("entry_us", "entry_update_id").rowsBetween(Window.unboundedPreceding, 0)
    stats = trips.groupBy("symbol").agg(
        F.avg("net").alias("m"), F.stddev_samp("net").alias("s"), F.count(F.lit(1)).alias("k")
    )
    sharpe = F.when((F.col("k") >= 2) & (F.col("s") > 0), F.col("m") / F.col("s"))
    curve = trips.withColumn("hour", F.floor(F.col("entry_us") / HOUR_US)).withColumn("gained", F.sum("net").over(w))
    curve = curve.withColumn("highest", F.max("gained").over(w))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = curve.groupBy("symbol", "hour").agg(F.sum("net").alias("gained"), F.max("gained").alias("highest"))
    hours = hours.withColumn("before", F.coalesce(F.sum("gained").over(earlier), F.lit(0.0)))
    hours = hours.select("symbol", "hour", "before", F.max(F.col("before") + F.col("highest")).over(earlier).alias("peak_before"))
    curve = curve.join(hours, ["symbol", "hour"]).withColumn("cum_net", F.col("before") + F.col("gained"))
    curve = curve.withColumn("peak", F.greatest("peak_before", F.col("before") + F.col("highest"), F.lit(0.0)))
    return curve.join(F.broadcast(stats), "symbol").select(
        "symbol", "entry_us", "entry_update_id", "net", "cum_net",
        (F.col("peak") - F.col("cum_net")).alias("drawdown"),
        sharpe.alias("sharpe"),
    )


def pnl_by_latency(trips: DataFrame, book: DataFrame, latencies_ms=LATENCIES_MS,
                   fee_bps: float = DEFAULT_FEE_BPS) -> DataFrame:
    """Trips re-priced at the quotes in force a fixed delay after entry and exit."""
    legs = trips.select(
        "symbol", "entry_us", "entry_update_id", "exit_us",
        F.explode(F.array(*[F.lit(d) for d in latencies_ms])).alias("delay_ms"),
    ).select(
        "symbol", "entry_us", "entry_update_id", "delay_ms",
        F.inline(F.array(
            F.struct(F.lit("entry").alias("leg"), F.col("entry_us").alias("at_us")),
            F.struct(F.lit("exit").alias("leg"), F.col("exit_us").alias("at_us")),
        )),
    )
    quoted = book_quotes_at(legs, book, F.col("at_us") + F.col("delay_ms") * 1000, by_local=False)
    priced = quoted.groupBy("symbol", "entry_us", "entry_update_id", "delay_ms").agg(
        F.max(F.when(F.col("leg") == "entry", F.col("quote.best_ask"))).alias("entry_price"),
        F.max(F.when(F.col("leg") == "exit", F.col("quote.best_bid"))).alias("exit_price"),
    ).where(F.col("entry_price").isNotNull() & F.col("exit_price").isNotNull())
    e, x = F.col("entry_price"), F.col("exit_price")
    priced = priced.withColumn("net", x - e - (e + x) * F.lit(fee_bps) / 10000)
    return priced.groupBy("symbol", F.col("delay_ms").cast("int").alias("delay_ms")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("net").alias("total_net"),
        F.avg("net").alias("mean_net"),
        F.avg(F.when(F.col("net") > 0, 1.0).otherwise(0.0)).alias("win_rate"),
    )
