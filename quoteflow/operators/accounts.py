"""Positions and profit of paper strategies, at average cost.

The position after each fill is a running sum. Once it is known, a fill
changes the cost of the open position in a straight line: it adds to it, cuts
it in proportion, or starts it anew. Straight lines chain into one, so each
hour of fills folds into a single line on its own, and only these lines are
put in order for the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import quotes as Q
from quoteflow.operators.ordering import HOUR_US

FLAT = 1e-9  # smaller positions are none
LINE = ("keep", "add", "gain", "gain_of_cost")


def _snap(position: Column) -> Column:
    return F.when(F.abs(position) < FLAT, 0.0).otherwise(position)


def _chain(lines: Column) -> Column:
    """One line for several in order: cost -> keep * cost + add, with gain + gain_of_cost * cost realised."""
    start = F.struct(*[F.lit(x).alias(n) for n, x in zip(LINE, (1.0, 0.0, 0.0, 0.0))])

    def both(a: Column, b: Column) -> Column:
        return F.struct(
            (b["keep"] * a["keep"]).alias("keep"),
            (b["keep"] * a["add"] + b["add"]).alias("add"),
            (a["gain"] + b["gain"] + b["gain_of_cost"] * a["add"]).alias("gain"),
            (a["gain_of_cost"] + b["gain_of_cost"] * a["keep"]).alias("gain_of_cost"),
        )

    return F.aggregate(lines, start, both)


def strategy_pnl(fills: DataFrame, book: DataFrame) -> DataFrame:
    """Position, average cost and profit of each (strategy, symbol) with a fill.

    ``fills`` has strategy, symbol, submit_local_us, order_id, side, quantity,
    price, notional and fee_bps. Buys add to the position and sells take from
    it, through zero if need be. Open positions are valued at the symbol's last
    mid price in ``book``. A null strategy is one of its own.
    """
    trimmed = F.regexp_replace("strategy", r"^\s+|\s+$", "")
    buys = F.lower(F.regexp_replace("side", r"^\s+|\s+$", "")) == "buy"
    rows = fills.select(
        F.struct(trimmed.alias("strategy"), "symbol").alias("account"),
        F.floor(F.col("submit_local_us") / HOUR_US).alias("hour"),
        F.struct("submit_local_us", "order_id").alias("place"),
        F.when(buys, F.col("quantity")).otherwise(-F.col("quantity")).alias("q"),
        F.col("price").alias("p"),
        (F.col("notional") * F.col("fee_bps") / 10000).alias("fee"),
    )
    hours = rows.groupBy("account", "hour").agg(F.sum("q").alias("moved"))
    earlier = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("account", "hour", F.coalesce(F.sum("moved").over(earlier), F.lit(0.0)).alias("held"))
    within = Window.partitionBy("account", "hour").orderBy("place")
    before = F.coalesce(F.sum("q").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    placed = rows.join(hours, ["account", "hour"]).withColumn("before", _snap(F.col("held") + before))
    placed = placed.withColumn("after", _snap(F.col("before") + F.col("q")))

    b, a, q, p = (F.col(c) for c in ("before", "after", "q", "p"))
    against = b * q < 0
    closed = F.when(against, F.least(F.abs(q), F.abs(b))).otherwise(0.0)
    opens = (b == 0) | (a * b < 0)
    line = F.struct(
        F.when(opens, 0.0).when(against, F.try_divide(a, b)).otherwise(1.0).alias("keep"),
        F.when(opens, a * p).when(against, 0.0).otherwise(q * p).alias("add"),
        (F.signum(b) * closed * p).alias("gain"),
        F.coalesce(-F.try_divide(closed, F.abs(b)), F.lit(0.0)).alias("gain_of_cost"),
    )

    def in_order(by: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct(F.col(by).alias("at"), "line"))), lambda x: x["line"])

    per_hour = placed.withColumn("line", line).groupBy("account", "hour").agg(
        _chain(in_order("place")).alias("line"), F.count("*").alias("fills"), F.sum("q").alias("moved"), F.sum("fee").alias("fees")
    )
    total = per_hour.groupBy("account").agg(
        _chain(in_order("hour")).alias("line"),
        F.sum("fills").alias("fills"),
        _snap(F.sum("moved")).alias("position"),
        F.sum("fees").alias("fees"),
    )
    mids = book.select("symbol", "timestamp_exchange_us", "last_update_id", Q.mid_price().alias("mid")).where("mid IS NOT NULL")
    last = mids.groupBy("symbol").agg(F.max_by("mid", F.struct("timestamp_exchange_us", "last_update_id")).alias("last_mid"))
    valued = total.select("account.*", "fills", "position", "fees", "line").join(last, "symbol", "left")
    valued = valued.withColumn("avg_cost", F.when(F.col("position") != 0, F.col("line.add") / F.col("position")))
    open_pnl = F.when(F.col("position") == 0, 0.0).otherwise(F.col("position") * (F.col("last_mid") - F.col("avg_cost")))
    return valued.withColumn("open_pnl", open_pnl).select(
        "strategy", "symbol", "fills", "position", "avg_cost", F.col("line.gain").alias("realised_pnl"), "fees", "open_pnl",
        (F.col("line.gain") + F.col("open_pnl") - F.col("fees")).alias("net_pnl"),
    )
