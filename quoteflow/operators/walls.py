"""Liquidity walls: price levels that hold unusually much quantity, and where it went.

A wall lives through consecutive book rows. Lives are first put together
within chunks of rows. Only those that reach the edge of a chunk are then
joined across chunks, so no task holds a whole session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.features import sessionise
from quoteflow.operators.ordering import chunked_frames
from quoteflow.session import materialise

TIMES_MEAN = 5.0
DEPTH = 20
CHUNK_ROWS = 20_000
MINUTE_US = 60_000_000
LEVELS = {"bid": ("bid_prices", "bid_quantities"), "ask": ("ask_prices", "ask_quantities")}


def _levels(prices: str, quantities: str) -> Column:
    """The real levels of a side; missing ones are NaN."""
    levels = F.arrays_zip(F.col(prices).alias("price"), F.col(quantities).alias("qty"))
    return F.filter(levels, lambda x: ~F.isnan(x["price"]) & ~F.isnan(x["qty"]))


def _walls(side: str, times_mean: float) -> Column:
    """The walls of a side, each with the quantity that the next row has at its price."""
    here, after = F.col(side), F.col(f"next_{side}")
    mean = F.aggregate(here, F.lit(0.0), lambda total, x: total + x["qty"]) / F.size(here)

    def wall(x: Column) -> Column:
        left = F.get(F.filter(after, lambda y: y["price"] == x["price"]), F.lit(0))["qty"]
        better = F.filter(after, lambda y: y["price"] > x["price"] if side == "bid" else y["price"] < x["price"])
        # Behind a full side of better prices the level can't be seen.
        left = F.coalesce(left, F.when(F.size(better) < DEPTH, 0.0))
        return F.struct(F.lit(side).alias("side"), x["price"].alias("price"), x["qty"].alias("qty"), left.alias("left_qty"))

    return F.transform(F.filter(here, lambda x: x["qty"] >= times_mean * mean), wall)


def wall_lives(book: DataFrame, times_mean: float = TIMES_MEAN, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per life of a wall: from its first row to the row of its session that no longer has it."""
    sides = {side: _levels(*columns) for side, columns in LEVELS.items()}
    rows = sessionise(book.select("symbol", "timestamp_exchange_us", "last_update_id", *[c.alias(s) for s, c in sides.items()]))
    ahead = {"next_us": "timestamp_exchange_us", **{f"next_{s}": s for s in LEVELS}}

    def look_ahead(frame: DataFrame, w: Window) -> DataFrame:
        return frame.withColumns({name: F.lead(c).over(w) for name, c in ahead.items()})

    rows = chunked_frames(rows, ["symbol", "session_id"], "session_pos", look_ahead, 0, 1)
    walls = rows.select(
        "symbol", "session_id", F.col("session_pos").alias("at"), F.col("timestamp_exchange_us").alias("us"),
        F.col("last_update_id").alias("update_id"), "next_us", F.inline(F.concat(*[_walls(s, times_mean) for s in LEVELS])),
    )

    level = ["symbol", "session_id", "side", "price"]
    walls = walls.withColumn("chunk", F.floor(F.col("at") / chunk_rows))
    in_chunk = Window.partitionBy(*level, "chunk").orderBy("at")
    parts = walls.withColumn("run", F.col("at") - F.row_number().over(in_chunk)).groupBy(*level, "chunk", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min(F.struct("at", "us", "update_id")).alias("start"),
        F.max(F.struct("at", "us", "next_us", "left_qty")).alias("end"), F.max("qty").alias("peak_qty"),
    )
    at_edge = (F.col("first") % chunk_rows == 0) | (F.col("last") % chunk_rows == chunk_rows - 1)
    parts = parts.withColumn("chunk", F.when(~at_edge, F.col("chunk")))
    in_order = Window.partitionBy(*level, "chunk").orderBy("first")
    new = F.coalesce(F.col("first") > F.lag("last").over(in_order) + 1, F.lit(True)).cast("int")
    parts = parts.withColumn("new", new).withColumn("life", F.sum("new").over(in_order))
    lives = parts.groupBy(*level, "chunk", "life").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.max("peak_qty").alias("peak_qty")
    )
    return lives.select(
        "symbol", "side", "price", F.col("start.us").alias("start_us"), F.col("start.update_id").alias("start_update_id"),
        F.coalesce("end.next_us", "end.us").alias("end_us"), (F.col("end.at") - F.col("start.at") + 1).cast("bigint").alias("rows"),
        "peak_qty", "end.left_qty",
    )


def liquidity_walls(book: DataFrame, trades: DataFrame, times_mean: float = TIMES_MEAN, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Lives of walls, and how much of each was traded and how much was pulled.

    A wall has at least ``times_mean`` times the mean quantity of its side's
    levels. What is left of it is null where no row follows in the session or
    the level is out of sight, and so is what was pulled.
    """
    lives = materialise(wall_lives(book, times_mean, chunk_rows), "wall-lives")
    key = ["symbol", "side", "price", "start_us", "start_update_id"]
    # Lives meet trades minute by minute; a trade is in one minute, a life in each that it touches.
    first, last = (F.floor(F.col(c) / MINUTE_US) for c in ("start_us", "end_us"))
    minutes = lives.select(*key, "end_us", F.explode(F.sequence(first, last)).alias("minute"))
    at = F.col("timestamp_exchange_us")
    traded = trades.select("symbol", "price", F.floor(at / MINUTE_US).alias("minute"), at.alias("us"), "quantity")
    traded = minutes.join(traded, ["symbol", "price", "minute"]).where(F.col("us").between(F.col("start_us"), F.col("end_us")))
    traded = traded.groupBy(*key).agg(F.sum("quantity").alias("traded_qty"))
    known = lives.join(traded, key, "left").withColumn("traded_qty", F.coalesce("traded_qty", F.lit(0.0)))
    gone = F.col("peak_qty") - F.col("left_qty") - F.col("traded_qty")
    return known.select(
        *key, "end_us", "rows", "peak_qty", "left_qty", "traded_qty", F.when(gone.isNotNull(), F.greatest(gone, F.lit(0.0))).alias("pulled_qty")
    )
