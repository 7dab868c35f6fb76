"""As-of lookups and trailing time windows between book rows, trades and orders.

The latest right-hand row at or before each left-hand time is found by a
union and a running ``last(..., ignorenulls)``, not a join that pairs rows:
both sides are cut into (key, time bucket) slices, the running value is
taken within each slice, and slices with no earlier right-hand row take the
last value of the preceding buckets from a small per-bucket table. No
partition grows with the length of a key's history.

Trailing time windows (trade flow over the last 1 to 60 seconds) use range
frames inside the same slices; rows near the end of a bucket are copied
into the next one so that each frame is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import quotes as Q
from quoteflow.operators.ordering import HOUR_US


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: str,
    right_order: Sequence[str],
    values: dict[str, Column],
    out: str = "quote",
    bucket_us: int = HOUR_US,
) -> DataFrame:
    """Attach to each ``left`` row the latest ``right`` row with time <= ``left_time``.

    Within a key, right rows are ordered by (``right_time``, *``right_order``)
    and the last one wins ties. ``values`` are expressions over ``right``
    packed into struct column ``out`` (null when there is no such row).
    Left rows keep all their columns.
    """
    keys = list(keys)
    left_cols = left.columns
    left_struct = left.select(F.struct(*left_cols).alias("s")).schema["s"].dataType
    r = right.select(
        *keys,
        F.col(right_time).cast("bigint").alias("_t"),
        F.lit(0).alias("_side"),
        F.struct(*[F.col(c) for c in right_order]).alias("_ord"),
        F.struct(*[c.alias(n) for n, c in values.items()]).alias("_val"),
        F.lit(None).cast(left_struct).alias("_left"),
    )
    val_type = r.schema["_val"].dataType
    ord_type = r.schema["_ord"].dataType
    lft = left.select(
        *keys,
        left_time.cast("bigint").alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(ord_type).alias("_ord"),
        F.lit(None).cast(val_type).alias("_val"),
        F.struct(*left_cols).alias("_left"),
    )
    bucket = F.floor(F.col("_t") / F.lit(bucket_us)).cast("bigint")
    both = r.unionByName(lft).withColumn("_b", bucket)
    w = (
        Window.partitionBy(*keys, "_b")
        .orderBy("_t", "_side", "_ord")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = both.withColumn("_in", F.last("_val", ignorenulls=True).over(w)).where(F.col("_side") == 1)

    right_buckets = both.where(F.col("_side") == 0).groupBy(*keys, "_b").agg(
        F.max_by("_val", F.struct("_t", "_ord")).alias("_bucket_last")
    )
    left_buckets = running.select(*keys, "_b").distinct()
    bw = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        left_buckets.join(right_buckets, [*keys, "_b"], "full")
        .withColumn("_carry", F.last("_bucket_last", ignorenulls=True).over(bw))
        .select(*keys, "_b", "_carry")
    )
    joined = running.join(carry, [*keys, "_b"], "left")
    return joined.select(
        *[F.col(f"_left.{c}").alias(c) for c in left_cols],
        F.coalesce(F.col("_in"), F.col("_carry")).alias(out),
    )


def _book_quote_values() -> dict[str, Column]:
    return {
        "time_us": F.col("timestamp_exchange_us"),
        "local_us": F.col("timestamp_local_us"),
        "update_id": F.col("last_update_id"),
        "best_bid": Q.bid_price(),
        "best_ask": Q.ask_price(),
    }


def trades_with_quote(trades: DataFrame, book: DataFrame) -> DataFrame:
    """Each trade with the best quotes in force when it printed (by exchange time)."""
    left = trades.select("file_name", "line_no", "symbol", "trade_id", "side", "price", "quantity", "timestamp_exchange_us")
    joined = asof_latest(
        left, book, ["symbol"], F.col("timestamp_exchange_us"), "timestamp_exchange_us",
        ["last_update_id"], _book_quote_values(),
    )
    at_touch = F.when(
        F.col("quote").isNotNull(),
        F.when(F.col("side") == "buy", F.col("price") >= F.col("quote.best_ask")).otherwise(
            F.col("price") <= F.col("quote.best_bid")
        ),
    )
    return joined.select(
        "file_name", "line_no", "symbol", "trade_id", "side", "price", "quantity",
        F.col("quote.best_bid").alias("best_bid"),
        F.col("quote.best_ask").alias("best_ask"),
        (F.col("timestamp_exchange_us") - F.col("quote.time_us")).alias("quote_age_us"),
        at_touch.alias("at_touch"),
    )


FLOW_WINDOWS_S = (1, 5, 30, 60)


def trailing_trade_flow(book: DataFrame, trades: DataFrame, windows_s: Sequence[int] = FLOW_WINDOWS_S,
                        bucket_us: int = HOUR_US) -> DataFrame:
    """Signed over total traded volume in the trailing windows at each book row.

    For a book row at exchange time t and window w, trades with exchange
    time in (t - w, t] count; buys positive, sells negative. Null when the
    window holds no trade. Trades within the longest window of a bucket's
    end are copied into the following buckets, so range frames never miss one.
    """
    longest = max(windows_s) * 1_000_000
    t = F.col("t")
    rows = book.select(
        "symbol", "last_update_id", "timestamp_local_us",
        F.col("timestamp_exchange_us").alias("t"), F.lit(True).alias("_book"),
        F.lit(None).cast("double").alias("signed"), F.lit(None).cast("double").alias("vol"),
    )
    tr = trades.select(
        "symbol", F.lit(None).cast("bigint").alias("last_update_id"),
        F.lit(None).cast("bigint").alias("timestamp_local_us"),
        F.col("timestamp_exchange_us").alias("t"), F.lit(False).alias("_book"),
        F.when(F.col("side") == "sell", -F.col("quantity")).otherwise(F.col("quantity")).alias("signed"),
        F.col("quantity").alias("vol"),
    )
    bucket = F.floor(t / F.lit(bucket_us)).cast("bigint")
    # A trade is placed in its own bucket and in every later bucket whose
    # rows can still see it (one more bucket when windows are shorter).
    reach = F.floor((t + F.lit(longest - 1)) / F.lit(bucket_us)).cast("bigint")
    both = rows.withColumn("_b", bucket).unionByName(tr.withColumn("_b", F.explode(F.sequence(bucket, reach))))
    w = Window.partitionBy("symbol", "_b").orderBy("t")
    cols = {}
    for s in windows_s:
        frame = w.rangeBetween(-(s * 1_000_000 - 1), 0)
        n = F.count("vol").over(frame)
        cols[f"flow_{s}s"] = F.when(n > 0, F.try_divide(F.sum("signed").over(frame), F.sum("vol").over(frame)))
    return both.withColumns(cols).where(F.col("_book")).select(
        "symbol", "last_update_id", "timestamp_local_us", *cols.keys()
    )


def book_quotes_at(left: DataFrame, book: DataFrame, time_col: Column, by_local: bool, out: str = "quote",
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """The latest book row at or before ``time_col`` (local or exchange clock) for each left row."""
    values = {**_book_quote_values(), **(extra or {})}
    right_time = "timestamp_local_us" if by_local else "timestamp_exchange_us"
    return asof_latest(left, book, ["symbol"], time_col, right_time, ["last_update_id"], values, out=out)

