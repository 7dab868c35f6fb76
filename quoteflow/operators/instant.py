"""The full-depth book of every symbol at a chosen instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.book import final_books
from quoteflow.operators.normalise import MAX_BROADCAST_FILES, Normalisation
from quoteflow.session import materialise, spread
from quoteflow.sources.feed import decode_events, file_name_parts


def lines_until(lines: DataFrame, at_us: int) -> DataFrame:
    """Each symbol's log up to and including its last line received at or before ``at_us``.

    Only JSON objects have a time of receipt. A symbol without such a line has none here.
    """
    known = decode_events(spread(lines)).where((F.col("kind") != "malformed") & (F.col("local_us") <= at_us))
    until = known.groupBy("symbol").agg(F.max(F.struct("file_name", "line_no")).alias("until"))
    until = materialise(until, "log-ends")
    if until.count() <= MAX_BROADCAST_FILES:
        until = F.broadcast(until)
    keyed = lines.withColumn("symbol", file_name_parts(F.col("file_name"))["symbol"]).join(until, "symbol")
    return keyed.where(F.struct("file_name", "line_no") <= F.col("until")).select(*lines.columns)


def book_at_time(lines: DataFrame, at_us: int) -> DataFrame:
    """Every level of each live book at ``at_us``: side, level counted from the best price, price, qty.

    ``last_update_id`` is the id of the last snapshot or accepted delta. A
    symbol whose book is broken or not yet known at that time has no rows.
    """
    status, levels = final_books(Normalisation(lines_until(lines, at_us)).live)
    bid = F.col("side") == "b"
    best_first = Window.partitionBy("symbol", "side").orderBy(F.when(bid, -F.col("p")).otherwise(F.col("p")))
    return levels.join(status.where("live"), "symbol").select(
        "symbol",
        F.when(bid, "bid").otherwise("ask").alias("side"),
        F.row_number().over(best_first).alias("level"),
        F.col("p").alias("price"),
        F.col("q").alias("qty"),
        F.col("last_id").alias("last_update_id"),
    )
