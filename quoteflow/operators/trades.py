"""Trade extraction from the raw log, independent of book sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.sources.feed import file_name_parts

TRADE_COLUMNS = [
    "timestamp_exchange_us", "timestamp_trade_us", "timestamp_local_us", "trade_id",
    "symbol", "side", "price", "quantity", "date", "file_name", "line_no",
]


def trade_rows(decoded: DataFrame) -> DataFrame:
    """One row per applicable trade line; repeated trade ids are kept.

    ``side`` is ``sell`` when the taker sold (``m`` true), else ``buy``.
    Exchange and trade times are converted from ms to µs; absent numbers
    read as 0. Trades of files with no usable date are dropped.
    """
    date = F.col("date") if "date" in decoded.columns else file_name_parts(F.col("file_name"))["date"]
    return decoded.where((F.col("kind") == "trade") & F.col("valid")).select(
        F.col("exchange_us").alias("timestamp_exchange_us"),
        F.col("trade_us").alias("timestamp_trade_us"),
        F.col("local_us_or_zero").alias("timestamp_local_us"),
        F.col("trade_number").alias("trade_id"),
        "symbol",
        F.when(F.col("trade_sold"), F.lit("sell")).otherwise(F.lit("buy")).alias("side"),
        F.col("trade_price").alias("price"),
        F.col("trade_qty").alias("quantity"),
        date.alias("date"),
        "file_name",
        "line_no",
    ).where(F.col("date").isNotNull())
