"""Candle (OHLCV) exports to the typed bars table.

Exports repeat some bars, re-issue others as revisions and leave some out.
Loading keeps one row per (symbol, interval, open time): the revision with
the most trades, then the largest volume. Missing bars are not filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KLINE_SCHEMA = (
    "symbol string, interval string, open_time_ms bigint, close_time_ms bigint, open string, "
    "high string, low string, close string, volume string, trade_count bigint"
)

CSV_SCHEMA = (
    "open_time bigint, open string, high string, low string, close string, volume string, "
    "close_time bigint, trade_count bigint"
)

BAR_COLUMNS = ["timestamp_us", "open", "high", "low", "close", "volume", "symbol", "interval"]


def read_klines(spark: SparkSession, path: str) -> DataFrame:
    """Read exported candle rows with a declared schema."""
    return spark.read.schema(KLINE_SCHEMA).parquet(path)


def read_kline_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read candle exports named ``SYMBOL_INTERVAL.csv``, in subfolders too, as rows of ``KLINE_SCHEMA``.

    Symbol and interval come from the file name; the interval, after the last
    ``_``, stays text. Columns are taken in the order of ``CSV_SCHEMA``.
    """
    files = spark.read.schema(CSV_SCHEMA).option("header", "true").option("recursiveFileLookup", "true")
    rows = files.option("pathGlobFilter", "*_*.csv").csv(folder)
    part = [F.regexp_extract(F.col("_metadata.file_name"), r"^(.+)_([^_]*)\.csv$", n) for n in (1, 2)]
    return rows.select(
        part[0].alias("symbol"),
        part[1].alias("interval"),
        F.col("open_time").alias("open_time_ms"),
        F.col("close_time").alias("close_time_ms"),
        *("open", "high", "low", "close", "volume", "trade_count"),
    )


def load_bars(klines: DataFrame) -> DataFrame:
    """One typed bar per (symbol, interval, open time), revisions resolved."""
    parsed = klines.select(
        "symbol", "interval", "open_time_ms", "trade_count",
        *[F.col(c).try_cast("double").alias(c) for c in ("open", "high", "low", "close", "volume")],
    )
    rank = F.struct(
        F.col("trade_count"),
        F.coalesce(F.col("volume"), F.lit(float("-inf"))),
        F.col("close"), F.col("high"), F.col("low"), F.col("open"),
    )
    best = parsed.groupBy("symbol", "interval", "open_time_ms").agg(
        F.max_by(F.struct("open", "high", "low", "close", "volume"), rank).alias("b")
    )
    return best.select(
        (F.col("open_time_ms") * 1000).alias("timestamp_us"),
        "b.open", "b.high", "b.low", "b.close", "b.volume", "symbol", "interval",
    )


def write_bars(bars: DataFrame, path: str) -> None:
    """Store bars partitioned by symbol and interval."""
    bars.write.mode("overwrite").partitionBy("symbol", "interval").parquet(path)


# Bar loading as DuckDB SQL over a view named kline_bars, to check the Spark job.
LOAD_BARS_SQL = """
SELECT open_time_ms * 1000 AS timestamp_us,
       TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(high AS DOUBLE) AS high,
       TRY_CAST(low AS DOUBLE) AS low, TRY_CAST(close AS DOUBLE) AS close,
       TRY_CAST(volume AS DOUBLE) AS volume, symbol, interval
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, interval, open_time_ms
           ORDER BY trade_count DESC, TRY_CAST(volume AS DOUBLE) DESC NULLS LAST) AS rn
  FROM kline_bars
) WHERE rn = 1
"""
