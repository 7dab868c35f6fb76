"""Candle jobs over a folder of tables: load the typed bars table and its indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import indicators as I
from quoteflow.session import apply_conf, scratch_path
from quoteflow.sources.bars import BAR_COLUMNS, load_bars, read_kline_csv, read_klines, write_bars


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return load_bars(read_klines(spark, f"{data_dir}/kline_bars.parquet"))


def store_bars(spark: SparkSession, loaded: DataFrame) -> DataFrame:
    """Store a bars table by symbol and interval and return what was written."""
    path = scratch_path(spark, "bars")
    write_bars(loaded, path)
    # With the schema given, an interval such as "1d" isn't read back as a number.
    return spark.read.schema(loaded.schema).parquet(path).select(*BAR_COLUMNS)


def load_kline_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and store the bars table (by symbol and interval) and return it."""
    return store_bars(spark, bars(spark, data_dir))


def load_kline_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load and store the bars of a folder of candle exports, one CSV file per symbol and interval."""
    apply_conf(spark)
    return store_bars(spark, load_bars(read_kline_csv(spark, folder)))


def bar_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.ema(bars(spark, data_dir))


def bar_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rsi(bars(spark, data_dir))


def bar_volatility_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.volatility_ratio(bars(spark, data_dir))
