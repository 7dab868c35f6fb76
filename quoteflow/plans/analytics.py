"""Feature, profile and audit jobs over a folder of tables.

Each function takes a Spark session and the folder holding the input
tables and returns a DataFrame. All start from the book rows and trades
rebuilt from the raw feed (``plans.ingest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions import quotes as Q
from quoteflow.operators import audit as A
from quoteflow.operators import features as FE
from quoteflow.operators import instant
from quoteflow.operators import profile as P
from quoteflow.operators import walls
from quoteflow.operators.impact import trade_impact as _trade_impact
from quoteflow.operators.trades import TRADE_COLUMNS
from quoteflow.plans.ingest import feed_lines, normalisation, store_normalised, stored_tables
from quoteflow.session import scratch_path
from quoteflow.sources.warehouse import register_views, write_partitioned

ROW_KEY = FE.ROW_KEY


def _book(spark, data_dir):
    return normalisation(spark, data_dir).book


def _sessioned(spark, data_dir):
    return FE.sessionise(FE.book_scalars(_book(spark, data_dir)))


def _windowed(spark, data_dir, groups):
    return FE.session_windows(_sessioned(spark, data_dir), groups)


# --- per-row features -------------------------------------------------------


def quote_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _book(spark, data_dir)
    return b.select(*ROW_KEY, "timestamp_exchange_us", *[c.alias(n) for n, c in Q.quote_columns().items()])


def book_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _book(spark, data_dir)
    return b.select(*ROW_KEY, *[Q.book_imbalance(k).alias(f"imbalance_{k}") for k in FE.IMBALANCE_DEPTHS])


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, ["ofi"]).select(*ROW_KEY, "session_id", "spread_change", "ofi_raw", "ofi_z")


def depth_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, ["depth_drop"]).select(*ROW_KEY, "session_id", "depth_drop_5")


def realised_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, ["vol"]).select(*ROW_KEY, "session_id", "realised_vol_1s", "realised_vol_5s")


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [f"ret_{h}" for h in FE.LABEL_HORIZONS] + [f"label_{h}rows" for h in FE.LABEL_HORIZONS]
    return _windowed(spark, data_dir, ["labels"]).select(*ROW_KEY, "session_id", *cols)


def full_ofi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, ["full_ofi"]).select(*ROW_KEY, "session_id", "ofi_full")


def vol_of_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, ["vol_of_vol"]).select(*ROW_KEY, "session_id", "vol_of_vol", "vol_ratio")


def triple_barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, ["barrier"]).select(*ROW_KEY, "session_id", "barrier_label", "hit_offset")


def ofi_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ofi_by_bucket(_windowed(spark, data_dir, ["full_ofi"]))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.session_summary(_sessioned(spark, data_dir))


def features(spark: SparkSession, data_dir: str, extra_groups=()) -> DataFrame:
    """The feature matrix, computed (not stored)."""
    return FE.feature_matrix(_book(spark, data_dir), extra_groups=extra_groups)


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature matrix written by symbol and date, with its label-null and session reports."""
    out = scratch_path(spark, "features")
    write_partitioned(features(spark, data_dir).select(*FE.FEATURE_MATRIX_COLUMNS), f"{out}/features")
    stored = spark.read.parquet(f"{out}/features").select(*FE.FEATURE_MATRIX_COLUMNS)
    FE.label_null_counts(stored).write.parquet(f"{out}/label_null_counts")
    stored.groupBy("symbol", "session_id").agg(
        F.min("timestamp_exchange_us").alias("start_us"),
        F.max("timestamp_exchange_us").alias("end_us"),
        F.count(F.lit(1)).alias("rows"),
    ).write.parquet(f"{out}/sessions")
    return stored


def label_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.label_null_counts(features(spark, data_dir))


def signal_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.signal_decay(features(spark, data_dir, extra_groups=["decay"]))


def trade_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    from quoteflow.operators.asof import trailing_trade_flow

    run = normalisation(spark, data_dir)
    return trailing_trade_flow(run.book, run.trades)


def trades_with_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    from quoteflow.operators.asof import trades_with_quote as _twq

    run = normalisation(spark, data_dir)
    book = run.book  # first, so that the trades come from the decoded lines that the book stores
    return _twq(run.trades.select(*TRADE_COLUMNS), book)


def trade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    run = normalisation(spark, data_dir)
    book = run.book
    sessions = FE.session_summary(FE.sessionise(book.select("symbol", "timestamp_exchange_us", "last_update_id")))
    return _trade_impact(run.trades, book, sessions)


def daily_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report from the stored tables of this log, which is read only if there are none."""
    tables = stored_tables(spark, data_dir)
    return P.daily_report(spark.read.parquet(tables["lob_snapshots"]), spark.read.parquet(tables["trades"]))


def spread_by_volume_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    run = normalisation(spark, data_dir)
    rows = run.book.select("symbol", "timestamp_exchange_us", Q.spread_bps().alias("spread_bps"))
    return P.spread_by_volume_regime(rows, run.trades)


# --- profiles ---------------------------------------------------------------


def spread_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.spread_distribution(_book(spark, data_dir))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.spread_distribution(_book(spark, data_dir), approx=True)


def book_depth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.book_depth_summary(_book(spark, data_dir))


def multi_level_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.multi_level_depth(_book(spark, data_dir))


def clean_fraction_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clean_fraction_by_date(_book(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_coverage(_book(spark, data_dir))


def latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latency_profile(_book(spark, data_dir))


def trade_arrival_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.trade_arrival_by_hour(normalisation(spark, data_dir).trades)


def trade_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.trade_size_distribution(normalisation(spark, data_dir).trades)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.trade_size_distribution(normalisation(spark, data_dir).trades, approx=True)


def depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.depth_curve(_book(spark, data_dir))


def liquidity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.liquidity_heatmap(_book(spark, data_dir))


def daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the normalised tables, register them as views and run the documented SQL."""
    run = normalisation(spark, data_dir)
    out = scratch_path(spark, "warehouse")
    tables = store_normalised(run, out)
    write_partitioned(FE.feature_matrix(run.book).select(*FE.FEATURE_MATRIX_COLUMNS), f"{out}/features")
    tables["features"] = f"{out}/features"
    register_views(spark, {k: v for k, v in tables.items() if k != "file_statistics"})
    return spark.sql(P.DAILY_SPREAD_SQL)


# --- audit ------------------------------------------------------------------


def timeline_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.timeline_holes(_sessioned(spark, data_dir))


def timeline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book(spark, data_dir)
    A.require_rows(book)
    return A.timeline_summary(FE.sessionise(FE.book_scalars(book)))


def symbol_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    run = normalisation(spark, data_dir)
    holes = A.timeline_holes(FE.sessionise(FE.book_scalars(run.book)))
    return A.symbol_date_quality(run.file_statistics, run.book, holes)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file fault flags; the timeline summary, coverage and holes are stored beside them."""
    run = normalisation(spark, data_dir)
    A.require_rows(run.book)
    flags = A.file_flags(run.file_statistics)
    out = scratch_path(spark, "audit")
    sessioned = FE.sessionise(FE.book_scalars(run.book))
    A.timeline_summary(sessioned).write.parquet(f"{out}/timeline_summary")
    P.daily_coverage(run.book).write.parquet(f"{out}/daily_coverage")
    A.timeline_holes(sessioned).write.parquet(f"{out}/timeline_holes")
    flags.write.parquet(f"{out}/file_flags")
    return spark.read.parquet(f"{out}/file_flags")


def reconstruction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each depth probe against the rebuilt book row with the same symbol and update id."""
    probes = spark.read.schema(A.PROBE_SCHEMA).parquet(f"{data_dir}/depth_probes.parquet")
    return A.reconstruction_check(probes, _book(spark, data_dir))


def reconstruction_check_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The levels in which depth probes and the rebuilt book differ, with both quantities."""
    probes = spark.read.schema(A.PROBE_SCHEMA).parquet(f"{data_dir}/depth_probes.parquet")
    return A.reconstruction_check_levels(probes, _book(spark, data_dir))


def liquidity_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels that hold unusually much quantity, and how much of it was traded and how much pulled."""
    run = normalisation(spark, data_dir)
    return walls.liquidity_walls(run.book, run.trades)


def book_at_time(spark: SparkSession, data_dir: str, at_us: int = 1_888_963_200_000_000) -> DataFrame:
    """The full-depth book of every symbol at an instant, by default 2029-11-10 00:00 UTC."""
    return instant.book_at_time(feed_lines(spark, data_dir), at_us)
