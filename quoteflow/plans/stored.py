"""Jobs on stored feature rows and saved models; none of them reads the raw log.

``stored_features`` holds the feature rows of earlier runs and
``saved_models`` the versions of each symbol's classifier.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.operators import model as M
from quoteflow.operators import regime
from quoteflow.operators.evaluation import DEFAULT_FEE_BPS, HOLDING_ROWS, THRESHOLD, pnl_summary
from quoteflow.operators.features import HALF_LIFE_HORIZONS_S, MODEL_FEATURES, correlations, half_lives, returns_after
from quoteflow.operators.ordering import chunked_frames, sequence_rows
from quoteflow.operators.ranks import exact_percentiles
from quoteflow.operators.rules import deflated_sharpe
from quoteflow.operators.selection import take_in_turn
from quoteflow.plans.bars import bars
from quoteflow.plans.modelling import LABEL, MODEL_NAME, WalkForward, models_path, read_segments
from quoteflow.session import apply_conf, materialise, scratch_path
from quoteflow.sources.warehouse import write_partitioned

MODEL = ["features", "means", "scales", "coefficients", "intercept"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_conf(spark).read.parquet(f"{data_dir}/{name}.parquet")


def train_from_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the classifier fold by fold, and save each symbol's best fold as a new model version."""
    run = WalkForward(_table(spark, data_dir, "stored_features"), read_segments(spark, data_dir), both_labels=True)
    run.save_best(models_path(spark))
    best = run.summary.select("symbol", F.col("best_fold").alias("fold"), F.lit(True).alias("is_best"))
    return run.results.join(best, ["symbol", "fold"], "left").select(
        "symbol", "fold", "segment", "test_date", "auc", "n_train", "n_test", F.coalesce("is_best", F.lit(False)).alias("is_best")
    )


def newest_models(models: DataFrame, name: str = MODEL_NAME) -> DataFrame:
    """Each symbol's newest model of that name; the greatest ``model_id`` settles ties."""
    newest = F.max_by(F.struct("model_id", *MODEL), F.struct("version", "model_id")).alias("m")
    return models.where(F.col("name") == name).groupBy("symbol").agg(newest).select("symbol", "m.*")


def score_rows(features: DataFrame, models: DataFrame) -> DataFrame:
    """Rows scored with their symbol's newest model, written out.

    A row is scored if it is clean and has the model's inputs and both quotes.
    """
    priced = features.where("is_clean").where(
        " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("best_bid", "best_ask"))
    )
    scored = M.score_by_name(priced.join(newest_models(models), "symbol")).where(F.col("prob_up").isNotNull())
    scored = scored.select(
        "symbol", "model_id", "session_id", "timestamp_exchange_us", "last_update_id", "best_bid", "best_ask", "prob_up"
    )
    return materialise(scored, "scored-rows")


def number_rows(scored: DataFrame) -> DataFrame:
    """Add ``pos``, the place of each row among its symbol's."""
    return sequence_rows(scored, session_col="session_id").select(*scored.columns, "pos")


def walk_signals(numbered: DataFrame, thresholds: Sequence[float], hold: int) -> DataFrame:
    """Signals at each threshold, with their exits and whether they are ``taken`` and met ``free``."""

    def exits(frame: DataFrame, w: Window) -> DataFrame:
        ahead = {"exit_us": "timestamp_exchange_us", "exit_price": "best_bid", "exit_session": "session_id"}
        return frame.withColumns({name: F.lead(c, hold).over(w) for name, c in ahead.items()})

    signals = chunked_frames(numbered, ("symbol",), "pos", exits, 0, hold).where(F.col("exit_us").isNotNull())
    signals = signals.withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds)))).where("prob_up >= threshold")
    signals = signals.withColumn("inside", F.col("session_id") == F.col("exit_session"))
    return take_in_turn(signals, ["symbol", "threshold"], "pos", hold, "inside")


def net_profit(fee_bps: float) -> Column:
    """Profit of buying at the ask and selling at the exit's bid, after fees."""
    entry, exit_ = F.col("best_ask"), F.col("exit_price")
    return exit_ - entry - (entry + exit_) * fee_bps / 10000


def replay(
    features: DataFrame,
    models: DataFrame,
    threshold: float = THRESHOLD,
    hold: int = HOLDING_ROWS,
    fee_bps: float = DEFAULT_FEE_BPS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Score rows with their symbol's newest model and trade on the signals: (scored rows, trades, summary).

    Going up a symbol's scored rows, a probability of ``threshold`` buys at
    the ask and sells at the bid ``hold`` rows on. While that holds, other
    signals are passed over. A signal whose exit would lie in another session
    is counted as a boundary skip.
    """
    scored = score_rows(features, models)
    walked = materialise(walk_signals(number_rows(scored), [threshold], hold), "signals")
    trades = walked.where("taken").select(
        "symbol", "model_id", F.col("timestamp_exchange_us").alias("entry_us"), F.col("last_update_id").alias("entry_update_id"),
        "exit_us", F.col("best_ask").alias("entry_price"), "exit_price", net_profit(fee_bps).alias("net"),
    )
    trades = materialise(trades, "trades")
    skips = walked.where("free AND NOT inside").groupBy("symbol").agg(F.count("*").alias("skips"))
    used = scored.groupBy("symbol").agg(F.first("model_id").alias("model_id"))
    return scored, trades, used.join(pnl_summary(scored, trades, skips), "symbol")


def replay_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of the saved models' signals after spread and fees, per symbol."""
    return replay(_table(spark, data_dir, "stored_features"), _table(spark, data_dir, "saved_models"))[2]


def compare_rules(
    features: DataFrame,
    models: DataFrame,
    thresholds: Sequence[float] = (0.5, 0.55, 0.6, 0.65),
    holds: Sequence[int] = (5, 10, 50),
    fee_bps: float = DEFAULT_FEE_BPS,
) -> DataFrame:
    """Profit of each pair of signal threshold and holding period, and whether it survives the number of tries."""
    numbered = materialise(number_rows(score_rows(features, models)), "numbered-rows")
    walked = [walk_signals(numbered, thresholds, hold).where("taken").withColumn("hold_rows", F.lit(hold)) for hold in holds]
    trades = reduce(DataFrame.union, walked).select("symbol", "threshold", "hold_rows", net_profit(fee_bps).alias("net"))
    rules = numbered.select("symbol").distinct()
    for name, values in (("threshold", thresholds), ("hold_rows", holds)):
        rules = rules.withColumn(name, F.explode(F.array(*map(F.lit, values))))
    return deflated_sharpe(trades, rules, len(thresholds) * len(holds))


def compare_trading_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_rules(_table(spark, data_dir, "stored_features"), _table(spark, data_dir, "saved_models"))


def add_regime_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored features with the market regime of the last closed candles, written by symbol and date."""
    found = regime.add_regime_context(_table(spark, data_dir, "stored_features"), bars(spark, data_dir))
    path = scratch_path(spark, "features-with-regime")
    write_partitioned(found, path)
    return spark.read.schema(found.schema).parquet(path).select(
        "symbol", "timestamp_exchange_us", "last_update_id", "interval", *regime.CONTEXT
    )


def models_in_force(rows: DataFrame, models: DataFrame, name: str = MODEL_NAME) -> DataFrame:
    """Join each row to its symbol's newest model at the time the row was received.

    Rows received before the first version are left out.
    """
    each = models.where(F.col("name") == name).groupBy("symbol", "version").agg(
        F.max_by(F.struct("model_id", "validation_auc", *MODEL), "model_id").alias("m")
    )
    until = F.lead("version").over(Window.partitionBy("symbol").orderBy("version"))
    spans = each.withColumn("until", until).select("symbol", "version", "until", "m.*")
    received = F.col("timestamp_local_us")
    inside = (received >= F.col("version")) & (F.col("until").isNull() | (received < F.col("until")))
    return rows.join(spans, "symbol").where(inside).drop("version", "until")


def live_accuracy(features: DataFrame, models: DataFrame, label: str = LABEL) -> DataFrame:
    """Per symbol, date and model in force: how often it was right, and its AUC against that at training."""
    usable = features.where(F.col("is_clean") & F.col(label).isNotNull()).select(
        "symbol", "date", "timestamp_local_us", F.col(label).alias("label"), *MODEL_FEATURES
    )
    scored = M.score_by_name(models_in_force(usable, models)).where(F.col("prob_up").isNotNull())
    scored = materialise(scored.select("symbol", "date", "model_id", "validation_auc", "label", "prob_up"), "live-scores")
    keys = ["symbol", "date", "model_id"]
    right = (F.col("prob_up") >= 0.5) == (F.col("label") == 1)
    counts = scored.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.avg(right.cast("double")).alias("accuracy"), F.first("validation_auc").alias("validation_auc")
    )
    auc = M.auc_by_group(scored, keys).withColumn("auc", F.when(~F.isnan("auc"), F.col("auc")))
    return counts.join(auc, keys).select(
        *keys, "rows", "accuracy", "auc", "validation_auc", (F.col("auc") - F.col("validation_auc")).alias("auc_gap")
    )


def live_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_accuracy(_table(spark, data_dir, "stored_features"), _table(spark, data_dir, "saved_models"))


def signal_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each feature's link to future returns fades, and whether it outlives the feed's delay."""
    rows = _table(spark, data_dir, "stored_features").where("is_clean")
    numbers = {f: F.when(~F.isnan(f) & (F.abs(f) != float("inf")), F.col(f)) for f in MODEL_FEATURES}
    rows = returns_after(rows.withColumns(numbers))
    returns = {s: f"after_{i}" for i, s in enumerate(HALF_LIFE_HORIZONS_S)}
    correlated = materialise(correlations(rows, ["symbol"], MODEL_FEATURES, returns), "signal-correlations")
    delays = rows.select("symbol", (F.col("timestamp_local_us") - F.col("timestamp_exchange_us")).alias("delay_us"))
    median = exact_percentiles(delays, ["symbol"], "delay_us", [0.5]).select("symbol", (F.col("q")[0] / 1_000_000).alias("latency_s"))
    return half_lives(correlated).join(median, "symbol").withColumn("outlives", F.col("half_life_s") > F.col("latency_s"))
