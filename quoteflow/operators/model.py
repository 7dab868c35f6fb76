"""Walk-forward validation, class-balanced logistic fits, model store and scoring.

Folds are a small table of (symbol, fold, date, role) rows derived from the
dates present in the feature table; every fold of every symbol is trained
at once. The fit is Newton's method on the penalised, class-weighted log
loss, where each iteration is a single grouped aggregation over the
training matrix that returns the gradient and Hessian of every fold (a few
dozen numbers per fold), and the small linear solves happen on the driver.
Rows never leave the executors; only per-fold sums and coefficients do.

The training matrix is standardised with each fold's training mean and
population standard deviation and written once under the checkpoint
folder, so the iterations read it rather than recomputing the features.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.operators.features import MODEL_FEATURES
from quoteflow.session import materialise

DAY_US = 86_400_000_000
SEGMENT_SCHEMA = "name string, start_us bigint, end_us bigint"
MAX_BROADCAST_SEGMENTS = 10_000


def default_segments(spark: SparkSession) -> DataFrame:
    """The single segment ``all`` covering every time."""
    return spark.createDataFrame([("all", -(2**62), 2**62)], SEGMENT_SCHEMA)


def _small(df: DataFrame, limit: int = MAX_BROADCAST_SEGMENTS) -> DataFrame:
    """Broadcast ``df`` if it is proven small; otherwise leave the join to the planner."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def segment_dates(features: DataFrame, segments: DataFrame) -> DataFrame:
    """(symbol, segment, date, rows) for each feature date whose UTC day meets the segment.

    ``rows`` counts the date's feature rows inside the half-open range, so a
    date shared by two segments is split by row time.
    """
    segs = segments.select(F.col("name").alias("segment"), "start_us", "end_us")
    if segs.isEmpty():
        segs = default_segments(features.sparkSession).select(F.col("name").alias("segment"), "start_us", "end_us")
    segs = _small(segs)
    day_start = F.unix_micros(F.col("date").cast("timestamp"))
    dates = features.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("_n"))
    member = dates.join(
        segs, (day_start < F.col("end_us")) & (day_start + F.lit(DAY_US) > F.col("start_us"))
    ).select("symbol", "segment", "date")
    inside = (
        features.select("symbol", "date", "timestamp_exchange_us")
        .join(segs, (F.col("timestamp_exchange_us") >= F.col("start_us")) & (F.col("timestamp_exchange_us") < F.col("end_us")))
        .groupBy("symbol", "segment", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return member.join(inside, ["symbol", "segment", "date"], "left").select(
        "symbol", "segment", "date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def walk_forward_folds(
    seg_dates: DataFrame, segments: DataFrame, min_train_days: int = 3, embargo_days: int = 1
) -> DataFrame:
    """Expanding-window folds over present dates: (symbol, fold, segment, date, role).

    In a segment with dates d0..d(n-1), fold i (min_train_days <= i <=
    n - 1 - embargo_days) trains on d0..d(i-1), skips d(i)..d(i+e-1) and
    tests on d(i+e). Folds are numbered per symbol across segments ordered
    by (start_us, name). Each date emits its roles directly, so no fold
    table is joined against itself.
    """
    m, e = min_train_days, embargo_days
    segs = segments.select(F.col("name").alias("segment"), "start_us")
    if segs.isEmpty():
        segs = default_segments(segments.sparkSession).select(F.col("name").alias("segment"), "start_us")
    w = Window.partitionBy("symbol", "segment").orderBy("date")
    numbered = seg_dates.select("symbol", "segment", "date").withColumn("j", F.row_number().over(w) - 1)
    counts = numbered.groupBy("symbol", "segment").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(_small(segs), "segment").withColumn(
        "n_folds", F.greatest(F.col("n") - F.lit(m + e), F.lit(0))
    )
    ow = Window.partitionBy("symbol").orderBy("start_us", "segment").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("fold_off", F.coalesce(F.sum("n_folds").over(ow), F.lit(0)))
    rows = numbered.join(counts.select("symbol", "segment", "n", "fold_off"), ["symbol", "segment"])
    j, n = F.col("j"), F.col("n")
    hi = n - 1 - e

    def rng(lo, top):
        return F.when(lo <= top, F.sequence(lo, top)).otherwise(F.array().cast("array<int>"))

    roles = F.concat(
        F.transform(rng(F.greatest(F.lit(m), j + 1), hi).cast("array<int>"), lambda i: F.struct(i.alias("i"), F.lit("train").alias("role"))),
        F.transform(rng(F.greatest(F.lit(m), j - e + 1), F.least(j, hi)).cast("array<int>"), lambda i: F.struct(i.alias("i"), F.lit("embargo").alias("role"))),
        F.transform(rng(F.greatest(F.lit(m), j - e), F.least(j - e, hi)).cast("array<int>"), lambda i: F.struct(i.alias("i"), F.lit("test").alias("role"))),
    )
    out = rows.select("symbol", "segment", "date", "fold_off", F.inline(roles))
    return out.select(
        "symbol", (F.col("fold_off") + F.col("i") - F.lit(m)).cast("int").alias("fold"), "segment", "date", "role"
    )


def complete_rows(features: DataFrame, label_col: str = "label_10rows") -> DataFrame:
    """Clean rows with every model input and the label present."""
    ok = F.col("is_clean")
    for c in [*MODEL_FEATURES, label_col]:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return features.where(ok)


def training_rows(
    features: DataFrame, symbols: Sequence[str] | None, dates: Sequence, start_us: int, end_us: int,
    label_col: str = "label_10rows",
) -> DataFrame:
    """The training or test matrix for given symbols, dates and time range."""
    rows = complete_rows(features, label_col)
    cond = F.col("date").isin(list(dates)) & (F.col("timestamp_exchange_us") >= start_us) & (F.col("timestamp_exchange_us") < end_us)
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    return rows.where(cond).select(
        "symbol", "date", "timestamp_exchange_us", "last_update_id", *MODEL_FEATURES,
        F.col(label_col).cast("tinyint").alias("label"),
    )


def fold_rows(features: DataFrame, folds: DataFrame, segments: DataFrame, label_col: str = "label_10rows") -> DataFrame:
    """Training and test rows of every fold: (symbol, fold, role, row columns, label).

    A row belongs to a fold when its date has role train or test there and
    its time lies in the fold's segment range.
    """
    segs = segments.select(F.col("name").alias("segment"), "start_us", "end_us")
    if segs.isEmpty():
        segs = default_segments(segments.sparkSession).select(F.col("name").alias("segment"), "start_us", "end_us")
    fd = folds.where(F.col("role").isin("train", "test")).join(_small(segs), "segment")
    rows = complete_rows(features, label_col).select(
        "symbol", "date", "timestamp_exchange_us", "last_update_id", *MODEL_FEATURES,
        F.col(label_col).cast("tinyint").alias("label"),
    )
    joined = rows.join(fd, ["symbol", "date"])
    return joined.where(
        (F.col("timestamp_exchange_us") >= F.col("start_us")) & (F.col("timestamp_exchange_us") < F.col("end_us"))
    ).drop("start_us", "end_us")


def fold_scaling(fold_matrix: DataFrame) -> DataFrame:
    """Per fold and input: training mean and population std (1 where it is 0)."""
    aggs = []
    for f in MODEL_FEATURES:
        aggs += [F.avg(f).alias(f"m__{f}"), F.stddev_pop(f).alias(f"s__{f}")]
    wide = fold_matrix.where(F.col("role") == "train").groupBy("symbol", "fold").agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"m__{f}").alias("mean"),
            F.when(F.col(f"s__{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s__{f}")).alias("scale"),
        )
        for f in MODEL_FEATURES
    ]
    return wide.select("symbol", "fold", F.inline(F.array(*rows)))


def _wide_scaling(scaling: DataFrame) -> DataFrame:
    return scaling.groupBy("symbol", "fold").agg(
        *[F.first(F.when(F.col("feature") == f, F.col("mean")), ignorenulls=True).alias(f"m__{f}") for f in MODEL_FEATURES],
        *[F.first(F.when(F.col("feature") == f, F.col("scale")), ignorenulls=True).alias(f"s__{f}") for f in MODEL_FEATURES],
    )


def standardise(fold_matrix: DataFrame, scaling: DataFrame) -> DataFrame:
    """Replace each input by (x - mean) / scale of its fold; adds ``z0..z9``."""
    wide = _wide_scaling(scaling)
    joined = fold_matrix.join(wide, ["symbol", "fold"])
    z = {f"z{i}": (F.col(f) - F.col(f"m__{f}")) / F.col(f"s__{f}") for i, f in enumerate(MODEL_FEATURES)}
    return joined.withColumns(z).drop(*[c for c in wide.columns if c.startswith(("m__", "s__"))])


def _linear(coef_prefix: str = "c") -> F.Column:
    eta = F.col(f"{coef_prefix}b")
    for i in range(len(MODEL_FEATURES)):
        eta = eta + F.col(f"{coef_prefix}{i}") * F.col(f"z{i}")
    return eta


def _coef_frame(spark: SparkSession, coefs: dict[tuple[str, int], np.ndarray]) -> DataFrame:
    k = len(MODEL_FEATURES)
    schema = T.StructType(
        [T.StructField("symbol", T.StringType()), T.StructField("fold", T.IntegerType()), T.StructField("cb", T.DoubleType())]
        + [T.StructField(f"c{i}", T.DoubleType()) for i in range(k)]
    )
    rows = [(s, int(f), float(w[0]), *[float(x) for x in w[1:]]) for (s, f), w in coefs.items()]
    return spark.createDataFrame(rows, schema)


def fit_logistic(train: DataFrame, C: float = 1.0, max_iter: int = 50, tol: float = 1e-7) -> dict[tuple[str, int], np.ndarray]:
    """Class-balanced L2 logistic regression for every (symbol, fold) at once.

    Minimises 0.5 * |w|^2 + C * sum(weight_i * logloss_i) with an
    unpenalised intercept and weight = n / (2 * rows of the row's class).
    ``train`` has symbol, fold, z0..z9 and label. Returns intercept-first
    coefficient vectors keyed by (symbol, fold), and raises an error if a
    fold hasn't settled after ``max_iter`` passes.
    """
    spark = train.sparkSession
    k = len(MODEL_FEATURES)
    counts = train.groupBy("symbol", "fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n1")
    )
    weighted = train.join(F.broadcast(counts), ["symbol", "fold"]).withColumn(
        "wt",
        F.when(F.col("label") == 1, F.col("n") / (2.0 * F.col("n1"))).otherwise(
            F.col("n") / (2.0 * (F.col("n") - F.col("n1")))
        ),
    ).select("symbol", "fold", "wt", F.col("label").cast("double").alias("y"), *[f"z{i}" for i in range(k)])
    weighted = materialise(weighted, "logistic-train")
    keys = [(r.symbol, r.fold) for r in counts.collect()]
    penalty = np.eye(k + 1)
    penalty[0, 0] = 0.0
    xs = [F.lit(1.0)] + [F.col(f"z{i}") for i in range(k)]
    # Per fold: the accepted point and its objective, the Newton step from
    # it, the fraction of that step being tried, and the point being tried.
    accepted: dict = {}
    best_loss: dict = {}
    step: dict = {}
    frac: dict = {}
    trial = {key: np.zeros(k + 1) for key in keys}
    for _ in range(max_iter):
        if not trial:
            break
        cf = F.broadcast(_coef_frame(spark, trial))
        rows = weighted.join(cf, ["symbol", "fold"])
        eta = _linear()
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        softplus = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))
        aggs = [F.sum(F.col("wt") * (softplus - F.col("y") * eta)).alias("loss")]
        r = F.col("wt") * (p - F.col("y"))
        aggs += [F.sum(r * xs[j]).alias(f"g{j}") for j in range(k + 1)]
        h = F.col("wt") * p * (F.lit(1.0) - p)
        aggs += [F.sum(h * xs[a] * xs[b]).alias(f"h{a}_{b}") for a in range(k + 1) for b in range(a, k + 1)]
        stats = rows.groupBy("symbol", "fold").agg(*aggs).collect()
        next_trial = {}
        for s in stats:
            key = (s.symbol, s.fold)
            w = trial[key]
            loss = 0.5 * float(w[1:] @ w[1:]) + C * s.loss
            if key in best_loss and loss > best_loss[key]:
                # The step overshot: try half of it from the accepted point.
                frac[key] /= 2
                if frac[key] * np.max(np.abs(step[key])) >= tol:
                    next_trial[key] = accepted[key] + frac[key] * step[key]
                continue
            accepted[key], best_loss[key] = w, loss
            g = np.array([s[f"g{j}"] for j in range(k + 1)])
            H = np.zeros((k + 1, k + 1))
            for a in range(k + 1):
                for b in range(a, k + 1):
                    H[a, b] = H[b, a] = s[f"h{a}_{b}"]
            grad = penalty @ w + C * g
            hess = penalty + C * H
            try:
                d = -np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                d = -np.linalg.lstsq(hess, grad, rcond=None)[0]
            step[key], frac[key] = d, 1.0
            if np.max(np.abs(d)) >= tol:
                next_trial[key] = w + d
        trial = next_trial
    if trial:
        raise RuntimeError(f"no convergence after {max_iter} passes in folds {sorted(trial)}")
    return accepted


def coefficient_frame(spark: SparkSession, coefs: dict[tuple[str, int], np.ndarray]) -> DataFrame:
    """Coefficients as (symbol, fold, intercept, coefficients array)."""
    rows = [(s, int(f), float(w[0]), [float(x) for x in w[1:]]) for (s, f), w in coefs.items()]
    return spark.createDataFrame(rows, "symbol string, fold int, intercept double, coefficients array<double>")


def score_standardised(rows: DataFrame, coefs: DataFrame) -> DataFrame:
    """Add ``prob_up`` to rows carrying z0..z9, from (symbol, fold) coefficients."""
    joined = rows.join(F.broadcast(coefs), ["symbol", "fold"])
    eta = F.col("intercept")
    for i in range(len(MODEL_FEATURES)):
        eta = eta + F.get(F.col("coefficients"), i) * F.col(f"z{i}")
    return joined.withColumn("prob_up", F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)))


def auc_by_group(scored: DataFrame, keys: Sequence[str], score: str = "prob_up", label: str = "label") -> DataFrame:
    """Unweighted ROC AUC per group, tied scores counted half; NaN with one class.

    Rows are first collapsed to (group, score) with positive and negative
    counts, so the ordered pass runs over distinct scores only.
    """
    keys = list(keys)
    by_score = scored.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    w = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    by_score = by_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = by_score.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return agg.select(
        *keys,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / (F.col("P") * F.col("N")))
        .otherwise(F.lit(float("nan")))
        .alias("auc"),
    )


def cv_summary(results: DataFrame) -> DataFrame:
    """Per symbol: fold count, NaN-ignoring AUC mean, population std, min, max and best fold."""
    valid = F.when(~F.isnan("auc"), F.col("auc"))
    ranked = F.when(F.isnan("auc"), F.lit(-1.0)).otherwise(F.col("auc"))
    best = F.min_by(F.col("fold"), F.struct(-ranked, F.col("fold")))
    return results.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg(valid).alias("mean_auc"),
        F.stddev_pop(valid).alias("std_auc"),
        F.min(valid).alias("min_auc"),
        F.max(valid).alias("max_auc"),
        best.cast("int").alias("best_fold"),
    )


MODEL_TABLE_SCHEMA = (
    "name string, symbol string, version bigint, fold int, auc double, features array<string>, "
    "means array<double>, scales array<double>, coefficients array<double>, intercept double"
)


def model_rows(name: str, summary: DataFrame, results: DataFrame, scaling: DataFrame, coefs: DataFrame) -> DataFrame:
    """One model-table row per symbol: its best fold's scaler and classifier.

    Versions are creation times in microseconds, made distinct and
    increasing within the batch.
    """
    now = int(time.time() * 1_000_000)
    wide = _wide_scaling(scaling)
    best = summary.select("symbol", F.col("best_fold").alias("fold")).where(F.col("fold").isNotNull())
    rows = (
        best.join(results.select("symbol", "fold", "auc"), ["symbol", "fold"])
        .join(wide, ["symbol", "fold"])
        .join(coefs, ["symbol", "fold"])
    )
    vw = Window.orderBy("symbol")
    return rows.select(
        F.lit(name).alias("name"),
        "symbol",
        (F.lit(now) + F.row_number().over(vw)).cast("bigint").alias("version"),
        "fold",
        "auc",
        F.array(*[F.lit(f) for f in MODEL_FEATURES]).alias("features"),
        F.array(*[F.col(f"m__{f}") for f in MODEL_FEATURES]).alias("means"),
        F.array(*[F.col(f"s__{f}") for f in MODEL_FEATURES]).alias("scales"),
        "coefficients",
        "intercept",
    )


def append_models(models: DataFrame, path: str) -> None:
    """Append rows to the model table, in one file, so that all of a run's versions appear at once.

    Existing versions are never rewritten.
    """
    models.coalesce(1).write.mode("append").parquet(path)


def latest_models(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """The latest version per (name, symbol), optionally for one name."""
    table = spark.read.schema(MODEL_TABLE_SCHEMA).parquet(path)
    if name is not None:
        table = table.where(F.col("name") == name)
    latest = table.groupBy("name", "symbol").agg(F.max_by(F.struct(*table.columns), "version").alias("m"))
    return latest.select("m.*")


def latest_model(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The single newest row stored under ``name``."""
    table = spark.read.schema(MODEL_TABLE_SCHEMA).parquet(path).where(F.col("name") == name)
    return table.orderBy(F.col("version").desc()).limit(1)


def score_with_models(rows: DataFrame, models: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add ``prob_up`` from stored models (means, scales, coefficients, intercept) joined on ``keys``."""
    m = models.select(*keys, "means", "scales", "coefficients", "intercept")
    joined = rows.join(F.broadcast(m), list(keys))
    eta = F.col("intercept")
    for i, f in enumerate(MODEL_FEATURES):
        z = (F.col(f) - F.get(F.col("means"), i)) / F.get(F.col("scales"), i)
        eta = eta + F.get(F.col("coefficients"), i) * z
    return joined.withColumn("prob_up", F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))).drop(
        "means", "scales", "coefficients", "intercept"
    )


def score_by_name(rows: DataFrame, inputs: Sequence[str] = tuple(MODEL_FEATURES)) -> DataFrame:
    """Add ``prob_up`` to rows that carry their model, inputs being matched by name.

    The model's columns ``features``, ``means``, ``scales``, ``coefficients``
    and ``intercept`` are dropped. The result is null where one of the model's
    inputs is null or NaN, or isn't among ``inputs``.
    """
    eta, known = F.col("intercept"), F.lit(0)
    for f in inputs:
        at = F.array_position("features", F.lit(f)).cast("int") - 1
        z = (F.nanvl(F.col(f).cast("double"), F.lit(None)) - F.get("means", at)) / F.get("scales", at)
        eta = eta + F.when(at >= 0, F.get("coefficients", at) * z).otherwise(0.0)
        known = known + (at >= 0).cast("int")
    prob = F.when(known == F.size("features"), 1 / (1 + F.exp(-eta)))
    return rows.withColumn("prob_up", prob).drop("features", "means", "scales", "coefficients", "intercept")
