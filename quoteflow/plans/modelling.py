"""Walk-forward validation, model selection and scoring jobs over a folder of tables.

The feature matrix is built once per job and written under the checkpoint
folder; folds, scalers, fits and scores all read that stored copy.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.operators import model as M
from quoteflow.operators.features import MODEL_FEATURES, feature_matrix
from quoteflow.operators.ranks import exact_percentiles
from quoteflow.plans.ingest import normalisation
from quoteflow.session import checkpoint_root, materialise

MODEL_NAME = "logistic_baseline"
LABEL = "label_10rows"


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(M.SEGMENT_SCHEMA).parquet(f"{data_dir}/cv_segments.parquet")


@dataclass
class WalkForward:
    """The stages of walk-forward validation, built lazily over one feature table."""

    features: DataFrame
    segments: DataFrame
    min_train_days: int = 3
    embargo_days: int = 1
    label_col: str = LABEL
    C: float = 1.0
    both_labels: bool = False  # leave out folds whose training rows have only one label

    @property
    def spark(self) -> SparkSession:
        return self.features.sparkSession

    @cached_property
    def segment_dates(self) -> DataFrame:
        return materialise(M.segment_dates(self.features, self.segments), "segment-dates")

    @cached_property
    def folds(self) -> DataFrame:
        return materialise(
            M.walk_forward_folds(self.segment_dates, self.segments, self.min_train_days, self.embargo_days),
            "folds",
        )

    @cached_property
    def fold_matrix(self) -> DataFrame:
        rows = materialise(M.fold_rows(self.features, self.folds, self.segments, self.label_col), "fold-rows")
        if not self.both_labels:
            return rows
        labels = rows.where("role = 'train'").groupBy("symbol", "fold").agg(F.min("label").alias("p"), F.max("label").alias("q"))
        return rows.join(labels.where("p != q").select("symbol", "fold"), ["symbol", "fold"], "left_semi")

    @cached_property
    def scaling(self) -> DataFrame:
        return materialise(M.fold_scaling(self.fold_matrix), "fold-scaling")

    @cached_property
    def standardised(self) -> DataFrame:
        return M.standardise(self.fold_matrix, self.scaling)

    @cached_property
    def coefficients(self) -> DataFrame:
        train = self.standardised.where(F.col("role") == "train")
        coefs = M.fit_logistic(train, C=self.C)
        return M.coefficient_frame(self.spark, coefs)

    @cached_property
    def test_scores(self) -> DataFrame:
        test = self.standardised.where(F.col("role") == "test")
        return M.score_standardised(test, self.coefficients)

    @cached_property
    def results(self) -> DataFrame:
        """(symbol, fold, segment, test_date, auc, n_train, n_test) of folds with both sides."""
        counts = self.fold_matrix.groupBy("symbol", "fold").agg(
            F.count_if(F.col("role") == "train").alias("n_train"),
            F.count_if(F.col("role") == "test").alias("n_test"),
        )
        meta = self.folds.where(F.col("role") == "test").select(
            "symbol", "fold", "segment", F.col("date").alias("test_date")
        )
        auc = M.auc_by_group(self.test_scores, ["symbol", "fold"])
        out = (
            meta.join(counts, ["symbol", "fold"])
            .where((F.col("n_train") > 0) & (F.col("n_test") > 0))
            .join(auc, ["symbol", "fold"], "left")
        )
        return materialise(
            out.select("symbol", "fold", "segment", "test_date", "auc", "n_train", "n_test"), "fold-results"
        )

    @cached_property
    def summary(self) -> DataFrame:
        return M.cv_summary(self.results)

    def save_best(self, models_path: str, name: str = MODEL_NAME) -> DataFrame:
        rows = M.model_rows(name, self.summary, self.results, self.scaling, self.coefficients)
        M.append_models(rows, models_path)
        return M.latest_models(self.spark, models_path, name).join(self.summary.select("symbol"), "symbol", "left_semi")


def models_path(spark: SparkSession) -> str:
    """The lasting model table, beside the intermediate tables; every run adds its versions."""
    return f"{checkpoint_root(spark)}/quoteflow-models"


def stored_features(spark: SparkSession, data_dir: str, extra_groups=()) -> DataFrame:
    """The feature matrix of the folder's feed, written once and read back."""
    fm = feature_matrix(normalisation(spark, data_dir).book, extra_groups=extra_groups)
    return materialise(fm, "features")


def walk_forward(spark: SparkSession, data_dir: str) -> WalkForward:
    return WalkForward(stored_features(spark, data_dir), read_segments(spark, data_dir))


def segment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward(spark, data_dir).segment_dates


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward(spark, data_dir).folds


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete matrix: every symbol and feature date, over all time."""
    fm = stored_features(spark, data_dir)
    return M.complete_rows(fm, LABEL).select(
        "symbol", "date", "timestamp_exchange_us", "last_update_id", *MODEL_FEATURES,
        F.col(LABEL).cast("tinyint").alias("label"),
    )


def fold_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward(spark, data_dir).scaling


def walk_forward_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward(spark, data_dir).results


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward(spark, data_dir).summary


def select_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each symbol's best fold to a model table and return the latest versions."""
    return walk_forward(spark, data_dir).save_best(models_path(spark))


SCORE_COLUMNS = ["symbol", "session_id", "timestamp_exchange_us", "last_update_id", "best_bid", "best_ask", "prob_up"]


def scorable_rows(features: DataFrame) -> DataFrame:
    """Clean rows with every model input and both best quotes; labels may be null."""
    ok = F.col("is_clean") & F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull()
    for c in MODEL_FEATURES:
        ok = ok & F.col(c).isNotNull()
    return features.where(ok)


def scored_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, WalkForward]:
    """Every scorable row scored with the latest saved model of its symbol (label kept)."""
    wf = walk_forward(spark, data_dir)
    models = wf.save_best(models_path(spark))
    scored = M.score_with_models(scorable_rows(wf.features), models)
    return materialise(scored.select(*SCORE_COLUMNS, LABEL, "session_pos"), "scores"), wf


def score_book_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(spark, data_dir)[0].select(*SCORE_COLUMNS)


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    wf = walk_forward(spark, data_dir)
    return wf.test_scores.select("symbol", "fold", "timestamp_exchange_us", "last_update_id", "label", "prob_up")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration(scored_rows(spark, data_dir)[0])


def calibration(scored: DataFrame) -> DataFrame:
    """Observed up-rate and mean probability per score decile of each symbol; equal scores share a decile."""
    scored = scored.where(F.col(LABEL).isNotNull())
    # Written out, so that Spark knows its size when it chooses the join.
    cuts = materialise(exact_percentiles(scored, ["symbol"], "prob_up", [i / 10 for i in range(1, 10)]), "score-deciles")
    decile = 1 + F.size(F.filter("q", lambda c: c < F.col("prob_up")))
    return (
        scored.join(cuts, "symbol")
        .withColumn("decile", decile.cast("int"))
        .groupBy("symbol", "decile")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("prob_up").alias("mean_prob"),
            F.avg(F.col(LABEL).cast("double")).alias("up_rate"),
        )
    )


# --- gradient-boosted trees on the same folds ------------------------------

GBT_PARAMS = {"maxIter": 20, "maxDepth": 3, "stepSize": 0.1, "seed": 7}
FITS_AT_A_TIME = 8


def fit_boosted(standardised: DataFrame) -> tuple[list[DataFrame], list[tuple]]:
    """Fit one gradient-boosted tree model per fold on standardised inputs.

    Returns each fold's scored test rows, and (symbol, fold, input, importance) of all.

    MLlib fits one model per call, each fit distributed over the fold's
    training rows. A fit is a long row of short jobs, so several folds are
    fitted at a time. The rows are stored in the order of their folds: a fit
    then reads its own, not those of every fold.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = materialise(
        VectorAssembler(inputCols=[f"z{i}" for i in range(len(MODEL_FEATURES))], outputCol="x")
        .transform(standardised)
        .select("symbol", "fold", "role", "timestamp_exchange_us", "last_update_id", "x", F.col("label").cast("double").alias("y"))
        .repartitionByRange("symbol", "fold", "timestamp_exchange_us")
        .sortWithinPartitions("symbol", "fold", "timestamp_exchange_us"),
        "boosted-rows",
    )
    counts = data.groupBy("symbol", "fold").agg(
        F.count_if(F.col("role") == "train").alias("n_train"),
        F.count_if((F.col("role") == "train") & (F.col("y") == 1)).alias("n_up"),
        F.count_if(F.col("role") == "test").alias("n_test"),
    ).collect()

    def fit(c):
        part = data.where((F.col("symbol") == c.symbol) & (F.col("fold") == c.fold))
        model = GBTClassifier(featuresCol="x", labelCol="y", **GBT_PARAMS).fit(part.where(F.col("role") == "train"))
        prob = model.transform(part.where(F.col("role") == "test")).select(
            "symbol", "fold", "y", F.get(vector_to_array("probability"), 1).alias("prob_up")
        )
        imp = model.featureImportances.toArray()
        return prob, [(c.symbol, int(c.fold), f, float(imp[i])) for i, f in enumerate(MODEL_FEATURES)]

    usable = [c for c in counts if c.n_train and c.n_test and 0 < c.n_up < c.n_train]
    with ThreadPoolExecutor(FITS_AT_A_TIME) as pool:
        fitted = list(pool.map(inheritable_thread_target(standardised.sparkSession)(fit), usable))
    return [prob for prob, _ in fitted], [row for _, rows in fitted for row in rows]


def boosted_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC per fold of gradient-boosted trees fitted on the logistic model's folds."""
    from functools import reduce

    wf = walk_forward(spark, data_dir)
    scored, _ = fit_boosted(wf.standardised)
    meta = wf.results.select("symbol", "fold", "segment", "test_date", "n_train", "n_test")
    if not scored:
        return meta.withColumn("auc", F.lit(None).cast("double")).limit(0)
    allscores = reduce(DataFrame.unionByName, scored)
    auc = M.auc_by_group(allscores.withColumn("label", F.col("y").cast("int")), ["symbol", "fold"])
    return meta.join(auc, ["symbol", "fold"]).select("symbol", "fold", "segment", "test_date", "auc", "n_train", "n_test")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs ranked per symbol by mean tree-split importance over folds."""
    _, importances = fit_boosted(walk_forward(spark, data_dir).standardised)
    imp = spark.createDataFrame(importances, "symbol string, fold int, feature string, importance double")
    mean = imp.groupBy("symbol", "feature").agg(F.avg("importance").alias("importance"), F.count(F.lit(1)).alias("folds"))
    w = Window.partitionBy("symbol").orderBy(F.col("importance").desc(), "feature")
    return mean.withColumn("rank", F.row_number().over(w).cast("int"))


