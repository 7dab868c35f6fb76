"""Session settings the library relies on, and lineage cutting.

All times are integers in UTC, so the session time zone must be UTC for
date and hour extraction to agree with the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators assume: UTC for date/hour math, AQE for runtime
# re-planning (skew splits, partition coalescing, broadcast switching) and
# duplicate JSON keys resolved to the last value, as standard JSON parsers do.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the operators rely on.

    Also lets Python workers receive this package's functions by value, so
    the Arrow folds run on executors where the package is not installed.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    import quoteflow
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(quoteflow)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and streaming checkpoints go here, never to a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that materialise intermediate tables"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/quoteflow-{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts lineage: later stages that reuse the result read the written
    table instead of recomputing it, and a lost executor costs a re-read,
    not a recomputation of the whole upstream plan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster's task slots when it arrives in fewer partitions.

    A small input (one Parquet row group, say) is read by a single task;
    CPU-heavy steps after it would then use one core. Large inputs already
    have enough splits and are returned unchanged, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
