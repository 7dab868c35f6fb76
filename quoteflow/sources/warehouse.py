"""Stored tables: partitioned Parquet writes and SQL views over them.

Book rows, trades and features are stored as snappy Parquet partitioned by
``symbol`` and ``date``. Writes use dynamic partition overwrite, so a rerun
replaces exactly the (symbol, date) partitions it produces and leaves every
other partition untouched. Views make the stored tables open to ad-hoc SQL
under fixed names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("symbol", "date")

# View name for each stored table.
VIEWS = {"lob_snapshots": "lob_snapshots", "trades": "trades", "features": "features"}


def write_partitioned(df: DataFrame, path: str, partition_by=PARTITION_COLUMNS) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing only its partitions.

    Rows are first brought together by the partition columns, so that each
    task writes few files. The rebalance splits a large partition (a busy
    symbol's day) over several tasks.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in partition_by])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a small unpartitioned table (statistics, reports, models)."""
    df.write.mode(mode).parquet(path)


def register_views(spark: SparkSession, tables: dict[str, str]) -> None:
    """Create or replace a temporary view for each stored table path.

    ``tables`` maps a table name (``lob_snapshots``, ``trades``,
    ``features``) to the folder it was written to.
    """
    for name, path in tables.items():
        spark.read.parquet(path).createOrReplaceTempView(VIEWS.get(name, name))
