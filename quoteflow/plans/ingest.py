"""Ingest jobs over a folder of tables: decode, validate, rebuild and store the feed.

Each function takes a Spark session and the folder holding the input
tables (``feed_lines.parquet`` and friends) and returns a DataFrame.
Jobs that store tables write them under the session's checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.book import BOOK_COLUMNS
from quoteflow.operators.normalise import STAT_COLUMNS, Normalisation, book_table, normalisation_totals
from quoteflow.operators.sequence import derived_gap_markers as _derived_gap_markers
from quoteflow.operators.trades import TRADE_COLUMNS
from quoteflow.session import apply_conf, checkpoint_root, materialise, scratch_path
from quoteflow.sources.feed import (
    decoded_events_view,
    file_name_parts,
    quarantine,
    read_feed_lines,
    read_raw_logs,
)
from quoteflow.sources.feed import parse_file_names as _parse_file_names
from quoteflow.sources.warehouse import write_partitioned, write_table


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return read_feed_lines(spark, f"{data_dir}/feed_lines.parquet")


def normalisation(spark: SparkSession, data_dir: str, bridge: bool = False) -> Normalisation:
    """The lazily built normalisation stages over the folder's raw feed lines."""
    return Normalisation(feed_lines(spark, data_dir), bridge=bridge)


def store_normalised(run: Normalisation, out_dir: str) -> dict[str, str]:
    """Write book rows and trades by (symbol, date), statistics keyed by symbol and file."""
    tables = {
        "lob_snapshots": f"{out_dir}/lob_snapshots",
        "trades": f"{out_dir}/trades",
        "file_statistics": f"{out_dir}/file_statistics",
    }
    write_partitioned(run.book.select(*BOOK_COLUMNS), tables["lob_snapshots"])
    write_partitioned(run.trades.select(*TRADE_COLUMNS), tables["trades"])
    stats = run.file_statistics.withColumn("symbol", file_name_parts(F.col("file_name"))["symbol"])
    write_partitioned(stats, tables["file_statistics"], partition_by=("symbol",))
    return tables


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The stored tables of this log; it is normalised only if that hasn't been done since its files changed.

    Each log has a list of its tables, named after its files. The list is
    written last, so a run that was stopped leaves none and is done again.
    """
    lines = feed_lines(spark, data_dir)
    file = F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_modification_time").cast("long"))
    files = sorted(r[0] for r in lines.select(file).distinct().collect())
    list_path = f"{checkpoint_root(spark)}/quoteflow-stored/{hashlib.sha256(chr(10).join(files).encode()).hexdigest()[:32]}"
    try:
        return {r["name"]: r["path"] for r in spark.read.schema("name string, path string").parquet(list_path).collect()}
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    tables = store_normalised(Normalisation(lines), scratch_path(spark, "warehouse"))
    spark.createDataFrame(list(tables.items()), "name string, path string").coalesce(1).write.parquet(list_path)
    return tables


def normalise_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed to stored, sequence-validated top-20 book rows (plus trades and statistics)."""
    run = normalisation(spark, data_dir)
    tables = store_normalised(run, scratch_path(spark, "warehouse"))
    return spark.read.parquet(tables["lob_snapshots"]).select(*BOOK_COLUMNS)


def load_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a recorder's folder, normalise and store what it holds, and return its lines."""
    apply_conf(spark)
    lines = materialise(read_raw_logs(spark, folder), "raw-lines")
    store_normalised(Normalisation(lines), scratch_path(spark, "warehouse"))
    return lines


def parse_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_file_names(feed_lines(spark, data_dir))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_events_view(normalisation(spark, data_dir).decoded)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with their reason, written to a quarantine table."""
    run = normalisation(spark, data_dir)
    path = scratch_path(spark, "quarantine")
    write_table(quarantine(run.decoded), path)
    return spark.read.parquet(path)


_OUTCOME_COLUMNS = ["file_name", "line_no", "symbol", "epoch", "update_first", "update_last", "expected_u", "outcome"]


def sequence_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalisation(spark, data_dir).depth_outcomes.select(*_OUTCOME_COLUMNS)


def sequence_outcomes_bridged(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalisation(spark, data_dir, bridge=True).depth_outcomes.select(*_OUTCOME_COLUMNS)


def derived_gap_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived_gap_markers(normalisation(spark, data_dir).depth_outcomes)


def trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalisation(spark, data_dir).trades.select(*TRADE_COLUMNS)


def file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalisation(spark, data_dir).file_statistics.select(*STAT_COLUMNS)


def normalisation_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalisation_totals(normalisation(spark, data_dir).file_statistics)


def book_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book rows in the stored column layout, without writing them."""
    return book_table(normalisation(spark, data_dir))
