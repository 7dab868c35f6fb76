"""Resumable and partial normalisation: carry book state across runs, rebuild chosen dates.

A resumable run reads only log files not yet processed. The book state left
by the previous run (per symbol and book depth: full-depth levels, last
update id, liveness) enters the new run as a synthetic snapshot placed
before the symbol's first new line, so the sequence check and the book
fold continue exactly where they stopped. A run writes its book rows, trades,
file statistics and the new state of every symbol that had new lines under its
own run number. Last it adds its file names to the list of files done, in one
file. Only runs on that list are ever read, so a run that stopped on the way
leaves nothing behind that counts, and its files are done by the next one.

The end state of a symbol is computed with aggregates, not by replaying
rows: in the symbol's last epoch, the last write of each (side, price) over
the snapshot and accepted deltas gives the book; any failure in that epoch
means the book is dead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.book import BOOK_COLUMNS, BOOK_DEPTH, book_rows, final_books, fold_book
from quoteflow.operators.normalise import STAT_COLUMNS, Normalisation
from quoteflow.operators.trades import TRADE_COLUMNS
from quoteflow.sources.feed import LEVELS, decode_events
from quoteflow.sources.warehouse import write_partitioned

STATE_SCHEMA = (
    "symbol string, depth int, version bigint, live boolean, last_id bigint, "
    "bid_p array<double>, bid_q array<double>, ask_p array<double>, ask_q array<double>"
)
DONE_SCHEMA = "run bigint, file_name string"
STORED_SCHEMAS = {
    "lob_snapshots": "run bigint, timestamp_exchange_us bigint, timestamp_local_us bigint, symbol string, last_update_id bigint, "
    "bid_prices array<double>, bid_quantities array<double>, ask_prices array<double>, ask_quantities array<double>, "
    "is_clean boolean, date date",
    "trades": "run bigint, timestamp_exchange_us bigint, timestamp_trade_us bigint, timestamp_local_us bigint, trade_id bigint, "
    "symbol string, side string, price double, quantity double, date date, file_name string, line_no bigint",
    "file_statistics": "run bigint, file_name string, " + ", ".join(f"{c} bigint" for c in STAT_COLUMNS if c != "file_name"),
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was ever written there."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def files_done(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files of every finished run, with the run's number."""
    return _read(spark, f"{state_dir}/files", DONE_SCHEMA)


def stored_rows(spark: SparkSession, out_dir: str, state_dir: str, table: str) -> DataFrame:
    """What finished runs have stored in ``lob_snapshots``, ``trades`` or ``file_statistics``."""
    runs = files_done(spark, state_dir).select("run").distinct()
    return _read(spark, f"{out_dir}/{table}", STORED_SCHEMAS[table]).join(runs, "run", "left_semi").drop("run")


def latest_state(spark: SparkSession, state_dir: str, depth: int) -> DataFrame:
    """The newest book per symbol that a finished run saved for this depth (none if never saved)."""
    runs = files_done(spark, state_dir).select(F.col("run").alias("version")).distinct()
    saved = _read(spark, f"{state_dir}/books", STATE_SCHEMA).where(F.col("depth") == depth).join(runs, "version", "left_semi")
    return saved.groupBy("symbol").agg(F.max_by(F.struct(*saved.columns), "version").alias("s")).select("s.*")


def seed_events(state: DataFrame, decoded_schema) -> DataFrame:
    """Saved live books as decoded snapshot events ordered before every real line."""
    live = state.where(F.col("live"))
    cols = []
    for f in decoded_schema.fields:
        if f.name == "file_name":
            cols.append(F.lit("").alias("file_name"))
        elif f.name == "line_no":
            cols.append(F.lit(0).cast("bigint").alias("line_no"))
        elif f.name == "symbol":
            cols.append(F.col("symbol"))
        elif f.name == "kind":
            cols.append(F.lit("snapshot").alias("kind"))
        elif f.name == "valid":
            cols.append(F.lit(True).alias("valid"))
        elif f.name == "update_last":
            cols.append(F.col("last_id").alias("update_last"))
        elif f.name == "bid_levels":
            cols.append(F.arrays_zip(F.col("bid_p").alias("p"), F.col("bid_q").alias("q")).cast(LEVELS).alias("bid_levels"))
        elif f.name == "ask_levels":
            cols.append(F.arrays_zip(F.col("ask_p").alias("p"), F.col("ask_q").alias("q")).cast(LEVELS).alias("ask_levels"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return live.select(*cols)


def end_state(run: Normalisation, version: int) -> DataFrame:
    """Each symbol's book after its last line: full depth, last id and liveness."""
    status, levels = final_books(run.live)
    book = levels.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == "b", F.struct("p", "q")))).alias("b"),
        F.array_sort(F.collect_list(F.when(F.col("side") == "a", F.struct("p", "q")))).alias("a"),
    )
    out = status.join(book, "symbol", "left")
    return out.select(
        "symbol", F.lit(run.depth).alias("depth"), F.lit(version).cast("bigint").alias("version"),
        F.coalesce("live", F.lit(False)).alias("live"), "last_id",
        F.when(F.col("live"), F.transform("b", lambda s: s["p"])).alias("bid_p"),
        F.when(F.col("live"), F.transform("b", lambda s: s["q"])).alias("bid_q"),
        F.when(F.col("live"), F.transform("a", lambda s: s["p"])).alias("ask_p"),
        F.when(F.col("live"), F.transform("a", lambda s: s["q"])).alias("ask_q"),
    )


def normalise_new_files(lines: DataFrame, out_dir: str, state_dir: str, depth: int = BOOK_DEPTH) -> DataFrame:
    """Normalise the files of ``lines`` not processed before, continuing from saved state.

    Adds book rows and trades (by run, symbol and date) and file statistics
    of the new files under ``out_dir``, and the books' state and the file
    names under ``state_dir``. Read the tables with ``stored_rows``, which
    leaves out runs that never finished. Returns the book rows of this run.
    """
    spark = lines.sparkSession
    lines = lines.join(files_done(spark, state_dir), "file_name", "left_anti")
    state = latest_state(spark, state_dir, depth)
    schema = decode_events(lines).schema
    run = Normalisation(lines, depth=depth, seed=seed_events(state, schema))
    version = int(time.time() * 1_000_000)
    number = F.lit(version).cast("bigint").alias("run")
    by_day = ("run", "symbol", "date")
    run.book.select(number, *BOOK_COLUMNS).write.mode("append").partitionBy(*by_day).parquet(f"{out_dir}/lob_snapshots")
    run.trades.select(number, *TRADE_COLUMNS).write.mode("append").partitionBy(*by_day).parquet(f"{out_dir}/trades")
    run.file_statistics.select(number, *STAT_COLUMNS).write.mode("append").parquet(f"{out_dir}/file_statistics")
    end_state(run, version).write.mode("append").parquet(f"{state_dir}/books")
    # One file, so that the whole run counts from one moment on.
    lines.select(number, "file_name").distinct().coalesce(1).write.mode("append").parquet(f"{state_dir}/files")
    book = spark.read.schema(STORED_SCHEMAS["lob_snapshots"]).parquet(f"{out_dir}/lob_snapshots")
    return book.where(F.col("run") == version).select(*BOOK_COLUMNS)


def renormalise_dates(lines: DataFrame, dates: list, out_dir: str, depth: int = BOOK_DEPTH) -> DataFrame:
    """Rebuild stored book rows and trades of ``dates`` from the current log.

    Epoch numbers come from the whole log (a cheap per-file count), but only
    epochs holding a line of a chosen date are folded, so each rebuilt date
    starts from the book of the preceding lines. Only the (symbol, date)
    partitions produced are overwritten. Returns the rebuilt rows.
    """
    run = Normalisation(lines, depth=depth)
    chosen = F.col("date").isin(list(dates))
    live = run.live
    keep = live.where(chosen).select("symbol", "epoch").distinct()
    part = live.join(F.broadcast(keep) if keep.count() <= 100_000 else keep, ["symbol", "epoch"], "left_semi")
    rows = book_rows(fold_book(part, depth)).where(chosen).select(*BOOK_COLUMNS)
    write_partitioned(rows, f"{out_dir}/lob_snapshots")
    write_partitioned(run.trades.where(chosen).select(*TRADE_COLUMNS), f"{out_dir}/trades")
    spark = lines.sparkSession
    return spark.read.parquet(f"{out_dir}/lob_snapshots").where(chosen).select(*BOOK_COLUMNS)

