"""Integrity audit of normalised data: per-file flags, timeline extent, holes, quality.

The audit reads the per-file statistics of the normalisation job and the
sessionised book rows (``features.sessionise``), whose ``is_break`` and
``prev_time`` columns mark every time step over the hole threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.normalise import STAT_COUNTERS
from quoteflow.operators.profile import NOMINAL_ROWS_PER_DAY
from quoteflow.sources.feed import file_name_parts

HOLE_THRESHOLD_US = 5_000_000


def _flags():
    """Flag names in the order they are listed, with the condition for each."""
    return [
        ("gap_over_threshold", F.col("max_interarrival_us") > HOLE_THRESHOLD_US),
        ("malformed", F.col("malformed_lines") > 0),
        ("invalid", F.col("invalid_events") > 0),
        ("sequence", (F.col("gaps") + F.col("out_of_order")) > 0),
    ]


class AuditInputError(ValueError):
    """The audit's input lacks what it needs (a counter, or any book rows)."""


def require_counters(stats: DataFrame) -> None:
    missing = [c for c in ["file_name", *STAT_COUNTERS, "max_interarrival_us"] if c not in stats.columns]
    if missing:
        raise AuditInputError(f"file statistics lack counters: {', '.join(missing)}")


def require_rows(book: DataFrame) -> None:
    if book.isEmpty():
        raise AuditInputError("the book-row table is empty")


def file_flags(stats: DataFrame) -> DataFrame:
    """Per file: the names of the faults that hold, comma-joined ('' when none)."""
    require_counters(stats)
    flags = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in _flags()])
    return stats.select(
        "file_name",
        file_name_parts(F.col("file_name"))["symbol"].alias("symbol"),
        flags.alias("flags"),
        "max_interarrival_us", "malformed_lines", "invalid_events", "gaps", "out_of_order",
    )


def timeline_holes(sessioned: DataFrame, threshold_us: int = HOLE_THRESHOLD_US) -> DataFrame:
    """Every step between consecutive rows of a symbol longer than the threshold.

    ``sessioned`` must have been split with the same threshold, so holes
    are exactly the session breaks.
    """
    return sessioned.where(F.col("is_break")).select(
        "symbol",
        F.col("prev_time").alias("start_us"),
        F.col("timestamp_exchange_us").alias("end_us"),
        (F.col("timestamp_exchange_us") - F.col("prev_time")).alias("duration_us"),
    ).where(F.col("duration_us") > threshold_us)


def timeline_summary(sessioned: DataFrame) -> DataFrame:
    """Per symbol: first and last exchange time, rows, unclean rows and holes."""
    return sessioned.groupBy("symbol").agg(
        F.min("timestamp_exchange_us").alias("first_us"),
        F.max("timestamp_exchange_us").alias("last_us"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("is_clean")).alias("unclean_rows"),
        F.count_if(F.col("is_break")).alias("holes"),
    )


def symbol_date_quality(stats: DataFrame, book: DataFrame, holes: DataFrame) -> DataFrame:
    """One row per (symbol, date) with a file or a book row: coverage, holes, faults."""
    parts = file_name_parts(F.col("file_name"))
    files = (
        stats.select(parts["symbol"].alias("symbol"), parts["date"].alias("date"), "*")
        .where(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(
            F.sum("malformed_lines").alias("malformed_lines"),
            F.sum("invalid_events").alias("invalid_events"),
            F.sum(F.col("gaps") + F.col("out_of_order")).alias("sequence_faults"),
            F.sum("gap_markers").alias("gap_markers"),
        )
    )
    rows = book.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("book_rows"), F.count_if(F.col("is_clean")).alias("clean_rows")
    )
    hole_days = holes.groupBy(
        "symbol", F.to_date(F.timestamp_micros("start_us")).alias("date")
    ).agg(F.count(F.lit(1)).alias("holes"))
    keyed = files.join(rows, ["symbol", "date"], "full").join(hole_days, ["symbol", "date"], "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return keyed.select(
        "symbol", "date", z("book_rows").alias("book_rows"), z("clean_rows").alias("clean_rows"),
        (z("book_rows") * 100.0 / NOMINAL_ROWS_PER_DAY).alias("coverage_pct"),
        z("holes").alias("holes"), z("malformed_lines").alias("malformed_lines"),
        z("invalid_events").alias("invalid_events"), z("sequence_faults").alias("sequence_faults"),
        z("gap_markers").alias("gap_markers"),
    )


PROBE_SCHEMA = (
    "probe_id bigint, symbol string, last_update_id bigint, fetched_local_us bigint, "
    "bids array<array<string>>, asks array<array<string>>"
)


def _compare_probes(probes: DataFrame, book: DataFrame) -> DataFrame:
    """Each probe with ``differences``, the levels in which it departs from the rebuilt book.

    Only book rows whose (symbol, id) was probed are read past a semi-join;
    of several, the first in log order is used. Levels are keyed by
    (side, price as a number). ``differences`` is null without a book row.
    """
    keys = probes.select("symbol", "last_update_id").distinct()
    rows = book.join(keys, ["symbol", "last_update_id"], "left_semi")
    first = rows.groupBy("symbol", "last_update_id").agg(
        F.min_by(
            F.struct("bid_prices", "bid_quantities", "ask_prices", "ask_quantities"),
            F.struct("file_name", "line_no"),
        ).alias("b")
    )

    def probe_levels(col):
        return F.transform(
            F.coalesce(F.col(col), F.array().cast("array<array<string>>")),
            lambda lv: F.struct(
                F.get(lv, 0).try_cast("double").alias("p"), F.get(lv, 1).try_cast("double").alias("q")
            ),
        )

    def book_levels(prices, qtys):
        zipped = F.arrays_zip(F.col(f"b.{prices}").alias("p"), F.col(f"b.{qtys}").alias("q"))
        return F.filter(zipped, lambda s: ~F.isnan(s["p"]))

    def quantity(levels, price):
        return F.get(F.filter(levels, lambda s: s["p"] == price), 0)["q"]

    def row(side, price, probed, rebuilt):
        return F.struct(
            F.lit(side).alias("side"), price.alias("price"), probed.alias("probe_qty"), rebuilt.alias("rebuilt_qty")
        )

    def differences(side, probed, rebuilt):
        mine = F.transform(probed, lambda s: row(side, s["p"], s["q"], quantity(rebuilt, s["p"])))
        lacking = F.filter(rebuilt, lambda s: ~F.exists(probed, lambda m: m["p"] == s["p"]))
        theirs = F.transform(lacking, lambda s: row(side, s["p"], F.lit(None).cast("double"), s["q"]))
        return F.concat(F.filter(mine, lambda d: ~d["probe_qty"].eqNullSafe(d["rebuilt_qty"])), theirs)

    bids = differences("bid", probe_levels("bids"), book_levels("bid_prices", "bid_quantities"))
    asks = differences("ask", probe_levels("asks"), book_levels("ask_prices", "ask_quantities"))
    return probes.join(first, ["symbol", "last_update_id"], "left").select(
        "probe_id", "symbol", "last_update_id", F.when(F.col("b").isNotNull(), F.concat(bids, asks)).alias("differences")
    )


def reconstruction_check(probes: DataFrame, book: DataFrame) -> DataFrame:
    """Each independent depth probe against the rebuilt row of the same symbol and id.

    A price on one side only, or with different quantities, is a mismatch.
    """
    matched, count = F.col("differences").isNotNull(), F.size("differences")
    return _compare_probes(probes, book).select(
        "probe_id", "symbol", "last_update_id",
        matched.alias("matched"),
        F.when(matched, count).cast("int").alias("mismatched_levels"),
        F.when(matched, count == 0).alias("agrees"),
    )


def reconstruction_check_levels(probes: DataFrame, book: DataFrame) -> DataFrame:
    """The mismatches that ``reconstruction_check`` counts, one row each, with both quantities."""
    return _compare_probes(probes, book).select("probe_id", "symbol", "last_update_id", F.inline("differences"))
