"""The normalisation job: raw feed lines to book rows, trades and file statistics.

Plan shape: decode every line; count valid snapshots per file
(a tiny aggregate) to number epochs; shuffle only the book-relevant lines
(snapshots, depth updates, gap markers) by (symbol, epoch); classify them
with two windows; fold the accepted deltas in the same partitions. Trades
branch off before the shuffle. Statistics are small per-file aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.book import BOOK_COLUMNS, BOOK_DEPTH, book_rows, fold_book
from quoteflow.operators.sequence import assign_epochs, classify_chain
from quoteflow.operators.trades import trade_rows
from quoteflow.session import materialise, spread
from quoteflow.sources.feed import decode_any, decode_events, file_name_parts, parse_file_names

# Per-file tables with up to this many rows (about 100 bytes each) are broadcast.
MAX_BROADCAST_FILES = 200_000

STAT_COUNTERS = [
    "snapshot_rows", "trade_rows", "malformed_lines", "invalid_events", "pre_sync_skipped",
    "gaps", "out_of_order", "gap_markers", "unknown_type",
]

# What later steps read of a decoded line; the text and the copied fields stay behind.
BOOK_FIELDS = [
    "symbol", "file_name", "line_no", "kind", "valid", "update_first", "update_last",
    "exchange_us", "local_us", "local_us_or_zero", "bid_levels", "ask_levels",
]
TRADE_FIELDS = ["trade_us", "trade_number", "trade_price", "trade_qty", "trade_sold"]

STAT_COLUMNS = ["file_name", *STAT_COUNTERS, "first_exchange_us", "last_exchange_us", "max_interarrival_us"]


@dataclass
class Normalisation:
    """Lazily built stages of one normalisation run over a table of lines.

    ``lines`` has columns (file_name, line_no, line); (file_name, line_no)
    identifies a line and log order is that pair within a symbol.
    """

    lines: DataFrame
    depth: int = BOOK_DEPTH
    bridge: bool = False
    seed: DataFrame | None = None

    @cached_property
    def decoded(self) -> DataFrame:
        """Decoded lines, plus ``seed`` events (saved books) placed before each symbol's log."""
        return self._decode()

    def _decode(self, columns: list[str] | None = None) -> DataFrame:
        decoded = decode_events(spread(self.lines), columns)
        if self.seed is not None:
            decoded = decoded.unionByName(self.seed.select(*decoded.columns))
        return decoded

    @cached_property
    def epoched(self) -> DataFrame:
        # Counting distinct file names reads one column, no JSON; it bounds
        # the per-file table that the epoch join would otherwise shuffle for.
        few_files = self.lines.select("file_name").distinct().limit(MAX_BROADCAST_FILES + 1).count()
        # Only lines that mention "snapshot" (or hide letters behind \u escapes)
        # can be snapshots; decoding just those gives the per-file table.
        maybe = self.lines.where(F.col("line").contains("snapshot") | F.col("line").contains("\\u"))
        snapshots = decode_any(maybe)
        symbol = file_name_parts(F.col("file_name"))["symbol"]
        log_files = self.lines.select("file_name").distinct().select(symbol.alias("symbol"), "file_name")
        if self.seed is not None:
            snapshots = snapshots.unionByName(self.seed)
            log_files = log_files.unionByName(self.seed.select("symbol", "file_name"))
        epoched = assign_epochs(
            self._decode(BOOK_FIELDS + TRADE_FIELDS), few_files <= MAX_BROADCAST_FILES, snapshots=snapshots, log_files=log_files
        )
        # Trades, statistics and the chain all start here: decode once.
        return materialise(epoched, "epoched")

    @cached_property
    def classified(self) -> tuple[DataFrame, DataFrame]:
        live, dead = classify_chain(self.epoched.drop(*TRADE_FIELDS), bridge=self.bridge)
        # The fold, its seeds, outcomes and statistics all read the chain.
        return materialise(live, "chain"), dead

    @property
    def live(self) -> DataFrame:
        return self.classified[0]

    @property
    def dead(self) -> DataFrame:
        return self.classified[1]

    @cached_property
    def depth_outcomes(self) -> DataFrame:
        """Every depth line with its outcome (live and dead epochs together)."""
        cols = [
            "file_name", "line_no", "symbol", "epoch", "update_first", "update_last",
            "expected_u", "outcome", "local_us",
        ]
        is_depth = F.col("kind") == "depth"
        return self.live.where(is_depth).select(*cols).unionByName(self.dead.where(is_depth).select(*cols))

    @cached_property
    def folded(self) -> DataFrame:
        return materialise(fold_book(self.live, self.depth), "folded")

    @cached_property
    def book(self) -> DataFrame:
        """Stored book rows (``BOOK_COLUMNS``) plus their log position."""
        return book_rows(self.folded)

    @cached_property
    def trades(self) -> DataFrame:
        """Trades need no book: unless the epochs are there already, only lines that can be trades are decoded."""
        if "epoched" in self.__dict__:
            return trade_rows(self.epoched)
        maybe = self.lines.where(F.col("line").contains("trade") | F.col("line").contains("\\u"))
        return trade_rows(decode_events(spread(maybe)))

    @cached_property
    def file_statistics(self) -> DataFrame:
        return file_statistics(self)


def file_statistics(run: Normalisation) -> DataFrame:
    """Per raw file: outcome counters and the timing of the book rows it produced.

    Book state is carried across files, so a break at a file boundary is an
    ordinary gap in the later file. ``max_interarrival_us`` is the largest
    exchange-time step between consecutive emitted rows of the file in line
    order (0 with fewer than two rows). Rows of files with no usable date
    are not stored, so such files report 0 book and trade rows.
    """
    d = run.epoched
    kind = F.col("kind")
    per_line = d.groupBy("file_name").agg(
        F.count_if((kind == "trade") & F.col("valid")).alias("trade_rows"),
        F.count_if(kind == "malformed").alias("malformed_lines"),
        F.count_if(kind.isin("snapshot", "trade") & ~F.col("valid")).alias("invalid_static"),
        F.count_if(kind == "gap_marker").alias("gap_markers"),
        F.count_if(kind == "unknown_type").alias("unknown_type"),
    )
    outcome = F.col("outcome")
    per_depth = run.depth_outcomes.groupBy("file_name").agg(
        F.count_if(outcome == "INVALID").alias("invalid_depth"),
        F.count_if(outcome == "NOT_SYNCED").alias("pre_sync_skipped"),
        F.count_if(outcome == "GAP").alias("gaps"),
        F.count_if(outcome == "OUT_OF_ORDER").alias("out_of_order"),
    )
    w = Window.partitionBy("file_name").orderBy("line_no")
    emitted = run.folded.select(
        "file_name",
        "line_no",
        "timestamp_exchange_us",
        (F.col("timestamp_exchange_us") - F.lag("timestamp_exchange_us").over(w)).alias("step_us"),
    )
    per_rows = emitted.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("emitted"),
        F.min_by("timestamp_exchange_us", "line_no").alias("first_exchange_us"),
        F.max_by("timestamp_exchange_us", "line_no").alias("last_exchange_us"),
        F.greatest(F.coalesce(F.max("step_us"), F.lit(0)), F.lit(0)).alias("max_interarrival_us"),
    )
    files = parse_file_names(run.lines).select("file_name", F.col("date").isNotNull().alias("dated"))
    stats = (
        files.join(per_line, "file_name", "left")
        .join(per_depth, "file_name", "left")
        .join(per_rows, "file_name", "left")
        .select(
            "file_name",
            F.when(F.col("dated"), _zero("emitted")).otherwise(F.lit(0).cast("bigint")).alias("snapshot_rows"),
            F.when(F.col("dated"), _zero("trade_rows")).otherwise(F.lit(0).cast("bigint")).alias("trade_rows"),
            _zero("malformed_lines").alias("malformed_lines"),
            (_zero("invalid_static") + _zero("invalid_depth")).alias("invalid_events"),
            _zero("pre_sync_skipped").alias("pre_sync_skipped"),
            _zero("gaps").alias("gaps"),
            _zero("out_of_order").alias("out_of_order"),
            _zero("gap_markers").alias("gap_markers"),
            _zero("unknown_type").alias("unknown_type"),
            F.col("first_exchange_us").cast("bigint").alias("first_exchange_us"),
            F.col("last_exchange_us").cast("bigint").alias("last_exchange_us"),
            _zero("max_interarrival_us").alias("max_interarrival_us"),
        )
    )
    return stats


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def normalisation_totals(stats: DataFrame) -> DataFrame:
    """Per symbol: number of files and the sum of each file counter."""
    symbol = file_name_parts(F.col("file_name"))["symbol"]
    return stats.groupBy(symbol.alias("symbol")).agg(
        F.countDistinct("file_name").alias("files"),
        *[F.sum(c).cast("bigint").alias(c) for c in STAT_COUNTERS],
    )


def book_table(run: Normalisation) -> DataFrame:
    return run.book.select(*BOOK_COLUMNS)
