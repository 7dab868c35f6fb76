"""Order book reconstruction: fold accepted deltas into top-K book rows.

Quantities in depth updates are absolute: 0 deletes a price, anything else
sets it, last write wins. The book must be kept at full depth because a
deletion can expose levels beyond the top K. After every accepted delta,
even an empty one, the K best bids (descending) and asks (ascending) are
emitted, padded with NaN.

The fold is sequential within an epoch, so it runs in Python over Arrow
batches (``mapInArrow``), with memory bounded by book depth rather than by
the number of rows. An epoch can last many hours, so it is folded per raw
file: each file's chunk starts from the book left by the earlier files,
derived with aggregates, and all chunks fold in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.sources.feed import LEVELS

BOOK_DEPTH = 20

FOLD_INPUT = [
    "symbol", "epoch", "file_name", "line_no", "kind", "update_last",
    "exchange_us", "local_us_or_zero", "bid_levels", "ask_levels", "date",
]

FOLD_OUTPUT = (
    "symbol string, epoch bigint, file_name string, line_no bigint, "
    "last_update_id bigint, timestamp_exchange_us bigint, timestamp_local_us bigint, "
    "bid_prices array<double>, bid_quantities array<double>, "
    "ask_prices array<double>, ask_quantities array<double>, date date"
)

BOOK_COLUMNS = [
    "timestamp_exchange_us", "timestamp_local_us", "symbol", "last_update_id",
    "bid_prices", "bid_quantities", "ask_prices", "ask_quantities", "is_clean", "date",
]


class _Side:
    """One side of a book: price -> quantity plus prices kept sorted ascending."""

    __slots__ = ("qty", "prices")

    def __init__(self):
        self.qty: dict[float, float] = {}
        self.prices: list[float] = []

    def replace(self, prices, quantities, positive_only=True):
        self.qty = {p: q for p, q in zip(prices, quantities) if q > 0 or not positive_only}
        self.prices = sorted(self.qty)

    def update(self, price, qty, bisect_left, insort):
        if qty == 0.0:
            if self.qty.pop(price, None) is not None:
                i = bisect_left(self.prices, price)
                del self.prices[i]
        else:
            if price not in self.qty:
                insort(self.prices, price)
            self.qty[price] = qty


def make_fold(depth: int = BOOK_DEPTH):
    """A ``mapInArrow`` function folding sorted chain rows into book rows."""

    def fold(batches):
        from bisect import bisect_left, insort

        import numpy as np
        import pyarrow as pa

        key = None
        bids, asks = _Side(), _Side()

        def to_list(values, n):
            offsets = pa.array(np.arange(0, (n + 1) * depth, depth, dtype=np.int32))
            return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1)))

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            symbols = batch.column("symbol").to_pylist()
            epochs = batch.column("epoch").to_numpy(zero_copy_only=False)
            files = batch.column("file_name").to_pylist()
            kinds = batch.column("kind").to_pylist()
            ids = batch.column("update_last").to_numpy(zero_copy_only=False)
            level_cols = []
            for name in ("bid_levels", "ask_levels"):
                col = batch.column(name)
                offsets = col.offsets.to_numpy()
                values = col.values
                level_cols.append(
                    (
                        offsets,
                        values.field("p").to_numpy(zero_copy_only=False),
                        values.field("q").to_numpy(zero_copy_only=False),
                    )
                )
            (b_off, b_p, b_q), (a_off, a_p, a_q) = level_cols

            out_idx = []
            bp = np.full((n, depth), np.nan)
            bq = np.full((n, depth), np.nan)
            ap = np.full((n, depth), np.nan)
            aq = np.full((n, depth), np.nan)
            j = 0
            for i in range(n):
                k = (symbols[i], epochs[i], files[i])
                if k != key:
                    key = k
                    bids, asks = _Side(), _Side()
                bs, be = b_off[i], b_off[i + 1]
                as_, ae = a_off[i], a_off[i + 1]
                if kinds[i] in ("snapshot", "seed"):
                    # A seed restores a book exactly as earlier files left it.
                    strict = kinds[i] == "snapshot"
                    bids.replace(b_p[bs:be].tolist(), b_q[bs:be].tolist(), strict)
                    asks.replace(a_p[as_:ae].tolist(), a_q[as_:ae].tolist(), strict)
                    continue
                for p, q in zip(b_p[bs:be].tolist(), b_q[bs:be].tolist()):
                    bids.update(p, q, bisect_left, insort)
                for p, q in zip(a_p[as_:ae].tolist(), a_q[as_:ae].tolist()):
                    asks.update(p, q, bisect_left, insort)
                top_b = bids.prices[: -depth - 1 : -1]
                top_a = asks.prices[:depth]
                if top_b:
                    bp[j, : len(top_b)] = top_b
                    bq[j, : len(top_b)] = [bids.qty[p] for p in top_b]
                if top_a:
                    ap[j, : len(top_a)] = top_a
                    aq[j, : len(top_a)] = [asks.qty[p] for p in top_a]
                out_idx.append(i)
                j += 1
            if j == 0:
                continue
            idx = pa.array(out_idx, type=pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("symbol").take(idx),
                    batch.column("epoch").take(idx),
                    batch.column("file_name").take(idx),
                    batch.column("line_no").take(idx),
                    pa.array(ids[out_idx], type=pa.int64()),
                    batch.column("exchange_us").take(idx),
                    batch.column("local_us_or_zero").take(idx),
                    to_list(bp[:j], j),
                    to_list(bq[:j], j),
                    to_list(ap[:j], j),
                    to_list(aq[:j], j),
                    batch.column("date").take(idx),
                ],
                names=[
                    "symbol", "epoch", "file_name", "line_no", "last_update_id",
                    "timestamp_exchange_us", "timestamp_local_us",
                    "bid_prices", "bid_quantities", "ask_prices", "ask_quantities", "date",
                ],
            )

    return fold


def _file_seeds(rows: DataFrame) -> DataFrame:
    """The book at the start of every (symbol, epoch, file) chunk, as synthetic ``seed`` rows.

    A chunk's starting book is, for each (side, price), the last write in
    the epoch's earlier files, kept unless it deleted the price. Writes
    are first reduced to the last one per (file, side, price); each then
    holds for the following files up to and including the file of the
    next write of that price, which is all that is expanded.
    """
    files = rows.select("symbol", "epoch", "file_name").distinct()
    fw = Window.partitionBy("symbol", "epoch").orderBy("file_name")
    files = files.withColumns(
        {"k": F.row_number().over(fw) - 1, "k_end": F.count(F.lit(1)).over(Window.partitionBy("symbol", "epoch")) - 1}
    )
    levels = rows.select(
        "symbol", "epoch", "file_name", "line_no", "kind",
        F.inline(F.concat(
            F.transform("bid_levels", lambda s, i: F.struct(F.lit("b").alias("side"), s["p"].alias("p"), s["q"].alias("q"), i.alias("i"))),
            F.transform("ask_levels", lambda s, i: F.struct(F.lit("a").alias("side"), s["p"].alias("p"), s["q"].alias("q"), i.alias("i"))),
        )),
    )
    # A snapshot only brings its positive levels; a delta's zero deletes.
    levels = levels.where((F.col("kind") != "snapshot") | (F.col("q") > 0))
    last = levels.groupBy("symbol", "epoch", "file_name", "side", "p").agg(
        F.max_by("q", F.struct("line_no", "i")).alias("q")
    ).join(files, ["symbol", "epoch", "file_name"])
    pw = Window.partitionBy("symbol", "epoch", "side", "p").orderBy("k")
    last = last.withColumn("until", F.coalesce(F.lead("k").over(pw), F.col("k_end")))
    held = last.where((F.col("q") != 0) & (F.col("until") > F.col("k"))).select(
        "symbol", "epoch", "side", "p", "q", F.explode(F.sequence(F.col("k") + 1, F.col("until"))).alias("k")
    )
    level = F.struct(F.col("p"), F.col("q"))
    seeds = held.groupBy("symbol", "epoch", "k").agg(
        F.collect_list(F.when(F.col("side") == "b", level)).alias("bid_levels"),
        F.collect_list(F.when(F.col("side") == "a", level)).alias("ask_levels"),
    ).join(files.select("symbol", "epoch", "k", "file_name"), ["symbol", "epoch", "k"])
    return seeds.select(
        "symbol", "epoch", "file_name",
        F.lit(0).cast("bigint").alias("line_no"),
        F.lit("seed").alias("kind"),
        F.lit(None).cast("bigint").alias("update_last"),
        F.lit(None).cast("bigint").alias("exchange_us"),
        F.lit(None).cast("bigint").alias("local_us_or_zero"),
        F.col("bid_levels").cast(LEVELS).alias("bid_levels"),
        F.col("ask_levels").cast(LEVELS).alias("ask_levels"),
        F.lit(None).cast("date").alias("date"),
    )


def fold_book(live_chain: DataFrame, depth: int = BOOK_DEPTH) -> DataFrame:
    """Book rows, one per accepted delta, from classified chain rows.

    Each epoch is folded file by file: every (symbol, epoch, file) chunk
    starts from a synthetic snapshot holding the book left by the epoch's
    earlier files (``_file_seeds``), so chunks fold in parallel and a long
    epoch of a busy symbol is spread over as many tasks as it has files.
    Output keeps the log position (file_name, line_no) and the epoch.
    """
    rows = live_chain.where(
        (F.col("kind") == "snapshot") | (F.col("outcome").isin("OK"))
    ).select(*FOLD_INPUT)
    chunks = rows.unionByName(_file_seeds(rows).select(*FOLD_INPUT))
    chunks = chunks.repartition("symbol", "epoch", "file_name").sortWithinPartitions(
        "symbol", "epoch", "file_name", "line_no"
    )
    return chunks.mapInArrow(make_fold(depth), FOLD_OUTPUT)


def book_rows(folded: DataFrame) -> DataFrame:
    """Stored book-row columns; rows of files with no usable date are dropped."""
    return folded.select(
        "timestamp_exchange_us",
        "timestamp_local_us",
        "symbol",
        "last_update_id",
        "bid_prices",
        "bid_quantities",
        "ask_prices",
        "ask_quantities",
        # Only accepted deltas emit rows, so every stored row is clean; the
        # column is kept for tables that mix in other sources.
        F.lit(True).alias("is_clean"),
        "date",
        "file_name",
        "line_no",
    ).where(F.col("date").isNotNull())


def final_books(chain: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each symbol's book after its last line, from classified chain rows.

    Returns (status, levels): per symbol whether the book is ``live`` and its
    ``last_id``; and every level left at full depth (symbol, side ``b`` or
    ``a``, p, q). An epoch starts with the snapshot that clears the book, so
    the last write of each price in the last epoch is all there is to know.
    """
    last_epoch = chain.groupBy("symbol").agg(F.max("epoch").alias("epoch"))
    tail = chain.join(last_epoch, ["symbol", "epoch"], "left_semi")
    applied = (F.col("kind") == "snapshot") | (F.coalesce(F.col("outcome"), F.lit("")) == "OK")
    place = F.struct("file_name", "line_no")
    status = tail.groupBy("symbol").agg(
        F.bool_and(applied).alias("live"),
        F.max_by(F.when(applied, F.col("update_last")), F.when(applied, place)).alias("last_id"),
    )

    def writes(column: str, side: str):
        return F.transform(
            column, lambda s, i: F.struct(F.lit(side).alias("side"), s["p"].alias("p"), s["q"].alias("q"), i.alias("i"))
        )

    written = tail.where(applied).select(
        "symbol", "file_name", "line_no", F.inline(F.concat(writes("bid_levels", "b"), writes("ask_levels", "a")))
    )
    levels = written.groupBy("symbol", "side", "p").agg(F.max_by("q", F.struct("file_name", "line_no", "i")).alias("q"))
    return status, levels.where(F.col("q") > 0)
