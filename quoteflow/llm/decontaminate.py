"""Finding benchmark passages in a training corpus by winnowing.

Both sides are reduced to winnowed fingerprints: of every run of
consecutive k-word hashes the smallest is kept. Two texts that share a span
of ``window`` words therefore share a kept fingerprint inside it, so the
join on fingerprints misses nothing. Each shared fingerprint is then
extended to the full windows around it, which are compared as text.

Benchmark items shorter than a window are searched for as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.common import blocks, keep_rows, mixed, prepare, return_memory, table, text_key, utf8
from quoteflow.session import materialise

# Bytes of words: digits, letters and everything outside ASCII. The pattern
# and the table say the same.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SIEVE_BITS = 22
PART_BYTES = 1 << 19  # bytes of text worked on at a time; each takes some fifty bytes of memory
CARRIED = ["row", "id", "text_key"]

SCAN_SCHEMA = (
    "row long, id {id}, text_key long, n_words long, "
    "hits array<struct<print: long, first: int, back: int, span: int, context: array<string>>>"
)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, as the byte table does."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, BASE, np.uint64)
    down = np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class WordHashes:
    """Word positions and hashes of a run of texts, computed on their bytes at once."""

    def __init__(self) -> None:
        self.up, self.down = _powers(1 << 16)

    def __call__(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and end byte and hash of each word, and the number of the first word of each text."""
        n = len(data)
        if n > len(self.up):
            self.up, self.down = _powers(n)
        inside = IS_WORD[data]
        before = np.empty(n, bool)
        before[:1] = False
        before[1:] = inside[:-1]
        cuts = offsets[:-1][offsets[:-1] < n]
        before[cuts] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.empty(n, bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        after[cuts[cuts > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * self.up[:n], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * self.down[starts])
        return starts, ends, hashes, np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, k, np.uint64)
    for j in range(k):
        total = total * np.uint64(BASE) + words[j : j + n]
    return mixed(total)


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Position, for each run of ``width`` hashes, of its smallest (the last such)."""
    n = len(grams) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, at = grams[:n].copy(), np.arange(n)
    for j in range(1, width):
        other = grams[j : j + n]
        better = other <= best
        best[better] = other[better]
        at[better] = np.flatnonzero(better) + j
    return at


def fingerprints(hashes: np.ndarray, firsts: np.ndarray, k: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes kept so that every ``span`` words of one text hold one."""
    grams = gram_hashes(hashes, k)
    at = winnow(grams, span - k + 1)
    text_of = np.searchsorted(firsts, np.arange(len(at)), side="right")
    text_of_end = np.searchsorted(firsts, np.arange(len(at)) + span - 1, side="right")
    at = np.unique(at[text_of == text_of_end])
    return at, grams[at]


def _shapes(window: int, gram: int, short: list[int]) -> list[tuple[int, int]]:
    """(k, span) of the searches: whole windows, and items of fewer words as one gram."""
    return [(gram, window), *((n, n) for n in short)]


def _scan(shapes: list[tuple[int, int]], sieve: np.ndarray | None):
    """Per text: its number of words, and the fingerprints that the sieve lets pass, with the words around."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            all_offsets, all_data = utf8(batch.column("text"))
            counts, hits = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            for first, last in blocks(all_offsets, PART_BYTES):
                offsets = all_offsets[first : last + 1] - all_offsets[first]
                data = all_data[all_offsets[first] : all_offsets[last]]
                starts, ends, hashes, firsts = words(offsets, data)
                counts[first:last] = np.diff(firsts)
                for k, span in shapes:
                    at, prints = fingerprints(hashes, firsts[1:], k, span)
                    if sieve is not None:
                        passed = sieve[(prints >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)]
                        at, prints = at[passed], prints[passed]
                    rows = np.searchsorted(firsts, at, side="right") - 1
                    lows = np.maximum(firsts[rows], at - (span - k))
                    highs = np.minimum(firsts[rows + 1], at + span)
                    for row, p, h, low, high in zip(
                        rows.tolist(), at.tolist(), prints.view(np.int64).tolist(), lows.tolist(), highs.tolist()
                    ):
                        context = [
                            LOWER[data[starts[i] : ends[i]]].tobytes().decode("utf-8", "replace")
                            for i in range(low, high)
                        ]
                        hits[first + row].append(
                            {
                                "print": h,
                                "first": p - int(firsts[row]),
                                "back": p - low,
                                "span": span,
                                "context": context,
                            }
                        )
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in CARRIED), pa.array(counts), pa.array(hits, HITS)],
                [*CARRIED, "n_words", "hits"],
            )
            return_memory()

    return run


HITS = pa.list_(
    pa.struct(
        [
            ("print", pa.int64()),
            ("first", pa.int32()),
            ("back", pa.int32()),
            ("span", pa.int32()),
            ("context", pa.list_(pa.string())),
        ]
    )
)


def _windows(found: DataFrame) -> DataFrame:
    """Each full window of words that holds the fingerprint: its first word and its text."""
    starts = F.sequence(F.lit(0), F.size("hit.context") - F.col("hit.span"))
    return found.where(F.size("hit.context") >= F.col("hit.span")).select(
        "*", F.explode(starts).alias("shift")
    ).select(
        *[c for c in found.columns if c != "hit"],
        F.col("hit.span").alias("span"),
        (F.col("hit.first") - F.col("hit.back") + F.col("shift")).alias("start"),
        F.concat_ws(" ", F.slice("hit.context", F.col("shift") + 1, F.col("hit.span"))).alias("window"),
    )


def find_benchmark_text(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    gram: int = 5,
) -> DataFrame:
    """One row per document: words, words inside benchmark windows, and the items found.

    A window is ``window`` consecutive words of an item, or the whole item if
    it has fewer (but not none). A document word is hit if it lies inside any
    occurrence of a window. Columns: the id, ``text_key``, ``n_words``,
    ``n_hit``, ``items`` (sorted as strings).

    Null and empty texts have no words. Repeated rows each get a row. An item
    with a null id marks words but is not listed; repeated item ids are
    listed once. An empty table of items leaves every document clean.
    """
    spark = docs.sparkSession
    counted = items.select(
        F.col(item_col).cast("string").alias("item"),
        F.regexp_extract_all(ascii_lower(F.col(item_text_col)), F.lit(WORD_PATTERN), F.lit(0)).alias("words"),
    ).withColumn("n", F.size("words")).where(F.col("n") > 0)
    counted = materialise(counted, "benchmark-items")
    short = [r["n"] for r in counted.where(F.col("n") < window).select("n").distinct().orderBy("n").collect()]
    shapes = _shapes(window, gram, short)

    span = F.least(F.col("n"), F.lit(window))
    known = counted.select(
        "item",
        span.alias("span"),
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.col("n") - span + 1), lambda i: F.concat_ws(" ", F.slice("words", i, span))
            )
        ).alias("window"),
    ).distinct()
    known = materialise(known, "benchmark-windows")
    zero = F.lit(0).cast("long")
    texts = known.select(zero.alias("row"), zero.alias("id"), zero.alias("text_key"), F.col("window").alias("text"))
    prints = (
        texts.distinct()
        .mapInArrow(_scan(shapes, None), SCAN_SCHEMA.format(id="long"))
        .select("n_words", F.explode("hits").alias("hit"))
        .where(F.col("hit.span") == F.col("n_words"))
        .select("hit.print")
        .distinct()
    )
    prints = materialise(prints, "benchmark-prints")
    # The sieve has a fixed number of slots, whatever the size of the benchmark.
    slots = prints.select(F.shiftrightunsigned("print", 64 - SIEVE_BITS).alias("slot")).distinct().toPandas()["slot"]
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[slots.to_numpy(np.int64)] = True

    numbered = docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")
    ).withColumn("row", F.monotonically_increasing_id())
    id_type = docs.schema[id_col].dataType.simpleString()
    scanned = numbered.mapInArrow(_scan(shapes, sieve), SCAN_SCHEMA.format(id=id_type))
    scanned = materialise(scanned, "benchmark-scan")
    found = (
        scanned.where(F.size("hits") > 0)
        .select("row", F.explode("hits").alias("hit"))
        .join(prints.select(F.col("print").alias("p")), F.col("hit.print") == F.col("p"), "left_semi")
    )
    shared = materialise(_windows(found).join(known, ["span", "window"]).select("row", "start", "span", "item"), "benchmark-hits")

    order = Window.partitionBy("row").orderBy("start", "span")
    reached = F.max(F.col("start") + F.col("span")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    covered = (
        shared.select("row", "start", "span")
        .distinct()
        .withColumn("reached", F.coalesce(reached, F.lit(0)))
        .groupBy("row")
        .agg(F.sum(F.greatest(F.lit(0), F.col("start") + F.col("span") - F.greatest("start", "reached"))).alias("n_hit"))
    )
    listed = shared.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return (
        scanned.drop("hits")
        .join(covered, "row", "left")
        .join(listed, "row", "left")
        .select(
            F.col("id").alias(id_col),
            "text_key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold any window of a benchmark item."""
    found = find_benchmark_text(docs, items, id_col, text_col).where("n_hit > 0")
    return keep_rows(docs, found.select(F.col(id_col).alias("id"), "text_key"), id_col, text_col, "left_anti")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    prepare(spark)
    found = find_benchmark_text(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
