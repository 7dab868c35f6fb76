"""Helpers shared by the text operators: settings, byte views of text columns, row keys."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.session import apply_conf

# Documents vary from nothing to many megabytes, so batches sent to Python
# are bounded in rows; the blocks below bound the bytes worked on at a time.
ROWS_PER_BATCH = "2000"
BLOCK_BYTES = 2 << 20

MIX = np.uint64(0xFF51AFD7ED558CCD)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and bound the rows of an Arrow batch."""
    apply_conf(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def text_key(text: Column) -> Column:
    """64-bit digest of a text; with the id it tells rows apart where ids repeat."""
    return F.xxhash64(text)


def keep_rows(
    docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str, how: str = "left_semi", once: bool = False
) -> DataFrame:
    """Rows of ``docs`` whose (id, text) is in ``chosen`` (``left_anti``: isn't).

    ``chosen`` has the columns ``id`` and ``text_key``. Null ids match null
    ids. With ``once``, one is kept of rows repeated with id and text.
    """
    keyed = docs.withColumn("__key", F.struct(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key")))
    wanted = chosen.select(F.struct("id", "text_key").alias("__key")).distinct()
    kept = keyed.join(wanted, "__key", how)
    return (kept.dropDuplicates(["__key"]) if once else kept).select(*[F.col(f"`{c}`") for c in docs.columns])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (rows + 1) and bytes of a string column, without a copy per row. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)[column.offset :]
    data = column.buffers()[2]
    if data is None or data.size == 0:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``limit`` bytes each; a longer text is a block of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def kept_in_worker(name: str, key: Any, make: Callable[[], Any]) -> Any:
    """An object that the tasks of one Python worker share, made anew when its key changes.

    Task code arrives by value, with module variables of its own each time, so
    what is to last is kept in a module of the process.
    """
    store = vars(sys.modules.setdefault("quoteflow_worker_state", ModuleType("quoteflow_worker_state")))
    if store.get(name, (None,))[0] != key:
        store[name] = (key, make())
    return store[name][1]


def return_memory() -> None:
    """Give back to the system what this process has freed; workers live on for tasks of other kinds."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * MIX
    return h ^ (h >> np.uint64(29))


def words_at(data: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on as one number."""
    n = max(0, len(data) - 7)
    words = np.empty(n, np.uint64)
    for first in range(min(8, n)):
        count = len(range(first, n, 8))
        words[first::8] = np.frombuffer(data, order, count, first)
    return words


def split_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: first word of each row (rows + 1), codes, distinct words.

    A row may hold empty words at its ends; null is one empty word.
    """
    lists = pc.ascii_split_whitespace(column.fill_null(""))
    words = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0], words.indices.to_numpy(), words.dictionary


def file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder given as a path or URI that every executor can reach."""
    if "://" not in folder and not folder.startswith("file:"):
        return pafs.LocalFileSystem(), folder
    return pafs.FileSystem.from_uri(folder.replace("file:///", "file:/").replace("file:/", "file:///"))
