"""Token-id files: every id in the fewest bits its vocabulary needs.

A file holds the documents of one range of ids, in order:

- ``QFTK``, then the packed ids in blocks of BLOCK_IDS ids, each block padded
  to a whole byte;
- the index: document starts (ids, one more than documents) and block
  offsets (bytes, one more than blocks), both as little-endian 64-bit integers;
- a JSON trailer (bits, counts, document ids) and its length in 8 bytes.

``index.json`` in the folder lists the files of the finished run with the
number of ids before each. A document is read by unpacking only the blocks
it touches.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import file_system, kept_in_worker, prepare, split_words, table, text_key
from quoteflow.session import scratch_path

MAGIC = b"QFTK"
BLOCK_IDS = 1 << 16
KNOWN_WORDS = 150_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits``-wide big-endian fields, padded with zeros to a whole byte."""
    wide = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return wide[:, 4 - bits // 8 :].tobytes()
    return np.packbits(np.unpackbits(wide, axis=1)[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    raw = np.frombuffer(data, np.uint8)
    wide = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        wide[:, 4 - bits // 8 :] = raw[: count * bits // 8].reshape(count, bits // 8)
    else:
        fields = np.unpackbits(raw, count=count * bits).reshape(count, bits)
        wide = np.packbits(np.pad(fields, ((0, 0), (32 - bits, 0))), axis=1)
    return wide.view(">u4").ravel().astype(np.uint32)


class TokenWriter:
    """Writes one file; ids are packed block by block as they come."""

    def __init__(self, stream: pa.NativeFile, bits: int) -> None:
        self.stream, self.bits = stream, bits
        self.stream.write(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.blocks = [len(MAGIC)]
        self.starts = [0]
        self.names: list[int | str | None] = []

    def add(self, names: list, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents: their names, numbers of ids, and all their ids in a row."""
        self.names += names
        self.starts += (self.starts[-1] + np.cumsum(lengths)).tolist()
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            self._flush(self.held // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for first in range(0, count, BLOCK_IDS):
            data = pack(ids[first : min(first + BLOCK_IDS, count)], self.bits)
            self.stream.write(data)
            self.blocks.append(self.blocks[-1] + len(data))
        self.waiting, self.held = [ids[count:]], len(ids) - count

    def close(self) -> tuple[int, int]:
        """Write the index; returns the numbers of documents and ids."""
        self._flush(self.held)
        self.stream.write(np.array(self.starts + self.blocks, "<i8").tobytes())
        trailer = json.dumps({"bits": self.bits, "documents": len(self.names), "blocks": len(self.blocks) - 1, "names": self.names})
        self.stream.write(trailer.encode() + len(trailer.encode()).to_bytes(8, "little"))
        self.stream.close()
        return len(self.names), self.starts[-1]


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, fs: pafs.FileSystem, path: str) -> None:
        self.stream = fs.open_input_file(path)
        end = self.stream.size()
        length = int.from_bytes(self.stream.read_at(8, end - 8), "little")
        trailer = json.loads(self.stream.read_at(length, end - 8 - length))
        self.bits, self.names = trailer["bits"], trailer["names"]
        count = trailer["documents"] + trailer["blocks"] + 2
        index = np.frombuffer(self.stream.read_at(8 * count, end - 8 - length - 8 * count), "<i8")
        self.starts, self.blocks = index[: trailer["documents"] + 1], index[trailer["documents"] + 1 :]

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids from the first up to (not with) the last, unpacking only their blocks."""
        if last <= first:
            return np.zeros(0, np.uint32)
        parts = []
        for b in range(first // BLOCK_IDS, (last - 1) // BLOCK_IDS + 1):
            count = min(BLOCK_IDS, int(self.starts[-1]) - b * BLOCK_IDS)
            data = self.stream.read_at(int(self.blocks[b + 1] - self.blocks[b]), int(self.blocks[b]))
            some = unpack(data, self.bits, count)
            parts.append(some[max(0, first - b * BLOCK_IDS) : last - b * BLOCK_IDS])
        return np.concatenate(parts)

    def document(self, number: int) -> np.ndarray:
        return self.ids(int(self.starts[number]), int(self.starts[number + 1]))


class Encoder:
    """Token ids of texts. With ``by_word``, each distinct word is encoded once and looked up after.

    That gives the same ids only for tokenizers that drop white space and
    never join words across it.
    """

    def __init__(self, tokenizer_file: str, by_word: bool) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.by_word = by_word
        self.rows: dict[str, int] = {}
        self.flat, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode words in one call and append their ids to the table."""
        done = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        of = np.array([-1 if w is None else w for w in done.word_ids], np.int64)
        counts = np.bincount(of, minlength=len(words)) if len(of) else np.zeros(len(words), np.int64)
        self.rows.update(zip(words, range(len(self.starts) - 1, len(self.starts) - 1 + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.flat = np.concatenate([self.flat, np.array(done.ids, np.uint32)])

    def _forget(self) -> None:
        """Keep the words that came first, which have the frequent ones among them."""
        for word in list(self.rows)[KNOWN_WORDS:]:
            del self.rows[word]
        self.starts = self.starts[: KNOWN_WORDS + 1]
        self.flat = self.flat[: self.starts[-1]]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in a row. Null is empty."""
        if not self.by_word:
            done = self.tokenizer.encode_batch(texts.fill_null("").to_pylist(), add_special_tokens=False)
            ids = [np.array(d.ids, np.uint32) for d in done]
            return np.array([len(i) for i in ids], np.int64), np.concatenate([np.zeros(0, np.uint32), *ids])
        # A full stop or comma after a letter and before white space is a piece of its own anyway.
        firsts, codes, distinct = split_words(pc.replace_substring_regex(texts, r"([A-Za-z])([.,]\s)", r"\1 \2"))
        words = [_plain(w) for w in distinct.to_pylist()]
        missing = [w for w in dict.fromkeys(words) if w not in self.rows]
        if missing:
            self._learn(missing)
        rows = np.fromiter((self.rows[w] for w in words), np.int64, len(words))[codes]
        lengths = np.diff(self.starts)[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.starts[rows] - ends[:-1], lengths) + np.arange(ends[-1])
        ids = self.flat[at]
        self._forget()
        return np.diff(ends[firsts]), ids


def _plain(word: str) -> str:
    """The same word to a lower-casing tokenizer; special tokens are spelt with ``<|`` and kept."""
    return word.lower() if word.isascii() and "<|" not in word else word


def _write_files(folder: str, tokenizer_file: str, end_id: int | None, by_word: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path = None, None, ""
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if writer is None:
                fs, root = file_system(folder)
                # A retried task writes another file; only files named in the index count.
                path = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.tok"
                encoder = kept_in_worker("encoder", (tokenizer_file, by_word), lambda: Encoder(tokenizer_file, by_word))
                writer = TokenWriter(fs.open_output_stream(f"{root}/{path}"), encoder.bits)
            lengths, ids = encoder(batch.column("text"))
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
            writer.add(batch.column("id").to_pylist(), lengths, ids)
        if writer is not None:
            documents, total = writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": TaskContext.get().partitionId(), "path": path, "documents": documents, "ids": total}]
            )

    return run


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text and write token files to ``folder``, in ascending order of the ids.

    ``end_id`` is appended to each document. Null ids come last, null texts
    are empty, and rows repeating an id stay next to each other. An empty
    table gives an index without files. Ids are whole numbers or strings.
    """
    fs, root = file_system(folder)
    fs.create_dir(root)
    chosen = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    order = [F.col("id").asc_nulls_last(), F.col("text_key")]
    ordered = chosen.repartitionByRange(*order).sortWithinPartitions(*order)
    files = ordered.mapInArrow(
        _write_files(folder, tokenizer_file, end_id, by_word), "part long, path string, documents long, ids long"
    ).collect()  # one short row for each file
    before, listed = 0, []
    for row in sorted(files, key=lambda r: r["part"]):
        listed.append({"path": row["path"], "documents": row["documents"], "ids": row["ids"], "before": before})
        before += row["ids"]
    with fs.open_output_stream(f"{root}/index.json") as out:
        out.write(json.dumps({"files": listed}).encode())


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(fs, f"{root}/{row['path']}")
                for first in range(0, len(file.names), 500):
                    last = min(first + 500, len(file.names))
                    starts = file.starts[first : last + 1]
                    ids = file.ids(int(starts[0]), int(starts[-1]))
                    lists = pa.ListArray.from_arrays(pa.array((starts - starts[0]).astype(np.int32)), pa.array(ids.view(np.int32)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([None if n is None else str(n) for n in file.names[first:last]], pa.string()),
                            pa.array(starts[:-1] + row["before"]),
                            lists,
                        ],
                        ["id", "start", "ids"],
                    )

    return run


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: ``id`` (as text), ``start`` (ids before it) and ``ids``."""
    fs, root = file_system(folder)
    with fs.open_input_stream(f"{root}/index.json") as stream:
        files = json.loads(stream.read())["files"]
    rows = [(f["path"], f["before"]) for f in files]
    listed = spark.createDataFrame(rows, "path string, before long").repartition(max(1, len(rows)))
    return listed.mapInArrow(_read_files(folder), "id string, start long, ids array<int>")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, at = lists.flatten().to_numpy().astype("<i4"), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("start"), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
            ["id", "start", "n_tokens", "ids_crc32"],
        )


def token_summary(docs: DataFrame, tokenizer_file: str, end_id: int, by_word: bool) -> DataFrame:
    """Write the token files of ``docs`` to a fresh shared folder and sum up what they hold."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "tokens")
    write_tokens(docs, folder, tokenizer_file, end_id, by_word)
    read = read_tokens(spark, folder).mapInArrow(_checksums, "id string, start long, n_tokens long, ids_crc32 long")
    return read.select(F.col("id").cast("long").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document lies in the token files, and a checksum of its ids as read back."""
    import os

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_summary(table(prepare(spark), sf_dir, "documents"), f"{folder}/word_bpe_49k.json", 2, by_word=True)
