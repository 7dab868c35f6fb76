"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading plans one task for each group of files, parses a record's header
before anything else, and decides on the header alone whether the payload is
worth decoding. Filters on the record type and other header columns are
pushed down, and a schema without ``payload`` skips every payload. Archives
may be plain or compressed record by record (``.gz``).

Register the source once per session with ``register(spark)``.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from quoteflow.llm.common import file_system, prepare, table
from quoteflow.session import materialise, scratch_path

# Columns and the header fields they come from.
HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADER_FIELDS) + ", payload_bytes long, payload binary"
READ_BYTES = 1 << 20
TASK_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class RecordStream:
    """Bytes of an archive, inflated as needed, with skipping."""

    def __init__(self, stream: pa.NativeFile, compressed: bool) -> None:
        self.stream, self.compressed = stream, compressed
        self.inflate = zlib.decompressobj(31) if compressed else None
        self.held = b""

    def _more(self) -> bool:
        if not self.compressed:
            data = self.stream.read(READ_BYTES)
            self.held += data
            return bool(data)
        while True:
            data = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            data = data or self.stream.read(READ_BYTES)
            if not data:
                return False
            if self.inflate.eof:
                self.inflate = zlib.decompressobj(31)
            out = self.inflate.decompress(data, READ_BYTES)
            if out:
                self.held += out
                return True

    def header(self) -> dict[str, str] | None:
        """Fields of the next record's header, or None at the end."""
        while True:
            self.held = self.held.lstrip(b"\r\n")  # what ends the record before
            end = self.held.find(b"\r\n\r\n")
            if end >= 0:
                break
            if not self._more():
                return None
        head, self.held = self.held[:end], self.held[end + 4 :]
        return parse_fields(head)

    def read(self, size: int) -> bytes:
        while len(self.held) < size and self._more():
            pass
        data, self.held = self.held[:size], self.held[size:]
        if len(data) < size:
            raise ValueError("the archive ends within a record")
        return data

    def skip(self, size: int) -> None:
        """Pass over bytes; a plain archive isn't even read there."""
        while size > len(self.held):
            size -= len(self.held)
            self.held = b""
            if not self.compressed:
                self.stream.seek(self.stream.tell() + size)
                return
            if not self._more():
                raise ValueError("the archive ends within a record")
        self.held = self.held[size:]


def parse_fields(head: bytes) -> dict[str, str]:
    """Header lines after the first, by lower-case name."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str]) -> None:
        self.folder, self.columns = folder, columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        """Take equality and membership tests on header columns; leave the rest to Spark."""
        for f in filters:
            column = f.attribute[0] if len(f.attribute) == 1 else None
            if column in HEADER_FIELDS and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            elif not (column in ("record_type", "record_id") and isinstance(f, IsNotNull)):
                yield f

    def partitions(self) -> list[Files]:
        """Files of a finished write, or all archives of the folder, about TASK_BYTES to a task."""
        fs, root = file_system(self.folder)
        found = fs.get_file_info(pafs.FileSelector(root, recursive=True))
        sizes = {f.path: f.size for f in found if f.path.endswith((".warc", ".warc.gz"))}
        index = f"{root.rstrip('/')}/_index.json"
        if any(f.path == index for f in found):
            with fs.open_input_stream(index) as stream:
                listed = json.loads(stream.read())
            sizes = {p: s for p, s in sizes.items() if p.rsplit("/", 1)[-1] in listed}
        tasks, held = [], TASK_BYTES
        for path, size in sorted(sizes.items()):
            if held + size > TASK_BYTES:
                tasks.append(Files([]))
                held = 0
            tasks[-1].paths.append(path)
            held += size
        return tasks

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        fs, _ = file_system(self.folder)
        schema = pa.schema([(c, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(c, pa.string())) for c in self.columns])
        rows, held = [], 0
        for path in partition.paths if partition else []:
            with fs.open_input_file(path) as stream:
                for row in self._records(RecordStream(stream, path.endswith(".gz"))):
                    rows.append(row)
                    held += 500 + len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, archive: RecordStream) -> Iterator[dict]:
        while (fields := archive.header()) is not None:
            size = int(fields["content-length"])
            row = {c: fields.get(name) for c, name in HEADER_FIELDS.items()}
            if any(row[c] not in values for c, values in self.wanted.items()):
                archive.skip(size)
                continue
            if "payload" not in self.columns and "payload_bytes" not in self.columns:
                archive.skip(size)
            elif fields.get("content-type", "").startswith("application/http"):
                self._http(archive, size, row)
            else:
                row["payload_bytes"] = size
                self._payload(archive, size, row)
            yield row

    def _http(self, archive: RecordStream, size: int, row: dict) -> None:
        """The payload of an HTTP record follows a header of its own, which states its length."""
        while (end := archive.held.find(b"\r\n\r\n")) < 0 and len(archive.held) < size and archive._more():
            pass
        head = archive.read(min(size, end + 4) if end >= 0 else size)
        stated = parse_fields(head).get("content-length", "")
        row["payload_bytes"] = int(stated) if stated.isdigit() else size - len(head)
        if row["record_type"] == "revisit":
            archive.skip(size - len(head))
        else:
            self._payload(archive, size - len(head), row)

    def _payload(self, archive: RecordStream, size: int, row: dict) -> None:
        if "payload" in self.columns:
            row["payload"] = archive.read(size)
        else:
            archive.skip(size)


@dataclass
class Written(WriterCommitMessage):
    name: str | None


def record(row: dict) -> bytes:
    """One record: a response with its payload, or a revisit that names the response holding it."""
    payload = row["payload"] or b""
    size = row.get("payload_bytes")
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload) if size is None else size}\r\n\r\n"
    ).encode()
    kind = row["record_type"]
    body = http if kind == "revisit" else http + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": row["record_id"],
        "WARC-Target-URI": row.get("url"),
        "WARC-Date": row.get("date"),
        "WARC-Refers-To": row.get("refers_to"),
        "WARC-Profile": PROFILE if kind == "revisit" else None,
        "WARC-Payload-Digest": row.get("payload_digest"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    # A line break inside a value would end the field.
    lines = [f"{name}: {' '.join(value.splitlines())}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + body + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    """One archive for each task. Only archives of successful tasks are named in the folder's index."""

    def __init__(self, folder: str, level: int) -> None:
        self.folder, self.level = folder, level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, root = file_system(self.folder)
        name = f"part-{uuid.uuid4().hex}.warc" + (".gz" if self.level else "")
        stream = None
        for batch in iterator:
            for i in range(batch.num_rows):
                if stream is None:
                    fs.create_dir(root)
                    stream = fs.open_output_stream(f"{root}/{name}", compression=None)
                data = record(batch.slice(i, 1).to_pylist()[0])
                if self.level:
                    deflate = zlib.compressobj(self.level, wbits=31)
                    data = deflate.compress(data) + deflate.flush()
                stream.write(data)
        if stream is not None:
            stream.close()
        return Written(name if stream is not None else None)

    def commit(self, messages: list[Written | None]) -> None:
        fs, root = file_system(self.folder)
        fs.create_dir(root)
        index, names = f"{root}/_index.json", []
        if fs.get_file_info(index).type == pafs.FileType.File:
            with fs.open_input_stream(index) as stream:
                names = json.loads(stream.read())
        names += [m.name for m in messages if m and m.name]
        with fs.open_output_stream(index) as out:
            out.write(json.dumps(names).encode())


class WarcSource(DataSource):
    """Options: ``path``, and for writing ``level``, the gzip level (0, the default: plain)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write to a new folder")
        return WarcWriter(self.options["path"], int(self.options.get("level", 0)))


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let its filters reach the source."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, folder: str, smallest: int = 0, level: int = 3) -> None:
    """Write (``page_id``, ``url``, ``html``) as records, each payload once.

    Of the pages with the same payload of at least ``smallest`` bytes, the one
    with the largest page_id is the response and the others revisit it.
    Smaller payloads are always responses. Null html is an empty payload. A
    null page_id gives a record id of its own and is never referred to, and
    rows repeating the page_id of a response are responses too.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").alias("id"), F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
    hashed = materialise(hashed, "payload-digests")
    latest = hashed.where(F.col("size") >= smallest).groupBy("digest").agg(F.max("id").alias("latest"), F.count(F.lit(1)).alias("n"))
    revisits = hashed.join(latest.where("n > 1"), "digest").where("id < latest").select("id", "digest", "latest").distinct()
    # The digest is part of the key, as a page_id may come with several payloads.
    own = pages.select(F.col("page_id").alias("id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    records = own.join(revisits, ["id", "digest"], "left")
    stamped = records.select(
        F.when(F.col("latest").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.concat(F.lit("none:"), F.uuid())), F.lit(">")).alias("record_id"),
        "url",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("<urn:page:"), F.col("latest").cast("string"), F.lit(">")).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32(F.col("digest"))).alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("latest").isNull(), F.col("payload")).alias("payload"),
    )
    register(spark)
    stamped.write.format("warc").option("path", folder).option("level", level).mode("append").save()


def base32(hexadecimal):
    """Base32 of a 40-digit hexadecimal column, five digits (four letters) at a time."""
    letters = []
    for first in range(1, 41, 5):
        number = F.conv(F.substring(hexadecimal, first, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            at = F.shiftright(number, shift).bitwiseAND(F.lit(31))
            letters.append(F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), at + 1, F.lit(1)))
    return F.concat(*letters)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in a fresh shared folder and list the records read back from it."""
    pages = table(prepare(spark), sf_dir, "pages")
    folder = scratch_path(spark, "archive")
    archive_pages(pages, folder)
    page = r"<urn:page:(-?\d+)>"
    read = spark.read.format("warc").option("path", folder).load()
    return read.where(F.col("record_type").isin("response", "revisit")).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"),
    )
