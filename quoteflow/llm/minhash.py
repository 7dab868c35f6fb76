"""Near duplicates by Jaccard similarity of word shingles, searched with circulant MinHash.

Every shingle has a place on a ring of 2**32 places, given by a first
permutation. A second permutation, turned by one place for each further
coordinate, orders the ring; a coordinate of the signature is the smallest
value over the text's shingles. So two permutations make all coordinates.

Coordinates are cut into bands, and texts that agree in a whole band are
candidates. Each band's bucket is named after its member with most candidates,
its hub. Members of all buckets of one hub are compared with each other on
their full shingle sets, in blocks of bounded size. A dense group of near
copies has few hubs, so its sets travel few times, and a block returns no more
links than it takes to connect what is alike in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import blocks, mixed, prepare, split_words, table, text_key, utf8
from quoteflow.llm.components import connected_components
from quoteflow.session import materialise

# Two texts of similarity 0.8 agree in no band with a chance of (1 - 0.8**5)**40, one in eight million.
BANDS, ROWS = 40, 5
PART_TEXTS, PART_SHINGLES = 512, 1 << 17  # a block holds two parts
COLUMNS = 1 << 13
LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First shingle of each text (texts + 1), and each text's distinct shingles as sorted hashes.

    A text of fewer words has its whole sequence as its only shingle.
    """
    firsts, codes, words = split_words(texts)
    words = words.to_pylist()
    digests = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    real = np.array([w != "" for w in words], bool)[codes]
    counts = np.concatenate([[0], np.cumsum(real)])
    firsts, hashes = counts[firsts], digests[codes[real]]
    sets = []
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        n = last - first
        k = min(size, n)
        total = np.full(max(0, n - k + 1) if n else 0, k, np.uint64)
        for j in range(k):
            total = mixed(total * STEP + hashes[first + j : first + j + len(total)])
        sets.append(np.unique(total))
    return np.cumsum([0, *map(len, sets)]), np.concatenate([np.zeros(0, np.uint64), *sets])


def signatures(firsts: np.ndarray, shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of each non-empty set, one column per coordinate."""
    out = np.empty((len(firsts) - 1, coordinates), np.uint32)
    # First permutation: the hashes are spread evenly, so their upper half is a random place.
    place = (shingles >> np.uint64(32)).astype(np.uint32)
    part = 1 << 15  # shingles at a time, so that the work stays in the processor's cache
    row = 0
    while row < len(out):
        last = max(row + 1, int(np.searchsorted(firsts, firsts[row] + part, side="right")) - 1)
        some, cuts = place[firsts[row] : firsts[last]], firsts[row:last] - firsts[row]
        for turn in range(coordinates):
            x = some + np.uint32(turn)
            x ^= x >> np.uint32(16)
            x *= np.uint32(0x85EBCA6B)
            x ^= x >> np.uint32(13)
            x *= np.uint32(0xC2B2AE35)
            out[row:last, turn] = np.minimum.reduceat(x, cuts)
        row = last
    return out


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    rows = signature.shape[1] // bands
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for r in range(rows):
        keys = mixed(keys * STEP + signature[:, r::rows][:, :bands])
    return keys


def _sign_texts(size: int, bands: int, rows: int):
    """Per text: the digest of its set, the set's size, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, _ = utf8(batch.column("text"))
            for first, last in blocks(offsets):
                part = batch.slice(first, last - first)
                firsts, shingles = shingle_sets(part.column("text"), size)
                counts = np.diff(firsts)
                some = np.flatnonzero(counts)
                keys = np.zeros((len(counts), bands), np.uint64)
                if len(some):
                    starts = np.append(firsts[some], firsts[-1])
                    keys[some] = _band_keys(signatures(starts, shingles, bands * rows), bands)
                digests = [
                    xxhash.xxh3_128_digest(shingles[a:b].tobytes()) if b > a else None
                    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("text_key"),
                        pa.array(digests, pa.binary()),
                        pa.array(counts, pa.int64()),
                        pa.ListArray.from_arrays(
                            np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel().view(np.int64)
                        ),
                    ],
                    ["id", "text_key", "digest", "n_shingles", "bands"],
                )

    return run


def _text_sets(size: int):
    """The shingle set of each text, as the bytes of its sorted hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, _ = utf8(batch.column("text"))
            for first, last in blocks(offsets):
                firsts, shingles = shingle_sets(batch.column("text").slice(first, last - first), size)
                sets = [shingles[a:b].tobytes() for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(first, last - first), pa.array(sets, pa.binary())], ["node", "shingles"]
                )

    return run


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, as few as connect all that their links connect."""
    sizes = np.array([len(s) for s in sets])
    _, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    keep = shared[at]
    column, row = (np.cumsum(shared) - 1)[at[keep]], np.repeat(np.arange(len(sets)), sizes)[keep]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(shared.sum()), COLUMNS):
        some = (column >= first) & (column < first + COLUMNS)
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[some], column[some] - first] = 1
        common += holds @ holds.T
    alike = 100 * common >= percent * (sizes[:, None] + sizes - common)
    links, left = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        ahead = [start] if left[start] else []
        left[start] = False
        while ahead:
            one = ahead.pop()
            new = np.flatnonzero(alike[one] & left).tolist()
            left[new] = False
            links += [(one, other) for other in new]
            ahead += new
    return links


def _compare_blocks(percent: int):
    """Links within each block; the rows of a block follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows])
            names = rows.column("block").to_numpy()
            ends = np.flatnonzero(names[1:] != names[:-1]) + 1
            if len(ends):
                yield links(rows.slice(0, ends[-1]), [0, *ends.tolist()])
                rows = rows.slice(ends[-1])
            held = rows
        if held is not None:
            yield links(held, [0, held.num_rows])

    def links(rows: pa.Table, cuts: list[int]) -> pa.RecordBatch:
        nodes = rows.column("node").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]
        found = [
            (nodes[first + a], nodes[first + b])
            for first, last in zip(cuts[:-1], cuts[1:])
            for a, b in spanning_links(sets[first:last], percent)
        ]
        return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def _compared_together(buckets: DataFrame) -> DataFrame:
    """Columns ``node`` and ``block``: any two nodes that share a bucket share a block.

    Nodes of one hub are dealt to parts of bounded size, and each two parts are a block.
    """
    sizes = buckets.groupBy("key").agg(F.count("*").alias("members"))
    degrees = buckets.join(sizes, "key").groupBy("node").agg(F.sum("members").alias("degree"))
    hubs = buckets.join(degrees, "node").groupBy("key").agg(F.max_by("node", "degree").alias("hub"))
    placed = materialise(buckets.join(hubs, "key").select("hub", "node", "n").distinct(), "minhash-hubs")
    parts = placed.groupBy("hub").agg(
        F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("n") / PART_SHINGLES)).cast("int").alias("parts")
    )
    dealt = placed.join(parts, "hub").withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return paired.select("node", F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("block"))


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 2,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Each document's number of distinct shingles and the smallest id reachable over links.

    Two documents are linked if the shingles they share are ``percent`` of
    those that either has. Columns: the id, ``text_key``, ``n_shingles``,
    ``component`` (a number of the group) and ``component_id``.

    Documents with equal sets are one node of the search. Null, empty and
    blank texts have no shingles, no ``component``, and their own id as
    ``component_id``. Null ids are ignored when the smallest is chosen.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("id"),
        text_key(F.col(text_col)).alias("text_key"),
        F.translate(F.col(text_col), *LETTERS).alias("text"),
    )
    signed = texts.mapInArrow(
        _sign_texts(size, bands, rows), f"id {id_type}, text_key long, digest binary, n_shingles long, bands array<long>"
    )
    signed = materialise(signed, "minhash-signatures")
    place = F.xxhash64("id", "text_key")
    nodes = signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("id").alias("first_id"), F.min(place).alias("place"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    nodes = materialise(nodes.withColumn("node", F.monotonically_increasing_id()), "minhash-nodes")
    members = nodes.select("node", "n", F.explode("bands").alias("key"))
    several = members.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = materialise(members.join(several, "key", "left_semi"), "minhash-buckets")

    # Only texts with candidates need their sets again: one text for each set.
    wanted = nodes.join(buckets.select("node").distinct(), "node", "left_semi").select("node", "place")
    chosen = texts.withColumn("place", place).join(wanted, "place").dropDuplicates(["place"]).select("node", "text")
    sets = materialise(chosen.mapInArrow(_text_sets(size), "node long, shingles binary"), "shingle-sets")
    blocks_of_sets = _compared_together(buckets).join(sets, "node").repartition("block").sortWithinPartitions("block")
    links = materialise(blocks_of_sets.mapInArrow(_compare_blocks(percent), "a long, b long"), "similar-pairs")

    labels = connected_components(links).withColumnRenamed("component", "label")
    grouped = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("label", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = grouped.join(smallest, "component").select("digest", "component", "component_id")
    return signed.join(placed, "digest", "left").select(
        F.col("id").alias(id_col),
        "text_key",
        "n_shingles",
        "component",
        F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs; the first of each group is kept."""
    groups = similar_groups(table(prepare(spark), sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
