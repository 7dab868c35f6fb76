"""Exact substring deduplication with a suffix array built bucket by bucket.

Every string of ``window`` bytes that also starts earlier in the corpus is
removed. No machine ever holds the suffix array of the corpus:

1. The window's smallest hash among its inner strings is its anchor. Equal
   windows have equal anchors, and windows next to each other mostly share
   theirs, so a text falls into short stretches of windows with one anchor.
   Only stretches whose anchor occurs again go on.
2. The stretches are dealt into buckets by the anchor's bytes, and each task
   sorts the suffixes of one run of buckets at a time.
3. Suffixes are compared by their first PERIOD bytes. Longer ties are settled
   by the ranks of a difference-cover sample, worked out first: for any two
   positions there is a small shift that takes both into the sample.

Documents are ordered by id (null last), then by the digest of their text.
Rows repeated with id and text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.common import blocks, mixed, prepare, table, text_key, utf8, words_at

WINDOW = 100
ANCHOR = 32
LAST_ID = (1 << 63) - 1
BUCKET_BYTES = 8 << 20

# A perfect difference set: every distance modulo 31 is one between two of these.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)


def _shifts() -> np.ndarray:
    """For two residues, the least shift that takes both into the cover."""
    table = np.zeros((PERIOD, PERIOD), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            table[a, b] = next(s for s in range(PERIOD) if (a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER)
    return table


def _refine(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Order tied suffixes by a further key; returns those that are still tied.

    A suffix's rank is the number of suffixes before all that equal it so far,
    so splitting a tie leaves the other ranks as they are.
    """
    if len(tied) == 0:
        return tied
    order = np.argsort(keys)
    order = order[np.argsort(ranks[tied[order]], kind="stable")]
    old, keys, tied = ranks[tied[order]], keys[order], tied[order]
    at = np.arange(len(tied))
    group = np.ones(len(tied) + 1, bool)
    group[1:-1] = old[1:] != old[:-1]
    part = group.copy()
    part[1:-1] |= keys[1:] != keys[:-1]
    first_of_group = np.maximum.accumulate(np.where(group[:-1], at, 0))
    first_of_part = np.maximum.accumulate(np.where(part[:-1], at, 0))
    ranks[tied] = old + first_of_part - first_of_group
    return tied[~(part[:-1] & part[1:])]


def equal_windows(data: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """Group numbers of the positions ``at``, equal where the next ``window`` bytes are."""
    if len(at) == 0:
        return np.zeros(0, np.int64)
    words = words_at(np.concatenate([data, np.zeros(window + 2 * PERIOD + 16, np.uint8)]), ">u8")
    steps = [*range(0, window - 8, 8), window - 8]

    sample = np.flatnonzero(np.isin(np.arange(len(data) + PERIOD) % PERIOD, COVER))
    sample_ranks, tied = np.zeros(len(sample), np.int64), np.arange(len(sample))
    for step in steps:
        tied = _refine(sample_ranks, tied, words[sample[tied] + step])
    cover = np.zeros(len(data) + 2 * PERIOD, np.int64)
    cover[sample] = sample_ranks

    ranks, tied = np.zeros(len(at), np.int64), np.arange(len(at))
    for step in (0, 8, 16, PERIOD - 8):
        tied = _refine(ranks, tied, words[at[tied] + step])
    shifts = _shifts()
    while len(tied):
        # Compare each tied suffix with one of its group: before, equal to or after it.
        _, first, member = np.unique(ranks[tied], return_index=True, return_inverse=True)
        mine, pivot = at[tied], at[tied][first][member]
        shift = shifts[mine % PERIOD, pivot % PERIOD]
        side = np.sign(cover[mine + shift] - cover[pivot + shift])
        equal = np.zeros(len(at), bool)
        equal[tied[side == 0]] = True
        tied = _refine(ranks, tied, side)
        tied = tied[~equal[tied]]

    # The cover looks past the window's end, so neighbours in the order may still be equal within it.
    _, first, member = np.unique(ranks, return_index=True, return_inverse=True)
    heads = at[first]
    differ = np.zeros(len(heads), bool)
    for step in steps:
        differ[1:] |= words[heads[1:] + step] != words[heads[:-1] + step]
    return np.cumsum(differ)[member]


def stretches(offsets: np.ndarray, data: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, first window, number of windows, anchor's place in the run, its hash."""
    none = np.zeros(0, np.int64)
    if len(data) < window:
        return none, none, none, none, none.view(np.uint64)
    words = words_at(data)
    n = len(data) - anchor + 1
    hashes = np.full(n, anchor, np.uint64)
    for step in [*range(0, anchor - 8, 8), anchor - 8]:
        hashes = mixed(hashes ^ words[step : step + n])
    # The smallest upper half wins, the first of equals; the lower half says where it is.
    low = np.uint64(0xFFFFFFFF)
    best, have, width = (hashes & ~low) | np.arange(n, dtype=np.uint64), 1, window - anchor + 1
    while have < width:
        step = min(have, width - have)
        best = np.minimum(best[:-step], best[step:])
        have += step
    anchors = (best & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[: len(anchors)] == text[window - 1 :]
    joined = np.zeros(len(anchors) + 1, bool)
    joined[1:-1] = whole[1:] & whole[:-1] & (anchors[1:] == anchors[:-1])
    first = np.flatnonzero(whole & ~joined[:-1])
    last = np.flatnonzero(whole & ~joined[1:])
    of = text[first]
    return of, first - offsets[of], last - first + 1, anchors[first] - first, hashes[anchors[first]]


def _find_anchors(window: int, anchor: int):
    """One row for each stretch, keyed by its anchor.

    An anchor that comes several times within a batch is known to repeat.
    Its stretches are sent anywhere, and a single row tells the others of
    it, so that a frequent anchor doesn't fill one partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8(batch.column("text"))
            parts = []
            for first, last in blocks(offsets):
                of, *rest = stretches(offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]], window, anchor)
                parts.append((of + first, *rest))
            if not parts:
                continue
            of, start, count, back, hashes = (np.concatenate(p) for p in zip(*parts))
            ids = batch.column("id").to_numpy(zero_copy_only=False)[of]
            _, at, member, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            known = times[member] > 1
            keys = np.where(known, mixed(hashes ^ (np.arange(len(of), dtype=np.uint64) << np.uint64(20)) ^ ids.astype(np.uint64)), hashes)
            places = (start << 16) | (count << 8) | back
            told = hashes[at[times > 1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([keys, told]).view(np.int64)),
                    pa.array(np.concatenate([ids, np.zeros(len(told), np.int64)])),
                    # Known ones are marked by the sign; rows that only tell have no stretch.
                    pa.array(np.concatenate([np.where(known, ~places, places), np.zeros(len(told), np.int64)])),
                ],
                ["key", "id", "place"],
            )

    return run


def _cut(window: int):
    """The bytes of each repeated stretch. Of equal ones in a batch only the earliest; the others are settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8(batch.column("text"))
            ids, digests = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "text_key"))
            lists = batch.column("places")
            at, places = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy()
            seen: dict[bytes, tuple[int, int, int]] = {}
            rows = []
            for i in np.lexsort((digests, ids)).tolist():
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                for place in sorted(places[at[i] : at[i + 1]].tolist()):
                    start, count, back = place >> 16, place >> 8 & 255, place & 255
                    piece, here = text[start : start + count + window - 1], (int(ids[i]), int(digests[i]), start)
                    # Where ids repeat, a place may belong to another text and reach past the end of this one.
                    count = len(piece) - window + 1
                    if count <= 0:
                        continue
                    if seen.setdefault(piece, here) == here:
                        rows.append((*here, count, back, piece))
                    elif rows and rows[-1][-1] is None and rows[-1][:2] == here[:2] and rows[-1][2] + rows[-1][3] == start:
                        # Settled stretches that follow each other go on as one.
                        rows[-1] = (*rows[-1][:3], rows[-1][3] + count, 0, None)
                    else:
                        rows.append((*here, count, 0, None))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), PIECES.values())]
                yield pa.RecordBatch.from_arrays(columns, list(PIECES))

    return run


PIECES = {
    "id": pa.int64(),
    "text_key": pa.int64(),
    "start": pa.int64(),
    "count": pa.int64(),
    "back": pa.int32(),
    "piece": pa.binary(),
}
REPEATS = "id long, text_key long, first long, end long"


def _sort_bucket(rows: pa.Table, window: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Repeated windows of whole buckets in document order, and which rows have windows seen there first."""
    places = [rows[c].to_numpy() for c in ("id", "text_key", "start")]
    counts = rows["count"].to_numpy()
    moved = np.ones(len(counts), bool)
    moved[1:] = np.any([p[1:] != p[:-1] for p in places], axis=0)
    order = np.cumsum(moved)

    texts = rows["piece"].combine_chunks().dictionary_encode()
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    code, distinct = texts.indices.to_numpy(), texts.dictionary
    _, first_row = np.unique(code, return_index=True)
    earliest = order[first_row]

    # One suffix for each window of each distinct stretch, unless the bucket has no other stretch.
    _, bucket, sizes = np.unique(rows["bucket"].to_numpy()[first_row], return_inverse=True, return_counts=True)
    alone = sizes[bucket] == 1
    offsets, data = utf8_bytes(distinct.filter(pa.array(~alone)))
    windows = np.diff(offsets) - window + 1
    of = np.repeat(np.flatnonzero(~alone), windows)
    within = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    groups = equal_windows(data, np.repeat(offsets[:-1], windows) + within, window)
    leader = np.full(groups.max() + 1 if len(groups) else 0, len(order) + 1)
    np.minimum.at(leader, groups, earliest[of])
    repeated = leader[groups] < earliest[of]

    edge = np.zeros(len(of) + 1, bool)
    edge[1:-1] = (of[1:] == of[:-1]) & repeated[1:] & repeated[:-1]
    begins, ends = np.flatnonzero(repeated & ~edge[:-1]), np.flatnonzero(repeated & ~edge[1:])
    own = first_row[of[begins]]
    later = np.flatnonzero(order > earliest[code])
    starts = places[2]
    found_rows = np.concatenate([own, later])
    first = np.concatenate([starts[own] + within[begins], starts[later]])
    end = np.concatenate([starts[own] + within[ends], starts[later] + counts[later] - 1]) + window
    fresh = np.zeros(len(order), bool)
    fresh[first_row[alone]] = fresh[first_row[of[~repeated]]] = True
    batch = pa.RecordBatch.from_arrays(
        [pa.array(places[0][found_rows]), pa.array(places[1][found_rows]), pa.array(first), pa.array(end)],
        ["id", "text_key", "first", "end"],
    )
    return batch, fresh


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column."""
    column = column.cast(pa.large_binary())
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)[column.offset :]
    return offsets - offsets[0], np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]


def _sort_buckets(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            settled = batch.filter(batch.column("piece").is_null())
            if settled.num_rows:
                start = settled.column("start").to_numpy()
                end = start + settled.column("count").to_numpy() - 1 + window
                yield pa.RecordBatch.from_arrays(
                    [settled.column("id"), settled.column("text_key"), pa.array(start), pa.array(end)],
                    ["id", "text_key", "first", "end"],
                )
            batch = batch.filter(batch.column("piece").is_valid())
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size < BUCKET_BYTES:
                continue
            rows = pa.Table.from_batches(held)
            keys = rows["bucket"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
            if cut:
                yield _sort_bucket(rows.slice(0, cut), window)[0]
                rows = rows.slice(cut)
            else:
                # One bucket fills the block: what came first in it stays for comparison, the rest is done.
                found, fresh = _sort_bucket(rows, window)
                yield found
                rows = rows.filter(pa.array(fresh))
            held, size = rows.combine_chunks().to_batches(), rows.nbytes
        if held:
            yield _sort_bucket(pa.Table.from_batches(held), window)[0]

    return run


def _take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeated spans and join what is left."""
    for batch in batches:
        offsets, data = utf8(batch.column("text"))
        out = {"id": batch.column("id"), "text_key": batch.column("text_key"), "n_bytes": [], "removed": [], "kept": []}
        digests = batch.column("text_key").to_pylist()
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            text = data[offsets[i] : offsets[i + 1]].tobytes()
            merged: list[list[int]] = []
            for first, end in sorted((s["first"], s["end"]) for s in spans or () if s["text_key"] == digests[i]):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([first, end])
            cuts = [0, *(x for span in merged for x in span), len(text)]
            out["n_bytes"].append(len(text))
            out["removed"].append([{"first": a, "end": b} for a, b in merged])
            out["kept"].append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        out["n_bytes"] = pa.array(out["n_bytes"], pa.int64())
        out["removed"] = pa.array(out["removed"], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))
        out["kept"] = pa.array(out["kept"], pa.binary())
        yield pa.RecordBatch.from_pydict(out)


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR
) -> DataFrame:
    """Each document's bytes without those covered by a ``window``-byte string that starts earlier too.

    Columns: the id, ``text_key``, ``n_bytes``, ``removed`` (maximal spans of
    byte positions, the end not included) and ``kept`` (binary; a cut may fall
    inside a character). Earlier means an earlier document or an earlier place
    in the same one, judged on the input. Ids are whole numbers; a null id
    comes last. Null texts are empty, and texts shorter than the window keep
    everything. ``window`` is at most 255 and ``anchor`` from 8 to ``window``.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
        text_key(F.col(text_col)).alias("text_key"),
        F.col(text_col).alias("text"),
    )
    anchors = texts.select("id", "text").mapInArrow(_find_anchors(window, anchor), "key long, id long, place long")
    shared = anchors.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("key")))
    repeated = shared.where("place < 0 OR (times > 1 AND place > 0)").select(
        "id", F.when(F.col("place") < 0, F.bitwise_not("place")).otherwise(F.col("place")).alias("place")
    )
    places = repeated.groupBy("id").agg(F.collect_set("place").alias("places"))
    # Both joins read the same shuffle of the texts.
    pieces = (
        texts.join(places, "id", "left")
        .where("places IS NOT NULL")
        .select("id", "text_key", "text", "places")
        .mapInArrow(_cut(window), "id long, text_key long, start long, count long, back int, piece binary")
    )
    anchor_bytes = F.substring("piece", F.col("back") + 1, F.lit(anchor))
    bucket = F.when(F.col("piece").isNull(), F.xxhash64("id", "start")).otherwise(F.xxhash64(anchor_bytes))
    dealt = pieces.withColumn("bucket", bucket).drop("back").repartition("bucket")
    ordered = dealt.sortWithinPartitions("bucket", "id", "text_key", "start")
    spans = (
        ordered.mapInArrow(_sort_buckets(window), REPEATS)
        .groupBy("id")
        .agg(F.collect_list(F.struct("text_key", "first", "end")).alias("spans"))
    )
    return texts.join(spans, "id", "left").select("id", "text_key", "text", "spans").mapInArrow(
        _take_out, "id long, text_key long, n_bytes long, removed array<struct<first: long, end: long>>, kept binary"
    ).select(F.nullif(F.col("id"), F.lit(LAST_ID)).alias(id_col), "text_key", "n_bytes", "removed", "kept")


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated strings of 100 bytes takes from each document, with a digest of the rest."""
    out = remove_repeated_bytes(table(prepare(spark), sf_dir, "documents"))
    return out.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
