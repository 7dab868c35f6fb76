"""SimHash near-duplicate groups, searched by the general pigeonhole principle.

The 64 bits are split into parts; correlated bits share a part. If part i is
given the threshold t_i and the thresholds sum to (distance - parts + 1),
two fingerprints within the distance agree up to t_i in at least one part
i. Thresholds are chosen by dynamic programming on estimated costs, each
part is probed with the values near its own, and every candidate is
verified by its full bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import keep_rows, prepare, table, text_key
from quoteflow.llm.components import connected_components
from quoteflow.session import materialise

SEED = 42
BITS = 64
PLAN_SAMPLE = 4096  # fingerprints looked at to choose parts and thresholds; results don't depend on it


def simhash(text: bytes, shingle: int) -> int:
    """Majority of the bits of the XXH64 hashes of all word shingles, repeats included."""
    # bytes.lower() changes A to Z only; bytes.split() splits at ASCII white space only.
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    n = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), (ends[size - 1 :] - 1).tolist())], np.uint64
    )
    ones = np.zeros(BITS, np.int64)
    for first in range(0, n, 1 << 14):
        some = hashes[first : first + (1 << 14)]
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def _fingerprint_texts(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (simhash((t.as_py() or "").encode("utf-8", "replace"), shingle) for t in batch.column("text")),
                np.uint64,
                batch.num_rows,
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(prints.view(np.int64))],
                ["id", "text_key", "fingerprint"],
            )

    return run


def _parts(sample: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into ``count`` parts of equal width, most correlated bits together."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0)
    scale = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    near = np.abs(bits.T @ bits / np.outer(scale, scale))
    free, parts = set(range(BITS)), []
    for k in range(count):
        size = (BITS - sum(map(len, parts))) // (count - k)
        part = [max(free, key=lambda b: sum(near[b, c] for c in free))]
        free.remove(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda b: sum(near[b, c] for c in part)))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def _mask(part: list[int]) -> int:
    return sum(1 << b for b in part)


def _signatures(width: int, threshold: int) -> int:
    """Values written per fingerprint: each side probes half the threshold."""
    return sum(comb(width, d) for r in ((threshold + 1) // 2, threshold // 2) for d in range(r + 1))


def plan_search(sample: np.ndarray, total: int, distance: int, count: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each part to probe, at the least estimated cost.

    The cost of a threshold is the signatures it writes and the candidate
    pairs it makes, both counted for ``total`` fingerprints. Candidates are
    estimated from the pairs of the sample and, where those are too few to
    tell, from evenly spread bits.
    """
    parts = _parts(sample, count)
    some = sample[:1024]
    off = ~np.eye(len(some), dtype=bool)
    units = distance + 1  # a part with threshold t uses t + 1 of them; one with none is not probed
    cost = np.zeros((count, units + 1))
    for i, part in enumerate(parts):
        apart = np.bitwise_count((some[:, None] ^ some[None, :]) & np.uint64(_mask(part)))[off]
        for u in range(1, units + 1):
            even = sum(comb(len(part), d) for d in range(u)) / 2.0 ** len(part)
            seen = (apart < u).mean() if len(apart) else 0.0
            cost[i, u] = total * _signatures(len(part), u - 1) + total * total / 2 * max(even, seen)
    best = {0: (0.0, [])}
    for i in range(count):
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for u in range(units - used + 1):
                option = (so_far + cost[i, u], [*chosen, u])
                if used + u not in following or option < following[used + u]:
                    following[used + u] = option
        best = following
    return [(_mask(part), u - 1) for part, u in zip(parts, best[units][1]) if u]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(mask: int, radius: int) -> list[int]:
    bits = [b for b in range(BITS) if mask >> b & 1]
    return [_signed(sum(1 << b for b in some)) for r in range(radius + 1) for some in combinations(bits, r)]


def _near_values(part: int, mask: int, radius: int) -> Column:
    own = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
    flips = F.array(*[F.lit(x) for x in _flips(mask, radius)])
    return F.transform(flips, lambda x: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(x).alias("value")))


def _probes(prints: DataFrame, plan: list[tuple[int, int]], side: int) -> DataFrame:
    """The values near each fingerprint's own, part by part, on one side of the search."""
    near = [_near_values(i, mask, (threshold + 1 - side) // 2) for i, (mask, threshold) in enumerate(plan)]
    return prints.select(F.col("fingerprint").alias("ab"[side]), F.inline(F.concat(*near)))


def near_pairs(prints: DataFrame, distance: int, parts: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints at most ``distance`` bits apart."""
    total = prints.count()
    rows = prints.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).collect()
    sample = np.array([r["fingerprint"] for r in rows], np.int64).view(np.uint64)
    plan = plan_search(sample, total, distance, parts)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark takes the probes to be as few as the fingerprints and would broadcast hundreds of times as many rows.
    return (
        _probes(prints, plan, 0)
        .join(_probes(prints, plan, 1).hint("merge"), ["part", "value"])
        .where((F.col("a") < F.col("b")) & (apart <= distance))
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    distance: int = 4,
    parts: int = 2,
) -> DataFrame:
    """Each document's fingerprint and the smallest id reachable over near fingerprints.

    Columns: the id, ``text_key``, ``fingerprint`` (long), ``component`` (one
    of the group's fingerprints) and ``component_id``.
    Documents with equal fingerprints are one node of the search, so large
    groups of copies cost one row each. Texts without words share fingerprint
    zero and are linked like any other. Null ids are ignored when the smallest
    id is chosen; a group of only null ids has a null ``component_id``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")
    ).mapInArrow(_fingerprint_texts(shingle), f"id {id_type}, text_key long, fingerprint long")
    rows = materialise(rows, "fingerprints")
    classes = materialise(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-classes")
    labels = connected_components(near_pairs(classes.select("fingerprint"), distance, parts))
    grouped = classes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return rows.join(members, "fingerprint").select(
        F.col("id").alias(id_col), "text_key", "fingerprint", "component", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **search) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id (null last), then text digest."""
    groups = near_duplicate_groups(docs, id_col, text_col, **search)
    first = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), "text_key")
    kept = groups.groupBy("component").agg(F.min(first).alias("first")).select("first.id", "first.text_key")
    return keep_rows(docs, kept, id_col, text_col, once=True)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, named by its smallest doc_id."""
    groups = near_duplicate_groups(table(prepare(spark), sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
