"""Finding set phrases: word sequences that occur together more often than chance has it.

Frequent words are numbered. A phrase is then a number of a few dozen bits,
and the phrases of a part of the corpus are counted in a counting quotient
filter: an invertible permutation spreads the numbers evenly, the upper bits
(the quotient) choose a slot, and the slot keeps the remaining bits in full,
sorted, each with its count. Nothing is approximate, as the permutation can be
undone. Filters of different parts are merged slot by slot.

Longer phrases are counted only where their shorter parts are frequent: a
phrase can't occur more often than its parts do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.common import blocks, mixed, prepare, table, utf8
from quoteflow.session import materialise

BREAK = r"[.,;:!?\x0A-\x0D]"  # phrases don't cross these
NEXT_BREAK = re.compile(BREAK)
BLOCK = 4 << 20  # bytes of text that share a list of words
SLOT_WORDS = 1 << 21  # words of the corpus for each slot of a filter
HELD = 1 << 22  # phrases that a task counts before it sends them on
SIEVE_BITS = 22
ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _cut_long(texts: pa.Array) -> pa.Array:
    """The same pieces with long texts cut at breaks, so that no block is much larger than BLOCK."""
    if not len(texts) or pc.max(pc.binary_length(texts)).as_py() <= BLOCK:
        return texts
    parts = []
    for text in texts.to_pylist():
        first = 0
        while len(text) - first > BLOCK // 4 and (end := NEXT_BREAK.search(text, first + BLOCK // 4)):
            parts.append(text[first : end.end()])
            first = end.end()
        parts.append(text[first:])
    return pa.array(parts, pa.string())


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as a list of distinct words and the order they stand in; 0 is a break."""
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique():
            texts = _cut_long(batch.column("text").filter(pc.equal(langs, lang)))
            offsets, _ = utf8(texts)
            for first, last in blocks(offsets, BLOCK):
                some = pc.ascii_lower(texts.slice(first, last - first))
                spaced = pc.replace_substring_regex(some, BREAK, " . ")
                # The end of a text is a break too. No word can be a full stop.
                words = pc.ascii_split_whitespace(pc.binary_join_element_wise(spaced, " .", "")).flatten()
                found = words.dictionary_encode()
                distinct, codes = found.dictionary, found.indices.to_numpy()
                real = np.array([w not in ("", ".") for w in distinct.to_pylist()], bool)
                numbers = np.where(real, np.cumsum(real), 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang.as_py()]),
                        pa.array([distinct.filter(pa.array(real)).to_pylist()], pa.list_(pa.string())),
                        pa.array([np.bincount(codes, minlength=len(distinct))[real]], pa.list_(pa.int64())),
                        pa.array([numbers[codes].astype(np.int32)], pa.list_(pa.int32())),
                    ],
                    ["lang", "words", "counts", "codes"],
                )


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a block's own word numbers by those of the vocabulary; 0 where a word isn't in it."""
    for batch in batches:
        for codes, at, ids in zip(batch.column("codes"), batch.column("at"), batch.column("ids")):
            own = codes.values.to_numpy()
            known = np.zeros(int(own.max(initial=0)) + 1, np.int64)
            known[at.values.to_numpy() + 1] = ids.values.to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([known[own]], pa.list_(pa.int64()))], ["ids"])


class PhraseCode:
    """Packs phrases of ``n`` word numbers of ``width`` bits, and permutes the packed numbers."""

    def __init__(self, n: int, width: int, slots: int) -> None:
        self.n, self.width = n, width
        per = 64 // width
        self.limbs = [range(first, min(first + per, n)) for first in range(0, n, per)]
        self.bits = len(self.limbs[0]) * width
        self.quotient_bits = min(slots, self.bits)
        self.mask = np.uint64((1 << self.bits) - 1)
        self.turn = np.uint64(self.bits // 2 + 1)
        # Bytes that each limb keeps; the first one's quotient is known from the slot.
        self.kept = [-(-(self.bits - self.quotient_bits) // 8), *(-(-len(limb) * width // 8) for limb in self.limbs[1:])]

    def _rest(self, limbs: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(limbs[0]), np.uint64)
        for limb in limbs[1:]:
            total = mixed(total + limb + np.uint64(1))
        return total & self.mask

    def pack(self, ids: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """The permuted numbers of the phrases that start ``at`` these places of ``ids``."""
        limbs = []
        for limb in self.limbs:
            value = np.zeros(len(at), np.uint64)
            for k in limb:
                value = (value << np.uint64(self.width)) | ids[at + k].astype(np.uint64)
            limbs.append(value)
        x = limbs[0] ^ self._rest(limbs)
        for odd in ODD:
            x = (x * np.uint64(odd)) & self.mask
            x ^= x >> self.turn
        return [x, *limbs[1:]]

    def unpack(self, limbs: list[np.ndarray]) -> np.ndarray:
        """Word numbers of permuted phrases, one row each."""
        x = limbs[0]
        for odd in reversed(ODD):
            x = x ^ (x >> self.turn)
            x = (x * np.uint64(pow(odd, -1, 1 << 64))) & self.mask
        words = []
        for limb, value in zip(self.limbs, [x ^ self._rest(limbs), *limbs[1:]]):
            for k in range(len(limb)):
                shift = np.uint64(self.width * (len(limb) - 1 - k))
                words.append((value >> shift) & np.uint64((1 << self.width) - 1))
        return np.stack(words, axis=1).astype(np.int64)


def add_up(limbs: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct phrases with their summed counts."""
    order = np.argsort(limbs[0], kind="stable") if len(limbs) == 1 else np.lexsort(limbs[::-1])
    limbs, counts = [limb[order] for limb in limbs], counts[order]
    new = np.ones(len(counts), bool)
    new[1:] = np.any([limb[1:] != limb[:-1] for limb in limbs], axis=0)
    return [limb[new] for limb in limbs], np.add.reduceat(counts, np.flatnonzero(new)) if len(counts) else counts


def _sieve_slots(ids: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = mixed(total + ids[at + k].astype(np.uint64) + np.uint64(1))
    return (total >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)


def _count_phrases(code: PhraseCode, sieve: np.ndarray | None):
    """A filter per task: for each slot the remainders of its phrases, sorted, and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = None if sieve is None else np.unpackbits(sieve).astype(bool)
        held: list[tuple[list[np.ndarray], np.ndarray]] = []
        for ids in (row.values.to_numpy() for batch in batches for row in batch.column("ids")):
            starts = np.arange(max(0, len(ids) - code.n + 1))
            known = ids > 0
            starts = starts[np.all([known[k : k + len(starts)] for k in range(code.n)], axis=0)]
            if passes is not None:
                for shift in (0, 1):
                    starts = starts[passes[_sieve_slots(ids, starts + shift, code.n - 1)]]
            held.append(add_up(code.pack(ids, starts), np.ones(len(starts), np.int64)))
            if sum(len(c) for _, c in held) > HELD:
                held = [_merged(held)]
                if len(held[0][1]) > HELD // 2:
                    yield slots(*held.pop())
        if held:
            yield slots(*_merged(held))

    def slots(limbs: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        quotients = (limbs[0] >> np.uint64(code.bits - code.quotient_bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(quotients, prepend=-1))
        ends = [*cuts[1:].tolist(), len(quotients)] if len(cuts) else []
        rows = [
            b"".join(
                np.ascontiguousarray(limb[a:b].view(np.uint8).reshape(-1, 8)[:, :kept]).tobytes()
                for limb, kept in zip(limbs, code.kept)
            )
            for a, b in zip(cuts.tolist(), ends)
        ]
        tallies = [counts[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts.tolist(), ends)]
        return pa.RecordBatch.from_arrays(
            [pa.array(quotients[cuts]), pa.array(rows, pa.binary()), pa.array(tallies, pa.binary())],
            ["quotient", "remainders", "counts"],
        )

    return run


def _merged(filters: list[tuple[list[np.ndarray], np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    limbs = [np.concatenate(same) for same in zip(*(limbs for limbs, _ in filters))]
    return add_up(limbs, np.concatenate([counts for _, counts in filters]))


def _merge_slots(code: PhraseCode, least: int):
    """Add up one slot of all filters and undo the permutation for the frequent phrases."""

    def run(slot: pa.Table) -> pa.Table:
        upper = np.uint64(slot.column("quotient")[0].as_py()) << np.uint64(code.bits - code.quotient_bits)
        filters = []
        for remainders, tallies in zip(slot.column("remainders"), slot.column("counts")):
            counts = np.frombuffer(tallies.as_buffer(), np.uint32).astype(np.int64)
            data, limbs, first = np.frombuffer(remainders.as_buffer(), np.uint8), [], 0
            for kept in code.kept:
                wide = np.zeros((len(counts), 8), np.uint8)
                wide[:, :kept] = data[first : first + kept * len(counts)].reshape(len(counts), kept)
                limbs.append(wide.view(np.uint64).ravel())
                first += kept * len(counts)
            limbs[0] = (limbs[0] & np.uint64((1 << (code.bits - code.quotient_bits)) - 1)) | upper
            filters.append((limbs, counts))
        limbs, counts = _merged(filters)
        often = counts >= least
        words = code.unpack([limb[often] for limb in limbs])
        flat, at = words.ravel(), np.arange(len(words)) * code.n
        return pa.table(
            {
                "words": pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, code.n, dtype=np.int32), flat),
                "f": counts[often],
                "sieve": _sieve_slots(flat, at, code.n),
            }
        )

    return run


def _vocabulary(words: DataFrame, least: int) -> DataFrame:
    """Columns ``lang``, ``word``, ``f`` and ``id`` (from 1, without gaps) of the frequent words."""
    each = words.select("lang", F.inline(F.arrays_zip("words", "counts"))).withColumnsRenamed({"words": "word", "counts": "n"})
    often = each.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    often = materialise(often.withColumn("place", F.monotonically_increasing_id()), "frequent-words")
    # The upper bits of the place are the partition; there are few of those.
    part = F.shiftright("place", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = often.groupBy(part).agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = often.withColumn("part", part).join(F.broadcast(firsts), "part")
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return materialise(numbered.select("lang", "word", "f", (F.col("first") + within + 1).alias("id")), "vocabulary")


def frequent_phrases(words: DataFrame, vocabulary: DataFrame, total: int, longest: int, least: int) -> DataFrame:
    """Columns ``words`` (vocabulary ids) and ``f`` of all phrases of 2 to ``longest`` words found ``least`` times."""
    spark = words.sparkSession
    # Each word of a block stays one row here, whether the vocabulary has it or not.
    known = (
        words.select("block", "lang", F.posexplode("words").alias("at", "word"))
        .join(vocabulary.select("lang", "word", "id"), ["lang", "word"], "left")
        .groupBy("block")
        .agg(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("at", "id"))).alias("known"))
    )
    numbered = (
        words.select("block", "codes")
        .join(known, "block")
        .select("codes", F.col("known.at").alias("at"), F.col("known.id").alias("ids"))
        .mapInArrow(_number_words, "ids array<long>")
    )
    numbered = materialise(numbered, "numbered-words")
    width = max(1, vocabulary.count().bit_length())
    slots = max(4, (total // SLOT_WORDS).bit_length())
    found, sieve = [], None
    for n in range(2, longest + 1):
        code = PhraseCode(n, width, slots)
        filters = numbered.mapInArrow(_count_phrases(code, sieve), "quotient long, remainders binary, counts binary")
        merged = filters.groupBy("quotient").applyInArrow(_merge_slots(code, least), "words array<long>, f long, sieve long")
        merged = materialise(merged, f"phrases-{n}")
        found.append(merged.select("words", "f"))
        # The sieve has a fixed number of bits, however many phrases there are.
        marked = np.zeros(1 << SIEVE_BITS, bool)
        marked[merged.select("sieve").distinct().toPandas()["sieve"].to_numpy(np.int64)] = True
        sieve = np.packbits(marked)
        if not marked.any():
            break
    if not found:
        return spark.createDataFrame([], "words array<long>, f long")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _inner_phrases(words: str, n: str) -> str:
    """SQL for all phrases of two words or more inside a longer one."""
    starts = f"transform(sequence(1, {n} - k + 1), i -> slice({words}, i, k))"
    return f"flatten(transform(sequence(2, {n} - 1), k -> {starts}))"


def set_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = 5,
    least: int = 100,
    share: int = 100,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of each language by how much likelier they are than their parts by chance.

    A phrase of 2 to ``longest`` words that occurs ``a`` >= ``least`` times is
    cut in two where that explains it best: where 1000 * a * n / (l * r) is
    lowest, with l and r the occurrences of the two parts and n the words of
    the language. That value, rounded down, is its ``score``. Phrases inside a
    longer one that has ``share`` percent of their occurrences are left out.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``,
    ``score``. Null languages count as ``und``. Null and empty texts have no
    words. Repeated rows count each time. An empty table gives no rows.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    words = texts.mapInArrow(_list_words, "lang string, words array<string>, counts array<long>, codes array<int>")
    words = materialise(words.withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    in_block = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = materialise(words.groupBy("lang").agg(F.sum(in_block).alias("n")), "language-words")
    total = totals.agg(F.sum("n")).first()[0] or 0
    vocabulary = _vocabulary(words, least)
    phrases = materialise(frequent_phrases(words, vocabulary, total, longest, least), "phrases")

    inner = phrases.where(F.size("words") > 2).select(
        F.explode(F.expr(_inner_phrases("words", "size(words)"))).alias("words"), F.col("f").alias("outer")
    )
    outer = inner.groupBy("words").agg(F.max("outer").alias("outer"))
    kept = phrases.join(outer, "words", "left").where(F.col("outer").isNull() | (100 * F.col("outer") < share * F.col("f")))

    spelt = (
        kept.select("words", F.posexplode("words").alias("at", "id"))
        .join(vocabulary.select("id", "lang", "word"), "id")
        .groupBy("words")
        .agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("each"))
        .select("words", "lang", F.concat_ws(" ", "each.word").alias("phrase"))
    )
    counts = phrases.union(vocabulary.select(F.array("id"), "f"))
    cuts = kept.select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = (
        cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k")))
        .withColumn("right", F.slice("words", F.col("k") + 1, F.size("words")))
        .join(counts.select(F.col("words").alias("left"), F.col("f").alias("l")), "left")
        .join(counts.select(F.col("words").alias("right"), F.col("f").alias("r")), "right")
        .join(spelt, "words")
        .join(totals, "lang")
    )
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("cast(a as decimal(20)) * 1000 * cast(n as decimal(15)) div (cast(l as decimal(19)) * cast(r as decimal(18)))")
    lowest = F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The set phrases of each language of the documents."""
    return set_phrases(table(prepare(spark), sf_dir, "documents"))
