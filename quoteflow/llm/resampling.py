"""Choosing the documents of a corpus that look most like a target collection.

Texts are cut into words by an untrained pre-tokeniser, which also tells
where each word lies. Windows over those places give the features, runs of
consecutive words, and each feature falls into one of a fixed number of
hash buckets. The log ratio of a bucket's share in the target to its share
in the corpus is its gain. A document's weight is the mean gain of its
features. Adding Gumbel noise to the weights and taking the highest sums
draws documents without replacement, in proportion to their importance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from quoteflow.llm.common import prepare, table, text_key
from quoteflow.session import materialise

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of text whose A to Z are lower-cased
BETWEEN_WORDS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
PART = 1 << 20  # characters cut into words at a time


def _parts(text: str) -> Iterator[str]:
    """The text in parts that end between words, so that a long one takes little memory."""
    first = 0
    while len(text) - first > PART:
        end = BETWEEN_WORDS.search(text, first + PART)
        if end is None:
            break
        yield text[first : end.start()]
        first = end.start()
    yield text[first:]


def _buckets_of(text: str, splitter: Split, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words."""
    n_words, found, before = 0, [], []
    for part in _parts(text.encode("utf-8", "replace").lower().decode()):  # bytes.lower() changes A to Z only
        placed = splitter.pre_tokenize_str(part)
        n_words += len(placed)
        words = before + [word.encode() for word, _ in placed]
        for size in range(1, longest + 1):
            # Each window is named by its last word, which must be new in this part.
            ends = range(max(size, len(before) + 1), len(words) + 1)
            runs = words[len(before) :] if size == 1 else (b" ".join(words[end - size : end]) for end in ends)
            found.append(np.fromiter(map(crc32, runs), np.uint32, len(ends)) % np.uint32(buckets))
        before = words[len(words) - min(longest - 1, len(words)) :]
    return n_words, np.concatenate(found).astype(np.int32)


def _split_texts(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Split(Regex(WORD_PATTERN), "removed", invert=True)
        for batch in batches:
            texts = [_buckets_of(t.as_py() or "", splitter, longest, buckets) for t in batch.column("text")]
            firsts = np.cumsum([0, *(len(f) for _, f in texts)], dtype=np.int32)
            features = pa.ListArray.from_arrays(firsts, np.concatenate([np.zeros(0, np.int32), *(f for _, f in texts)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array([n for n, _ in texts], pa.int64()), features],
                ["id", "text_key", "n_words", "features"],
            )

    return run


def bucket_features(docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """Columns ``id``, ``text_key``, ``n_words`` and ``features``, the bucket of each run of words."""
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")
    )
    return texts.mapInArrow(
        _split_texts(longest, buckets), f"id {id_type}, text_key long, n_words long, features array<int>"
    )


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Gain of each bucket in thousandths, from the ``features`` of both sides.

    One is added to every count, so buckets that one side lacks stay finite.
    """
    histograms = [
        side.select(F.explode("features").alias("bucket")).groupBy("bucket").agg(F.count("*").cast("double").alias(name))
        for side, name in ((corpus, "s"), (target, "t"))
    ]
    # At most one row per bucket reaches the driver, however large the corpus is.
    counts = histograms[0].join(histograms[1], "bucket", "full").fillna(0.0).toPandas()
    s, t = np.zeros(buckets), np.zeros(buckets)
    s[counts["bucket"]], t[counts["bucket"]] = counts["s"], counts["t"]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            firsts = features.offsets.to_numpy().astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(gains[features.flatten().to_numpy()])])
            n = np.diff(firsts)
            total = sums[firsts[1:] - firsts[0]] - sums[firsts[:-1] - firsts[0]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "text_key", "n_words")), pa.array(n), pa.array(total // np.maximum(n, 1))],
                ["id", "text_key", "n_words", "n_features", "weight"],
            )

    return run


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id and the seed. A null id is an empty one."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more, the likest to ``target`` first.

    One row per document: the id, ``text_key``, ``n_words``, ``n_features``,
    ``weight``, ``score`` (weight plus noise) and ``rank`` from 1 in the order
    drawn, null if not drawn. Equal scores are ordered by id (null last), then
    by the text's digest.

    Null and empty texts have no features and the weight 0. Repeated rows are
    drawn one by one. An empty target prefers buckets that are rare in the
    corpus; an empty corpus gives no rows.
    """
    corpus = materialise(bucket_features(docs, id_col, text_col, longest, buckets), "word-buckets")
    wanted = target.select(F.lit(0).alias("id"), F.col(target_text_col).alias("text"))
    gains = bucket_gains(corpus, bucket_features(wanted, "id", "text", longest, buckets), buckets)

    id_type = docs.schema[id_col].dataType.simpleString()
    weighed = corpus.mapInArrow(
        _weigh(gains), f"id {id_type}, text_key long, n_words long, n_features long, weight long"
    )
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)).withColumn(
        "open", F.col("n_words") >= least_words
    )
    scored = materialise(scored, "document-scores")

    # Scores are whole numbers in a narrow range, so there are few of them. Rows
    # are counted per score first; only those of equal score are put in order.
    per_score = scored.where("open").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    placed = per_score.select(
        "score",
        F.lit(True).alias("open"),
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("wanted"),
    )
    equal = Window.partitionBy("open", "score").orderBy(F.col("id").asc_nulls_last(), "text_key")
    rank = F.col("above") + F.row_number().over(equal)
    return scored.join(placed, ["open", "score"], "left").select(
        F.col("id").alias(id_col),
        "text_key",
        "n_words",
        "n_features",
        "weight",
        "score",
        F.when(rank <= F.col("wanted"), rank).cast("long").alias("rank"),
    )


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to draw so that the corpus looks more like the benchmark's texts."""
    prepare(spark)
    drawn = resample_towards(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
