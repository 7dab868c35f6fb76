"""Language identification: known words first, then ever shorter character n-grams.

A word seen often enough in training scores by its log frequency in each
language. An unseen word falls back to its longest n-grams of which any is
known, down to single letters. A document's score is the sum over its words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import kept_in_worker, prepare, split_words, table, text_key
from quoteflow.session import materialise

# Vowel signs and accents written as marks of their own belong to the word.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"
CACHED_WORDS = 500_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of lower-case runs of letters, by language, within each batch."""
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            _, codes, distinct = split_words(texts)
            counts = np.bincount(codes, minlength=len(distinct))
            found = [LETTERS.findall(w) for w in pc.utf8_lower(distinct).to_pylist()]
            words = [w for some in found for w in some]
            times = np.repeat(counts, [len(some) for some in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.string()), pa.array(times.astype(np.int64))],
                ["lang", "word", "n"],
            )


class LanguageModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, langs: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray], longest: int) -> None:
        self.langs, self.words, self.grams, self.longest = langs, words, grams, longest

    def word(self, word: str) -> np.ndarray | float:
        """Log score of a lower-case word in each language; 0 where nothing of it is known."""
        known = self.words.get(word)
        if known is not None:
            return known
        padded = f" {word} "
        for n in range(self.longest, 0, -1):
            some = [g for g in (self.grams.get(padded[i : i + n]) for i in range(len(padded) - n + 1)) if g is not None]
            if some:
                return sum(some) / len(some)
        return 0.0


def train_languages(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    longest: int = 4,
    least_share: float = 1e-5,
) -> LanguageModel:
    """Count words and n-grams over all of ``docs`` that have a language.

    A word or n-gram is kept if it makes up ``least_share`` of a language's
    occurrences. So a language has at most 1 / least_share of each, however
    large the corpus is, and the model can be sent to every task.
    """
    texts = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, n long")
    words = materialise(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    langs = [r["lang"] for r in words.select("lang").distinct().orderBy("lang").collect()]

    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    cuts = [
        F.transform(F.sequence(F.lit(1), F.length("word") + 3 - n), _gram(padded, n)) for n in range(1, longest + 1)
    ]
    # Words of one letter have no n-grams longer than themselves with both ends.
    cuts = [F.when(F.length("word") + 2 >= n, c).otherwise(F.array().cast("array<string>")) for n, c in enumerate(cuts, 1)]
    grams = words.select("lang", "n", F.explode(F.concat(*cuts)).alias("word")).where("word != ' '")
    grams = grams.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return LanguageModel(langs, _logs(words, langs, least_share), _logs(grams, langs, least_share, by_length=True), longest)


def _gram(padded, n: int):
    return lambda i: F.substring(padded, i, F.lit(n))


def _logs(counts: DataFrame, langs: list[str], least_share: float, by_length: bool = False) -> dict[str, np.ndarray]:
    """Log share of each frequent enough word in each language, a floor where it is rarer."""
    keys = ["lang", "length"] if by_length else ["lang"]
    sized = counts.withColumn("length", F.length("word"))
    totals = sized.groupBy(*keys).agg(F.sum("n").alias("total"))
    kept = sized.join(totals, keys).where(F.col("n") >= F.col("total") * least_share)
    floor = np.log(least_share / 10)
    logs: dict[str, np.ndarray] = {}
    at = {lang: i for i, lang in enumerate(langs)}
    for row in kept.select("lang", "word", F.log(F.col("n") / F.col("total")).alias("log")).toLocalIterator():
        if row["word"] not in logs:
            logs[row["word"]] = np.full(len(langs), floor)
        logs[row["word"]][at[row["lang"]]] = row["log"]
    return logs


def _predict(shared, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**shared.value)
        cache: dict[str, tuple[np.ndarray | float, int]] = kept_in_worker("languages", name, dict)
        for batch in batches:
            firsts, codes, distinct = split_words(batch.column("text"))
            if len(cache) > CACHED_WORDS:
                cache.clear()
            scores, letters = np.zeros((len(distinct), len(model.langs))), np.zeros(len(distinct), np.int64)
            for i, word in enumerate(pc.utf8_lower(distinct).to_pylist()):
                if word not in cache:
                    runs = LETTERS.findall(word)
                    cache[word] = sum((model.word(r) for r in runs), 0.0), len(runs)
                scores[i], letters[i] = cache[word]
            sums = np.zeros((len(codes) + 1, len(model.langs)))
            np.cumsum(scores[codes], axis=0, out=sums[1:])
            counts = np.concatenate([[0], np.cumsum(letters[codes])])
            totals, words = sums[firsts[1:]] - sums[firsts[:-1]], np.diff(counts[firsts])
            if model.langs:
                odds = np.exp(totals - totals.max(axis=1, keepdims=True))
                best = totals.argmax(axis=1)
                sure = odds.max(axis=1) / odds.sum(axis=1)
            else:
                best, sure, words = np.zeros(len(words), int), np.zeros(len(words)), np.zeros(len(words))
            names = [model.langs[b] if w else UNKNOWN for b, w in zip(best, words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(names, pa.string()), pa.array(np.where(words > 0, sure, 0.0))],
                ["id", "text_key", "lang_pred", "score"],
            )

    return run


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Most likely language of every whole text, and its probability among the languages learned.

    Columns: the id, ``text_key``, ``lang_pred`` and ``score``. Null texts and
    texts without a letter are ``und`` with score 0, as is every text if the
    model has learned no language.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    texts = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_predict(shared, uuid.uuid4().hex), f"id {id_type}, text_key long, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest are held out."""
    docs = table(prepare(spark), sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
