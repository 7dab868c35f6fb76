"""Toxicity: a string-kernel support vector machine that sees through altered spellings.

Words are compared by the subsequences of three letters they share, gaps
allowed and discounted, so ``st-u-pid`` and ``stuxpid`` stay close to
``stupid``. Letters that stand alone in a row, as in ``s t u p i d``, are
read as one word. The kernel is approximated by the Nyström method: a word is
described by its kernel values with a few landmark words. A sentence is as
toxic as its worst word and a document as its worst sentence.

The decision function is linear in the kernel, and the kernel is a sum over
subsequences. The trained machine therefore folds into one weight for each
subsequence, and scoring a word costs a few table look-ups, however many
landmarks there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import prepare, return_memory, split_words, table, text_key
from quoteflow.session import materialise

CODES = 32  # a to z as 1 to 26, other letters folded onto 27 to 31, 0 for none
LONGEST = 24  # letters of a word that are looked at together; longer words are taken in overlapping pieces
GAP = 3  # most letters between two of a subsequence, counted from one to the next
DECAY = 0.6
TRAINING_DOCUMENTS = 20_000
TRAINING_WORDS = 20_000
LANDMARKS = 192
TOXIC = 0.3  # score from which a document counts as toxic
BLAME = 10.0  # log odds against chance from which a word is blamed for its documents' labels
RATIO = 10.0  # how much likelier a blamed word is in toxic texts than in clean ones


def _letters(word: str) -> list[int]:
    """Codes of the letters; everything else between them is dropped."""
    return [ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % 5 for c in word.lower() if c.isalpha()]


def pieces(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Padded letter codes, and the number of the word each row belongs to."""
    rows, of = [], []
    for i, word in enumerate(words):
        codes = _letters(word)
        for first in range(0, max(1, len(codes) - LONGEST // 2), LONGEST // 2):
            rows.append(codes[first : first + LONGEST])
            of.append(i)
    codes = np.zeros((len(rows), LONGEST + 2 * GAP), np.int32)
    for i, row in enumerate(rows):
        codes[i, : len(row)] = row
    return codes, np.array(of, np.int64)


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Number of each three-letter subsequence (0 if cut short), with the weight of its span."""
    first = codes[:, :LONGEST]
    for a in range(1, GAP + 1):
        second = codes[:, a : a + LONGEST]
        pair = (first * CODES + second) * CODES
        for b in range(1, GAP + 1):
            third = codes[:, a + b : a + b + LONGEST]
            yield np.where(third > 0, pair + third, 0), DECAY ** (a + b - 2)


def features(codes: np.ndarray) -> np.ndarray:
    """Weighted counts of all subsequences: one long row for each piece, of unit scale."""
    counts = np.zeros((len(codes), CODES**3), np.float32)
    rows = np.arange(len(codes))[:, None]
    for index, weight in subsequences(codes):
        np.add.at(counts, (np.broadcast_to(rows, index.shape), index), weight)
    counts[:, 0] = 0
    return counts / scale(codes)[:, None]


def scale(codes: np.ndarray) -> np.ndarray:
    """Norm that the subsequences would have if none came twice; it keeps long words comparable."""
    total = np.zeros(len(codes))
    for index, weight in subsequences(codes):
        total += (index > 0).sum(axis=1) * weight**2
    return np.sqrt(np.maximum(total, 1.0))


def kernel_rows(codes: np.ndarray, by_subsequence: np.ndarray) -> np.ndarray:
    """Sum, over each piece's subsequences, of their rows in a table (or numbers in a vector)."""
    total = np.zeros((len(codes), *by_subsequence.shape[1:]), np.float32)
    for index, weight in subsequences(codes):
        total += by_subsequence[index].sum(axis=1) * np.float32(weight)
    return (total.T / scale(codes)).T


def word_margins(words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    """Signed distance of each word from the dividing plane; positive is toxic."""
    if not words:
        return np.zeros(0)
    codes, of = pieces(words)
    best = np.full(len(words), -np.inf)
    np.maximum.at(best, of, kernel_rows(codes, weights))
    return best + bias


def _blamed(words: DataFrame) -> dict[str, int]:
    """Words that the toxic label can be laid on, with the number of texts that speak for it.

    Labels belong to whole documents, and some are wrong or given to a quote.
    A word is blamed if it is much likelier in toxic texts than in clean ones
    and its toxic texts are too many for chance, or, where no word has that
    many, if none speaks louder. Near copies, told by their smallest word
    hash, count as one text.
    """
    sketches = words.groupBy("text_key").agg(F.min(F.xxhash64("word")).alias("sketch"))
    known = words.join(sketches, "text_key").select("word", "toxic", "sketch").distinct()
    sizes = known.groupBy("toxic").agg(F.count_distinct("sketch").alias("n")).collect()
    n = {r["toxic"]: r["n"] for r in sizes}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    chance = min(max(toxic / max(1, toxic + clean), 1e-6), 0.999)
    counts = known.groupBy("word").agg(F.sum("toxic").alias("n"), F.sum(1 - F.col("toxic")).alias("other")).where("n > 0")
    ratio = (F.col("n") + 0.5) / (toxic + 1) / ((F.col("other") + 0.5) / (clean + 1))
    both = F.col("n") + F.col("other")
    # Log likelihood of the word's own share of toxic texts against that of all words.
    odds = F.col("n") * F.log(F.col("n") / (both * chance)) + F.when(
        F.col("other") > 0, F.col("other") * F.log(F.col("other") / (both * (1 - chance)))
    ).otherwise(0.0)
    likelier = counts.withColumn("odds", odds).where((F.col("other") == 0) | (ratio >= RATIO))
    top = likelier.orderBy(F.desc("odds"), "word").limit(TRAINING_WORDS).collect()
    least = min(BLAME, top[0]["odds"]) if top else 0
    return {r["word"]: r["n"] for r in top if r["odds"] >= least}


def close_letters(text: Column) -> Column:
    """The text without the spaces between letters that stand alone."""
    return F.regexp_replace(text, r"\s(?=\p{L}(?!\S))(?<=(?<!\S)\p{L}\s)", "")


def fit_plane(rows: np.ndarray, labels: np.ndarray, costs: np.ndarray, ridge: float) -> np.ndarray:
    """Weights and bias of the linear machine with squared hinge loss, by Newton steps."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    penalty = np.diag([*[ridge] * (rows.shape[1] - 1), 1e-8])
    plane = np.zeros(rows.shape[1])
    for _ in range(50):
        inside = labels * (rows @ plane) < 1
        some = rows[inside] * costs[inside, None]
        step = np.linalg.solve(some.T @ rows[inside] + penalty, some.T @ labels[inside])
        if np.abs(step - plane).max() < 1e-6:
            break
        plane = step
    return plane


def fit_probability(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels."""
    rows, at = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (labels - p) - 1e-2 * at
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
        at = at + step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


class ToxicityModel:
    """Weights of subsequences, the bias, and the two numbers that turn a margin into a probability."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float, offset: float) -> None:
        self.weights, self.bias, self.slope, self.offset = weights, bias, slope, offset


def train_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    landmarks: int = LANDMARKS,
) -> ToxicityModel:
    """Fit the machine on labelled texts: a sample, as in ``train_on_labels``.

    Rows without text or label are left out. If only one label occurs, every
    text scores as that label.
    """
    texts = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    texts = texts.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    texts = texts.withColumn("text_key", text_key(F.col("text")))
    texts = materialise(texts, "labelled-texts")
    spoken = F.explode(F.array_distinct(F.split(F.lower(close_letters(F.col("text"))), r"[^\p{L}\p{M}]*\s[^\p{L}\p{M}]*")))
    words = materialise(texts.select("text_key", "toxic", spoken.alias("word")).where("length(word) > 2").distinct(), "labelled-words")

    bad = _blamed(words)
    clean = words.where("toxic = 0").where(~F.col("word").isin(list(bad))).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    frequent = clean.orderBy(F.desc("n"), "word").limit(TRAINING_WORDS // 2)
    others = clean.orderBy(F.xxhash64("word")).limit(TRAINING_WORDS // 2)
    good = {r["word"]: r["n"] for r in frequent.union(others).collect()}
    if not bad or not good:
        return ToxicityModel(np.zeros(CODES**3, np.float32), 0.0, 0.0, 30.0 if bad else -30.0)

    chosen = list(bad)[: landmarks // 2]
    chosen += np.random.default_rng(7).permutation(sorted(good))[: landmarks - len(chosen)].tolist()
    basis = features(_heads(chosen))
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(float))
    kept = values > 1e-3
    half = vectors[:, kept] / np.sqrt(values[kept])
    columns = np.ascontiguousarray(basis.T)
    names = [*bad, *good]
    near = [kernel_rows(_heads(names[i : i + 500]), columns) @ half for i in range(0, len(names), 500)]
    costs = [np.sqrt(list(group.values())) for group in (bad, good)]
    plane = fit_plane(
        np.concatenate(near),
        np.repeat([1.0, -1.0], [len(bad), len(good)]),
        np.concatenate([c / c.sum() for c in costs]),
        1e-4,
    )
    weights = (columns @ (half @ plane[:-1])).astype(np.float32)
    weights[0] = 0

    raw = ToxicityModel(weights, float(plane[-1]), 1.0, 0.0)
    judged = texts.select("toxic", worst_margin(raw, F.col("text")).alias("margin")).toPandas()
    slope, offset = fit_probability(judged["margin"].to_numpy(), judged["toxic"].to_numpy(float))
    return ToxicityModel(weights, float(plane[-1]), slope, offset)


def _heads(words: list[str]) -> np.ndarray:
    """Letter codes of the first piece of each word."""
    codes, of = pieces(words)
    return codes[np.unique(of, return_index=True)[1]]


def worst_margin(model: ToxicityModel, text: Column) -> Column:
    """Margin of the worst word of each text; null and empty texts have one empty word."""
    shared = SparkSession.active().sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def margin(texts: pa.Array) -> pa.Array:
        known = ToxicityModel(**shared.value)
        firsts, codes, distinct = split_words(texts)
        parts = [distinct[i : i + 20_000].to_pylist() for i in range(0, len(distinct), 20_000)]
        margins = np.concatenate([np.zeros(0), *(word_margins(p, known.weights, known.bias) for p in parts)])
        worst = pa.array(np.maximum.reduceat(margins[codes], firsts[:-1]) if len(texts) else np.zeros(0))
        return_memory()
        return worst

    return margin(close_letters(text))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that each whole text is toxic, from 0 to 1."""
    sure = F.lit(model.slope) * worst_margin(model, text) + F.lit(model.offset)
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), sure))))


def held_out(id_col: str = "doc_id"):
    """A quarter of the documents, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def train_on_labels(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from labelled documents that aren't held out: at most ``documents``, chosen by a hash of their ids."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    some = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(documents)
    # The bound on the sample keeps the broadcast small.
    return train_toxicity(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(prepare(spark), sf_dir, "documents")
    model = train_on_labels(docs, table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
