"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the words. A document's expected number of
copies is its source's target over its source's words, tilted by an
optional preference. Whole copies are certain. The rest is drawn: documents
are ranked by the odds of a random number over the odds of their inclusion
probability, and taken in that order until the source's target is met, so
every draw has the wanted size.

Everything is DataFrame expressions. No source is sorted as a whole: word
counts of narrow slices of the ranking are added up first, and only the
slice in which the target falls is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.common import prepare, table, text_key
from quoteflow.session import materialise

SIZE_PATTERN = r"[^\x20\x09-\x0D]+"
SLICES = 1 << 12
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(SIZE_PATTERN)), F.lit(0)).cast("long")


def share_out(sources: DataFrame, total: Column, most_copies: float) -> DataFrame:
    """Add ``target``: the total shared by ``weight``, none above ``most_copies`` times its ``source_size``.

    What a full source leaves over is shared again by weight. Sources fill up
    in the order of their limit over their weight, so one pass over the table
    of sources, in that order, settles all of them.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    fills = Window.orderBy(limit / F.col("weight"), "rank")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    onward = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = sources.withColumn("level", level)
    # The first source that doesn't fill up sets the level of all after it.
    open_level = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    final = F.first(open_level, ignorenulls=True).over(fills.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return levels.withColumn("target", F.coalesce(final * F.col("weight"), limit)).drop("level")


def sample_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    preference_col: str | None = None,
    share: float = 1.0,
    most_copies: int = 3,
    seed: int = 7,
) -> DataFrame:
    """How many copies of each document the mix takes.

    Sources in code-point order, null last, get the ``weights`` in turn,
    repeating. The mix has ``share`` times the words of all documents, but no
    source gives more than ``most_copies`` times its own words and no document
    more copies than that. ``preference_col`` holds positive numbers: within a
    source, documents are expected in proportion to them (null counts as 1).

    Columns: the id, ``text_key``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken`` (words). The draw depends on id, text and seed
    only, so reruns agree. Documents without words are never taken. Rows
    repeated with id and text are taken alike.
    """
    liking = F.lit(1.0) if preference_col is None else F.coalesce(F.col(preference_col).cast("double"), F.lit(1.0))
    sized = docs.select(
        F.col(id_col).alias("id"),
        text_key(F.col(text_col)).alias("text_key"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        liking.alias("liking"),
    )
    sized = materialise(sized, "document-sizes")

    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked_size")
    )
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumn("weight", F.element_at(cycle, (F.pmod(F.col("rank") - 1, len(weights)) + 1).cast("int")))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    shares = share_out(weighted.withColumn("total", total), F.col("total"), most_copies)
    shares = materialise(shares.select("source", "source_size", "liked_size", "target"), "source-targets")

    expected = F.least(
        F.lit(float(most_copies)),
        F.coalesce(F.col("target") * F.col("liking") / F.nullif(F.col("liked_size"), F.lit(0.0)), F.lit(0.0)),
    )
    # Uniform in (0, 1), never at its ends.
    uniform = (F.shiftrightunsigned(F.xxhash64("id", "text_key", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    chance = F.col("expected") - F.floor("expected")
    # With q the odds of u over the odds of the chance, q / (1 + q): the same order, between 0 and 1.
    against = F.col("u") * (1 - F.col("chance"))
    order = against / (against + F.col("chance") * (1 - F.col("u")))
    drawn = (
        sized.join(shares.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("expected", expected)
        .withColumn("u", uniform)
        .withColumn("certain", F.floor("expected"))
        .withColumn("chance", chance)
        # Documents owed whole copies only come last, and only if the others don't meet the target.
        .withColumn("order", F.when(F.col("chance") > 0, order).otherwise(1 + F.col("u")))
        .withColumn("slice", F.floor(F.col("order") * SLICES))
        .withColumn("open", (F.col("size") > 0) & (F.col("certain") < most_copies))
        .select("id", "text_key", "source", "size", "source_size", "target", "certain", "order", "slice", "open")
    )
    drawn = materialise(drawn, "draws")

    slices = drawn.groupBy("source", "slice").agg(
        F.first("target").alias("target"),
        F.sum(F.col("certain") * F.col("size")).alias("certain_size"),
        F.sum(F.when(F.col("open"), F.col("size")).otherwise(0)).alias("open_size"),
    )
    by_slice = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = slices.withColumn("wanted", F.col("target") - F.sum("certain_size").over(Window.partitionBy("source")))
    running = running.withColumn("reached", F.sum("open_size").over(by_slice))
    cuts = running.where(F.col("reached") >= F.col("wanted")).groupBy("source").agg(
        F.min_by(F.struct("slice", (F.col("wanted") - F.col("reached") + F.col("open_size")).alias("left")), "slice").alias("cut")
    )
    cuts = materialise(cuts.select(F.col("source").alias("s"), "cut.slice", "cut.left").withColumnRenamed("slice", "cut"), "cuts")
    placed = drawn.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")

    # In the slice of the cut, a document is taken if the target is nearer with it than without.
    in_order = Window.partitionBy("source").orderBy("order", "id", "text_key")
    so_far = F.sum("size").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    last = placed.where(F.col("open") & (F.col("slice") == F.col("cut"))).withColumn(
        "extra", (so_far - F.col("size") / 2 <= F.col("left")).cast("long")
    )
    others = placed.where(~F.col("open") | F.col("cut").isNull() | (F.col("slice") != F.col("cut"))).withColumn(
        "extra", (F.col("open") & (F.col("cut").isNull() | (F.col("slice") < F.col("cut")))).cast("long")
    )
    copies = F.when(F.col("size") > 0, F.col("certain") + F.col("extra")).otherwise(0)
    return last.unionByName(others).select(
        F.col("id").alias(id_col),
        "text_key",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as ``mix`` takes it."""
    key = F.struct(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"))
    taken = mix.where("copies > 0").select(
        F.struct(F.col(id_col).alias("id"), "text_key").alias("__key"), F.col("copies").alias("__copies")
    )
    joined = docs.withColumn("__key", key).join(taken.distinct(), "__key")
    repeated = joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mix = sample_mix(table(prepare(spark), sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
