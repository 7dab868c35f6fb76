"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix, and write token ids.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage
before it kept and ``sf_dir`` the folder of input tables. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.common import prepare, table
from quoteflow.llm.decontaminate import drop_contaminated
from quoteflow.llm.mixing import repeat_documents, sample_mix
from quoteflow.llm.simhash import drop_near_duplicates
from quoteflow.llm.tokens import token_summary
from quoteflow.llm.toxicity import TOXIC, toxicity_score, train_on_labels
from quoteflow.session import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't call toxic."""
    model = train_on_labels(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare(spark)
    return drop_near_duplicates(docs, shingle=4, distance=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their weights."""
    prepare(spark)
    return repeat_documents(docs, sample_mix(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mixed corpus; returns where each document lies in them."""
    prepare(spark)
    return token_summary(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 2, by_word=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each one's result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
