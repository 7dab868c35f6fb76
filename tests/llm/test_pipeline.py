"""The corpus pipeline, stage by stage, on a small corpus made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from quoteflow.llm.common import prepare

RNG = random.Random(21)
WORDS = ["".join(RNG.choices("abcdefghilmnoprstu", k=RNG.randint(3, 9))) for _ in range(700)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


CLEAN = [prose(60 + i % 50) for i in range(90)]
ITEM = prose(14)
BAD = "blithering"  # stands for an insult
DOCS = [
    *[(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(CLEAN)],
    *[(200 + i, f"{t} {BAD} {prose(20)}", "en", "s0", 9) for i, t in enumerate(prose(40) for _ in range(30))],
    (300, CLEAN[7], "en", "s1", 9),
    (301, CLEAN[8] + " more", "en", "s1", 9),
    (302, f"{prose(50)} {ITEM} {prose(30)}", "en", "s2", 9),
    (303, None, None, None, None),
    (304, "", "en", "s1", 0),
    (305, prose(70), None, None, None),
    (305, None, "en", "s1", None),
]
DOCS += [DOCS[3], DOCS[3]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    prepare(spark)
    out = str(tmp_path_factory.mktemp("corpus"))
    labels = [(d[0], 1, int(200 <= d[0] < 230)) for d in DOCS if d[0] < 230][:-2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([("a", ITEM), (None, None), ("b", "")], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_each_stage_does_its_work(spark, folder):
    docs = spark.createDataFrame(DOCS, COLUMNS).repartition(3)
    stages, kept, columns = dict(corpus_pipeline.STAGES), {}, docs.dtypes
    for name, stage in list(stages.items())[:-1]:
        path = f"{folder}/after-{name}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.dtypes == columns
        kept[name] = sorted(r.doc_id for r in docs.collect())
    clean = set(range(90)) - {7, 8}
    assert not set(kept["toxicity"]) & set(range(200, 230)) and clean | {7, 8, 300, 301, 302, 303, 304, 305} <= set(kept["toxicity"])
    after = kept["near_duplicates"]
    assert clean | {7, 8, 302} <= set(after) and 300 not in after and after.count(3) == 1
    assert 302 not in kept["decontamination"] and clean <= set(kept["decontamination"])
    tokens = stages["tokens"](spark, docs, folder)
    assert tokens.count() == docs.count() and tokens.where("n_tokens < 1").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_an_empty_corpus_stays_empty(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
