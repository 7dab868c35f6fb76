"""MinHash groups against a comparison of all pairs. The texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quoteflow.llm import minhash
from quoteflow.llm.common import prepare

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefghiéj漢", k=RNG.randint(1, 7))) for _ in range(900)]


def edited(text: str, edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


BASES = [" ".join(RNG.choices(WORDS, k=n)) for n in (4, 12, 40, 90, 160, 400)]
ROWS = [
    *[(i, t) for i, t in enumerate(BASES)],
    # Dense groups of near copies whose similarities lie around the limit.
    *[(100 + i, edited(BASES[4], 7, i)) for i in range(70)],
    *[(200 + i, edited(BASES[3], 1 + i % 9, i)) for i in range(50)],
    *[(300 + i, BASES[5]) for i in range(20)],
    (400, BASES[2].upper()),
    (401, "\t" + BASES[2].replace(" ", "\n ") + " "),
    (402, "one"),
    (403, "ONE "),
    (404, "one one"),
    (405, "one one one"),
    (406, None),
    (407, ""),
    (408, " \n"),
    (409, " "),
    (None, BASES[1]),
    (410, BASES[3] + " " + BASES[4]),
    (411, BASES[5]),
    (411, BASES[5]),
]


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def all_pairs(rows) -> list[tuple]:
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group]
    return [(r[0], len(s), i) for r, s, i in zip(rows, sets, ids)]


@pytest.mark.parametrize("part_texts", [9, minhash.PART_TEXTS])
def test_groups_equal_all_pairs(spark, monkeypatch, part_texts):
    monkeypatch.setattr(minhash, "PART_TEXTS", part_texts)
    prepare(spark)
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, node string").repartition(3)
    out = [(r.doc_id, r.n_shingles, r.component_id) for r in minhash.similar_groups(docs).collect()]
    assert sorted(out, key=str) == sorted(all_pairs(ROWS), key=str)


def test_no_documents_and_no_words(spark):
    prepare(spark)
    assert minhash.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    blank = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert [(r.doc_id, r.component_id) for r in minhash.similar_groups(blank).orderBy("doc_id").collect()] == [(1, 1), (2, 2)]


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 63, 3000).astype(np.uint64))
    a, b = values[:2000], values[1000:]
    same = []
    for some, other in ((a, b), (a[:300], a[:240])):
        firsts = np.array([0, len(some), len(some) + len(other)])
        signed = minhash.signatures(firsts, np.concatenate([some, other]), 2000)
        same.append((signed[0] == signed[1]).mean())
    assert abs(same[0] - 1000 / 3000) < 0.05 and abs(same[1] - 0.8) < 0.05
