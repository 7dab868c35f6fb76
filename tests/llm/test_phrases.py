"""Set phrases against a plain count of every word sequence. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quoteflow.llm import phrases
from quoteflow.llm.common import prepare

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abéc漢", k=RNG.randint(1, 3))) for _ in range(60)] + ["x\x01y", "½"]
SET = ["new old town", "By the By", "a a a a a a", "Once upon a time there"]


def text(seed: int) -> str:
    rng = random.Random(seed)
    parts = [rng.choice(SET) if rng.random() < 0.2 else rng.choice(WORDS) for _ in range(rng.randint(0, 80))]
    return "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", "\n", ".", " ! "]) for p in parts)


ROWS = [
    *[(text(i), ["en", "fr", None, "und"][i % 4]) for i in range(120)],
    (None, "en"),
    ("", "de"),
    (" .. ", None),
    (text(1), "fr"),
    (text(1), "fr"),
]


def expected(rows, longest: int, least: int, share: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for body, lang in rows:
        lowered = (body or "").encode().lower().decode()
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        outer = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    outer[p[i : i + n]] = max(outer[p[i : i + n]], a)
        found = []
        for p, a in often.items():
            if p in outer and 100 * outer[p] >= share * a:
                continue
            cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest, least, share, top", [(5, 10, 100, 2000), (4, 4, 60, 25), (2, 3, 100, 2000)])
def test_phrases_equal_a_plain_count(spark, longest, least, share, top):
    prepare(spark)
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "text string, lang string, words long").repartition(4)
    out = phrases.set_phrases(docs, longest=longest, least=least, share=share, top=top)
    want = expected(ROWS, longest, least, share, top)
    assert len(want) > 20
    assert sorted(tuple(r) for r in out.collect()) == want


def test_no_documents(spark):
    assert phrases.set_phrases(prepare(spark).createDataFrame([], "text string, lang string")).count() == 0


def test_long_texts_are_cut_at_breaks(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(phrases, "BLOCK", 40)
    body = "one two, three four five six. seven " * 9
    parts = phrases._cut_long(pa.array([body, ""])).to_pylist()
    assert "".join(parts) == body and len(parts) > 5 and all(p[-1] in ",. " for p in parts[:-1])


@pytest.mark.parametrize("n, width", [(2, 1), (2, 17), (5, 12), (5, 15), (5, 32), (3, 31)])
def test_packed_phrases_can_be_undone(n, width):
    ids = np.random.default_rng(n).integers(0, 1 << width, 4000)
    code = phrases.PhraseCode(n, width, 5)
    at = np.arange(len(ids) - n)
    limbs = code.pack(ids, at)
    assert (code.unpack(limbs) == np.stack([ids[at + k] for k in range(n)], axis=1)).all()


def test_a_blocks_words_stay_in_proportion_to_the_text(spark, monkeypatch):
    """Looking words up gives a row for each, not more as the vocabulary grows."""
    written = {}
    store = phrases.materialise
    monkeypatch.setattr(phrases, "materialise", lambda df, name: written.update({name: df}) or store(df, name))
    # Made-up text; only two of its words are frequent.
    docs = spark.createDataFrame([("red fox", "en")] * 3 + [("lone owl", "en")], "text string, lang string")
    found = phrases.set_phrases(docs, least=3).collect()
    assert [(r.phrase, r.a, r.n) for r in found] == [("red fox", 3, 8)]
    assert "LeftOuter" in written["numbered-words"]._jdf.queryExecution().optimizedPlan().toString()
