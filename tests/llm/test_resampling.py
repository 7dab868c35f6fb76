"""Importance resampling against a plain computation over the same texts, all made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from quoteflow.llm import resampling
from quoteflow.llm.common import prepare

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RNG = random.Random(3)
NAMES = ["".join(RNG.choices("abcdeé漢", k=RNG.randint(1, 5))) for _ in range(300)]
TEXTS = [" ".join(RNG.choices(NAMES, k=RNG.randint(15, 90))) for _ in range(60)]
ROWS = [
    *[(i, t, i) for i, t in enumerate(TEXTS)],
    (100, None, None),
    (101, "", 1),
    (102, "İ Ünï-CODE\x00½x_y\n" * 9, 2),
    (103, " \t.", 2),
    (104, TEXTS[4], 3),
    (104, TEXTS[4], 3),
    (None, TEXTS[5], 3),
]
TARGET = [("a", " ".join(NAMES[:40])), ("a", "x y"), (None, None), ("b", "")]


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def runs(text: str | None, longest: int) -> list[int]:
    words = WORD.findall(lower(text))
    found = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return [zlib.crc32(f.encode()) % 500 for f in found]


def expected(rows, target, longest: int) -> list[tuple]:
    s = Counter(b for r in rows for b in runs(r[1], longest))
    t = Counter(b for r in target for b in runs(r[1], longest))
    gain = {
        b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
        for b in range(500)
    }
    out = []
    for i, text, _ in rows:
        found = runs(text, longest)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((i, len(WORD.findall(lower(text))), len(found), weight, weight + noise))
    ranked = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = ranked[: len(ranked) * 25 // 100]
    ranks: dict = {}
    for place, row in enumerate(drawn, 1):
        ranks.setdefault(row, []).append(place)
    return [(*row, ranks[row].pop(0) if ranks.get(row) else None) for row in out]


def resampled(spark, rows, target, longest: int) -> list[tuple]:
    prepare(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long").repartition(3)
    items = spark.createDataFrame(target, "id string, text string")
    out = resampling.resample_towards(docs, items, longest=longest, buckets=500, percent=25)
    return [(r.doc_id, r.n_words, r.n_features, r.weight, r.score, r.rank) for r in out.collect()]


def test_draws_equal_a_plain_computation(spark):
    for longest in (1, 3):
        want = expected(ROWS, TARGET, longest)
        assert sum(r[5] is not None for r in want) > 10
        assert sorted(resampled(spark, ROWS, TARGET, longest), key=str) == sorted(want, key=str)


def test_empty_sides(spark):
    assert resampled(spark, [], TARGET, 1) == []
    assert sorted(resampled(spark, ROWS, [], 1), key=str) == sorted(expected(ROWS, [], 1), key=str)


def test_long_texts_are_cut_between_words(monkeypatch):
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    splitter = Split(Regex(resampling.WORD_PATTERN), "removed", invert=True)
    whole = resampling._buckets_of(TEXTS[0] + "é" * 50, splitter, 3, 500)
    monkeypatch.setattr(resampling, "PART", 7)
    parts = resampling._buckets_of(TEXTS[0] + "é" * 50, splitter, 3, 500)
    assert whole[0] == parts[0] and sorted(whole[1]) == sorted(parts[1])
