"""Exact percentiles and ranks against NumPy, with ties, signs and missing values."""

from __future__ import annotations

import random

import numpy as np

from quoteflow.operators.ranks import exact_percentiles, smaller_share

PROBS = (0.0, 0.1, 0.25, 0.5, 0.9, 0.99, 1.0)


def values():
    rng = random.Random(5)
    spread = [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(700)]
    return {
        "spread": spread + [0.0, -0.0, None, None],
        "ties": [float(rng.randint(-3, 3)) for _ in range(500)] + [None],
        "close": [1000 + i / 1e6 for i in range(301)],
        "one": [-2.5],
        "none": [None],
    }


def test_percentiles_equal_numpy(spark):
    groups = values()
    rows = [(k, len(k), v) for k, g in groups.items() for v in g]
    frame = spark.createDataFrame(rows, "name string, size int, value double").repartition(5)
    got = {(r.name, r.size): r.q for r in exact_percentiles(frame, ["name", "size"], "value", PROBS).collect()}
    known = {(k, len(k)): [v for v in g if v is not None] for k, g in groups.items()}
    assert got.keys() == {k for k, g in known.items() if g}
    for key, q in got.items():
        np.testing.assert_allclose(q, np.percentile(known[key], [100 * p for p in PROBS]), rtol=1e-12)
    assert exact_percentiles(frame.where("false"), ["name"], "value", PROBS).count() == 0


def test_not_a_number_and_infinity_rank_last(spark):
    inf, nan = float("inf"), float("nan")
    frame = spark.createDataFrame([("a", v) for v in (nan, 1.0, inf, -inf, -7.0, nan, 1.0)], "name string, value double")
    ranked = [(str(r.value), r.smaller, r.total) for r in smaller_share(frame, ["name"], "value").collect()]
    assert sorted(ranked, key=lambda r: r[1]) == [("-inf", 0, 7), ("-7.0", 1, 7), ("1.0", 2, 7), ("inf", 4, 7), ("nan", 5, 7)]
