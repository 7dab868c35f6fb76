"""Daily data quality and score calibration against plain loops. All rows are made up for the test."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from quoteflow.operators.audit import symbol_date_quality
from quoteflow.plans.modelling import LABEL, calibration

DAY_US = 86_400_000_000


def test_quality_of_each_symbol_and_date(spark):
    first = datetime.date(2030, 1, 1)
    start = int(datetime.datetime(2030, 1, 1, tzinfo=datetime.timezone.utc).timestamp()) * 1_000_000
    stats = [
        ("AAAAUSDQ_20300101_00.ndjson", 1, 2, 3, 4, 5),
        ("AAAAUSDQ_20300101_13.ndjson", 10, 20, 30, 40, 50),
        ("AAAAUSDQ_20300102_00.ndjson", 0, 0, 1, 0, 0),
        ("BBBBUSDQ_20300101_00.ndjson", 7, 0, 0, 0, 0),
        ("notes.ndjson", 99, 99, 99, 99, 99),
    ]
    # The second day of BBBBUSDQ has book rows but no file of its own.
    book = [("AAAAUSDQ", first, i % 4 > 0) for i in range(8640)] + [("BBBBUSDQ", first + datetime.timedelta(1), True)]
    holes = [("AAAAUSDQ", start), ("AAAAUSDQ", start + DAY_US - 1), ("AAAAUSDQ", start + DAY_US)]
    out = symbol_date_quality(
        spark.createDataFrame(stats, "file_name string, malformed_lines int, invalid_events int, gaps int, out_of_order int, gap_markers int"),
        spark.createDataFrame(book, "symbol string, date date, is_clean boolean"),
        spark.createDataFrame(holes, "symbol string, start_us bigint"),
    )
    assert sorted(tuple(r[:1]) + (r.date.day,) + tuple(r[2:]) for r in out.collect()) == [
        ("AAAAUSDQ", 1, 8640, 6480, 1.0, 2, 11, 22, 77, 55),
        ("AAAAUSDQ", 2, 0, 0, 0.0, 1, 0, 0, 1, 0),
        ("BBBBUSDQ", 1, 0, 0, 0.0, 0, 7, 0, 0, 0),
        ("BBBBUSDQ", 2, 1, 1, pytest.approx(1 / 8640), 0, 0, 0, 0, 0),
    ]


def test_calibration_by_score_decile(spark):
    rng = random.Random(3)
    rows = [(s, round(rng.random(), 2), rng.choice([0, 1, 1, None])) for s, n in (("A", 500), ("B", 37), ("C", 1)) for _ in range(n)]
    rows.append(("C", 0.5, 1))
    want = {}
    for symbol in "ABC":
        known = [(p, y) for s, p, y in rows if s == symbol and y is not None]
        cuts = np.percentile([p for p, _ in known], range(10, 100, 10))
        for p, y in known:
            want.setdefault((symbol, 1 + int((cuts < p).sum())), []).append((p, y))
    out = calibration(spark.createDataFrame(rows, f"symbol string, prob_up double, {LABEL} int")).collect()
    assert len(out) == len(want)
    for r in out:
        group = want[r.symbol, r.decile]
        assert r.rows == len(group)
        assert (r.mean_prob, r.up_rate) == pytest.approx(tuple(np.mean(group, axis=0)))
