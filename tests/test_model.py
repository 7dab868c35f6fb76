"""Folds, the class-balanced logistic fit and AUC against direct computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteflow.operators import model as M
from quoteflow.operators.features import MODEL_FEATURES

K = len(MODEL_FEATURES)


def test_folds_skip_missing_days_and_overlap_across_segments(spark):
    """Two overlapping segments over ten September days, with none recorded on the 6th and 7th."""
    present = [1, 2, 3, 4, 5, 8, 9, 10, 11, 12]
    stamps = pd.DatetimeIndex([f"2027-09-{d:02d} {h}:00" for d in present for h in ("06", "18")], tz="UTC")
    feats = spark.createDataFrame(
        [("TESTUSDQ", t.date(), t.value // 1000) for t in stamps],
        "symbol string, date date, timestamp_exchange_us bigint",
    )
    bounds = {
        "long": ("2027-09-01", "2027-09-11"),
        "late": ("2027-09-08 07:00", "2027-09-12 23:00"),
        "brief": ("2027-09-10 12:00", "2027-09-11 05:00"),
    }
    segs = spark.createDataFrame(
        [(name, *(pd.Timestamp(t, tz="UTC").value // 1000 for t in ends)) for name, ends in bounds.items()],
        M.SEGMENT_SCHEMA,
    )
    dates = M.segment_dates(feats, segs)
    days = {name: sorted(r.date.day for r in dates.where(F.col("segment") == name).collect()) for name in bounds}
    # A day belongs to a segment if any part of it does.
    assert days == {"long": present[:8], "late": [8, 9, 10, 11, 12], "brief": [10, 11]}

    folds = {}
    for r in M.walk_forward_folds(dates, segs).collect():
        folds.setdefault((r.fold, r.segment), {}).setdefault(r.role, set()).add(r.date.day)
    assert folds == {
        (0, "long"): {"train": {1, 2, 3}, "embargo": {4}, "test": {5}},
        (1, "long"): {"train": {1, 2, 3, 4}, "embargo": {5}, "test": {8}},
        (2, "long"): {"train": {1, 2, 3, 4, 5}, "embargo": {8}, "test": {9}},
        (3, "long"): {"train": {1, 2, 3, 4, 5, 8}, "embargo": {9}, "test": {10}},
        (4, "late"): {"train": {8, 9, 10}, "embargo": {11}, "test": {12}},
    }


def _newton(X, y, C=1.0):
    n = len(y)
    wt = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    A = np.hstack([np.ones((n, 1)), X])
    w = np.zeros(A.shape[1])
    pen = np.eye(A.shape[1])
    pen[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-A @ w))
        g = pen @ w + C * A.T @ (wt * (p - y))
        H = pen + C * (A * (wt * p * (1 - p))[:, None]).T @ A
        step = np.linalg.solve(H, g)
        w = w - step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_fit_matches_newton_solve(spark):
    rng = np.random.default_rng(5)
    frames, want = [], {}
    for fold, n in ((0, 300), (1, 180)):
        X = rng.normal(size=(n, K))
        beta = rng.normal(size=K)
        y = (X @ beta + rng.normal(scale=2.0, size=n) > 0.8).astype(float)
        want[("TESTUSDQ", fold)] = _newton(X, y)
        for i in range(n):
            frames.append(("TESTUSDQ", fold, *[float(v) for v in X[i]], int(y[i])))
    schema = "symbol string, fold int, " + ", ".join(f"z{i} double" for i in range(K)) + ", label int"
    train = spark.createDataFrame(frames, schema)
    got = M.fit_logistic(train)
    for key, w in want.items():
        assert np.allclose(got[key], w, rtol=1e-6, atol=1e-8)


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(9)
    scores = np.round(rng.random(200), 2)  # rounding makes ties
    labels = (rng.random(200) < scores).astype(int)
    pos, neg = scores[labels == 1], scores[labels == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    df = spark.createDataFrame([("S", 0, float(s), int(y)) for s, y in zip(scores, labels)],
                               "symbol string, fold int, prob_up double, label int")
    got = M.auc_by_group(df, ["symbol", "fold"]).first().auc
    assert got == pytest.approx(want, abs=1e-12)
    one_class = df.where(F.col("label") == 1)
    assert np.isnan(M.auc_by_group(one_class, ["symbol", "fold"]).first().auc)


def test_cv_summary_ranks_nan_last(spark):
    res = spark.createDataFrame(
        [("S", 0, float("nan")), ("S", 1, 0.6), ("S", 2, 0.6), ("S", 3, 0.5)],
        "symbol string, fold int, auc double",
    )
    r = M.cv_summary(res).first()
    assert r.folds == 4 and r.best_fold == 1
    assert r.mean_auc == pytest.approx(17 / 30)
    assert r.min_auc == 0.5 and r.max_auc == 0.6
