"""Boosted trees: several folds are fitted at a time, each on its own rows."""

from __future__ import annotations

import random
import threading

from pyspark.ml.classification import GBTClassifier

from quoteflow.operators.features import MODEL_FEATURES
from quoteflow.plans import modelling


def test_folds_are_fitted_together_each_on_its_own_rows(spark, monkeypatch):
    rng = random.Random(3)
    rows = []
    for fold, telling in enumerate([2, 5]):
        for i in range(240):
            z = [float(rng.randint(-3, 3)) for _ in MODEL_FEATURES]
            rows.append(("AAA", fold, "test" if i % 4 == 0 else "train", i, i, int(z[telling] > 0), *z))
    names = ", ".join(f"z{i} double" for i in range(len(MODEL_FEATURES)))
    table = spark.createDataFrame(
        rows, f"symbol string, fold int, role string, timestamp_exchange_us long, last_update_id long, label int, {names}"
    )
    both, fit = threading.Barrier(2, timeout=60), GBTClassifier.fit

    def fit_when_both_are_here(model, data):
        both.wait()
        return fit(model, data)

    monkeypatch.setattr(GBTClassifier, "fit", fit_when_both_are_here)
    monkeypatch.setitem(modelling.GBT_PARAMS, "maxIter", 2)
    scored, importances = modelling.fit_boosted(table)
    best = {fold: max((r for r in importances if r[1] == fold), key=lambda r: r[3])[2] for fold in (0, 1)}
    assert best == {0: MODEL_FEATURES[2], 1: MODEL_FEATURES[5]}
    for part in scored:
        found = part.collect()
        assert len(found) == 60 and all((r.prob_up > 0.5) == (r.y == 1) for r in found)
