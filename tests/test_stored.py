"""Jobs on stored features and saved models against plain walks. The rows are made up for the test."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from quoteflow.operators.features import MODEL_FEATURES
from quoteflow.operators.selection import take_in_turn
from quoteflow.plans import stored
from quoteflow.plans.modelling import models_path

from conftest import data_dir

DAY = 86_400_000_000
FEATURES = (
    "symbol string, date date, timestamp_exchange_us bigint, timestamp_local_us bigint, last_update_id bigint, "
    "is_clean boolean, session_id bigint, best_bid double, best_ask double, label_10rows tinyint, "
    + ", ".join(f"{f} double" for f in MODEL_FEATURES)
)
MODELS = (
    "model_id bigint, name string, symbol string, version bigint, features array<string>, means array<double>, "
    "scales array<double>, coefficients array<double>, intercept double, validation_auc double"
)


def feature_rows(symbols=("AAAAUSDQ", "BBBBUSDQ"), days=6, per_day=60):
    rng, rows = random.Random(4), []
    for symbol in symbols:
        session = 0
        for day in range(days):
            date = datetime.date(1970, 1, 1) + datetime.timedelta(days=day)
            for i in range(per_day):
                session += rng.random() < 0.06
                at = day * DAY + i * 1000 // 3 * 1000
                x = [rng.gauss(0, 1) for _ in MODEL_FEATURES]
                label = None if rng.random() < 0.05 else int(x[1] + rng.gauss(0, 1) > 0)
                bid = 10 + rng.random()
                quote = [bid, bid + 0.01 if rng.random() > 0.04 else None]
                x[3] = rng.choice([x[3], x[3], x[3], x[3], x[3], x[3], x[3], None, math.nan]) if rng.random() < 0.3 else x[3]
                rows.append((symbol, date, at, at + 7, day * 1000 + i, rng.random() > 0.03, session, *quote, label, *x))
    return rows


SAVED = [
    (1, "logistic_baseline", "AAAAUSDQ", 0, MODEL_FEATURES[1:3], [0.1, 0.0], [1.0, 2.0], [2.0, -0.5], 0.2, 0.6),
    (2, "logistic_baseline", "AAAAUSDQ", 2 * DAY, [MODEL_FEATURES[3], MODEL_FEATURES[1]], [0.0, 0.2], [1.5, 1.0], [0.1, 3.0], 0.1, None),
    (3, "logistic_baseline", "AAAAUSDQ", 2 * DAY, [MODEL_FEATURES[3], MODEL_FEATURES[1]], [0.0, 0.1], [1.5, 1.0], [0.3, 2.5], 0.3, 0.7),
    (9, "logistic_trial", "AAAAUSDQ", 9 * DAY, MODEL_FEATURES[:1], [0.0], [1.0], [1.0], 0.0, 0.9),
]


def prob(row, model):
    total = model[8]
    for name, mean, scale, c in zip(*model[4:8]):
        x = row[10 + MODEL_FEATURES.index(name)]
        if x is None or math.isnan(x):
            return None
        total += c * (x - mean) / scale
    return 1 / (1 + math.exp(-total))


@pytest.fixture(scope="module")
def tables(spark):
    rows = feature_rows()
    return rows, spark.createDataFrame(rows, FEATURES).repartition(5).cache(), spark.createDataFrame(SAVED, MODELS)


@pytest.mark.parametrize("chunk_rows, hold", [(10, 10), (13, 4), (1000, 7)])
def test_signals_are_taken_as_in_a_plain_walk(spark, chunk_rows, hold):
    rng = random.Random(hold)
    signals = [(g, p, rng.random() < 0.7) for g in "ab" for p in range(300) if (p // 40) % 2 == 0 or rng.random() < 0.2]
    want = []
    for g in "ab":
        until = 0
        for _, p, usable in (s for s in signals if s[0] == g):
            free = p >= until
            want.append((g, p, usable and free, free))
            if usable and free:
                until = p + hold
    frame = spark.createDataFrame(signals, "g string, p bigint, ok boolean").repartition(4)
    out = take_in_turn(frame, ["g"], "p", hold, "ok", chunk_rows)
    assert sorted((r.g, r.p, r.taken, r.free) for r in out.collect()) == want


def test_replay_equals_a_plain_walk(tables):
    rows, features, models = tables
    scored = sorted((r[2], r[4], r[6], r[7], r[8], prob(r, SAVED[2])) for r in rows if r[0] == "AAAAUSDQ" and r[5] and r[8])
    scored = [r for r in scored if r[5] is not None]
    i, nets, skips = 0, [], 0
    while i < len(scored) - 10:
        if scored[i][5] >= 0.55:
            if scored[i + 10][2] == scored[i][2]:
                ask, bid = scored[i][4], scored[i + 10][3]
                nets.append(bid - ask - (ask + bid) * 0.001)
                i += 10
                continue
            skips += 1
        i += 1
    _, trades, summary = stored.replay(features, models)
    (got,) = summary.collect()
    assert (got.symbol, got.model_id, got.rows_scored, got.trades, got.boundary_skips) == ("AAAAUSDQ", 3, len(scored), len(nets), skips)
    assert got.trades > 5 and skips > 5 and trades.count() == len(nets)
    assert got.total_net == pytest.approx(sum(nets)) and got.mean_net == pytest.approx(sum(nets) / len(nets))
    assert got.win_rate == pytest.approx(sum(n > 0 for n in nets) / len(nets))


def test_rules_are_compared_as_in_a_plain_walk(tables):
    rows, features, models = tables
    scored = sorted((r[2], r[4], r[6], r[7], r[8], prob(r, SAVED[2])) for r in rows if r[0] == "AAAAUSDQ" and r[5] and r[8])
    scored = [r for r in scored if r[5] is not None]
    nets = {}
    for threshold, hold in itertools.product((0.5, 0.55, 0.6, 0.65, 1.5), (5, 10, 50)):
        i, nets[threshold, hold] = 0, []
        while i < len(scored) - hold:
            if scored[i][5] >= threshold and scored[i + hold][2] == scored[i][2]:
                ask, bid = scored[i][4], scored[i + hold][3]
                nets[threshold, hold].append(bid - ask - (ask + bid) * 0.001)
                i += hold
            else:
                i += 1
    sharpes = {k: statistics.mean(n) / statistics.stdev(n) for k, n in nets.items() if len(n) > 1}
    normal, tries = statistics.NormalDist(), len(sharpes)
    best = 0.4227843351 * normal.inv_cdf(1 - 1 / tries) + 0.5772156649 * normal.inv_cdf(1 - 1 / (tries * math.e))
    luck = statistics.stdev(sharpes.values()) * best
    out = stored.compare_rules(features, models, (0.5, 0.55, 0.6, 0.65, 1.5)).collect()
    assert len(out) == len(nets) and 5 < tries < len(nets)
    for r in out:
        net = nets[r.threshold, r.hold_rows]
        assert r.trades == len(net) and r.total_net == pytest.approx(sum(net)) and r.luck_sharpe == pytest.approx(luck)
        sharpe = sharpes.get((r.threshold, r.hold_rows))
        if sharpe is None:
            assert r.sharpe is r.deflated_z is r.deflated_sharpe is None
            continue
        m, s = statistics.mean(net), statistics.pstdev(net)
        skew, kurt = (statistics.mean(((x - m) / s) ** k for x in net) for k in (3, 4))
        z = (sharpe - luck) * math.sqrt(len(net) - 1) / math.sqrt(1 - skew * sharpe + (kurt - 1) / 4 * sharpe**2)
        assert (r.sharpe, r.deflated_z) == pytest.approx((sharpe, z))
        assert r.deflated_sharpe == pytest.approx(normal.cdf(z), abs=1e-6)


def test_accuracy_of_the_model_in_force(spark, tables):
    rows, features, models = tables
    want = {}
    for r in rows:
        model = SAVED[0] if r[3] < 2 * DAY else SAVED[2]
        p = prob(r, model)
        if r[0] == "AAAAUSDQ" and r[5] and r[9] is not None and p is not None:
            want.setdefault((r[1], model[0]), []).append((p, r[9]))
    got = {(r.date, r.model_id): r for r in stored.live_accuracy(features, models).collect()}
    assert got.keys() == want.keys() and len(got) == 6
    for key, pairs in want.items():
        up, down = [p for p, y in pairs if y], [p for p, y in pairs if not y]
        auc = sum((p > q) + (p == q) / 2 for p in up for q in down) / len(up) / len(down)
        assert got[key].rows == len(pairs) and got[key].auc == pytest.approx(auc)
        assert got[key].accuracy == pytest.approx(sum((p >= 0.5) == bool(y) for p, y in pairs) / len(pairs))
        assert got[key].auc_gap == pytest.approx(auc - (0.6 if key[1] == 1 else 0.7))
    later = models.union(spark.createDataFrame([(11, *SAVED[0][1:3], 4 * DAY, *SAVED[0][4:])], MODELS))
    before = {k: r for k, r in got.items() if k[0] < datetime.date(1970, 1, 5)}
    again = {(r.date, r.model_id): r for r in stored.live_accuracy(features, later).collect()}
    assert all(again[k] == r for k, r in before.items())


def test_training_adds_a_version_each_time(spark):
    folder = data_dir("sf0.001")
    first = stored.train_from_stored_features(spark, folder)
    saved = spark.read.parquet(models_path(spark))
    count = saved.count()
    best = first.where("is_best").collect()
    assert best and len({r.symbol for r in best}) == len(best) == count
    assert all(r.auc == max(x.auc for x in first.where(F.col("symbol") == r.symbol).collect()) for r in best)
    rows = spark.read.parquet(os.path.join(folder, "stored_features.parquet"))
    assert first.join(rows.withColumnRenamed("date", "test_date"), ["symbol", "test_date"], "left_anti").count() == 0
    stored.train_from_stored_features(spark, folder)
    saved = spark.read.parquet(models_path(spark))
    assert saved.count() == 2 * count and saved.select("name", "version").distinct().count() == 2 * count
