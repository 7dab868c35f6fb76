"""Profiles, audit and session features against plain NumPy on a small made-up book."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from quoteflow.operators import audit as A
from quoteflow.operators import features as FE
from quoteflow.operators import profile as P

NAN, DEPTH, MINUTE = float("nan"), 6, 60_000_000
SCHEMA = (
    "symbol string, date date, timestamp_exchange_us bigint, timestamp_local_us bigint, last_update_id bigint, is_clean boolean, "
    "bid_prices array<double>, bid_quantities array<double>, ask_prices array<double>, ask_quantities array<double>"
)


def make_book():
    rng, rows = random.Random(12), []
    for symbol in "AB":
        at, mid = 10 * 3_600_000_000, 20.0
        for i in range(240):
            at += rng.choice([100_000, 300_000, 2_000_000, 9_000_000 if i % 40 == 0 else 500_000])
            mid = round(mid + rng.choice([-0.01, 0, 0, 0.01]), 2)
            sides = []
            for way in (-1, 1):
                n = rng.choice([0, 1, 3, 6]) if rng.random() < 0.2 else 6
                prices = [round(mid + way * 0.01 * (k + 1 + rng.random() // 0.7), 2) for k in range(n)]
                sides += [prices + [NAN] * (DEPTH - n), [float(rng.randint(1, 9)) for _ in prices] + [NAN] * (DEPTH - n)]
            date = datetime.date(1970, 1, 1 + i // 120)
            rows.append((symbol, date, at, at + rng.randint(100, 900), i, rng.random() > 0.1, *sides))
    return rows


ROWS = make_book()
TRADES = [(r[0], r[2] + 7, float(i % 13)) for i, r in enumerate(ROWS) if i % 3]


@pytest.fixture(scope="module")
def book(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def trades(spark):
    return spark.createDataFrame(TRADES, "symbol string, timestamp_exchange_us bigint, quantity double")


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def same(frame, keys, want):
    """Rows of ``frame`` by key equal ``want``, in column order."""
    rows = frame.collect()
    assert len(rows) == len(want)
    for r in rows:
        values = [v for c, v in r.asDict().items() if c not in keys]
        assert values == pytest.approx(want[tuple(r[k] for k in keys)], nan_ok=True), r


def test_spreads_and_delays(book):
    clean = grouped([r for r in ROWS if r[6][0] == r[6][0] and r[8][0] == r[8][0] and r[5]], lambda r: (r[0],))
    want = {}
    for key, rows in clean.items():
        spread, mid = np.array([r[8][0] - r[6][0] for r in rows]), np.mean([(r[8][0] + r[6][0]) / 2 for r in rows])
        want[key] = [len(rows), mid, *(np.array([spread.mean(), *np.percentile(spread, [50, 95, 99])]) / mid * 10000)]
    same(P.spread_distribution(book), ["symbol"], want)
    delays = {k: np.array([r[3] - r[2] for r in rows]) for k, rows in grouped(ROWS, lambda r: (r[0],)).items()}
    same(P.latency_profile(book), ["symbol"], {k: [len(d), d.mean(), *np.percentile(d, [50, 90, 99]), d.max()] for k, d in delays.items()})


def test_daily_tables(spark, book):
    days = grouped(ROWS, lambda r: r[:2])
    clean = {k: [r for r in rows if r[5]] for k, rows in days.items()}
    same(P.clean_fraction_by_date(book), ["symbol", "date"], {k: [len(r), len(clean[k]), 100 * len(clean[k]) / len(r)] for k, r in days.items()})
    spans = {k: (min(r[2] for r in rows), max(r[2] for r in rows)) for k, rows in days.items()}
    same(P.daily_coverage(book), ["symbol", "date"], {k: [len(days[k]), a, b, (b - a) / 1e6, len(days[k]) / 8640] for k, (a, b) in spans.items()})
    same(P.book_depth_summary(book), ["symbol", "date"], {k: [len(r), *(np.nanmean([x[c][0] for x in r]) for c in (7, 9))] for k, r in clean.items()})
    depths = {k: [len(r), *(np.mean([np.nansum(x[c][:n]) for x in r]) for c in (7, 9) for n in (1, 5, 10, 20))] for k, r in clean.items()}
    same(P.multi_level_depth(book), ["symbol", "date"], depths)
    book.createOrReplaceTempView("lob_snapshots")
    mean = {k: [len(r), np.nanmean([x[8][0] - x[6][0] for x in r])] for k, r in days.items()}
    same(spark.sql(P.DAILY_SPREAD_SQL), ["symbol", "date"], mean)


def test_trade_profiles(trades):
    hours = grouped(TRADES, lambda t: (t[0], t[1] // 3_600_000_000 % 24))
    same(P.trade_arrival_by_hour(trades), ["symbol", "hour"], {k: [len(t), sum(x[2] for x in t)] for k, t in hours.items()})
    sizes = {k: np.array([x[2] for x in t]) for k, t in grouped(TRADES, lambda t: (t[0],)).items()}
    want = {k: [len(q), *np.percentile(q, [25, 50, 75, 90, 95, 99]), q.max(), q.mean()] for k, q in sizes.items()}
    same(P.trade_size_distribution(trades), ["symbol"], want)


def test_depth_curve_and_heatmap(book):
    want = {}
    for r in ROWS:
        for side, prices, amounts in (("bid", *r[6:8]), ("ask", *r[8:10])):
            for level in range(DEPTH):
                price = None if math.isnan(prices[level]) else prices[level]
                want[r[0], r[4], side, level + 1] = (price, np.nansum(amounts[level]), np.nansum(amounts[: level + 1]))
    got = {(r.symbol, r.last_update_id, r.side, r.level): (r.price, r.qty, r.cum_qty) for r in P.depth_curve(book, DEPTH).collect()}
    assert got == want
    last = {(r[0], r[2] // 1_000_000 * 1_000_000): r for r in sorted(ROWS, key=lambda r: (r[2], r[4]))}
    cells = {(*k, s, p, q) for k, r in last.items() for s, c in (("bid", 6), ("ask", 8)) for p, q in zip(r[c][:4], r[c + 1][:4]) if p == p}
    assert {tuple(r) for r in P.liquidity_heatmap(book, levels=4).select("symbol", "bucket_us", "side", "price", "qty").collect()} == cells


def test_spread_by_regime(spark, trades):
    rows = [(r[0], r[2], None if i % 9 == 0 else float(i % 7)) for i, r in enumerate(ROWS)]
    volume = {k: sum(t[2] for t in g) for k, g in grouped(TRADES, lambda t: (t[0], t[1] // MINUTE)).items()}
    minutes = grouped(rows, lambda r: (r[0], r[1] // MINUTE))
    regimes = defaultdict(lambda: [0, 0, []])
    for symbol in "AB":
        low, high = np.percentile([volume.get(k, 0) for k in minutes if k[0] == symbol], [25, 75])
        for k in (k for k in minutes if k[0] == symbol):
            v = volume.get(k, 0)
            entry = regimes[symbol, "busy" if v > high else "quiet" if v < low else "normal"]
            entry[0], entry[1] = entry[0] + 1, entry[1] + len(minutes[k])
            entry[2] += [r[2] for r in minutes[k] if r[2] is not None]
    frame = spark.createDataFrame(rows, "symbol string, timestamp_exchange_us bigint, spread_bps double")
    same(P.spread_by_volume_regime(frame, trades), ["symbol", "regime"], {k: [n, r, np.mean(s)] for k, (n, r, s) in regimes.items()})


def sessions():
    out, last = [], {}
    for r in ROWS:
        symbol = r[0]
        if symbol not in last or r[2] - last[symbol] > 5_000_000:
            out.append([])
        out[-1].append(r)
        last[symbol] = r[2]
    return out


def micro(r):
    (bp, bq), (ap, aq) = (r[6][0], r[7][0]), (r[8][0], r[9][0])
    return None if math.isnan(bp) or math.isnan(ap) else (ap * bq + bp * aq) / (bq + aq)


def test_order_flow_and_barriers(book):
    out = FE.session_windows(FE.sessionise(FE.book_scalars(book)), ["ofi", "full_ofi", "barrier"])
    got = {(r.symbol, r.last_update_id): r for r in out.collect()}
    assert len(got) == len(ROWS)
    for rows in sessions():
        for i, r in enumerate(rows):
            g, before = got[r[0], r[4]], rows[i - 1] if i else None
            flow = None
            if before and micro(r) and micro(before):
                (bp, bq, ap, aq), (pb, pq, pa, px) = [(x[6][0], x[7][0], x[8][0], x[9][0]) for x in (r, before)]
                flow = (bp >= pb) * bq - (bp <= pb) * pq - (ap <= pa) * aq + (ap >= pa) * px
                mids = [(a + b) / 2 for a, b in ((ap, bp), (pa, pb))]
                assert g.spread_change == pytest.approx((ap - bp) * 10000 / mids[0] - (pa - pb) * 10000 / mids[1])
            assert g.ofi_full == flow
            label, offset, now = None, None, micro(r)
            if now:
                for k, later in enumerate(rows[i + 1 : i + 51], 1):
                    m = micro(later)
                    if m and (m >= now * 1.0005 or m <= now * 0.9995):
                        label, offset = (1 if m > now else -1), k
                        break
                else:
                    label = 0 if len(rows) - i > 50 else None
            assert (g.barrier_label, g.hit_offset) == (label, offset)


def test_timeline(book):
    each = sessions()
    sessioned = FE.sessionise(book.select("symbol", "timestamp_exchange_us", "last_update_id", "is_clean"))
    holes = {(b[0][0], a[-1][2], b[0][2], b[0][2] - a[-1][2]) for a, b in zip(each, each[1:]) if a[0][0] == b[0][0]}
    assert holes and {tuple(r) for r in A.timeline_holes(sessioned).collect()} == holes
    want = {}
    for (symbol,), rows in grouped(ROWS, lambda r: (r[0],)).items():
        want[symbol,] = [rows[0][2], rows[-1][2], len(rows), sum(not r[5] for r in rows), sum(h[0] == symbol for h in holes)]
    same(A.timeline_summary(sessioned), ["symbol"], want)


def test_returns_after_a_time_and_half_lives(spark):
    rows = [("A", 1 + (i > 50), i * 70_000 // 3 * 3 + (i > 50) * 9_000_000, i, 10 + math.sin(i)) for i in range(100)]
    rows += [("A", 1, rows[9][2], 5000, 77.0)]
    frame = spark.createDataFrame(rows, "symbol string, session_id bigint, timestamp_exchange_us bigint, last_update_id bigint, microprice double")
    got = {r.last_update_id: (r.after_0, r.after_1) for r in FE.returns_after(frame, (0.1, 2.0), 1_500_000).collect()}
    assert len(got) == len(rows)
    for _, session, at, uid, price in rows:
        mates = [r for r in rows if r[1] == session]
        for s, value in zip((100_000, 2_000_000), got[uid]):
            later = max((r for r in mates if r[2] <= at + s), key=lambda r: (r[2], r[3]))
            want = later[4] / price - 1 if max(r[2] for r in mates) >= at + s else None
            assert value == (None if want is None else pytest.approx(want))
    fading = [("A", "f", h, -0.4 * 0.5 ** (h / 3)) for h in (0.1, 1.0, 5.0)] + [("A", "f", 9.0, None), ("A", "g", 1.0, 0.1), ("A", "g", 2.0, 0.2)]
    lives = FE.half_lives(spark.createDataFrame(fading, "symbol string, feature string, horizon double, corr double")).collect()
    assert {r.feature: (r.horizons, r.half_life_s) for r in lives} == {"f": (3, pytest.approx(3.0)), "g": (2, None)}
