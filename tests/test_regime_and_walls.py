"""Market regimes and liquidity walls against plain loops. All rows are made up for the test."""

from __future__ import annotations

import random

import pytest

from quoteflow.operators.indicators import ema, rsi, volatility_ratio
from quoteflow.operators.regime import INTERVALS_US, MINUTE_US, add_regime_context
from quoteflow.operators.walls import liquidity_walls

NAN = float("nan")
BOOK = (
    "symbol string, timestamp_exchange_us bigint, last_update_id bigint, bid_prices array<double>, "
    "bid_quantities array<double>, ask_prices array<double>, ask_quantities array<double>"
)


def test_rows_get_the_last_closed_candle(spark):
    rng = random.Random(2)
    bars = [(i * INTERVALS_US[k] + 7 * MINUTE_US, 10 + rng.random(), "A", k) for k, n in (("1m", 150), ("5m", 30)) for i in range(n) if i % 7]
    bars += [(0, 5.0, "B", "1d"), (0, 0.0, "C", "1h")]
    bars = spark.createDataFrame(bars, "timestamp_us bigint, close double, symbol string, interval string")
    times = [0, 9 * MINUTE_US, 9 * MINUTE_US - 1, 60 * MINUTE_US, 500 * MINUTE_US, *(rng.randrange(170 * MINUTE_US) for _ in range(40))]
    rows = [(s, t, i, "kept") for s in ("A", "B", "C", None) for i, t in enumerate(times)]
    frame = spark.createDataFrame(rows, "symbol string, timestamp_exchange_us bigint, last_update_id bigint, note string")
    known = {}
    for part, column in ((ema(bars), "ema_20"), (rsi(bars), "rsi_14"), (volatility_ratio(bars), "vol_ratio")):
        for r in part.collect():
            known.setdefault((r.symbol, r.interval), {}).setdefault(r.timestamp_us, {}).update(r.asDict())
    want = {}
    for symbol, t, i, _ in rows:
        for interval in {"A": ("1m", "5m"), "C": ("1h",)}.get(symbol, (None,)):
            series = known.get((symbol, interval), {}) if interval else {}
            closed = [at for at in series if at + INTERVALS_US[interval] <= t]
            bar = series[max(closed)] if closed else None
            trend = bar["close"] / bar["ema_20"] - 1 if bar and bar["ema_20"] else None
            want[symbol, i, interval] = (max(closed), trend, bar["rsi_14"], bar["vol_ratio"]) if bar else (None,) * 4
    out = add_regime_context(frame, bars).collect()
    assert len(out) == len(want) and {r.note for r in out} == {"kept"}
    for r in out:
        assert (r.bar_us, r.trend, r.rsi_14, r.vol_ratio) == pytest.approx(want[r.symbol, r.last_update_id, r.interval])
    assert add_regime_context(frame, bars.limit(0)).count() == len(rows)


def made_up_book(rng):
    """Two symbols whose levels come, stay and go; one side is often full, and some levels are missing."""
    rows = []
    for symbol in "AB":
        t, large = 0, {}
        for i in range(300):
            t += rng.choice([100_000, 100_000, 0, 2_000_000, 6_000_000 if rng.random() < 0.2 else 1])
            sides = []
            for way in (-1, 1):
                start, n = 100 + way + rng.randrange(2) * way, 20 if rng.random() < 0.7 else rng.randrange(15)
                if rng.random() < 0.2:
                    large[way, start + way * rng.randrange(22)] = rng.choice([0.0, 90.0, 200.0])
                prices = [float(start + way * k) for k in range(n)]
                amounts = [1.0 + large.get((way, p), 0.0) for p in prices]
                sides += [prices + [NAN] * (20 - n), amounts + [NAN] * (20 - n)]
            rows.append((symbol, t, i, *sides))
    return rows


@pytest.mark.parametrize("chunk_rows", [4, 1000])
def test_walls_equal_a_walk_over_the_book(spark, chunk_rows):
    rng = random.Random(5)
    rows = made_up_book(rng)
    last = max(r[1] for r in rows)
    trades = [(rng.choice("AB"), rng.randrange(last), float(rng.randrange(80, 122)), rng.random() * 9) for _ in range(3000)]
    want = {}
    for symbol in "AB":
        own, alive = [r for r in rows if r[0] == symbol], {}

        def close(key, at, next_row):
            first, n, peak = alive.pop(key)
            side, price = key
            left = None
            if next_row:
                levels = dict(zip(*next_row[3 if side == "bid" else 5:][:2]))
                better = sum(p > price if side == "bid" else p < price for p in levels)
                left = levels.get(price, None if better >= 20 else 0.0)
            traded = sum(q for s, t, p, q in trades if s == symbol and p == price and first[1] <= t <= at)
            pulled = None if left is None else max(peak - left - traded, 0)
            want[symbol, side, price, first[1], first[2]] = (at, n, peak, left, traded, pulled)

        for i, row in enumerate(own):
            if i and row[1] - own[i - 1][1] > 5_000_000:
                for key in list(alive):
                    close(key, own[i - 1][1], None)
            walls = {}
            for side, c in (("bid", 3), ("ask", 5)):
                levels = [(p, q) for p, q in zip(row[c], row[c + 1]) if p == p]
                walls.update({(side, p): q for p, q in levels if q >= 5 * sum(x for _, x in levels) / len(levels)})
            for key in [k for k in alive if k not in walls]:
                close(key, row[1], row)
            for key, q in walls.items():
                first, n, peak = alive.get(key, (row, 0, 0.0))
                alive[key] = (first, n + 1, max(peak, q))
        for key in list(alive):
            close(key, own[-1][1], None)

    book = spark.createDataFrame(rows, BOOK)
    frame = spark.createDataFrame(trades, "symbol string, timestamp_exchange_us bigint, price double, quantity double")
    out = liquidity_walls(book, frame, chunk_rows=chunk_rows).collect()
    assert len(out) == len(want) > 50 and any(r.left_qty is None for r in out) and any(r.rows > 8 for r in out)
    for r in out:
        assert tuple(r)[5:] == pytest.approx(want[tuple(r)[:5]]), r
