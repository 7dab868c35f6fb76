"""Strategy profit, trade impact and the daily report against plain loops. All rows are made up for the test."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from quoteflow.operators.accounts import strategy_pnl
from quoteflow.operators.impact import trade_impact
from quoteflow.operators.ordering import HOUR_US
from quoteflow.operators.profile import daily_report
from quoteflow.plans.analytics import daily_market_report
from quoteflow.plans.ingest import stored_tables

from conftest import data_dir

NAN = float("nan")
DAY = datetime.date(2030, 1, 1)
BOOK = (
    "symbol string, date date, timestamp_exchange_us bigint, last_update_id bigint, bid_prices array<double>, "
    "ask_prices array<double>, bid_quantities array<double>, ask_quantities array<double>"
)


def book_row(symbol, at, uid, bid, ask, date=DAY):
    return symbol, date, at, uid, [bid], [ask], [1.0], [1.0]


def test_profit_equals_a_walk_over_the_fills(spark):
    rng, fills = random.Random(9), []
    for i in range(400):
        strategy, symbol = rng.choice([(" fade", "A"), ("fade ", "A"), (None, "A"), ("fade", "B"), ("once", "B")])
        if strategy == "once" and i > 40:
            continue
        quantity, price = rng.choice([1.0, 2.0, 0.1, 3.5]), 10 + rng.random()
        side = rng.choice([" BUY", "sell"])
        fills.append((strategy, symbol, rng.randrange(9) * HOUR_US // 2, i, side, quantity, price, quantity * price, 5.0))
    fills += [("flat", "A", 5, 900, "buy", 0.3, 10.0, 3.0, 0.0), ("flat", "A", 6, 901, "sell", 0.1, 11.0, 1.1, 0.0)]
    fills += [("flat", "A", 7, 902, "Sell ", 0.2, 12.0, 2.4, 0.0)]

    state = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0.0])
    for strategy, symbol, _, _, side, q, price, notional, fee in sorted(fills, key=lambda f: f[2:4]):
        s = state[strategy and strategy.strip(), symbol]
        q = q if side.strip().lower() == "buy" else -q
        n, position, cost, realised, fees = s
        if position * q < 0:
            closed = min(abs(q), abs(position))
            realised += (price - cost) * closed * (1 if position > 0 else -1)
            cost = price if abs(q) > abs(position) else cost
        else:
            cost = (cost * abs(position) + price * abs(q)) / (abs(position) + abs(q))
        position = 0.0 if abs(position + q) < 1e-9 else position + q
        state[strategy and strategy.strip(), symbol] = [n + 1, position, cost, realised, fees + notional * fee / 10000]

    book = spark.createDataFrame([book_row(s, t, t, 10.0 + t, a) for s in "AB" for t, a in ((1, 12.0), (2, 12.4), (3, NAN))], BOOK)
    frame = spark.createDataFrame(
        fills, "strategy string, symbol string, submit_local_us bigint, order_id bigint, side string, quantity double, "
        "price double, notional double, fee_bps double"
    )
    got = {(r.strategy, r.symbol): r for r in strategy_pnl(frame.repartition(5), book).collect()}
    assert got.keys() == state.keys()
    for key, (n, position, cost, realised, fees) in state.items():
        r = got[key]
        open_pnl = position * (12.2 - cost) if position else 0
        assert r.fills == n and r.position == pytest.approx(position, abs=1e-9)
        assert (r.avg_cost is None) == (position == 0) and (not position or r.avg_cost == pytest.approx(cost))
        assert (r.realised_pnl, r.fees, r.open_pnl) == (pytest.approx(realised), pytest.approx(fees), pytest.approx(open_pnl))
        assert r.net_pnl == pytest.approx(realised + open_pnl - fees)
    assert got["flat", "A"].realised_pnl == pytest.approx(0.1 * 1 + 0.2 * 2)


def test_impact_equals_a_plain_search(spark):
    rng, second = random.Random(2), 1_000_000
    book = [book_row("A", t * second // 2, t, 10 + rng.random(), NAN if t % 17 == 0 else 11 + rng.random()) for t in range(0, 120)]
    sessions = [("A", 0, 0, 30 * second), ("A", 1, 36 * second, 60 * second)]
    trades = [("A", rng.randrange(62 * second), rng.choice(["buy", "sell"]), rng.choice([0.0, 0.5, 1.0, 2.0, 2.5, 7.0])) for _ in range(300)]

    def mid(at):
        row = max((r for r in book if r[2] <= at), key=lambda r: (r[2], r[3]))
        return (row[4][0] + row[5][0]) / 2 if row[5][0] == row[5][0] else None

    counted = []
    for _, at, side, quantity in trades:
        mids = [mid(at + s * second) for s in (0, 1, 5)]
        if any(s[2] <= at and at + 5 * second <= s[3] for s in sessions) and None not in mids:
            way = 1 if side == "buy" else -1
            counted.append((quantity, *[way * (m / mids[0] - 1) * 10000 for m in mids[1:]]))
    groups = defaultdict(list)
    for row in counted:
        groups[1 + 10 * sum(r[0] < row[0] for r in counted) // len(counted)].append(row)

    out = trade_impact(
        spark.createDataFrame(trades, "symbol string, timestamp_exchange_us bigint, side string, quantity double"),
        spark.createDataFrame(book, BOOK),
        spark.createDataFrame(sessions, "symbol string, session_id bigint, start_us bigint, end_us bigint"),
    ).collect()
    assert {r.size_decile: r.trades for r in out} == {d: len(g) for d, g in groups.items()} and len(groups) > 3
    for r in out:
        columns = [sum(c) / len(c) for c in zip(*groups[r.size_decile])]
        assert [r.mean_quantity, r.impact_1s_bps, r.impact_5s_bps] == pytest.approx(columns, abs=1e-6)


def test_daily_report(spark):
    later = DAY + datetime.timedelta(days=1)
    book = [book_row("A", 1, 1, 9.0, 11.0), book_row("A", 2, 2, 10.0, NAN), book_row("A", 3, 3, 9.9, 10.1, later)]
    trades = [("A", DAY, 5, "f", 2, "buy", 10.0, 1.0), ("A", DAY, 5, "f", 1, "sell", 12.0, 3.0), ("A", DAY, 9, "e", 1, "buy", 8.0, 0.0)]
    trades += [("B", DAY, 1, "f", 1, "buy", 3.0, 0.0)]
    frame = spark.createDataFrame(
        trades, "symbol string, date date, timestamp_exchange_us bigint, file_name string, line_no bigint, side string, price double, quantity double"
    )
    columns = ["book_rows", "mean_spread_bps", "trades", "open", "high", "low", "close", "volume", "buy_volume", "vwap"]
    got = {(r.symbol, r.date): [r[c] for c in columns] for r in daily_report(spark.createDataFrame(book, BOOK), frame).collect()}
    assert got["A", DAY] == [2, pytest.approx(2000), 3, 12, 12, 8, 8, 4, 1, pytest.approx(46 / 4)]
    assert got["A", later] == [1, pytest.approx(200), 0, None, None, None, None, 0, 0, None]
    assert got["B", DAY] == [0, None, 1, 3, 3, 3, 3, 0, 0, None]


def test_a_log_is_normalised_once(spark):
    first = stored_tables(spark, data_dir("sf0.001"))
    report = sorted(map(str, daily_market_report(spark, data_dir("sf0.001")).collect()))
    assert stored_tables(spark, data_dir("sf0.001")) == first and report
    assert sorted(map(str, daily_market_report(spark, data_dir("sf0.001")).collect())) == report
