"""As-of lookups, order pricing and round-trip selection against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import evaluation as E
from quoteflow.operators.asof import asof_latest, trailing_trade_flow

NAN = float("nan")


def test_asof_latest_matches_scan(spark):
    rnd = random.Random(11)
    right = [("S", rnd.randrange(0, 10_000), i, float(i)) for i in range(300)]
    left = [("S", i, rnd.randrange(-100, 10_100)) for i in range(200)]
    r = spark.createDataFrame(right, "symbol string, t bigint, id bigint, v double")
    lft = spark.createDataFrame(left, "symbol string, k bigint, at bigint")
    got = asof_latest(lft, r, ["symbol"], F.col("at"), "t", ["id"], {"v": F.col("v")}, bucket_us=700)
    got = {row.k: (row.quote.v if row.quote else None) for row in got.collect()}
    for _, k, at in left:
        cands = [(t, i, v) for _, t, i, v in right if t <= at]
        want = max(cands)[2] if cands else None
        assert got[k] == want


def test_trailing_flow_matches_scan(spark):
    book = spark.createDataFrame(
        [("S", i, i, t) for i, t in enumerate([1_000_000, 2_000_000, 2_500_000, 62_000_000])],
        "symbol string, last_update_id bigint, timestamp_local_us bigint, timestamp_exchange_us bigint",
    )
    trades = spark.createDataFrame(
        [("S", 1_000_000, "buy", 2.0), ("S", 1_500_000, "sell", 1.0), ("S", 2_000_000, "buy", 1.0),
         ("S", 3_000_000, "sell", 4.0)],
        "symbol string, timestamp_exchange_us bigint, side string, quantity double",
    )
    got = {r.last_update_id: r for r in trailing_trade_flow(book, trades, bucket_us=2_000_000).collect()}
    assert got[0].flow_1s == pytest.approx(1.0)
    assert got[1].flow_1s == pytest.approx(0.0)  # (1.5 s, 2 s]: -1 + 1
    assert got[1].flow_5s == pytest.approx(2 / 4)
    assert got[3].flow_60s == pytest.approx(-4 / 4)  # (2 s, 62 s] holds only the 3 s trade
    assert got[3].flow_1s is None


def test_greedy_round_trips_never_overlap(spark):
    rnd = random.Random(4)
    positions = sorted(rnd.sample(range(400), 150))
    cands = spark.createDataFrame(
        [("S", 0, p, p, p + 10, 1.0, 1.0, 0.0, p) for p in positions],
        "symbol string, session_id bigint, entry_us bigint, entry_update_id bigint, exit_us bigint, "
        "entry_price double, exit_price double, net double, entry_pos bigint",
    )
    # Many small position buckets, so clusters cross bucket edges.
    got = sorted(r.entry_pos for r in E.round_trips(cands, 10).collect())
    want, nxt = [], None
    for p in positions:
        if nxt is None or p >= nxt:
            want.append(p)
            nxt = p + 10
    assert got == want


def test_taker_fills_statuses(spark):
    import datetime

    d = datetime.date(2023, 11, 14)
    book = spark.createDataFrame(
        [(100, 100, "TESTUSDQ", 7, [10.0, 9.0], [1.0, 2.0], [11.0, NAN], [3.0, NAN], True, d)],
        "timestamp_exchange_us bigint, timestamp_local_us bigint, symbol string, last_update_id bigint, "
        "bid_prices array<double>, bid_quantities array<double>, ask_prices array<double>, "
        "ask_quantities array<double>, is_clean boolean, date date",
    )
    # Orders are made up for the test; one is repeated exactly.
    orders = spark.createDataFrame(
        [(1, "TESTUSDQ", 150, " BUY", 2.0, None, None), (1, "TESTUSDQ", 150, " BUY", 2.0, None, None),
         (2, "TESTUSDQ", 150, "Sell", 5.0, 2.0, "x"), (3, "TESTUSDQ", 50, "buy", 1.0, None, None),
         (4, "TESTUSDQ", 150, "hold", 1.0, None, None), (5, "TESTUSDQ", 150, "buy", None, None, None)],
        "order_id bigint, symbol string, submit_local_us bigint, side string, quantity double, fee_bps double, strategy string",
    )
    fills = {r.order_id: r for r in E.taker_fills(orders, book).collect()}
    assert len(fills) == 5
    assert (fills[1].status, fills[1].price, fills[1].fee_bps, fills[1].quote_update_id) == ("filled", 11.0, 10.0, 7)
    assert (fills[2].status, fills[2].price, fills[2].notional) == ("filled", 10.0, 50.0)
    assert fills[3].status == "no_quote"
    assert fills[4].status == "rejected" and fills[5].status == "rejected"
    cost = {r.order_id: r for r in E.cost_and_impact(orders, book).collect()}
    sell = cost[2]
    assert sell.filled_qty == 3.0 and sell.unfilled_qty == 2.0
    assert sell.vwap == pytest.approx((10 * 1 + 9 * 2) / 3)
    assert sell.impact_bps == pytest.approx((1 - sell.vwap / 10) * 10000)
    assert cost[1].vwap == 11.0 and cost[1].spread_cost == pytest.approx((11 - 10.5) * 2)


def test_equity_curve_of_one_symbol_is_spread_over_tasks(spark):
    """Trips made up for the test, over 40 hours of one symbol."""
    rng = random.Random(5)
    trips = [("A", i * 240_000_000, i, rng.choice([-2.0, -1.0, 0.5, 1.5])) for i in range(600)]
    curve = E.equity_curve(spark.createDataFrame(trips, "symbol string, entry_us bigint, entry_update_id bigint, net double"))
    got = {r.entry_update_id: (r.cum_net, r.drawdown) for r in curve.collect()}
    total, peak, want = 0.0, 0.0, {}
    for _, _, i, net in trips:
        total += net
        peak = max(peak, total)
        want[i] = (total, peak - total)
    assert got == want
    plan = curve._jdf.queryExecution().optimizedPlan().toString()
    over_trips = [line.split("], [")[1] for line in plan.splitlines() if "], [entry_us#" in line]
    assert over_trips and all("hour#" in keys for keys in over_trips)
