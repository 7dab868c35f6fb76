"""Normalisation against a line-by-line model, plus hand-built book sequences."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from quoteflow.operators.audit import PROBE_SCHEMA, reconstruction_check, reconstruction_check_levels
from quoteflow.operators.instant import book_at_time
from quoteflow.operators.normalise import STAT_COLUMNS, Normalisation, normalisation_totals
from quoteflow.sources.feed import LINE_SCHEMA, _read_plain, decode_any, decode_events, read_feed_lines
from quoteflow.streaming.resume import normalise_new_files

from conftest import data_dir
from sequential_model import normalise as model_normalise


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _compare_to_model(spark, lines, bridge=False):
    rows = [tuple(r) for r in lines.collect()]
    want_book, want_outcomes, want_stats = model_normalise(rows, bridge=bridge)
    run = Normalisation(lines, bridge=bridge)
    got_book = {(r.file_name, r.line_no): r.asDict() for r in run.book.collect()}
    assert len(got_book) == len(want_book)
    for w in want_book:
        g = got_book[(w["file_name"], w["line_no"])]
        for k, v in w.items():
            if isinstance(v, list):
                assert len(g[k]) == len(v)
                assert all(_same(x, y) for x, y in zip(g[k], v)), (k, g[k], v)
            else:
                assert g[k] == v, (k, g[k], v)
    got_outcomes = {
        (r.file_name, r.line_no): (r.outcome, r.epoch, r.expected_u) for r in run.depth_outcomes.collect()
    }
    assert got_outcomes == want_outcomes
    got_stats = {r.file_name: r.asDict() for r in run.file_statistics.collect()}
    for f, w in want_stats.items():
        g = got_stats[f]
        for k in STAT_COLUMNS[1:]:
            assert g[k] == w[k], (f, k, g[k], w[k])
    return run


def test_matches_sequential_model_on_sample_feed(spark):
    lines = read_feed_lines(spark, f"{data_dir('sf0.01')}/feed_lines.parquet")
    _compare_to_model(spark, lines)


def test_matches_sequential_model_on_odd_feed(spark):
    import os

    odd = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd", "feed_lines.parquet")
    _compare_to_model(spark, read_feed_lines(spark, odd))


def test_bridged_rule_matches_model(spark):
    lines = read_feed_lines(spark, f"{data_dir('sf0.01')}/feed_lines.parquet")
    run = _compare_to_model(spark, lines, bridge=True)
    assert run.depth_outcomes.where(F.col("outcome") == "SKIPPED_STALE").count() >= 0


# --- hand-built events, all made up for the test -----------------------------

E0 = 1893502800000
FILE = "KELPEURQ_20300101_13.ndjson"


def snap(uid, bids, asks):
    return {"type": "snapshot", "lastUpdateId": uid,
            "bids": [[str(p), str(q)] for p, q in bids], "asks": [[str(p), str(q)] for p, q in asks]}


def delta(first, last, off, bids=(), asks=()):
    return {"type": "depth", "e": "depthUpdate", "E": E0 + off, "s": "KELPEURQ", "U": first, "u": last,
            "b": [[str(p), str(q)] for p, q in bids], "a": [[str(p), str(q)] for p, q in asks],
            "timestamp_local_us": (E0 + off) * 1000}


OPENING = snap(8040, [(3.25, 40), (3.2, 15)], [(3.3, 12), (3.4, 60), (3.45, 7), (3.6, 1)])
BETTER_BID = delta(8041, 8041, 35, bids=[(3.27, 8)])
SWEPT_ASK = delta(8042, 8059, 75, bids=[(3.2, 0)], asks=[(3.3, 0), (3.45, 2.5)])
MISSED = delta(8077, 8078, 140, bids=[(3.0, 1)])
OLD = delta(8041, 8041, 120, asks=[(3.29, 9)])
REOPENING = snap(8900, [(2.9, 7)], [(2.95, 3), (3.05, 11)])
AFTER_REOPENING = delta(8901, 8901, 610, asks=[(2.95, 0), (2.98, 4)])


def run_events(spark, events, file_name=FILE):
    rows = [(file_name, i + 1, e if isinstance(e, str) else json.dumps(e)) for i, e in enumerate(events)]
    return Normalisation(_lines(spark, rows))


def outcomes(run):
    return [r.outcome for r in run.depth_outcomes.orderBy("line_no").collect()]


def book_of(row):
    """Price to quantity of both sides, without the padding."""
    sides = zip((row.bid_prices, row.ask_prices), (row.bid_quantities, row.ask_quantities))
    return [{p: q for p, q in zip(*side) if not math.isnan(p)} for side in sides]


def test_updates_wait_for_a_snapshot(spark):
    assert outcomes(run_events(spark, [BETTER_BID, SWEPT_ASK])) == ["NOT_SYNCED", "NOT_SYNCED"]


def test_updates_change_and_delete_levels(spark):
    run = run_events(spark, [OPENING, BETTER_BID, SWEPT_ASK])
    assert outcomes(run) == ["OK", "OK"]
    first, second = run.book.orderBy("line_no").collect()
    assert (first.last_update_id, second.last_update_id) == (8041, 8059)
    assert book_of(first) == [{3.27: 8, 3.25: 40, 3.2: 15}, {3.3: 12, 3.4: 60, 3.45: 7, 3.6: 1}]
    assert book_of(second) == [{3.27: 8, 3.25: 40}, {3.4: 60, 3.45: 2.5, 3.6: 1}]
    assert second.bid_prices[:2] == [3.27, 3.25] and second.ask_prices[:3] == [3.4, 3.45, 3.6]


def test_a_break_in_the_ids_lasts_until_the_next_snapshot(spark):
    assert outcomes(run_events(spark, [OPENING, BETTER_BID, SWEPT_ASK, OLD])) == ["OK", "OK", "OUT_OF_ORDER"]
    follower = delta(8079, 8080, 150)
    run = run_events(spark, [OPENING, BETTER_BID, MISSED, follower, REOPENING, AFTER_REOPENING])
    assert outcomes(run) == ["OK", "GAP", "NOT_SYNCED", "OK"]
    last = run.book.orderBy("line_no").collect()[-1]
    assert last.last_update_id == 8901
    assert book_of(last) == [{2.9: 7}, {2.98: 4, 3.05: 11}]


def test_rows_are_padded_to_the_asked_depth(spark):
    lines = _lines(spark, [(FILE, 1, json.dumps(OPENING)), (FILE, 2, json.dumps(BETTER_BID))])
    row = Normalisation(lines, depth=7).book.first()
    for side, levels in ((row.bid_prices, 3), (row.bid_quantities, 3), (row.ask_prices, 4), (row.ask_quantities, 4)):
        assert [math.isnan(x) for x in side] == [False] * levels + [True] * (7 - levels)


def test_bad_lines_are_counted(spark):
    # Torn, doubled and scalar lines are made up for the test.
    torn = json.dumps(SWEPT_ASK)[:60]
    events = [OPENING, torn, BETTER_BID, json.dumps(OLD) * 2, "7", "[{}]", "\t", {"type": "status"}, {"kind": "depth"},
              {"type": "depth", "u": 8042, "E": E0}]
    st = run_events(spark, events).file_statistics.first()
    assert (st.malformed_lines, st.unknown_type, st.invalid_events, st.snapshot_rows) == (4, 2, 1, 1)


def test_values_that_cannot_be_applied_only_spoil_their_event(spark):
    # Made-up damage: times in nanoseconds, and texts that a plain cast would take for numbers.
    late = {"E": 10**18}
    trade = {"type": "trade", "E": E0, "T": E0, "t": 5, "p": "3.3", "q": "2"}
    bad = [SWEPT_ASK | late, *[delta(8042, 8042, 50, bids=[(3.1, q)]) for q in ("1.5d", "NaN", "2f", "")]]
    bad += [trade | late, trade | {"T": 10**18}, trade | {"p": "3d"}]
    good = [trade, trade | {"q": " 2. "}, delta(8042, 8042, 50, bids=[("31e-1", "+.5")])]
    events = [(FILE, i, json.dumps(e)) for i, e in enumerate(bad + good)]
    valid = {r.line_no: r.valid for r in decode_events(_lines(spark, events)).collect()}
    assert [valid[i] for i in range(len(events))] == [False] * len(bad) + [True] * len(good)
    run = run_events(spark, [OPENING, BETTER_BID, SWEPT_ASK | late])
    assert outcomes(run) == ["OK", "INVALID"] and run.book.count() == 1


def test_state_crosses_files(spark):
    later = FILE.replace("_13", "_14")
    rows = [(FILE, 1, json.dumps(OPENING)), (FILE, 2, json.dumps(BETTER_BID)), (later, 1, json.dumps(SWEPT_ASK))]
    run = Normalisation(_lines(spark, rows))
    stats = {r.file_name: (r.snapshot_rows, r.gaps) for r in run.file_statistics.collect()}
    assert stats == {FILE: (1, 0), later: (1, 0)}
    totals = normalisation_totals(run.file_statistics).first()
    assert (totals.files, totals.snapshot_rows) == (2, 2)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_result_does_not_depend_on_partitioning(spark, partitions):
    lines = read_feed_lines(spark, f"{data_dir('sf0.001')}/feed_lines.parquet")
    base = sorted((r.file_name, r.line_no, r.last_update_id) for r in Normalisation(lines).book.collect())
    split = Normalisation(lines.repartition(partitions))
    assert sorted((r.file_name, r.line_no, r.last_update_id) for r in split.book.collect()) == base


def test_trade_numbers_in_any_notation(spark):
    # Made-up trades: whole numbers may be written as 17, 17.0 or "17".
    trade = {"type": "trade", "E": E0, "T": E0, "t": 5, "p": "10.5", "q": "2", "timestamp_local_us": 7}
    events = [trade, trade | {"E": float(E0), "t": "5"}, trade | {"T": None}, trade | {"E": "soon"}, {"type": "trade"}]
    run = run_events(spark, events)
    got = {r.line_no: (r.timestamp_exchange_us, r.trade_id, r.price) for r in run.trades.collect()}
    assert got == {1: (E0 * 1000, 5, 10.5), 2: (E0 * 1000, 5, 10.5), 5: (0, 0, 0.0)}
    assert run.file_statistics.first().trade_rows == 3


def test_levels_must_be_text(spark):
    numbers = {"type": "depth", "U": 8042, "u": 8042, "b": [[3.25, 1.5]], "E": E0}
    assert outcomes(run_events(spark, [OPENING, BETTER_BID, numbers])) == ["OK", "INVALID"]
    assert outcomes(run_events(spark, [OPENING, BETTER_BID, numbers | {"b": [], "a": []}])) == ["OK", "OK"]


def test_saved_books_stay_with_their_symbols(spark, tmp_path):
    def part(hour, event):
        return _lines(spark, [(f"{s}_20300101_{hour}.ndjson", i + 1, json.dumps(e)) for s in "ABC" for i, e in enumerate(event)])

    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    normalise_new_files(part("00", [OPENING, BETTER_BID]), out, state)
    second = normalise_new_files(part("01", [SWEPT_ASK]), out, state)
    assert sorted((r.symbol, r.last_update_id) for r in second.collect()) == [("A", 8059), ("B", 8059), ("C", 8059)]
    assert spark.read.parquet(f"{state}/books").count() == 6


def test_book_at_an_instant(spark):
    lines = _lines(spark, [(FILE, i + 1, json.dumps(e)) for i, e in enumerate([OPENING, BETTER_BID, SWEPT_ASK, MISSED])])
    got = book_at_time(lines, (E0 + 75) * 1000).collect()
    assert {r.last_update_id for r in got} == {8059}
    levels = sorted((r.side, r.level, r.price, r.qty) for r in got)
    assert levels == [("ask", 1, 3.4, 60), ("ask", 2, 3.45, 2.5), ("ask", 3, 3.6, 1), ("bid", 1, 3.27, 8), ("bid", 2, 3.25, 40)]
    # After the break no book is live, and before the first line with a time nothing is known.
    assert book_at_time(lines, (E0 + 140) * 1000).count() == 0
    assert book_at_time(lines, E0).count() == 0


def test_book_at_an_instant_equals_the_stored_row(spark):
    lines = read_feed_lines(spark, f"{data_dir('sf0.001')}/feed_lines.parquet")
    rows = Normalisation(lines).book
    at = rows.agg(F.percentile_approx("timestamp_local_us", 0.5)).first()[0]
    levels = book_at_time(lines, at).where("level <= 20").groupBy("symbol", "last_update_id", "side").agg(
        F.array_sort(F.collect_list(F.struct("level", "price", "qty"))).alias("levels")
    )
    stored = {(r.symbol, r.last_update_id): r for r in rows.collect()}
    found = [r for r in levels.collect() if (r.symbol, r.last_update_id) in stored]
    assert found
    for r in found:
        row = stored[r.symbol, r.last_update_id]
        prices, quantities = (row.bid_prices, row.bid_quantities) if r.side == "bid" else (row.ask_prices, row.ask_quantities)
        want = [(p, q) for p, q in zip(prices, quantities) if not math.isnan(p)]
        assert [(lv.price, lv.qty) for lv in r.levels] == want


def test_probe_levels_that_differ(spark):
    book = run_events(spark, [OPENING, BETTER_BID]).book
    bids = [["3.270", "8.0"], ["3.25", "41"], ["3.1", "2"]]
    asks = [["3.3", "12"], ["3.4", "60"], ["3.45", "7"], ["3.6", "1"]]
    probes = spark.createDataFrame([(4, "KELPEURQ", 8041, 0, bids, asks), (5, "KELPEURQ", 9, 0, bids, asks)], PROBE_SCHEMA)
    got = {(r.probe_id, r.side, r.price): (r.probe_qty, r.rebuilt_qty) for r in reconstruction_check_levels(probes, book).collect()}
    assert got == {(4, "bid", 3.25): (41, 40), (4, "bid", 3.1): (2, None), (4, "bid", 3.2): (None, 15)}
    counts = {r.probe_id: (r.matched, r.mismatched_levels, r.agrees) for r in reconstruction_check(probes, book).collect()}
    assert counts == {4: (True, 3, False), 5: (False, None, None)}


def test_usual_lines_and_odd_ones_decode_alike(spark):
    """Lines made up for the test: each is told apart from the usual form by one detail."""
    update = '{"type":"depth","E":1,"U":5,"u":6,"b":[["1.5","2"]],"a":[],"timestamp_local_us":7}'
    trade = '{"type":"trade","E":18,"t":57,"p":"2.5","q":"0.5","T":17,"m":true,"timestamp_local_us":99}'
    lines = [
        update, trade, update.replace('"1.5"', "1.5"), trade.replace('"2.5"', "2.5"), trade.replace('"p":', '"p":"1","p": '),
        update.replace('"E":1', '"E":"1"'), update + " {}", trade.replace('"m":true', '"m":null'), update.replace('"1.5"', '"x"'),
        trade.replace('"type"', '"typ\\u0065"'), update.replace('"a":[],', ""),
    ]
    rows = decode_events(_lines(spark, [("A_20291110_00.ndjson", i, x) for i, x in enumerate(lines)])).orderBy("line_no").collect()
    assert [r.valid for r in rows] == [True, True, False, True, True, False, None, True, False, True, True]
    assert [r.price for r in rows if r.kind == "trade"] == ["2.5", None, "2.5", "2.5", "2.5"]
    assert [r.trade_price for r in rows if r.kind == "trade"] == [2.5] * 5
    assert [r.n_bids for r in rows if r.kind == "depth"] == [1, 1, 1, 1, 1]


def test_usual_lines_are_read_by_the_schema(spark):
    update = '{"type":"depth","E":1,"U":5,"u":6,"b":[["1.5","2"]],"a":[],"timestamp_local_us":7}'
    trade = '{"type":"trade","E":18,"t":57,"p":"2.5","q":"0.5","T":17,"m":true,"timestamp_local_us":99}'
    lines = _lines(spark, [("A_20291110_00.ndjson", i, x) for i, x in enumerate([update, trade, update.replace('"1.5"', "1.5")])])
    assert [r._is_plain for r in _read_plain(lines).orderBy("line_no").collect()] == [True, True, False]


def test_the_schema_tells_what_a_variant_tells(spark):
    """Lines made up for the test, each decoded both ways."""
    update = '{"type":"depth","e":"depthUpdate","E":1,"s":"A","U":5,"u":6,"b":[["1.50","2"],["-3","0.1"]],"a":[],"timestamp_local_us":7}'
    trade = '{"type":"trade","e":"trade","E":18,"s":"A","t":57,"p":"2.50","q":"0.5","T":17,"m":true,"M":true,"timestamp_local_us":99}'
    plain = [update, trade, update.replace("[]", '[["9","1.25"]]'), trade.replace("true", "false"), trade.replace('"T":17', f'"T":{10**14}')]
    odd = [trade.replace('"T":17', f'"T":{10**17}'), update.replace('"E":1', '"E":01'), update.replace('"2"', '"2e1"'), trade.replace('"A"', '"Ä"')]
    lines = _lines(spark, [("A_20291110_00.ndjson", i, x) for i, x in enumerate(plain + odd)])
    assert decode_events(lines).orderBy("line_no").collect() == decode_any(lines).orderBy("line_no").collect()
    assert [r._is_plain for r in _read_plain(lines).orderBy("line_no").collect()] == [True] * len(plain) + [False] * len(odd)


def test_dates_are_read_once_a_file(spark):
    run = Normalisation(read_feed_lines(spark, f"{data_dir('sf0.001')}/feed_lines.parquet"))
    for table in (run.book, run.trades):
        assert "date_format" not in table._jdf.queryExecution().optimizedPlan().toString()
