"""Epochs of long files with many snapshots, found with one decoding of the log."""

from __future__ import annotations

import random

from quoteflow.operators import normalise
from quoteflow.operators.normalise import Normalisation
from quoteflow.sources.feed import LINE_SCHEMA, decode_events

SNAPSHOT = '{"type":"snapshot","lastUpdateId":7,"bids":[["1.5","2"]],"asks":[]}'
BROKEN = '{"type":"snapshot","lastUpdateId":7,"bids":[["1.5"]],"asks":[]}'
DEPTH = '{"type":"depth","U":8,"u":8,"b":[["1.5","0"]],"a":[]}'


def test_epochs_of_many_snapshots_from_one_decoding(spark, monkeypatch):
    rng = random.Random(11)
    # Feed lines made up for this test; the second file has no snapshot at all.
    files = {
        "AAA_20291105_00.ndjson": [rng.choice([SNAPSHOT, BROKEN, DEPTH, DEPTH]) for _ in range(700)],
        "AAA_20291105_01.ndjson": [DEPTH] * 3,
        "AAA_20291105_02.ndjson": [DEPTH, SNAPSHOT, DEPTH],
    }
    rows = [(name, 2 * i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    written = []
    store = normalise.materialise
    monkeypatch.setattr(normalise, "materialise", lambda df, name: written.append(df) or store(df, name))
    found = Normalisation(spark.createDataFrame(rows, LINE_SCHEMA)).epoched.collect()

    expected, epoch = {}, 0
    for name, number, line in rows:
        epoch += line == SNAPSHOT
        expected[name, number] = epoch
    assert {(r.file_name, r.line_no): r.epoch for r in found} == expected
    # Once for all lines, once for those that may be snapshots.
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 2


def test_stored_steps_hold_only_what_is_read_later(spark):
    # Feed lines made up for this test.
    update = '{"type":"depth","E":1,"U":8,"u":8,"b":[["1.5","3"]],"a":[],"timestamp_local_us":5}'
    trade = '{"type":"trade","E":1,"t":4,"p":"1.5","q":"2","T":1,"m":true,"timestamp_local_us":6}'
    rows = [("AAA_20291105_00.ndjson", i, line) for i, line in enumerate([SNAPSHOT, update, trade, "{torn"], 1)]
    run = Normalisation(spark.createDataFrame(rows, LINE_SCHEMA))
    assert not {"line", "price", "qty", "n_bids", "exchange_ms"} & set(run.epoched.columns)
    assert not {"trade_price", "trade_qty", "trade_number"} & set(run.live.columns)
    assert [(r.last_update_id, r.bid_quantities[0], r.timestamp_local_us) for r in run.book.collect()] == [(8, 3.0, 5)]
    assert [(r.trade_id, r.side, r.price, r.quantity) for r in run.trades.collect()] == [(4, "sell", 1.5, 2.0)]
    wanted = ["line_no", "kind", "trade_price"]
    everything = decode_events(run.lines)
    assert decode_events(run.lines, wanted).orderBy("line_no").collect() == everything.select(*wanted).orderBy("line_no").collect()
