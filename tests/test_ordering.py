"""Two-level row numbering, sessions and chunked frames against plain pandas."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from quoteflow.operators.ordering import chunked_frames, sequence_rows, trailing


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    out = []
    for sym in ("AAAAUSDQ", "BBBBEURQ"):
        t = 1_000_000
        for i in range(n):
            # Mostly small steps, some exactly at the gap, some over it, some ties.
            step = rnd.choice([0, 100_000, 200_000, 5_000_000, 5_000_001, 7_000_000, 60_000_000])
            t += step
            out.append((sym, t, i))
    return out


def _expected(rows, gap):
    df = pd.DataFrame(rows, columns=["symbol", "timestamp_exchange_us", "last_update_id"])
    df = df.sort_values(["symbol", "timestamp_exchange_us", "last_update_id"])
    res = {}
    for sym, g in df.groupby("symbol"):
        prev, sess, start = None, 0, 0
        for pos, r in enumerate(g.itertuples(index=False)):
            brk = prev is not None and r.timestamp_exchange_us - prev > gap
            if brk:
                sess += 1
                start = pos
            res[(sym, r.last_update_id)] = (pos, sess, pos - start, prev, brk)
            prev = r.timestamp_exchange_us
    return res


def test_sequence_rows_matches_sequential_walk(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "symbol string, timestamp_exchange_us bigint, last_update_id bigint")
    # Buckets of 20 s force many bucket boundaries, including empty buckets.
    got = sequence_rows(df, gap_us=5_000_000, bucket_us=20_000_000).collect()
    want = _expected(rows, 5_000_000)
    assert len(got) == len(want)
    for r in got:
        assert (r.pos, r.session_id, r.session_pos, r.prev_time, r.is_break) == want[(r.symbol, r.last_update_id)]


def test_sequence_rows_by_session_column(spark):
    rows = [("S", t, i, s) for i, (t, s) in enumerate([(1, 0), (2, 0), (30, 1), (31, 1), (32, 1), (90, 2)])]
    df = spark.createDataFrame(rows, "symbol string, timestamp_exchange_us bigint, last_update_id bigint, session_id bigint")
    got = sequence_rows(df, session_col="session_id", bucket_us=10).orderBy("pos").collect()
    assert [r.session_pos for r in got] == [0, 1, 0, 1, 2, 0]
    assert [r.pos for r in got] == [0, 1, 2, 3, 4, 5]


def test_chunked_frames_equal_one_window(spark):
    rows = [("K", i, float((i * 37) % 11)) for i in range(257)] + [("L", i, float(i % 5)) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, pos bigint, x double")

    def compute(frame, w):
        return frame.withColumns(
            {
                "s": F.sum("x").over(trailing(w, 9)),
                "lag": F.lag("x", 3).over(w),
                "lead": F.lead("x", 4).over(w),
            }
        )

    got = chunked_frames(df, ["k"], "pos", compute, lookback=8, lookahead=4, chunk_rows=20)
    whole = compute(df, Window.partitionBy("k").orderBy("pos"))
    key = ["k", "pos"]
    a = sorted(tuple(r) for r in got.select(*key, "s", "lag", "lead").collect())
    b = sorted(tuple(r) for r in whole.select(*key, "s", "lag", "lead").collect())
    assert a == b
