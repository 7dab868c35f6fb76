"""Recorder folders and candle exports on disk. All files are made up for the test."""

from __future__ import annotations

import json

from quoteflow.plans.bars import load_kline_folder
from quoteflow.plans.ingest import load_raw_folder
from quoteflow.sources.bars import KLINE_SCHEMA, load_bars
from quoteflow.sources.feed import LINE_SCHEMA, read_raw_logs
from quoteflow.streaming.archive import archive_records

NAME = "KELPEURQ_20300101_13.ndjson"
LINES = ['{"type":"x"}', "", '{"torn": ', " \t", "same", "same", "with \r return", "ünï", *[f"line {i} " + "." * (i % 40) for i in range(900)]]


def test_lines_keep_their_numbers_however_a_file_is_split(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / NAME).write_bytes("".join(f"{line}\n" for line in LINES).encode())
    (tmp_path / "sub" / "MOSSUSDQ_x.ndjson").write_bytes(b"first\n\nlast without an end")
    (tmp_path / "notes.txt").write_text("no log\n")
    want = {(NAME, i, line) for i, line in enumerate(LINES, 1) if line.strip()}
    both = want | {("MOSSUSDQ_x.ndjson", 1, "first"), ("MOSSUSDQ_x.ndjson", 3, "last without an end")}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (old, "999b", "64b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = [tuple(r) for r in read_raw_logs(spark, str(tmp_path)).collect()]
            assert len(rows) == len(both) and set(rows) == both
        assert {tuple(r) for r in read_raw_logs(spark, str(tmp_path), "kelpeurq").collect()} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_an_hourly_archive_brings_its_own_positions(spark, tmp_path):
    hour = 3_600_000_000
    rows = [(NAME, n, json.dumps({"type": "depth", "timestamp_local_us": at})) for n, at in ((3, hour), (9, 2 * hour), (10, 5))]
    archive_records(spark.createDataFrame(rows, LINE_SCHEMA)).write.partitionBy("symbol", "hour_start_us").json(f"{tmp_path}/a")
    assert sorted(tuple(r) for r in load_raw_folder(spark, f"{tmp_path}/a").collect()) == sorted(rows)


def test_an_empty_folder_has_no_lines(spark, tmp_path):
    assert read_raw_logs(spark, str(tmp_path)).count() == 0


def test_candle_files_equal_candle_rows(spark, tmp_path):
    rows = [
        ("KELPEURQ", "1d", 0, 9, "1.5", "2", "1", "1.70", "10", 3),
        ("KELPEURQ", "1d", 0, 9, "1.5", "2", "1", "1.70", "10", 3),
        ("KELPEURQ", "1d", 0, 9, "1.5", "2", "1", "1.8", "11", 4),
        ("KELPEURQ", "1d", 10, 19, "1.8", "2", "1", "1.9", None, 1),
        ("MOSS_X", "1d", 0, 9, "7", "7", "7", "7", "0", 0),
    ]
    (tmp_path / "klines").mkdir()
    for symbol in ("KELPEURQ", "MOSS_X"):
        lines = ["open_time,open,high,low,close,volume,close_time,trade_count"]
        lines += [",".join([str(r[2]), *r[4:8], r[8] or "", str(r[3]), str(r[9])]) for r in rows if r[0] == symbol]
        (tmp_path / "klines" / f"{symbol}_1d.csv").write_text("\n".join(lines) + "\n")
    got = load_kline_folder(spark, str(tmp_path))
    assert dict(got.dtypes)["interval"] == "string"
    want = load_bars(spark.createDataFrame(rows, KLINE_SCHEMA)).select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count() == 3
