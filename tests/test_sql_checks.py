"""Spark jobs against their DuckDB SQL statements over the same Parquet tables."""

from __future__ import annotations

import duckdb

from quoteflow.sources.bars import LOAD_BARS_SQL, load_bars, read_klines
from quoteflow.sources.feed import PARSE_FILE_NAMES_SQL, parse_file_names, read_feed_lines

from conftest import data_dir


def _duck(sql, table, path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


def test_parse_file_names_matches_sql(spark):
    for scale in ("sf0.001", "odd"):
        path = f"{data_dir(scale)}/feed_lines.parquet"
        got = sorted(tuple(r) for r in parse_file_names(read_feed_lines(spark, path)).collect())
        assert got == _duck(PARSE_FILE_NAMES_SQL, "feed_lines", path)


def test_load_bars_matches_sql(spark):
    path = f"{data_dir('sf0.001')}/kline_bars.parquet"
    got = sorted(tuple(r) for r in load_bars(read_klines(spark, path)).collect())
    assert got == _duck(LOAD_BARS_SQL, "kline_bars", path)
