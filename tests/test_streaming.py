"""Streaming and incremental normalisation equal the batch job."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quoteflow.operators.book import BOOK_COLUMNS
from quoteflow.operators.normalise import Normalisation
from quoteflow.sources.feed import LINE_SCHEMA, read_feed_lines
from quoteflow.streaming.archive import archive_records
from quoteflow.streaming.resume import normalise_new_files, renormalise_dates, stored_rows

from conftest import data_dir


def _key(r):
    return tuple(
        tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in v) if isinstance(v, list) else v
        for v in (r[c] for c in BOOK_COLUMNS)
    )


def _batch(lines):
    return sorted(_key(r) for r in Normalisation(lines).book.select(*BOOK_COLUMNS).collect())


def _parts(lines, n=3):
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    cuts = [names[len(names) * i // n] for i in range(1, n)]
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("file_name") >= lo)
        if hi is not None:
            cond = cond & (F.col("file_name") < hi)
        out.append(lines.where(cond))
    return out


def test_resume_equals_one_run(spark, tmp_path):
    lines = read_feed_lines(spark, f"{data_dir('sf0.001')}/feed_lines.parquet")
    first, second, third = _parts(lines)
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    normalise_new_files(first, out, state)
    normalise_new_files(first.unionByName(second), out, state)
    normalise_new_files(lines, out, state)
    assert sorted(_key(r) for r in stored_rows(spark, out, state, "lob_snapshots").collect()) == _batch(lines)
    stats = stored_rows(spark, out, state, "file_statistics")
    assert stats.count() == stats.select("file_name").distinct().count() == lines.select("file_name").distinct().count()


def test_a_run_stopped_after_any_write_repeats_and_loses_nothing(spark, tmp_path, monkeypatch):
    lines = read_feed_lines(spark, f"{data_dir('sf0.001')}/feed_lines.parquet")
    first, _, _ = _parts(lines)
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    normalise_new_files(first, out, state)
    write = DataFrameWriter.parquet
    for last in (f"{out}/lob_snapshots", f"{out}/trades", f"{out}/file_statistics", f"{state}/books"):

        def stopping(self, path, *args, last=last, **kwargs):
            write(self, path, *args, **kwargs)
            if path == last:
                raise InterruptedError(path)

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(InterruptedError):
            normalise_new_files(lines, out, state)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    before = stored_rows(spark, out, state, "lob_snapshots").count()
    rest = normalise_new_files(lines, out, state)
    assert sorted(_key(r) for r in stored_rows(spark, out, state, "lob_snapshots").collect()) == _batch(lines)
    assert before + rest.count() == len(_batch(lines))
    assert stored_rows(spark, out, state, "trades").count() == Normalisation(lines).trades.count()
    assert normalise_new_files(lines, out, state).count() == 0


def test_state_for_other_depth_is_not_reused(spark, tmp_path):
    lines = read_feed_lines(spark, f"{data_dir('sf0.001')}/feed_lines.parquet")
    first, rest, _ = _parts(lines)
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    normalise_new_files(first, out, state, depth=20)
    cold = normalise_new_files(first.unionByName(rest), f"{out}-10", state, depth=10)
    want = Normalisation(rest, depth=10).book.count()
    assert cold.count() == want


def test_renormalise_dates_replaces_only_chosen(spark, tmp_path):
    lines = read_feed_lines(spark, f"{data_dir('sf0.001')}/feed_lines.parquet")
    run = Normalisation(lines)
    out = str(tmp_path / "tables")
    run.book.select(*BOOK_COLUMNS).write.partitionBy("symbol", "date").parquet(f"{out}/lob_snapshots")
    dates = sorted({r.date for r in run.book.select("date").distinct().collect()})
    chosen = dates[len(dates) // 2:]
    root = tmp_path / "tables" / "lob_snapshots"
    before = {
        (p.parent.name, p.name): sorted(f.stat().st_mtime_ns for f in p.rglob("*.parquet"))
        for p in root.glob("symbol=*/date=*")
    }
    rebuilt = renormalise_dates(lines, chosen, out)
    want = sorted(_key(r) for r in run.book.where(F.col("date").isin(chosen)).select(*BOOK_COLUMNS).collect())
    assert sorted(_key(r) for r in rebuilt.collect()) == want
    for p in root.glob("symbol=*/date=*"):
        d = p.name.split("=", 1)[1]
        if d not in {str(x) for x in chosen}:
            assert sorted(f.stat().st_mtime_ns for f in p.rglob("*.parquet")) == before[(p.parent.name, p.name)]
    assert spark.read.parquet(f"{out}/lob_snapshots").count() == run.book.count()


def test_archive_keeps_objects_with_integer_receipt_time(spark):
    # Lines are made up for the test: a trade, a torn line, one without a receipt time.
    rows = [
        ("TESTUSDQ_20231114_22.ndjson", 1, '{"type":"trade","timestamp_local_us":1700000000123456}'),
        ("TESTUSDQ_20231114_22.ndjson", 2, '{"type":"depth","U":1'),
        ("TESTUSDQ_20231114_22.ndjson", 3, '{"type":"heartbeat"}'),
        ("TESTUSDQ_20231114_22.ndjson", 4, "   "),
    ]
    got = archive_records(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [(r.line_no, r.hour_start_us) for r in got] == [(1, 1699999200000000)]


def test_live_scores_equal_batch_scores(spark, tmp_path):
    from quoteflow.operators.features import MODEL_FEATURES, feature_matrix
    from quoteflow.operators.model import score_with_models
    from quoteflow.plans.modelling import scorable_rows
    from quoteflow.streaming.live import live_scores

    lines = read_feed_lines(spark, f"{data_dir('sf0.001')}/feed_lines.parquet")
    symbols = [r.symbol for r in Normalisation(lines).book.select("symbol").distinct().collect()]
    # A made-up model per symbol; only agreement between stream and batch matters here.
    k = len(MODEL_FEATURES)
    models = {s: ([0.1 * i for i in range(k)], [1.0 + i for i in range(k)], [0.3 - 0.05 * i for i in range(k)], 0.2)
              for s in symbols}
    table = spark.createDataFrame(
        [(s, m[0], m[1], m[2], m[3]) for s, m in models.items()],
        "symbol string, means array<double>, scales array<double>, coefficients array<double>, intercept double",
    )
    batch = score_with_models(scorable_rows(feature_matrix(Normalisation(lines).book)), table)
    want = {(r.symbol, r.timestamp_exchange_us, r.last_update_id): r.prob_up for r in batch.collect()}

    src, out = tmp_path / "src", tmp_path / "scores"
    for i, part in enumerate(_parts(lines)):
        part.coalesce(1).write.parquet(str(src / f"part{i}"))
        stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(str(src))
        q = (live_scores(stream, models).writeStream.format("parquet").option("path", str(out))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
        q.awaitTermination()
    got = {(r.symbol, r.timestamp_exchange_us, r.last_update_id): r.prob_up for r in spark.read.parquet(str(out)).collect()}
    assert set(got) == set(want)
    for key, p in want.items():
        assert got[key] == pytest.approx(p, rel=1e-9, abs=1e-12)
