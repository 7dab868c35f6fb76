"""Hourly raw archive: file incoming feed messages by symbol and UTC hour of receipt.

Every line that is one JSON object with an integer ``timestamp_local_us``
is kept unchanged with its source position (file_name, line_no), so the
order of records within an hour can be recovered whatever file names the
sink chooses. The streaming checkpoint makes a restart write no record
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.ordering import HOUR_US
from quoteflow.sources.feed import decode_events

ARCHIVE_SCHEMA = "symbol string, hour_start_us bigint, file_name string, line_no bigint, line string"


def archive_records(lines: DataFrame) -> DataFrame:
    """Archive records of a (streaming or batch) DataFrame of raw lines."""
    decoded = decode_events(lines).where((F.col("kind") != "malformed") & F.col("local_us").isNotNull())
    return decoded.select(
        "symbol",
        (F.floor(F.col("local_us") / HOUR_US) * HOUR_US).cast("bigint").alias("hour_start_us"),
        "file_name", "line_no", "line",
    )


def start_archive_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Write archive records as JSON lines partitioned by symbol and hour."""
    w = (
        archive_records(lines).writeStream.format("json")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("symbol", "hour_start_us")
        .outputMode("append")
    )
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()
