"""Raw feed log: scanning, file-name parsing and event decoding.

The recorder writes one NDJSON file per symbol and UTC hour of receipt,
named ``SYMBOL_YYYYMMDD_HH.ndjson``. Log order is (file name, line number)
within a symbol. A line is one JSON object tagged by ``type``:
``snapshot``, ``depth``, ``trade`` or ``gap_marker``. Anything else is
counted and skipped, never fatal.

Nearly all lines are updates and trades as the exchange sends them; Arrow's
JSON reader decodes those in batches, by a fixed schema. Any other line becomes
a VARIANT, which keeps the JSON type of each value but takes many times longer.
Its fields are read with case-sensitive paths (the feed has keys that differ
only by case, ``U``/``u``, ``E``/``e``, ``T``/``t``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.json import ParseOptions, ReadOptions, read_json
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The four event types the book job understands.
EVENT_TYPES = ("snapshot", "depth", "trade", "gap_marker")

LEVEL = T.StructType([T.StructField("p", T.DoubleType()), T.StructField("q", T.DoubleType())])
LEVELS = T.ArrayType(LEVEL)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw log lines (file_name, line_no, line)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_raw_logs(spark: SparkSession, folder: str, symbol: str | None = None) -> DataFrame:
    """Read a recorder's folder, or an hourly archive, as (file_name, line_no, line).

    Takes all files named ``SYMBOL_*.ndjson``, in subfolders too, and the
    records that ``streaming.archive`` has filed there, which bring their own
    positions. Lines end at line feeds and are numbered from 1 within their
    file; blank ones count but are left out. A folder without such files
    gives no rows.

    A large file is read by many tasks. Each numbers the lines of its own part,
    and a small table of the parts' line counts tells where a part starts.
    """
    files = spark.read.option("recursiveFileLookup", "true")
    lines = files.option("pathGlobFilter", f"{symbol.upper() if symbol else '*'}_*.ndjson").option("lineSep", "\n").text(folder)
    placed = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    parts = placed.groupBy("path", "start").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("path", "start", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skipped"))
    numbered = placed.join(parts, ["path", "start"]).select(
        "file_name", (F.col("skipped") + F.col("at") - F.col("first") + 1).alias("line_no"), "line"
    )
    archived = files.option("pathGlobFilter", "*.json").schema(LINE_SCHEMA).json(folder)
    if symbol:
        archived = archived.where(F.col("file_name").startswith(f"{symbol.upper()}_"))
    return numbered.union(archived).where(~is_blank(F.col("line")))


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def file_name_parts(file_name: Column) -> dict[str, Column]:
    """Symbol, date and hour columns from ``SYM_YYYYMMDD_HH.ndjson``.

    The symbol is the text before the first ``_``, case as written. Date and
    hour are null unless the stem has exactly that shape with a real
    calendar date and an hour in 00..23.
    """
    stem = F.regexp_replace(file_name, r"\.ndjson$", "")
    shape = r"^[^_]+_(\d{8})_(\d{2})$"
    ymd = F.regexp_extract(stem, shape, 1)
    hh = F.regexp_extract(stem, shape, 2)
    date = F.when(ymd != "", F.try_to_timestamp(ymd, F.lit("yyyyMMdd")).cast("date"))
    # try_to_timestamp accepts dates like 20291131 only when they exist, but
    # re-formatting guards against lenient parsing of impossible days.
    date = F.when(F.date_format(date, "yyyyMMdd") == ymd, date)
    hour = F.when((hh != "") & (hh.cast("int") <= 23), hh.cast("int"))
    ok = date.isNotNull() & hour.isNotNull()
    return {
        "symbol": F.substring_index(file_name, "_", 1),
        "date": F.when(ok, date),
        "hour": F.when(ok, hour),
    }


def parse_file_names(lines: DataFrame) -> DataFrame:
    """One row per distinct file: symbol, date, hour and line count (blank lines included)."""
    parts = file_name_parts(F.col("file_name"))
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count")).select(
        "file_name",
        parts["symbol"].alias("symbol"),
        parts["date"].alias("date"),
        parts["hour"].alias("hour"),
        "line_count",
    )


# --- typed access to one VARIANT object -------------------------------------

# Every key the decoder reads. Each is extracted from the parsed object once,
# into its own column with its JSON type, and all rules read those columns.
KEYS = [
    "type", "lastUpdateId", "bids", "asks", "b", "a", "E", "T", "t", "timestamp_local_us",
    "p", "q", "U", "u", "m", "expected_U", "got_U",
]


def _var_name(key: str) -> str:
    # Positional names: keys that differ only by case must not share a column name.
    return f"_k{KEYS.index(key)}"


def _kind(key: str) -> Column:
    return F.col(f"_t{KEYS.index(key)}")


def _present(key: str) -> Column:
    """The key exists in the object; a JSON null counts as present."""
    return F.col(_var_name(key)).isNotNull()


def _get(key: str, type_: str) -> Column:
    return F.expr(f"try_variant_get({_var_name(key)}, '$', '{type_}')")


def _int_of(key: str) -> Column:
    """The key's value when it is a JSON integer, else null."""
    return F.when(_kind(key) == "BIGINT", _get(key, "bigint"))


def _string_of(key: str) -> Column:
    """The key's value when it is a JSON string, else null."""
    return F.when(_kind(key) == "STRING", _get(key, "string"))


def _as_number(text: Column) -> Column:
    """The text as a double if it ends like a number; a cast alone also takes ``1.5d`` and ``NaN``."""
    return F.when(F.substring(F.rtrim(text), -1, 1).between(".", "9"), text.try_cast("double"))


def _in_us(ms: Column) -> Column:
    """Milliseconds as microseconds, null where those don't fit."""
    return F.try_multiply(ms, F.lit(1000).cast("bigint"))


# Keys of a trade that may hold a number in any notation.
NUMBERS = ["E", "T", "t", "timestamp_local_us", "p", "q"]


def _parse_numbers(fields: DataFrame) -> DataFrame:
    """Add each of a trade's ``NUMBERS`` as text and as a double: null unless it is a number or a numeric string."""
    texts = {}
    for key in NUMBERS:
        kind = _kind(key)
        numeric = (kind == "STRING") | kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE", "FLOAT")
        texts[f"_text{KEYS.index(key)}"] = F.when((F.col("kind") == "trade") & numeric, _get(key, "string"))
    fields = fields.select("*", *[c.alias(name) for name, c in texts.items()])
    return fields.select("*", *[_as_number(F.col(f"_text{KEYS.index(k)}")).alias(f"_number{KEYS.index(k)}") for k in NUMBERS])


def _number_of(key: str) -> Column:
    return F.col(f"_number{KEYS.index(key)}")


# A list of pairs of texts, or an empty one. A JSON number has lost the decimals that the exchange sent.
LEVEL_TYPES = ("ARRAY<ARRAY<STRING>>", "ARRAY<VOID>")
SIDES = {"bids": ("bids", "b"), "asks": ("asks", "a")}  # key in a snapshot, key in an update


def _parse_sides(fields: DataFrame) -> DataFrame:
    """Parse the level lists ``[[price, qty], ...]`` of snapshots and updates.

    Adds for each side ``_ok_<side>``: the value is an array whose every element
    is a pair of numeric strings; ``_levels_<side>``: array<struct<p double, q double>>,
    null unless ok; and ``_count_<side>``, null if the value isn't a list of texts.
    The list is read as one text, as taking each price out of a VARIANT costs far more.
    """
    texts = {}
    for side, keys in SIDES.items():
        held = F.lit(None).cast("string")
        for event, key in zip(("snapshot", "depth"), keys):
            held = F.when((F.col("kind") == event) & _kind(key).isin(*LEVEL_TYPES), _get(key, "string")).otherwise(held)
        texts[side] = F.from_json(held, "array<array<string>>")
    fields = fields.select("*", *[c.alias(f"_texts_{side}") for side, c in texts.items()])

    def level(x: Column) -> Column:
        return F.struct(_as_number(F.get(x, 0)).alias("p"), _as_number(F.get(x, 1)).alias("q"))

    def whole(x: Column) -> Column:
        return F.coalesce(F.size(x) == 2, F.lit(False))

    parsed = fields.select(
        "*",
        *[F.transform(f"_texts_{side}", level).alias(f"_parsed_{side}") for side in SIDES],
        *[F.forall(f"_texts_{side}", whole).alias(f"_pairs_{side}") for side in SIDES],
    )
    oks = {s: F.col(f"_pairs_{s}") & F.forall(f"_parsed_{s}", lambda x: x["p"].isNotNull() & x["q"].isNotNull()) for s in SIDES}
    checked = parsed.select("*", *[F.coalesce(ok, F.lit(False)).alias(f"_ok_{side}") for side, ok in oks.items()])
    return checked.select(
        *fields.columns,
        *[f"_ok_{side}" for side in SIDES],
        *[F.when(F.col(f"_ok_{side}"), F.col(f"_parsed_{side}")).alias(f"_levels_{side}") for side in SIDES],
        *[F.when(F.col(f"_texts_{side}").isNotNull(), F.size(f"_texts_{side}")).alias(f"_count_{side}") for side in SIDES],
    )


def _level_count(side: str) -> Column:
    """Number of levels under the update's key or else the snapshot's, whatever the event."""
    snapshot, update = SIDES[side]
    listed = F.coalesce(*[F.array_size(_get(key, "array<variant>")) for key in (update, snapshot)])
    counted = F.col(f"_count_{side}").isNotNull() & ((F.col("kind") == "depth") | ~_present(update))
    return F.when(counted, F.col(f"_count_{side}")).otherwise(listed)


def _int_or_zero(key: str) -> tuple[Column, Column]:
    """(ok, value) for an optional integer: absent reads as 0, JSON null or non-integer is bad."""
    ok = ~_present(key) | (_kind(key) == "BIGINT")
    return ok, F.when(~_present(key), F.lit(0).cast("bigint")).otherwise(_int_of(key))


def _whole_or_zero(key: str) -> tuple[Column, Column]:
    """(ok, value) for an optional number read as a whole one, in any notation: ``17``, ``17.0``, ``"17"``."""
    numeric = _number_of(key)
    value = F.coalesce(_int_of(key), F.when(numeric.isNotNull(), F.col(f"_text{KEYS.index(key)}").try_cast("bigint")), numeric.try_cast("bigint"))
    ok = ~_present(key) | value.isNotNull()
    return ok, F.when(~_present(key), F.lit(0).cast("bigint")).otherwise(value)


def _number_or_zero(key: str) -> tuple[Column, Column]:
    """(ok, value) for an optional number: absent reads as 0, null or non-numeric is bad."""
    value = _number_of(key)
    ok = ~_present(key) | value.isNotNull()
    return ok, F.when(~_present(key), F.lit(0.0)).otherwise(value)


# --- updates and trades in their usual form ---------------------------------

WHOLE, TEXTS = pa.int64(), pa.list_(pa.list_(pa.string()))
PLAIN_FIELDS = pa.schema(
    {
        "type": pa.string(), "E": WHOLE, "T": WHOLE, "t": WHOLE, "U": WHOLE, "u": WHOLE, "timestamp_local_us": WHOLE,
        "p": pa.string(), "q": pa.string(), "m": pa.bool_(), "b": TEXTS, "a": TEXTS,
    }
)
# Only for such lines do a schema and a VARIANT surely tell the same: updates and trades with every field
# they need, each once and in its usual type, in the recorder's order. Times fit into microseconds.
NAME, NUMBER = r'"[ !#-\[\]-~]*"', r'"-?[0-9]+(?:\.[0-9]+)?"'
TIME_MS, ID = "(?:0|[1-9][0-9]{0,14})", "(?:0|[1-9][0-9]{0,17})"
PAIR = rf"\[{NUMBER},{NUMBER}\]"
SIDE = rf"\[(?:{PAIR}(?:,{PAIR})*)?\]"
SENT = rf'(?:"e":{NAME},)?"E":{TIME_MS},(?:"s":{NAME},)?'
UPDATE = rf'"type":"depth",{SENT}"U":{ID},"u":{ID},"b":{SIDE},"a":{SIDE}'
TRADE = rf'"type":"trade",{SENT}"t":{ID},"p":{NUMBER},"q":{NUMBER},"T":{TIME_MS},"m":(?:true|false)(?:,"M":(?:true|false))?'
PLAIN_LINE = rf'\A\{{(?:{UPDATE}|{TRADE}),"timestamp_local_us":{ID}\}}\z'


def _mark_plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plain = pc.match_substring_regex(batch.column("line"), PLAIN_LINE)
        yield pa.RecordBatch.from_arrays([*batch.columns, plain], [*batch.schema.names, "_is_plain"])


def _read_plain(lines: DataFrame) -> DataFrame:
    """Add ``_is_plain``: whether a schema reads the line."""
    return lines.mapInArrow(_mark_plain, T.StructType([*lines.schema, T.StructField("_is_plain", T.BooleanType())]))


def _other_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _mark_plain(batches):
        yield batch.filter(pc.invert(batch.column("_is_plain"))).drop_columns(["_is_plain"])


def _levels_of(side: pa.Array) -> pa.Array:
    numbers = side.flatten().flatten().cast(pa.float64()).to_numpy()
    ends = np.cumsum(pc.fill_null(pc.list_value_length(side), 0).to_numpy(), dtype=np.int32)
    levels = pa.StructArray.from_arrays([pa.array(numbers[0::2]), pa.array(numbers[1::2])], ["p", "q"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), levels, mask=side.is_null())


def _plain_events(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Decodes the plain lines of batches, with what ``decode_events`` tells of them, and leaves out the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.match_substring_regex(batch.column("line"), PLAIN_LINE))
            if batch.num_rows:
                told = {**dict(zip(batch.schema.names, batch.columns)), **event(batch.column("line"))}
                yield pa.RecordBatch.from_arrays([told[name] for name in names], names)

    def event(lines: pa.Array) -> dict[str, pa.Array]:
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")[0].as_buffer()
        fields = read_json(
            pa.BufferReader(text), ReadOptions(use_threads=False, block_size=text.size + 1),
            ParseOptions(explicit_schema=PLAIN_FIELDS, unexpected_field_behavior="ignore"),
        )
        read = {key: fields.column(key).combine_chunks() for key in PLAIN_FIELDS.names}
        trade = pc.equal(read["type"], "trade")

        def of_trade(values: pa.Array) -> pa.Array:
            return pc.if_else(trade, values, pa.scalar(None, values.type))

        nothing = pa.nulls(fields.num_rows, WHOLE)
        return {
            "kind": read["type"],
            "update_first": read["U"],
            "update_last": read["u"],
            "exchange_ms": read["E"],
            "trade_ms": read["T"],
            "trade_id": read["t"],
            "price": read["p"],
            "qty": read["q"],
            "taker_sold": read["m"],
            "expected_u": nothing,
            "got_u": nothing,
            "local_us": read["timestamp_local_us"],
            "n_bids": pc.list_value_length(read["b"]),
            "n_asks": pc.list_value_length(read["a"]),
            "valid": pa.array(np.ones(fields.num_rows, bool)),
            "bid_levels": _levels_of(read["b"]),
            "ask_levels": _levels_of(read["a"]),
            "exchange_us": pc.multiply(read["E"], 1000),
            "trade_us": pc.multiply(of_trade(read["T"]), 1000),
            "trade_number": of_trade(read["t"]),
            "local_us_or_zero": read["timestamp_local_us"],
            "trade_price": read["p"].cast(pa.float64()),
            "trade_qty": read["q"].cast(pa.float64()),
            "trade_sold": of_trade(read["m"]),
        }

    return run


def decode_events(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Decode every non-blank raw line into a typed event row.

    ``kind`` is ``malformed`` unless the line holds exactly one JSON object
    (torn lines, arrays, scalars and two objects on one line are
    malformed), else the ``type`` value when it is one of ``EVENT_TYPES``,
    else ``unknown_type``. Copied fields (``update_first``... ``n_asks``)
    are null unless present with the right JSON kind. ``valid`` tells
    whether the event can be applied: a snapshot needs an integer
    ``lastUpdateId`` and well-formed ``bids`` and ``asks``; a depth event
    integer ``U`` and ``u``, well-formed ``b``/``a`` when present and
    integer ``E`` and ``timestamp_local_us`` (absent reads as 0); a trade
    numeric ``E``, ``T``, ``t``, ``p``, ``q`` and ``timestamp_local_us``
    (absent reads as 0). Times must fit into microseconds. Parsed levels and trade numbers ride along for the
    book and trade jobs. ``columns`` names those wanted, by default all.
    """
    lines = _with_symbol(lines)
    others = decode_any(lines.mapInArrow(_other_lines, lines.schema))
    if columns is not None:
        others = others.select(*columns)
    return lines.mapInArrow(_plain_events(others.columns), others.schema).unionByName(others)


def _with_symbol(lines: DataFrame) -> DataFrame:
    symbol = file_name_parts(F.col("file_name"))["symbol"]
    return lines.where(~is_blank(F.col("line"))).select("file_name", "line_no", "line", symbol.alias("symbol"))


def decode_any(lines: DataFrame) -> DataFrame:
    """Decode lines as ``decode_events`` does, each as a VARIANT: right for few lines, slow for many."""
    source = ["file_name", "line_no", "line", "symbol"]
    base = _with_symbol(lines).select(
        *source,
        # Wrapping the text in [ ] makes trailing content (a second object,
        # junk after the first value) a parse error instead of being ignored.
        F.expr("try_parse_json(concat('[', line, ']'))").alias("wrapped"),
    )
    one_object = (
        F.col("wrapped").isNotNull()
        & F.col("line").rlike(r"^\s*\{")
        & F.col("line").rlike(r"\}\s*$")
        & F.expr("variant_get(wrapped, '$[1]')").isNull()
    )
    base = base.select(
        *source,
        F.when(one_object, F.expr("variant_get(wrapped, '$[0]')")).alias("v"),
    )
    fields = base.select(
        *source, F.col("v").isNull().alias("_malformed"),
        *[F.expr(f"variant_get(v, '$.{k}')").alias(_var_name(k)) for k in KEYS],
    )
    fields = fields.select(
        "*", *[F.expr(f"schema_of_variant({_var_name(k)})").alias(f"_t{i}") for i, k in enumerate(KEYS)]
    )
    etype = _get("type", "string")
    fields = fields.withColumn(
        "kind",
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when((_kind("type") == "STRING") & etype.isin(*EVENT_TYPES), etype)
        .otherwise(F.lit("unknown_type")),
    )
    base = _parse_numbers(_parse_sides(fields))
    kind = F.col("kind")

    snap_id = _int_of("lastUpdateId")
    bids_ok, bids = F.col("_ok_bids"), F.col("_levels_bids")
    asks_ok, asks = F.col("_ok_asks"), F.col("_levels_asks")
    e_ok, e_val = _int_or_zero("E")
    local_ok, local_val = _int_or_zero("timestamp_local_us")
    sent_ok, sent_val = _whole_or_zero("E")
    t_ok, t_val = _whole_or_zero("T")
    tid_ok, tid_val = _whole_or_zero("t")
    heard_ok, heard_val = _whole_or_zero("timestamp_local_us")
    p_ok, p_val = _number_or_zero("p")
    q_ok, q_val = _number_or_zero("q")
    first_id, last_id = _int_of("U"), _int_of("u")

    snapshot_ok = snap_id.isNotNull() & bids_ok & asks_ok
    depth_ok = (
        first_id.isNotNull() & last_id.isNotNull()
        & (~_present("b") | bids_ok) & (~_present("a") | asks_ok) & e_ok & local_ok & _in_us(e_val).isNotNull()
    )
    trade_ok = (
        sent_ok & t_ok & tid_ok & p_ok & q_ok & heard_ok
        & _in_us(sent_val).isNotNull() & _in_us(t_val).isNotNull()
    )

    read = F.struct(
        *source,
        kind.alias("kind"),
        first_id.alias("update_first"),
        F.coalesce(last_id, snap_id).alias("update_last"),
        _int_of("E").alias("exchange_ms"),
        _int_of("T").alias("trade_ms"),
        _int_of("t").alias("trade_id"),
        _string_of("p").alias("price"),
        _string_of("q").alias("qty"),
        F.when(_kind("m") == "BOOLEAN", _get("m", "boolean")).alias("taker_sold"),
        _int_of("expected_U").alias("expected_u"),
        _int_of("got_U").alias("got_u"),
        _int_of("timestamp_local_us").alias("local_us"),
        _level_count("bids").cast("int").alias("n_bids"),
        _level_count("asks").cast("int").alias("n_asks"),
        # Applied values: absent numbers read as 0, as the recorder's
        # consumers always have.
        F.when(kind == "snapshot", snapshot_ok)
        .when(kind == "depth", depth_ok)
        .when(kind == "trade", trade_ok)
        .alias("valid"),
        F.when(kind == "snapshot", bids).when(kind == "depth", F.coalesce(bids, F.array().cast(LEVELS))).alias("bid_levels"),
        F.when(kind == "snapshot", asks).when(kind == "depth", F.coalesce(asks, F.array().cast(LEVELS))).alias("ask_levels"),
        F.when(kind == "depth", _in_us(e_val)).when(kind == "trade", _in_us(sent_val)).alias("exchange_us"),
        F.when(kind == "trade", _in_us(t_val)).alias("trade_us"),
        F.when(kind == "trade", tid_val).alias("trade_number"),
        F.when(kind == "trade", heard_val).otherwise(local_val).alias("local_us_or_zero"),
        F.when(kind == "trade", p_val).alias("trade_price"),
        F.when(kind == "trade", q_val).alias("trade_qty"),
        F.when(kind == "trade", F.coalesce(_get("m", "boolean"), F.lit(False))).alias("trade_sold"),
    )
    # Filters on the result don't pass this step. They would take the decoding
    # with them to the scan, to be done there a second time and on fewer cores.
    return base.select(F.inline(F.array(read)))


DECODED_COLUMNS = [
    "file_name", "line_no", "kind", "update_first", "update_last", "exchange_ms", "trade_ms",
    "trade_id", "price", "qty", "taker_sold", "expected_u", "got_u", "local_us", "n_bids", "n_asks",
]


def decoded_events_view(decoded: DataFrame) -> DataFrame:
    """The public columns of ``decode_events``: one typed row per non-blank line."""
    return decoded.select(*DECODED_COLUMNS)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected lines with the reason, whatever the state of the book.

    ``malformed``: not one JSON object; ``unknown_type``: a type the book
    job does not handle; ``invalid``: a known event whose fields cannot be
    applied. The original text is kept unchanged for inspection.
    """
    reason = (
        F.when(F.col("kind").isin("malformed", "unknown_type"), F.col("kind"))
        .when(F.col("kind").isin("snapshot", "depth", "trade") & ~F.col("valid"), F.lit("invalid"))
    )
    return decoded.select("file_name", "line_no", reason.alias("reason"), "line").where(
        F.col("reason").isNotNull()
    )


# The file-name split as DuckDB SQL over a view named feed_lines, to check the Spark job:
# one row per distinct file, date and hour only for a well-formed stem with a
# real calendar date and an hour 00..23, line count including blank lines.
PARSE_FILE_NAMES_SQL = """
WITH f AS (
  SELECT file_name, count(*) AS line_count,
         regexp_replace(file_name, '\\.ndjson$', '') AS stem
  FROM feed_lines GROUP BY file_name
), p AS (
  SELECT file_name, line_count, split_part(file_name, '_', 1) AS symbol,
         regexp_extract(stem, '^[^_]+_(\\d{8})_(\\d{2})$', 1) AS ymd,
         regexp_extract(stem, '^[^_]+_(\\d{8})_(\\d{2})$', 2) AS hh
  FROM f
), d AS (
  SELECT *, try_strptime(ymd, '%Y%m%d')::DATE AS dt FROM p
)
SELECT file_name, symbol,
       CASE WHEN dt IS NOT NULL AND strftime(dt, '%Y%m%d') = ymd AND hh <> '' AND CAST(hh AS INT) <= 23
            THEN dt END AS date,
       CASE WHEN dt IS NOT NULL AND strftime(dt, '%Y%m%d') = ymd AND hh <> '' AND CAST(hh AS INT) <= 23
            THEN CAST(hh AS INT) END AS hour,
       line_count
FROM d
"""
