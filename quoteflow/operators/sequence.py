"""Sequence validation of depth updates (book liveness, gaps, stale deltas).

The book for a symbol goes live at each valid snapshot and stays live until
the first broken delta: a gap in update ids, a stale or repeated delta, a
delta whose fields cannot be applied, or a recorder gap marker. After that
every delta is skipped until the next valid snapshot.

This looks sequential but is not. An *epoch* is one valid snapshot and all
lines up to the next one. Until an epoch's first failure every delta was
accepted, so the expected first id of a delta is the previous chain row's
last id plus one; after the first failure every delta is ``NOT_SYNCED``.
Windows compute it without any Python, per (symbol, epoch, raw file) chunk
so that a long epoch is spread over its files; a tiny per-chunk table
carries the previous id and any earlier failure across file boundaries.

Epoch numbers are a running count of valid snapshots in log order. They are
computed without ever putting a whole symbol in one task: snapshots are
counted per file (a tiny table), prefix-summed across each symbol's files
and joined back, and inside a file the line numbers of the file's own
snapshots settle the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.sources.feed import file_name_parts

OUTCOMES = ("OK", "GAP", "OUT_OF_ORDER", "NOT_SYNCED", "INVALID", "SKIPPED_STALE")


def _valid_snapshot():
    return (F.col("kind") == "snapshot") & F.col("valid")


def _at_or_before(lines: Column, line: Column) -> Column:
    """How many of the sorted, distinct ``lines`` don't come after ``line``.

    That is the line's place among them, one more if it is itself one of them. (A lambda over the
    array would do the same, but predicate pushdown does not see its outer reference.)
    """
    # Arrays that are known to hold no null are sorted as plain numbers.
    place = F.array_position(F.sort_array(F.array_append(lines, F.coalesce(line, F.lit(0).cast("bigint")))), line)
    return place - F.when(F.array_contains(lines, line), 0).otherwise(1)


def assign_epochs(
    decoded: DataFrame,
    broadcast_files: bool = False,
    snapshots: DataFrame | None = None,
    log_files: DataFrame | None = None,
) -> DataFrame:
    """Add ``epoch``: the number of valid snapshots up to and including each line; and its file's ``date``.

    0 means no snapshot has been seen yet in the symbol's log order. The
    per-file table (one row per raw file) is broadcast when the caller has
    counted the files and found them few, so the lines are not shuffled
    for the join. ``snapshots``, when given, holds decoded lines that
    include every snapshot (a cheap superset), so the per-file table need
    not decode the whole log a second time; ``log_files`` then names every
    file (symbol, file_name), which would take a second decoding too.
    """
    is_snap = _valid_snapshot()
    source = decoded if snapshots is None else snapshots
    files = source.groupBy("symbol", "file_name").agg(
        F.count_if(is_snap).alias("file_snapshots"),
        F.sort_array(F.collect_set(F.when(is_snap, F.col("line_no")))).alias("snapshot_lines"),
    )
    if snapshots is not None:
        # Files with no snapshot candidate still need their epoch offset.
        every = (decoded if log_files is None else log_files).select("symbol", "file_name").distinct()
        files = every.join(files, ["symbol", "file_name"], "left").select(
            "symbol", "file_name",
            F.coalesce("file_snapshots", F.lit(0)).alias("file_snapshots"),
            F.array_compact(F.coalesce("snapshot_lines", F.array().cast("array<bigint>"))).alias("snapshot_lines"),
        )
    before = Window.partitionBy("symbol").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(
        "symbol",
        "file_name",
        F.coalesce(F.sum("file_snapshots").over(before), F.lit(0)).cast("bigint").alias("epoch_offset"),
        "snapshot_lines",
        F.greatest(F.lit(1), F.ceil(F.sqrt(F.size("snapshot_lines")))).cast("int").alias("group_size"),
    )
    # A long file holds many snapshots. They are put in groups, so that a line
    # is compared with the groups' first lines and with those of one group.
    first = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("snapshot_lines")), F.col("group_size"))
    files = files.withColumn(
        "snapshot_groups", F.transform(first, lambda i: F.slice("snapshot_lines", i, F.col("group_size")))
    ).withColumn("group_heads", F.array_compact(F.transform("snapshot_groups", lambda g: F.get(g, 0))))
    # A file's name tells its date; reading it once a file is far cheaper than once a line.
    files = files.drop("snapshot_lines").withColumn("date", file_name_parts(F.col("file_name"))["date"])
    if broadcast_files:
        files = F.broadcast(files)
    line, group = F.col("line_no"), F.col("_group").cast("int")
    within = _at_or_before(F.get("snapshot_groups", group - 1), line)
    at_or_before = F.when(group > 0, (group - 1) * F.col("group_size") + within).otherwise(0)
    return (
        decoded.join(files, ["symbol", "file_name"], "left")
        .withColumn("_group", _at_or_before(F.col("group_heads"), line))
        .withColumn("epoch", F.col("epoch_offset") + at_or_before.cast("bigint"))
        .drop("epoch_offset", "group_size", "snapshot_groups", "group_heads", "_group")
    )


CHUNK = ["symbol", "epoch", "file_name"]


def _carry(rows: DataFrame, summary: dict, name_agg: str, carried) -> DataFrame:
    """Join to each row a value folded over the earlier chunks (files) of its epoch.

    ``summary`` maps a column name to an aggregate over a chunk's rows;
    ``carried(col, window)`` folds that column over the preceding chunks.
    The per-chunk table is tiny: one row per raw file and epoch.
    """
    chunks = rows.groupBy(*CHUNK).agg(*[agg.alias(n) for n, agg in summary.items()])
    earlier = Window.partitionBy("symbol", "epoch").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    col = next(iter(summary))
    chunks = chunks.select(*CHUNK, carried(F.col(col), earlier).alias(name_agg))
    return rows.join(chunks, CHUNK, "left")


def classify_chain(epoched: DataFrame, bridge: bool = False) -> DataFrame:
    """Classify the book-relevant lines of each epoch.

    Input: rows of ``assign_epochs``. Output: one row per depth line, valid
    snapshot and gap marker, with ``outcome`` for depth lines (null for the
    others) and ``expected_u`` (last id + 1 while the book is live).

    With ``bridge=True`` the recorder's initial-sync rule applies: after a
    snapshot with id L and before the epoch's first accepted delta, deltas
    with u <= L are ``SKIPPED_STALE`` (the book stays live), the first with
    U <= L + 1 <= u is accepted and one with U > L + 1 is a gap.

    Windows run per (symbol, epoch, file) chunk, so a long epoch is spread
    over its files. What a chunk needs from the epoch's earlier files (the
    previous chain row's id, whether a delta already bridged the snapshot,
    whether the book already failed) comes from tiny per-chunk tables
    folded over the preceding files and joined back.
    """
    chain_kind = F.col("kind").isin("depth", "gap_marker") | _valid_snapshot()
    rows = epoched.where(chain_kind)
    live = rows.where(F.col("epoch") >= 1).repartition(*CHUNK)
    dead = rows.where(F.col("epoch") == 0)

    w = Window.partitionBy(*CHUNK).orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_depth = F.col("kind") == "depth"
    valid = F.coalesce(F.col("valid"), F.lit(False))
    first, last = F.col("update_first"), F.col("update_last")

    def any_before(flag):
        return F.coalesce(F.max(F.when(flag, 1).otherwise(0)).over(before), F.lit(0)) == 1

    def any_earlier(c, win):
        return F.coalesce(F.max(c.cast("int")).over(win), F.lit(0)) == 1

    if bridge:
        # One valid snapshot per epoch: its id is the epoch's sync point.
        snaps = live.where(F.col("kind") == "snapshot").groupBy("symbol", "epoch").agg(
            F.max("update_last").alias("snap_id")
        )
        live = live.join(snaps, ["symbol", "epoch"], "left")
        snap = F.col("snap_id")
        bridging = is_depth & valid & (first <= snap + 1) & (last >= snap + 1)
        live = live.withColumn("_bridging", bridging)
        live = _carry(live, {"_b": F.bool_or("_bridging")}, "_bridged_earlier", any_earlier)
        live = live.withColumn(
            "bridged_before", F.coalesce(F.col("_bridged_earlier"), F.lit(False)) | any_before(F.col("_bridging"))
        )
        pre = ~F.col("bridged_before")
        stale = is_depth & valid & pre & (last <= snap)
        live = live.withColumn("chain_u", F.when(~stale & (F.col("kind") != "gap_marker"), last))
        live = _carry(
            live, {"_u": F.max_by("chain_u", F.when(F.col("chain_u").isNotNull(), F.col("line_no")))},
            "_u_earlier", lambda c, win: F.last(c, ignorenulls=True).over(win),
        )
        live = live.withColumn(
            "prev_u", F.coalesce(F.last("chain_u", ignorenulls=True).over(before), F.col("_u_earlier"))
        )
        expected = F.when(pre, snap + 1).otherwise(F.col("prev_u") + 1)
        step = (
            F.when(~valid, F.lit("INVALID"))
            .when(pre & stale, F.lit("SKIPPED_STALE"))
            .when(pre & (first <= snap + 1), F.lit("OK"))
            .when(pre, F.lit("GAP"))
            .when(first > F.col("prev_u") + 1, F.lit("GAP"))
            .when(first < F.col("prev_u") + 1, F.lit("OUT_OF_ORDER"))
            .when(first == F.col("prev_u") + 1, F.lit("OK"))
            .otherwise(F.lit("INVALID"))
        )
    else:
        return _classify_strict(live, dead, epoched.columns)
    live = live.withColumn("step", F.when(is_depth, step)).withColumn("expected_live", expected)
    fails = (F.col("kind") == "gap_marker") | (is_depth & ~F.col("step").isin("OK", "SKIPPED_STALE"))
    live = live.withColumn("_fails", fails)
    live = _carry(live, {"_f": F.bool_or("_fails")}, "_failed_earlier", any_earlier)
    live = live.withColumn(
        "failed_before", F.coalesce(F.col("_failed_earlier"), F.lit(False)) | any_before(F.col("_fails"))
    )
    outcome = F.when(is_depth, F.when(F.col("failed_before"), F.lit("NOT_SYNCED")).otherwise(F.col("step")))
    # The recorder's own gap-marker fields are not needed past decoding.
    keep = [c for c in epoched.columns if c not in ("expected_u", "got_u")]
    live = live.select(
        *keep,
        outcome.alias("outcome"),
        F.when(is_depth & ~F.col("failed_before"), F.col("expected_live")).alias("expected_u"),
    )
    dead = dead.select(
        *keep,
        F.when(is_depth, F.lit("NOT_SYNCED")).alias("outcome"),
        F.lit(None).cast("bigint").alias("expected_u"),
    )
    return live, dead


def _strict_step(valid, first, expected):
    return (
        F.when(~valid, F.lit("INVALID"))
        .when(first > expected, F.lit("GAP"))
        .when(first < expected, F.lit("OUT_OF_ORDER"))
        .when(first == expected, F.lit("OK"))
        .otherwise(F.lit("INVALID"))
    )


def _classify_strict(live: DataFrame, dead: DataFrame, columns) -> tuple[DataFrame, DataFrame]:
    """The strict rule per (symbol, epoch, file) chunk with one per-chunk table.

    Inside a chunk every row but the first knows its predecessor. The
    chunk table holds each chunk's first row, last id and whether a later
    row failed; an ordered pass over that table re-checks each first row
    against the previous chunk's last id and folds failures over the
    earlier files, and one join hands both back to the rows.
    """
    w = Window.partitionBy(*CHUNK).orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_depth = F.col("kind") == "depth"
    valid = F.coalesce(F.col("valid"), F.lit(False))
    first, last = F.col("update_first"), F.col("update_last")

    def fails_if(step):
        return (F.col("kind") == "gap_marker") | (is_depth & (step != "OK"))

    rows = live.withColumns({"_rn": F.row_number().over(w), "_lag": F.lag(last).over(w)})
    inner_step = _strict_step(valid, first, F.col("_lag") + 1)
    chunks = rows.groupBy(*CHUNK).agg(
        F.min_by(F.struct("kind", valid.alias("valid"), "update_first"), "_rn").alias("head"),
        F.max_by("update_last", "_rn").alias("last_u"),
        F.bool_or((F.col("_rn") > 1) & fails_if(inner_step)).alias("inner_fail"),
    )
    ew = Window.partitionBy("symbol", "epoch").orderBy("file_name")
    prev_u = F.lag("last_u").over(ew)
    head_step = _strict_step(F.col("head.valid"), F.col("head.update_first"), prev_u + 1)
    head_fail = (F.col("head.kind") == "gap_marker") | ((F.col("head.kind") == "depth") & (head_step != "OK"))
    chunks = chunks.withColumns({"_u_earlier": prev_u, "_chunk_fail": head_fail | F.col("inner_fail")})
    chunks = chunks.select(
        *CHUNK, "_u_earlier",
        (F.coalesce(F.max(F.col("_chunk_fail").cast("int")).over(ew.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) == 1)
        .alias("_failed_earlier"),
    )
    rows = rows.join(chunks, CHUNK, "left")
    expected = F.when(F.col("_rn") == 1, F.col("_u_earlier")).otherwise(F.col("_lag")) + 1
    step = F.when(is_depth, _strict_step(valid, first, expected))
    rows = rows.withColumns({"step": step, "expected_live": expected})
    fails = (F.col("kind") == "gap_marker") | (is_depth & (F.col("step") != "OK"))
    failed_before = F.col("_failed_earlier") | (
        F.coalesce(F.max(F.when(fails, 1).otherwise(0)).over(before), F.lit(0)) == 1
    )
    rows = rows.withColumn("failed_before", failed_before)
    keep = [c for c in columns if c not in ("expected_u", "got_u")]
    live = rows.select(
        *keep,
        F.when(is_depth, F.when(F.col("failed_before"), F.lit("NOT_SYNCED")).otherwise(F.col("step"))).alias("outcome"),
        F.when(is_depth & ~F.col("failed_before"), F.col("expected_live")).alias("expected_u"),
    )
    dead = dead.select(
        *keep,
        F.when(is_depth, F.lit("NOT_SYNCED")).alias("outcome"),
        F.lit(None).cast("bigint").alias("expected_u"),
    )
    return live, dead


def sequence_outcomes(epoched: DataFrame, bridge: bool = False) -> DataFrame:
    """One row per depth line: symbol, epoch, ids, expected_u and outcome."""
    live, dead = classify_chain(epoched, bridge=bridge)
    cols = ["file_name", "line_no", "symbol", "epoch", "update_first", "update_last", "expected_u", "outcome"]
    return (
        live.where(F.col("kind") == "depth").select(*cols)
        .unionByName(dead.where(F.col("kind") == "depth").select(*cols))
    )


def derived_gap_markers(outcomes: DataFrame) -> DataFrame:
    """Breaks in update-id continuity, as the recorder would mark them.

    One row per depth line classified ``GAP`` or ``OUT_OF_ORDER``:
    expected_u (last id + 1), got_u (the line's first id), its receipt
    time. ``outcomes`` are depth outcomes carrying ``local_us``.
    """
    return outcomes.where(F.col("outcome").isin("GAP", "OUT_OF_ORDER")).select(
        "file_name",
        "line_no",
        "symbol",
        "expected_u",
        F.col("update_first").alias("got_u"),
        "local_us",
        F.col("outcome").alias("kind"),
    )
