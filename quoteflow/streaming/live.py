"""Live scoring: book rows, features and up-probability computed as the feed streams in.

One ``applyInPandasWithState`` per symbol keeps the book (as in
``streaming.normalise``) and a trailing buffer of the last ``BUFFER_ROWS``
book-row scalars with their session ids. Each micro-batch rebuilds the
symbol's new book rows, computes their features from the buffer and the new
rows only, so a row never sees a later one, and scores the complete rows
with the model fixed when the stream starts. Labels need ten later rows, so
they are joined afterwards from the batch feature table.

The feature rules are the batch ones (``operators.features``): sessions
split at time steps over 5 s; rolling frames end at the current row and
stay inside the session.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from quoteflow.operators.book import BOOK_DEPTH
from quoteflow.operators.features import MODEL_FEATURES
from quoteflow.operators.ordering import SESSION_GAP_US
from quoteflow.sources.feed import decode_events
from quoteflow.streaming.normalise import BookState, book_events, sorted_events

BUFFER_ROWS = 110
BUFFER_COLUMNS = ["t", "uid", "session", "bq", "aq", "mp", "spread_bps", "d5"]
BUFFER_TYPES = {"t": "int64", "uid": "int64", "session": "int64", "bq": "float64", "aq": "float64",
                "mp": "float64", "spread_bps": "float64", "d5": "float64"}

STATE_SCHEMA = (
    "live boolean, last_id bigint, bid_p array<double>, bid_q array<double>, ask_p array<double>, "
    "ask_q array<double>, session bigint, buf_t array<bigint>, buf_uid array<bigint>, "
    "buf_session array<bigint>, buf_bq array<double>, buf_aq array<double>, buf_mp array<double>, "
    "buf_spread array<double>, buf_d5 array<double>"
)

OUTPUT_SCHEMA = "symbol string, timestamp_exchange_us bigint, last_update_id bigint, prob_up double"


def _level(arr, i):
    v = arr[i] if i < len(arr) else np.nan
    return np.nan if v is None else float(v)


def _scalars(rows: list[tuple]) -> pd.DataFrame:
    """Quotes, imbalances and top-five depth of new book rows (NaN for missing levels)."""
    recs = []
    for t, _local, _sym, uid, bp, bq, ap, aq, _f, _l in rows:
        b0, bq0, a0, aq0 = _level(bp, 0), _level(bq, 0), _level(ap, 0), _level(aq, 0)
        mid = (a0 + b0) / 2
        den = bq0 + aq0
        mp = (a0 * bq0 + b0 * aq0) / den if den != 0 else np.nan
        rec = {
            "t": t, "uid": uid, "best_bid": b0, "best_ask": a0, "bq": bq0, "aq": aq0, "mp": mp,
            "spread_bps": (a0 - b0) * 10000 / mid if mid != 0 else np.nan,
            "d5": float(np.nansum(np.array(bq[:5] + aq[:5], dtype=float))),
        }
        for k in (1, 3, 5, 10):
            bsum = float(np.nansum(np.array(bq[:k], dtype=float)))
            asum = float(np.nansum(np.array(aq[:k], dtype=float)))
            rec[f"imbalance_{k}"] = (bsum - asum) / (bsum + asum) if bsum + asum != 0 else np.nan
        recs.append(rec)
    return pd.DataFrame(recs)


def _features(frame: pd.DataFrame) -> pd.DataFrame:
    """Rolling features within each session of buffer plus new rows (rows in time order)."""
    g = frame.groupby("session", sort=False)
    frame["ofi_raw"] = (frame.bq - g.bq.shift(1)) - (frame.aq - g.aq.shift(1))
    roll = g.ofi_raw.rolling(100, min_periods=2)
    mean = roll.mean().reset_index(level=0, drop=True)
    std = roll.std().reset_index(level=0, drop=True)
    frame["ofi_z"] = (frame.ofi_raw - mean) / (std + 1e-9)
    frame["r"] = frame.mp / g.mp.shift(1) - 1
    g = frame.groupby("session", sort=False)
    frame["realised_vol_1s"] = g.r.rolling(10, min_periods=2).std().reset_index(level=0, drop=True)
    frame["realised_vol_5s"] = g.r.rolling(50, min_periods=2).std().reset_index(level=0, drop=True)
    peak = g.d5.rolling(100, min_periods=1).max().reset_index(level=0, drop=True)
    first = g.cumcount() == 0
    frame["depth_drop_5"] = np.where(first, np.nan, frame.d5 / (peak + 1e-9))
    frame["microprice"] = frame.mp
    return frame


def make_live_fn(models: dict[str, tuple], depth: int = BOOK_DEPTH, gap_us: int = SESSION_GAP_US):
    """State function scoring new rows with ``models[symbol] = (means, scales, coefs, intercept)``."""

    def score(key, pdfs: Iterator[pd.DataFrame], state):
        symbol = key[0]
        book = BookState(depth)
        session, buf = 0, pd.DataFrame({c: pd.Series(dtype=t) for c, t in BUFFER_TYPES.items()})
        if state.exists:
            saved = state.get
            book.load(saved[:6])
            session = saved[6]
            buf = pd.DataFrame(dict(zip(BUFFER_COLUMNS, saved[7:]))).astype(BUFFER_TYPES)
        events = sorted_events(pdfs)
        rows = book.apply(events, symbol) if events is not None else []
        out = pd.DataFrame(columns=["symbol", "timestamp_exchange_us", "last_update_id", "prob_up"])
        if rows:
            new = _scalars(rows).sort_values(["t", "uid"], kind="stable").reset_index(drop=True)
            prev_t = buf.t.iloc[-1] if len(buf) else None
            sessions = []
            for t in new.t:
                if prev_t is not None and t - prev_t > gap_us:
                    session += 1
                sessions.append(session)
                prev_t = t
            new["session"] = sessions
            frame = pd.concat([buf.assign(_new=False), new.assign(_new=True)], ignore_index=True)
            frame = _features(frame)
            fresh = frame[frame._new].copy()
            model = models.get(symbol)
            if model is not None:
                means, scales, coefs, intercept = model
                x = fresh[MODEL_FEATURES].to_numpy(dtype=float)
                ok = ~np.isnan(x).any(axis=1) & ~fresh.best_bid.isna().to_numpy() & ~fresh.best_ask.isna().to_numpy()
                z = (x - np.asarray(means)) / np.asarray(scales)
                prob = 1 / (1 + np.exp(-(intercept + z @ np.asarray(coefs))))
                out = pd.DataFrame({
                    "symbol": symbol, "timestamp_exchange_us": fresh.t.to_numpy()[ok],
                    "last_update_id": fresh.uid.to_numpy()[ok], "prob_up": prob[ok],
                })
            buf = frame[BUFFER_COLUMNS].tail(BUFFER_ROWS)
        state.update((
            *book.dump(), int(session),
            *[[int(v) for v in buf[c]] for c in ("t", "uid", "session")],
            *[[float(v) for v in buf[c]] for c in ("bq", "aq", "mp", "spread_bps", "d5")],
        ))
        yield out

    return score


def live_scores(lines: DataFrame, models: dict[str, tuple], depth: int = BOOK_DEPTH) -> DataFrame:
    """Scores of new book rows from a streaming DataFrame of raw lines."""
    events = book_events(decode_events(lines))
    return events.groupBy("symbol").applyInPandasWithState(
        make_live_fn(models, depth), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
