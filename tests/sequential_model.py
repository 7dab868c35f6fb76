"""A plain-Python, line-by-line model of feed normalisation, used as a test oracle.

It walks each symbol's lines in (file_name, line_no) order with one mutable
book, exactly as the rules are stated, so the distributed job can be
compared against an obviously sequential implementation.
"""

from __future__ import annotations

import json
import math
import re

TYPES = ("snapshot", "depth", "trade", "gap_marker")


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _num(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        try:
            return float(x)
        except ValueError:
            return None
    return None


def _levels(x):
    if not isinstance(x, list):
        return None
    out = []
    for lv in x:
        if not isinstance(lv, list) or len(lv) != 2:
            return None
        if not (isinstance(lv[0], str) and isinstance(lv[1], str)):
            return None
        p, q = _num(lv[0]), _num(lv[1])
        if p is None or q is None:
            return None
        out.append((p, q))
    return out


def parse_date(file_name):
    stem = re.sub(r"\.ndjson$", "", file_name)
    m = re.match(r"^[^_]+_(\d{8})_(\d{2})$", stem)
    if not m:
        return None
    import datetime

    try:
        d = datetime.date(int(m.group(1)[:4]), int(m.group(1)[4:6]), int(m.group(1)[6:]))
    except ValueError:
        return None
    if int(m.group(2)) > 23:
        return None
    return d


def _pad(xs, depth):
    return xs + [math.nan] * (depth - len(xs))


def decode(line):
    """(kind, object or None)."""
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    t = obj.get("type")
    if isinstance(t, str) and t in TYPES:
        return t, obj
    return "unknown_type", obj


def normalise(rows, depth=20, bridge=False):
    """rows: iterable of (file_name, line_no, line).

    Returns (book_rows, outcomes, stats): book rows as dicts, depth outcomes
    keyed by (file_name, line_no), and per-file counter dicts.
    """
    by_symbol = {}
    for f, n, line in rows:
        by_symbol.setdefault(f.split("_", 1)[0], []).append((f, n, line))
    book_out, outcomes, stats = [], {}, {}
    for symbol, lines in by_symbol.items():
        lines.sort(key=lambda r: (r[0], r[1]))
        live = False
        last = None
        snap_id = None
        bridged = True
        bids, asks = {}, {}
        epoch = 0
        for f, n, line in lines:
            st = stats.setdefault(f, dict(snapshot_rows=0, trade_rows=0, malformed_lines=0,
                                          invalid_events=0, pre_sync_skipped=0, gaps=0,
                                          out_of_order=0, gap_markers=0, unknown_type=0,
                                          first_exchange_us=None, last_exchange_us=None,
                                          max_interarrival_us=0, _prev=None))
            if line.strip() == "":
                continue
            kind, o = decode(line)
            if kind == "malformed":
                st["malformed_lines"] += 1
                continue
            if kind == "unknown_type":
                st["unknown_type"] += 1
                continue
            if kind == "snapshot":
                b, a = _levels(o.get("bids")), _levels(o.get("asks"))
                if not _is_int(o.get("lastUpdateId")) or b is None or a is None:
                    st["invalid_events"] += 1
                    continue
                bids = {p: q for p, q in b if q > 0}
                asks = {p: q for p, q in a if q > 0}
                last = o["lastUpdateId"]
                snap_id = last
                bridged = not bridge
                live = True
                epoch += 1
                continue
            if kind == "gap_marker":
                st["gap_markers"] += 1
                live = False
                continue
            if kind == "trade":
                if all(k not in o or _num(o[k]) is not None for k in ("E", "T", "t", "timestamp_local_us", "p", "q")):
                    st["trade_rows"] += 1
                else:
                    st["invalid_events"] += 1
                continue
            # depth
            key = (f, n)
            if not live:
                st["pre_sync_skipped"] += 1
                outcomes[key] = ("NOT_SYNCED", epoch, None)
                continue
            U, u = o.get("U"), o.get("u")
            bl = _levels(o["b"]) if "b" in o else []
            al = _levels(o["a"]) if "a" in o else []
            e_ok = ("E" not in o) or _is_int(o["E"])
            l_ok = ("timestamp_local_us" not in o) or _is_int(o["timestamp_local_us"])
            expected = (snap_id + 1) if not bridged else last + 1
            if not (_is_int(U) and _is_int(u)) or bl is None or al is None or not e_ok or not l_ok:
                st["invalid_events"] += 1
                outcomes[key] = ("INVALID", epoch, expected)
                live = False
                continue
            if not bridged:
                if u <= snap_id:
                    outcomes[key] = ("SKIPPED_STALE", epoch, expected)
                    continue
                if U > snap_id + 1:
                    st["gaps"] += 1
                    outcomes[key] = ("GAP", epoch, expected)
                    live = False
                    continue
                bridged = True
            elif U != last + 1:
                if U > last + 1:
                    st["gaps"] += 1
                    outcomes[key] = ("GAP", epoch, expected)
                else:
                    st["out_of_order"] += 1
                    outcomes[key] = ("OUT_OF_ORDER", epoch, expected)
                live = False
                continue
            for p, q in bl:
                if q == 0:
                    bids.pop(p, None)
                else:
                    bids[p] = q
            for p, q in al:
                if q == 0:
                    asks.pop(p, None)
                else:
                    asks[p] = q
            last = u
            outcomes[key] = ("OK", epoch, expected)
            ex = o.get("E", 0) * 1000
            tb = sorted(bids.items(), reverse=True)[:depth]
            ta = sorted(asks.items())[:depth]
            date = parse_date(f)
            st["snapshot_rows"] += 1
            if st["first_exchange_us"] is None:
                st["first_exchange_us"] = ex
            st["last_exchange_us"] = ex
            if st["_prev"] is not None:
                st["max_interarrival_us"] = max(st["max_interarrival_us"], ex - st["_prev"])
            st["_prev"] = ex
            if date is not None:
                book_out.append(dict(
                    symbol=symbol, last_update_id=u, timestamp_exchange_us=ex,
                    timestamp_local_us=o.get("timestamp_local_us", 0), date=date,
                    bid_prices=_pad([p for p, _ in tb], depth), bid_quantities=_pad([q for _, q in tb], depth),
                    ask_prices=_pad([p for p, _ in ta], depth), ask_quantities=_pad([q for _, q in ta], depth),
                    file_name=f, line_no=n,
                ))
    for f, st in stats.items():
        st.pop("_prev")
        if parse_date(f) is None:
            st["snapshot_rows"] = 0
            st["trade_rows"] = 0
    return book_out, outcomes, stats
