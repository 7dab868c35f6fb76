"""Document fingerprints from closed syncmers.

A run of k bytes is a closed syncmer if the smallest hash among its inner
runs of s bytes stands first or last in it. Whether it is one depends on
its own bytes alone, so edits elsewhere in a text leave it in place. The
fingerprint is a string of all syncmers and where they stand, so it grows
with the text; two texts are alike as far as they share them in the same
order.

Each syncmer takes nine characters of six bits: 48 bits of its hash, then its
distance from the one before. One of any K - S neighbouring runs is a syncmer,
so the distance always fits.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quoteflow.llm.common import mixed, words_at

K, S = 24, 8
DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
SHIFTS = np.arange(48, -1, -6).astype(np.uint64)

FINGERPRINT = "string"


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` (at least 8) bytes from each position on."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    words = words_at(data)
    total = np.full(n, size, np.uint64)
    for at in [*range(0, size - 8, 8), size - 8]:
        total = mixed(total ^ words[at : at + n])
    return total


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def closed_syncmers(data: np.ndarray, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers of a text's bytes."""
    inner = _hashes(data, s)
    if len(data) < k:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    smallest = _window_min(inner, k - s + 1)
    n = len(data) - k + 1
    at = np.flatnonzero((inner[:n] == smallest) | (inner[k - s : k - s + n] == smallest))
    return at, _hashes(data, k)[at]


def fingerprint_bytes(text: bytes) -> str:
    """All closed syncmers of a text, in its order.

    A text without any syncmer is one anchor of its own; an empty text has none.
    """
    if not text:
        return ""
    at, hashes = closed_syncmers(np.frombuffer(text, np.uint8))
    if len(at) == 0:
        padded = np.frombuffer(text + bytes(8), np.uint8)
        at, hashes = np.zeros(1, np.int64), _hashes(padded, len(padded))
    steps = np.diff(at, prepend=0).astype(np.uint64)
    values = (hashes >> np.uint64(16) << np.uint64(6)) | steps
    return DIGITS[(values[:, None] >> SHIFTS) & np.uint64(63)].tobytes().decode("ascii")


def anchors(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes that a fingerprint holds."""
    values = np.zeros(256, np.uint64)
    values[DIGITS] = np.arange(64)
    digits = values[np.frombuffer(fingerprint.encode("ascii"), np.uint8)].reshape(-1, len(SHIFTS))
    hashes = np.zeros(len(digits), np.uint64)
    for k in range(len(SHIFTS) - 1):
        hashes = hashes << np.uint64(6) | digits[:, k]
    return np.cumsum(digits[:, -1].astype(np.int64)), hashes


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """Hashes changed by how often each came before, so that none comes twice."""
    order = np.argsort(hashes, kind="stable")
    ordered, at = hashes[order], np.arange(len(hashes))
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(at)]
    before = at - np.maximum.accumulate(np.where(new, at, 0))
    out = np.empty_like(hashes)
    out[order] = ordered ^ mixed(before.astype(np.uint64))
    return out


def likeness(a: str, b: str) -> float:
    """Share of the anchors of both texts that stand in both, in the same order."""
    if not a or not b:
        return float(not a and not b)
    (_, in_a), (_, in_b) = anchors(a), anchors(b)
    _, where_a, where_b = np.intersect1d(_numbered(in_a), _numbered(in_b), return_indices=True)
    places = where_b[np.argsort(where_a)]
    run: list[int] = []  # longest rising run of places in b
    if np.all(places[1:] > places[:-1]):
        run = places.tolist()
    else:
        for at in places.tolist():
            place = bisect_left(run, at)
            run[place : place + 1] = [at]
    return len(run) / (len(in_a) + len(in_b) - len(places))


def fingerprint_pairs(columns: list[str]):
    """Function for mapInArrow: fingerprints of several text columns of a row, and the likeness of the first to the others.

    The other columns pass through. Each text column ``c`` becomes ``c_print``,
    and each but the first adds ``c_likeness``. Doing all in one step means a
    row's texts go to Python once and don't travel on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = {c: batch.column(c) for c in batch.schema.names if c not in columns}
            prints = {}
            for c in columns:
                prints[c] = [fingerprint_bytes((t or "").encode("utf-8", "replace")) for t in batch.column(c).to_pylist()]
            for c in columns:
                kept[f"{c}_print"] = pa.array(prints[c], pa.string())
            for c in columns[1:]:
                kept[f"{c}_likeness"] = pa.array([likeness(a, b) for a, b in zip(prints[columns[0]], prints[c])], pa.float64())
            yield pa.RecordBatch.from_pydict(kept)

    return run
