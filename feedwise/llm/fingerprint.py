"""Document fingerprints from closed syncmers.

A run of ``K`` characters is an anchor if the smallest of its inner runs of ``S``
characters stands at either edge. Whether it is one depends on its own characters
alone, so an edit elsewhere leaves the other anchors in place. A fingerprint keeps
the anchors with the smallest hashes and their positions; two fingerprints are
alike as far as they share anchors in about the same order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

K, S, KEPT = 10, 4, 64
PIECE_CHARS = 1 << 20
ANCHOR = np.dtype([("hash", "<u4"), ("at", "<u4")])


def _runs(values: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(max(0, len(values) - n + 1), np.uint64)
    for k in range(n):
        out = out * np.uint64(0x100000001B3) + values[k:k + len(out)]
    out ^= out >> np.uint64(29)
    return (out * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)


def anchors(text: str) -> np.ndarray:
    """The fingerprint's anchors, by hash; an anchor that repeats counts at its first position."""
    best = np.zeros(0, ANCHOR)
    framed = "\x02" * (K - 1) + text + "\x03" * (K - 1)
    for start in range(0, len(framed) - K + 1, PIECE_CHARS):
        piece = framed[start:start + PIECE_CHARS + K - 1]
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        inner, own = _runs(chars, S), _runs(chars, K)
        low = inner
        for shift in (1, 2, 3):  # smallest of 2, 4 and 7 neighbours
            low = np.minimum(low[:-shift], low[shift:])
        chosen = np.flatnonzero((low == inner[:len(own)]) | (low == inner[K - S:]))
        found = np.zeros(len(chosen), ANCHOR)
        found["hash"], found["at"] = own[chosen], chosen + start
        found = np.concatenate([best, found])
        _, first = np.unique(found["hash"], return_index=True)
        best = found[first[:KEPT]]
    return best


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; of a null or empty one, an empty string."""
    return base64.b64encode(anchors(text).tobytes()).decode() if text else ""


def likeness(a: str, b: str) -> float:
    """From 0 (nothing shared) to 1 (equal): about twice the shared part over the sum of both texts."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(s), ANCHOR) for s in (a, b))
    union = np.union1d(x["hash"], y["hash"])[:KEPT]
    shared, i, j = np.intersect1d(x["hash"], y["hash"], assume_unique=True, return_indices=True)
    known = shared <= union[-1]
    shift = x["at"][i][known].astype(np.int64) - y["at"][j][known]
    if not len(shift):
        return 0.0
    reach = max(K, int(max(x["at"].max(), y["at"].max())) // 4)
    share = np.count_nonzero(np.abs(shift - np.median(shift)) <= reach) / len(union)
    return 2 * share / (1 + share)


def fingerprint_texts(docs: DataFrame, text: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` without the named text columns, with their fingerprints and likeness.

    Adds fingerprint for ``text`` and, for each column x in ``others``, x_fingerprint and near_x,
    its likeness to ``text``.
    """
    texts = (text, *others)
    fields = [f for f in docs.schema if f.name not in texts]
    added = ["fingerprint", *(f"{n}_fingerprint" for n in others)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [[fingerprint(t) for t in batch.column(len(fields) + k).to_pylist()] for k in range(len(texts))]
            near = [pa.array([likeness(a, b) for a, b in zip(made[0], m)], pa.float64()) for m in made[1:]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(fields)], *(pa.array(m, pa.string()) for m in made), *near],
                [*(f.name for f in fields), *added, *(f"near_{n}" for n in others)])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    schema += [f"{n} string" for n in added] + [f"near_{n} double" for n in others]
    return docs.select(*[f"`{f.name}`" for f in fields], *texts).mapInArrow(run, ", ".join(schema))
