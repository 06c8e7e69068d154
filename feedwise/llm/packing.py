"""Packing tokenized documents into training sequences of fixed length.

Every document is tokenized whole, closed by an end id and cut into pieces of at
most ``max_tokens``. Shortest-pack-first packing then works on the histogram of
piece lengths alone, which has at most ``max_tokens`` entries however large the
corpus: lengths are placed longest first, each into the shortest pack with room,
as counts of packing patterns. Pieces find their sequence by their rank among
the pieces of the same length: tasks number theirs while tokenizing, and the
pieces of earlier tasks count before them, so tokens stay where they were made.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from feedwise.llm.vocabulary import Vocabulary
from feedwise.session import checkpoint_dir

CACHED_UNITS = 400_000


class UnitEncoder:
    """Tokenizes texts unit by unit, encoding each distinct unit once.

    A unit is a stretch between spaces with its leading space. The byte-level
    tokenizer never joins tokens over such a border unless white space lies on
    both sides of it, in which case the stretches stay together.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        vocabulary = Vocabulary(tokenizer_json)
        self.plain, self.with_special, self.bytes_of = vocabulary.plain, vocabulary.encode, vocabulary.sizes
        self.marks = re.compile("|".join(map(re.escape, vocabulary.special)) or "(?!)")
        self.end_id = end_id
        self.clear()

    def clear(self) -> None:
        self.inner: dict[str, int] = {}
        self.opening: dict[str, int] = {}
        self.ids = [np.array([self.end_id], np.uint32)]
        self.size = 1
        self.at, self.length, self.open_end = [[np.array([x])] for x in (0, 1, False)]
        self.units = 1

    def _learn(self, known: dict[str, int], pieces: set[str], lead: str) -> None:
        """Encode new units: those that keep their borders in one text, the others one by one."""
        new = pieces - known.keys()
        if not new:
            return
        marked = self.marks.search
        own = [p for p in new if not lead or not p or p[-1].isspace() or marked(p)]
        joint = list(new.difference(own))
        ids = np.array(self.plain(" " + " ".join(joint)) if joint else [], np.uint32)
        until = np.cumsum([len(p.encode()) + 1 for p in joint])
        sizes = np.diff(np.searchsorted(np.cumsum(self.bytes_of[ids]), until, "right"), prepend=0)
        coded = [self.with_special(lead + p) if marked(p) else self.plain(lead + p) for p in own]
        self.ids += [ids, np.array([i for c in coded for i in c], np.uint32)]
        sizes = np.concatenate([sizes, [len(c) for c in coded]]).astype(np.int64)
        self.at.append(self.size + np.cumsum(sizes) - sizes)
        self.length.append(sizes)
        self.open_end.append(np.array([False] * len(joint) + [p[-1:].isspace() or (not p and bool(lead)) for p in own]))
        self.size += int(sizes.sum())
        known.update(zip(joint + own, range(self.units, self.units + len(new))))
        self.units += len(new)

    def _numbers(self, split: list[list[str]]) -> np.ndarray:
        """Unit numbers of all texts, one text after another, each closed by unit 0."""
        flat = list(chain.from_iterable(split))
        self._learn(self.opening, {p[0] for p in split}, "")
        self._learn(self.inner, set(flat), " ")
        counts = np.array([len(p) for p in split])
        out = np.zeros(len(flat) + len(split), np.int64)
        out[np.arange(len(flat)) + np.repeat(np.arange(len(split)), counts)] = np.fromiter(
            map(self.inner.__getitem__, flat), np.int64, len(flat))
        out[np.cumsum(counts + 1) - counts - 1] = [self.opening[p[0]] for p in split]
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids of each text), end ids included."""
        if self.units > CACHED_UNITS:
            self.clear()
        split = [t.split(" ") for t in texts]
        units = self._numbers(split)
        bounds = np.concatenate([[0], np.cumsum([len(p) + 1 for p in split])])
        loose = np.concatenate(self.open_end)[units]
        loose[np.maximum(bounds[1:] - 2, 0)] = False
        rough = np.flatnonzero(np.add.reduceat(loose, bounds[:-1])) if len(split) else []
        if len(rough):
            for k in rough:
                split[k] = self._joined(split[k])
            units = self._numbers(split)
            bounds = np.concatenate([[0], np.cumsum([len(p) + 1 for p in split])])
        for name in ("ids", "at", "length", "open_end"):
            setattr(self, name, [np.concatenate(getattr(self, name))])
        sizes = self.length[0][units]
        shift = np.cumsum(sizes) - sizes
        ids = self.ids[0][np.repeat(self.at[0][units] - shift, sizes) + np.arange(int(sizes.sum()))]
        return ids, np.add.reduceat(sizes, bounds[:-1]) if len(split) else np.zeros(0, np.int64)

    @staticmethod
    def _joined(pieces: list[str]) -> list[str]:
        """Stretches that end in white space joined to what follows them."""
        out, held = [], []
        for k, piece in enumerate(pieces):
            held.append(piece)
            if k and not piece or piece[-1:].isspace():
                continue
            if k == 0 or piece:
                out.append(" ".join(held))
                held = []
        return out + [" ".join(held)] if held else out


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024, end_id: int = 0,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token pieces of every document: key, start, length, ids_crc32, doc_tokens, task, nth and ids.

    ``nth`` numbers the pieces of one length that a task made, from 0. ids holds the tokens as little-endian integers of two bytes, or of four if the vocabulary needs them.

    A null or empty text has the end id only. Rows that repeat a key are tokenized each on its own.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(spec, end_id)
        task, seen = TaskContext.get().partitionId(), [0] * (max_tokens + 1)
        kind = np.dtype("<u2" if max(len(encoder.bytes_of), end_id) < 1 << 16 else "<u4")
        for batch in batches:
            names = batch.column(0)
            column = batch.column(1).fill_null("")
            for first, last in _runs(column):
                ids, counts = encoder.encode(column.slice(first, last - first).to_pylist())
                rows, starts, lengths, sums, totals, places = [], [], [], [], [], []
                at = 0
                for row, n in enumerate(counts.tolist(), first):
                    for start in range(0, n, max_tokens):
                        part = ids[at + start:at + min(n, start + max_tokens)]
                        rows.append(row)
                        starts.append(start)
                        lengths.append(len(part))
                        sums.append(zlib.crc32(part.astype("<u4").tobytes()))
                        totals.append(n)
                        places.append(seen[len(part)])
                        seen[len(part)] += 1
                    at += n
                columns = [names.take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64())
                                                                     for x in (starts, lengths, sums, totals, [task] * len(rows), places))]
                bounds = np.concatenate([[0], np.cumsum(lengths)]) * kind.itemsize
                columns.append(pa.Array.from_buffers(pa.binary(), len(rows), [
                    None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids.astype(kind))]))
                yield pa.RecordBatch.from_arrays(columns, [key, "start", "length", "ids_crc32", "doc_tokens", "task", "nth", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, task bigint, nth bigint, ids binary"
    return docs.select(key, text).mapInArrow(run, schema)


def _tokens(ids: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Lists of token ids from their bytes; ``lengths`` are the numbers of tokens."""
    data = b"".join(ids.to_pylist())
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    values = np.frombuffer(data, f"<u{len(data) // max(int(bounds[-1]), 1) or 4}")
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32)))


def _runs(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text."""
    import pyarrow.compute as pc
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield first, last
        first = last


def packing_patterns(histogram: dict[int, int], max_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths that share a sequence, number of such sequences), from the number of pieces of each length."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def add(pattern: tuple[int, ...], count: int) -> None:
        if count and pattern:
            packs.setdefault(sum(pattern), []).append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            shortest = min(packs, default=max_tokens)
            if shortest + length > max_tokens:
                each = max_tokens // length
                add((length,) * each, left // each)
                add((length,) * (left % each), 1)
                break
            pattern, count = packs[shortest].pop()
            if not packs[shortest]:
                del packs[shortest]
            used = min(count, left)
            add(pattern, count - used)
            add(pattern + (length,), used)
            left -= used
    return [p for total in sorted(packs, reverse=True) for p in packs[total]]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each place in a pattern: its length, the first rank it serves, the first sequence and the offset there."""
    served: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rank = served.get(length, 0)
            rows.append((length, rank, sequence, offset))
            served[length] = rank + count
            offset += length
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Stored ``pieces`` with sequence_id and offset, and ids as lists; ``length`` is the number of tokens."""
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(packing_patterns(histogram, max_tokens))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each task and length.
    first = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    ranked = (pieces.join(F.broadcast(first), ["length", "task"])
              .withColumn("_rank", F.col("nth") + F.col("_first")).drop("task", "nth", "_first"))
    fields = [f for f in ranked.schema if f.name != "_rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = 1 + max(histogram.values(), default=0)
        starts = slots["length"] * span + slots["rank"]
        for batch in batches:
            length, rank = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "_rank"))
            at = np.searchsorted(starts, length * span + rank, "right") - 1
            sequence = slots["sequence"][at] + rank - slots["rank"][at]
            columns = [_tokens(batch.column(f.name), length) if f.name == "ids" else batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(slots["offset"][at])],
                                             [*(f.name for f in fields), "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {'array<int>' if f.name == 'ids' else f.dataType.simpleString()}" for f in fields)
    return ranked.mapInArrow(place, schema + ", sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024, end_id: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``max_tokens`` tokens.

    Returns a row per piece: key, start (tokens of the document before it), length, ids_crc32,
    doc_tokens, sequence_id, offset and ids, the tokens themselves. A sequence is the ids of its
    pieces by offset. An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, max_tokens, end_id, key, text).checkpoint()
    packed = pack_pieces(pieces, max_tokens)
    return packed.select(key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")
