"""Removal of passages that already stand earlier in the corpus.

Every document is cut into fixed blocks of half a window, the anchors. Each rolling
stretch of that size is looked up among them: a window that repeats holds at least one
stretch that equals an anchor elsewhere. Only windows around such hits are compared
whole, and together they cover the maximal repeats.

Tasks exchange hashes in packed arrays. Copies within one task's slice answer each
other there, so a passage that many documents share stays small in the exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedwise.llm.wordhash import Words, ngrams, text_slices

PART_WORDS = 1 << 21
SLICE = 4 << 20
LAST = (1 << 63) - 1
PACKED = "part bigint, answer boolean, docs binary, sizes binary, keys binary, anchors binary"


def _windows(hashes: np.ndarray, room: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first words, hashes) of the runs of ``size`` words within one text."""
    at = np.flatnonzero(room[:max(0, len(hashes) - size + 1)] >= size)
    return at, ngrams(hashes, size)[at]


def _pack(part: np.ndarray, doc: np.ndarray, key: np.ndarray, anchor: np.ndarray, answer: bool,
          width: type) -> Iterator[tuple]:
    """Rows by part, each with the documents in it, the number of keys of each, and the keys."""
    order = np.lexsort((doc, part))
    part, doc, key, anchor = part[order], doc[order], key[order].astype(width), anchor[order]
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges], [*edges, len(part)]):
        if b > a:
            starts = np.concatenate([[0], np.flatnonzero(np.diff(doc[a:b])) + 1])
            yield (int(part[a]), answer, doc[a:b][starts].tobytes(), np.diff(np.append(starts, b - a)).astype("<u4").tobytes(),
                   key[a:b].tobytes(), np.packbits(anchor[a:b]).tobytes())


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.bool_(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                                      ["part", "answer", "docs", "sizes", "keys", "anchors"])


def _shared(docs: DataFrame, keys_of: Callable, bits: int, width: type, anchored: bool) -> DataFrame:
    """(doc_id, key) of every key that a document shares with others.

    With ``anchored``, keys that any two documents have, one of them as an anchor; else keys that a
    document with a smaller id has. ``keys_of`` gives (text number, key, is anchor) of a slice.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column(1), SLICE):
                text, key, anchor = keys_of(batch, first, data, offsets)
                doc = ids[first:][text]
                order = np.lexsort((doc, key))
                doc, key, anchor = doc[order], key[order], anchor[order]
                new = np.ones(len(key), bool)
                new[1:] = key[1:] != key[:-1]
                starts = np.flatnonzero(new)
                group = np.cumsum(new) - 1
                if len(starts):
                    last = np.append(starts[1:], len(key)) - 1
                    several = (doc[last] != doc[starts])[group]
                    anchor = np.logical_or.reduceat(anchor, starts)[group]
                    local = several & (anchor if anchored else doc != doc[starts][group])
                    part = (key >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(key), np.int64)
                    spread = (doc[local] & ((1 << bits) - 1)).astype(np.int64)
                    rows = [*_pack(part[starts], doc[starts], key[starts], anchor[starts], False, width),
                            *_pack(spread, doc[local], key[local], anchor[local], True, width)]
                    yield _batch(rows)

    def meet(table: pa.Table) -> pa.Table:
        found_docs, found_keys = [], []
        for answer in (True, False):
            part = table.filter(pa.compute.equal(table.column("answer"), answer))
            if not len(part):
                continue
            read = lambda name, kind: [np.frombuffer(x, kind) for x in part.column(name).to_pylist()]
            keys = read("keys", width)
            doc = np.repeat(np.concatenate(read("docs", np.int64)), np.concatenate(read("sizes", "<u4")))
            anchor = np.concatenate([np.unpackbits(a, count=len(k)) for a, k in zip(read("anchors", np.uint8), keys)]) > 0
            key = np.concatenate(keys)
            if not answer:
                order = np.lexsort((doc, key))
                doc, key, anchor = doc[order], key[order], anchor[order]
                starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
                sizes = np.diff(np.append(starts, len(key)))
                first = np.repeat(doc[starts], sizes)
                if anchored:
                    fits = np.logical_or.reduceat(anchor, starts) & (doc[starts] != doc[starts + sizes - 1])
                    keep = np.repeat(fits, sizes)
                else:
                    keep = doc != first
                doc, key = doc[keep], key[keep]
            found_docs.append(doc)
            found_keys.append(key)
        doc, key = np.concatenate(found_docs), np.concatenate(found_keys)
        order = np.argsort(doc, kind="stable")
        return pa.table({"doc_id": pa.array(doc[order]), "key": pa.array(key[order].astype(width).view(signed))})

    signed = np.int64 if width == np.uint64 else np.int32
    kind = "bigint" if width == np.uint64 else "int"
    return docs.mapInArrow(send, PACKED).groupBy("part").applyInArrow(meet, f"doc_id bigint, key {kind}")


def _known(batch: pa.RecordBatch, column: int, first: int, count: int, width: type) -> tuple[np.ndarray, np.ndarray]:
    """(text number, key) of the keys listed for texts of a slice."""
    lists = batch.column(column).slice(first, count)
    keys = lists.flatten().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(count), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), keys.view(width)


def _among(text: np.ndarray, key: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether each (text, key) is among the known ones."""
    mixed = lambda t, k: (k.astype(np.uint64) + (t.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    table = np.sort(mixed(*known))
    if not len(table):
        return np.zeros(len(key), bool)
    value = mixed(text, key)
    return table[np.minimum(np.searchsorted(table, value), len(table) - 1)] == value


def remove_repeats(docs: DataFrame, window: int = 20, text: str = "text") -> DataFrame:
    """Drop each word covered by a window of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before it in the same one. Returns doc_id,
    n_words, n_removed and kept, the other words joined by one space. A null or empty text has no
    words; rows that repeat a doc_id count as one document and are not held against each other.
    Rows without a doc_id do so too and come after all others.
    """
    block = window // 2
    docs = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    words = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // 6
    bits = max(0, int(words // PART_WORDS).bit_length())
    placed = docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")

    def stretches(batch, first, data, offsets):
        own = Words(data, offsets)
        at, key = _windows(own.hashes(), own.room(), block)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(own.bounds))[at]
        return text_of, key, (at - own.bounds[text_of]) % block == 0

    def around_hits(batch, first, data, offsets):
        own, count = Words(data, offsets), len(offsets) - 1
        hashes, room = own.hashes(), own.room()
        at, key = _windows(hashes, room, block)
        text_of = np.repeat(np.arange(count), np.diff(own.bounds))
        hit = np.zeros(len(own) + window + 1, np.int64)
        hit[at] = _among(text_of[at], key.astype(np.uint32), _known(batch, 2, first, count, np.uint32))
        hits = np.concatenate([[0], np.cumsum(hit)])
        at, key = _windows(hashes, room, window)
        near = hits[at + window - block + 1] > hits[at]
        return text_of[at[near]], key[near], np.zeros(int(near.sum()), bool)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), SLICE):
                own, count = Words(data, offsets), len(offsets) - 1
                at, key = _windows(own.hashes(), own.room(), window)
                text_of = np.repeat(np.arange(count), np.diff(own.bounds))
                again = _among(text_of[at], key, _known(batch, 2, first, count, np.uint64))
                order = np.lexsort((at, key, text_of[at]))
                same = (key[order][1:] == key[order][:-1]) & (text_of[at][order][1:] == text_of[at][order][:-1])
                again[order[1:][same]] = True
                edge = np.zeros(len(own) + 1, np.int64)
                np.add.at(edge, at[again], 1)
                np.add.at(edge, at[again] + window, -1)
                keep = np.cumsum(edge)[:-1] == 0
                sizes = np.where(keep, own.ends - own.starts, 0)
                shift = np.cumsum(keep) - keep
                out = np.full(int(sizes.sum() + keep.sum()), 32, np.uint8)
                chosen = np.repeat(keep, own.ends - own.starts)
                out[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)] = data[own._inside][chosen]
                ends = np.concatenate([[0], np.cumsum(sizes + keep)])[own.bounds]
                raw = out.tobytes()
                kept = [raw[a:max(a, b - 1)].decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                removed = np.concatenate([[0], np.cumsum(~keep)])[own.bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), pa.array(np.diff(own.bounds)), pa.array(np.diff(removed)),
                     pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    def beside(found: DataFrame) -> DataFrame:
        return placed.join(found.groupBy("doc_id").agg(F.collect_list("key").alias("keys")), "doc_id", "left")

    hits = _shared(docs, stretches, bits, np.uint32, True)
    earlier = _shared(beside(hits), around_hits, bits, np.uint64, False)
    kept = beside(earlier).mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
    return kept.withColumn("doc_id", F.nullif(F.col("doc_id"), F.lit(LAST)))
