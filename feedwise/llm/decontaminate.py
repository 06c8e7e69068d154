"""Benchmark items inside training documents, also where a copy was edited.

A passage is aligned with the whole item by the Smith-Waterman method, and the alignment's
share of a perfect score is the similarity. Only passages that can reach the smallest accepted
similarity are aligned: an alignment that good spans few words and holds either a number of the
item's word pairs, or three words of the item in a row with one foreign word between each two.
Words are compared without case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedwise.llm.wordhash import PUNCTUATION, Words, ngrams, text_slices

BLOCK_CHARS = 1 << 20
ALIGNED_CELLS = 1 << 15
# Word hashes that stand for no word and differ, so that padding never matches.
NO_WORD, NO_ITEM_WORD = np.uint64(0), np.uint64(1)


def align(passage: np.ndarray, item: np.ndarray, match: int = 2, mismatch: int = -1, gap: int = -1) -> np.ndarray:
    """The best local alignment score of two word sequences, or of each row of two tables of sequences."""
    item = item.T
    steps = (-gap * np.arange(1, len(item) + 1, dtype=np.int32)).reshape(-1, *[1] * (item.ndim - 1))
    row = np.zeros((len(item) + 1, *item.shape[1:]), np.int32)
    best = row[1:].copy()
    for word in passage.T:
        own = np.where(item == word, np.int32(match), np.int32(mismatch))
        own += row[:-1]
        np.maximum(own, row[1:] + np.int32(gap), out=own)
        np.maximum(own, 0, out=own)
        own += steps
        np.maximum.accumulate(own, axis=0, out=row[1:])
        row[1:] -= steps
        np.maximum(best, row[1:], out=best)
    return best.max(axis=0, initial=0)


def item_words(texts: list[str]) -> list[np.ndarray]:
    """Word hashes of each text, without case and punctuation."""
    out = []
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words = Words(data, offsets, PUNCTUATION)
        out += np.split(words.hashes(lower=True), words.bounds[1:-1])
    return out


class Seeds:
    """Word n-grams of the items, and where consecutive texts hold them."""

    def __init__(self, items: list[np.ndarray], size: int):
        grams = [ngrams(w, size) for w in items]
        owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        key = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(key, kind="stable")
        self.key, self.owner = key[order], owner[order]
        self.coarse = np.zeros(1 << 20, bool)
        self.coarse[key >> np.uint64(44)] = True

    def find(self, grams: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, place) of every n-gram that an item holds, by item and place; ``fits`` tells which lie in one text."""
        at = np.flatnonzero(self.coarse[grams >> np.uint64(44)] & fits[:len(grams)])
        low, high = (np.searchsorted(self.key, grams[at], side) for side in ("left", "right"))
        count = high - low
        nth = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        found = np.unique(self.owner[np.repeat(low, count) + nth] * (len(grams) + 1) + np.repeat(at, count))
        return found // (len(grams) + 1), found % (len(grams) + 1)


class Matcher:
    """Finds the texts that hold a passage like one of ``items``, from a similarity of ``least`` on.

    Let an alignment match m of an item's L words with x edits, so 2m - x >= 2 * least * L. It then spans
    at most (3 - 2 * least) * L words of the text. Its m - 1 gaps hold at most x edits, and at most L - m of
    them skip words of the item. Unless two gaps in a row are one foreign word each, at least
    (1.2 * least - 0.4) * L - 1 gaps are empty: so many word pairs of the item are in the passage.
    An item of fewer than six words needs one such pair in any case, an item of one word that word.
    """

    def __init__(self, items: list[np.ndarray], least: float):
        self.items, self.least = items, least
        self.sizes = np.array([len(w) for w in items])
        self.span = np.maximum(np.floor((3 - 2 * least) * self.sizes + 1e-9).astype(np.int64), self.sizes)
        self.pairs = np.maximum(np.ceil((1.2 * least - 0.4) * self.sizes - 1 - 1e-9).astype(np.int64), 1)
        nothing = np.zeros(0, np.uint64)
        self.single = Seeds([w if len(w) == 1 else nothing for w in items], 1)
        self.double, self.spaced = Seeds(items, 2), Seeds(items, 3)

    def _windows(self, hashes: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, begin, end) of the stretches that hold every alignment worth finding."""
        room, parts = words.room(), []
        item, at = self.single.find(ngrams(hashes, 1), room >= 1)
        parts.append((item, at, at, at + 1))
        item, at = self.double.find(ngrams(hashes, 2), room >= 2)
        text = np.searchsorted(words.bounds, at, "right")
        last = np.arange(len(at)) + self.pairs[item] - 1
        first = np.flatnonzero(last < len(at))
        last = last[first]
        near = ((item[first] == item[last]) & (text[first] == text[last])
                & (at[last] + 2 - at[first] <= self.span[item[first]]))
        first, last = first[near], last[near]
        parts.append((item[first], at[first], at[first], at[last] + 2))
        grams = np.zeros(max(len(hashes) - 4, 0), np.uint64)
        for k in (0, 1):
            grams[k::2] = ngrams(hashes[k::2], 3)
        item, at = self.spaced.find(grams, room >= 5)
        parts.append((item, at, at, at + 5))
        item, at, first, last = (np.concatenate(p) for p in zip(*parts))
        text = np.searchsorted(words.bounds, at, "right") - 1
        begin = np.maximum(last - self.span[item], words.bounds[text])
        end = np.minimum(first + self.span[item], words.bounds[text + 1])
        order = np.lexsort((begin, item))
        item, begin, end = item[order], begin[order], end[order]
        if not len(item):
            return item, begin, end
        shift = item * (len(hashes) + 1)
        reach = np.maximum.accumulate(shift + end)
        heads = np.flatnonzero(np.concatenate([[True], (shift + begin)[1:] >= reach[:-1]]))
        tails = np.append(heads[1:], len(item)) - 1
        return item[heads], begin[heads], reach[tails] - shift[tails]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, similarity) of the passages found in consecutive texts."""
        words = Words(data, offsets, PUNCTUATION)
        hashes = words.hashes(lower=True)
        item, begin, end = self._windows(hashes, words)
        # A long stretch is read in pieces of two spans that overlap by one, so each alignment lies whole in a piece.
        span = self.span[item]
        count = np.maximum(-(-(end - begin) // np.maximum(span, 1)) - 1, 1)
        nth = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        item, begin, end, span = (np.repeat(x, count) for x in (item, begin, end, span))
        begin = begin + nth * span
        end = np.minimum(begin + 2 * span, end)
        value = np.zeros(len(item))
        order = np.lexsort((end - begin, self.sizes[item]))
        first = 0
        while first < len(order):
            size = int(self.sizes[item[order[first]]])
            group = order[first:first + max(1, ALIGNED_CELLS // size)]
            group = group[self.sizes[item[group]] <= size + size // 2]
            first += len(group)
            place = begin[group, None] + np.arange(int((end - begin)[group].max()))
            inside = place < end[group, None]
            passages = np.where(inside, hashes[np.minimum(place, len(hashes) - 1)], NO_WORD)
            wanted = np.full((len(group), int(self.sizes[item[group]].max())), NO_ITEM_WORD)
            for row, k in zip(wanted, item[group]):
                row[:self.sizes[k]] = self.items[k]
            value[group] = align(passages, wanted) / (2 * self.sizes[item[group]])
        good = value >= self.least
        return np.searchsorted(words.bounds, begin[good], "right") - 1, item[good], value[good]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, item_id, similarity) of every document that holds a passage like a benchmark item.

    ``least`` is the smallest similarity, where 1 is a whole copy. The items are taken in blocks of
    about ``BLOCK_CHARS`` characters, each against all documents. Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    benchmark = benchmark.where(F.length("text") > 0).select("item_id", "text")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id bigint, item_id {kind}, similarity double"
    found = spark.createDataFrame([], schema)
    blocks = (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = [(r["item_id"], w) for r, w in zip(rows, item_words([r["text"] for r in rows])) if len(w)]
        if not rows:
            continue
        names, items = np.array([r[0] for r in rows], np.int64), [r[1] for r in rows]

        def run(batches: Iterator[pa.RecordBatch], names=names, items=items) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(items, least)
            for batch in batches:
                for first, data, offsets in text_slices(batch.column(1)):
                    text, item, value = matcher.find(data, offsets)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + text)), pa.array(names[item]), pa.array(value)],
                        ["doc_id", "item_id", "similarity"])

        found = found.unionByName(docs.mapInArrow(run, schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
