"""Groups of documents whose word shingles overlap almost entirely.

Documents with equal shingle sets count once. Two sets that link miss few of each other's
shingles, so they share a given number among the first shingles of both, in any order that
holds for all sets. Each set sends so many of its shingles, learns which of them other sets
sent too, and leaves out the most frequent ones; the rarest one that two linked sets share is
always left. Sets that share such a shingle form blocks. A set with mostly unique shingles
joins none, so passages that many documents quote do not chain their blocks together.

Within a block, the product of the document-by-shingle incidence matrix with its
transpose counts the overlaps of all pairs, and pairs under the bound that their sizes
give are discarded. Large blocks are multiplied in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from feedwise.llm.graph import connected_components
from feedwise.llm.wordhash import Words, _mixed, ngrams, text_slices

TILE = 1024
COUNTED_BITS = 21
SPARSE = 12
# The share of its shingles that a set sends beyond those it needs, to tell rare shingles from frequent ones.
EXTRA = 0.2
# Shingles in more than this share of the documents are sent last.
COMMON = 0.01
FILTER_BITS = 23


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle) of the distinct shingles of each text, in that order; a shorter text is one shingle."""
    words = Words(data, offsets)
    hashes, room = words.hashes(lower=True), words.room()
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    at = np.flatnonzero(room[:max(0, len(hashes) - size + 1)] >= size)
    texts, grams = [text_of[at]], [ngrams(hashes, size)[at]]
    counts = np.diff(words.bounds)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            texts.append(short)
            grams.append(ngrams(hashes, n)[words.bounds[short]])
    text, gram = np.concatenate(texts), np.concatenate(grams)
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])
    return text[new], gram[new]


def _set_keys(text: np.ndarray, gram: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each text's set and a key that equal sets share."""
    sizes = np.bincount(text, minlength=count)
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    keys = np.zeros(count, np.uint64)
    if len(text):
        keys[sizes > 0] = np.add.reduceat(_mixed(gram), starts[sizes > 0])
    return sizes, _mixed(keys + sizes.astype(np.uint64)).view(np.int64)


def _common(docs: DataFrame, size: int) -> np.ndarray:
    """Which of ``2 ** COUNTED_BITS`` hash ranges hold a shingle of many documents."""
    stretches, kind = 64, "stretch bigint, held binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                held += np.bincount(_range_of(shingle_sets(data, offsets, size)[1]), minlength=len(held))
        parts = np.split(held, stretches)
        yield pa.RecordBatch.from_arrays([pa.array(range(stretches)), pa.array([p.tobytes() for p in parts])], ["stretch", "held"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(held, np.int64) for held in table.column("held").to_pylist())
        return pa.table({"stretch": table.column("stretch").slice(0, 1), "held": pa.array([total.tobytes()])})

    found = docs.select("text").mapInArrow(count, kind).groupBy("stretch").applyInArrow(add, kind).collect()
    held = np.concatenate([np.frombuffer(r["held"], np.int64) for r in sorted(found)] or [np.zeros(1 << COUNTED_BITS)])
    # A range holds some shingles by chance, hence the constant.
    return held > COMMON * docs.count() + 50


def _range_of(gram: np.ndarray) -> np.ndarray:
    return (_mixed(gram) >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def signs(text: np.ndarray, gram: np.ndarray, sizes: np.ndarray, common: np.ndarray,
          least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle) that each set sends, and for each set how many of the shared ones it may leave out.

    Of n shingles, a partner holds at least ``needed`` = least * n, and is itself at least that large. With
    ``spare`` shingles beyond the n - needed that may be foreign, two linked sets share ``spare`` of the smaller one.
    """
    percent = round(100 * least)
    needed = lambda n: -((-percent * n) // 100)
    spare = lambda n: np.minimum(np.ceil(EXTRA * n).astype(np.int64), needed(n))
    order = np.lexsort((_mixed(gram), common[_range_of(gram)], text))
    text, gram = text[order], gram[order]
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    sent = np.arange(len(text)) - starts[text] < (sizes - needed(sizes) + spare(sizes))[text]
    return text[sent], gram[sent], np.maximum(spare(needed(sizes)) - 1, 0)


def links(text: np.ndarray, gram: np.ndarray, count: int, least: float) -> np.ndarray:
    """Which pairs of sets link: overlaps of all pairs from the incidence matrix, against the bound of their sizes."""
    sizes = np.bincount(text, minlength=count)
    overlap = np.zeros((count, count), np.float32)
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], text[order]
    starts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])) if len(gram) else np.zeros(0, np.int64)
    held = np.diff(np.append(starts, len(gram)))
    rare = np.repeat(held <= SPARSE, held)
    left, right = gram[rare], owner[rare]
    for step in range(1, SPARSE):
        pairs = np.flatnonzero(left[step:] == left[:-step])
        if not len(pairs):
            break
        np.add.at(overlap, (right[pairs], right[pairs + step]), 1)
    overlap += overlap.T
    column = np.cumsum(held > SPARSE) - 1
    common, column = owner[~rare], np.repeat(column, held)[~rare]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        inside = slice(*np.searchsorted(column, [first, first + 4096]))
        block = np.zeros((count, 4096), np.float32)
        block[common[inside], column[inside] - first] = 1
        overlap += block @ block.T
    percent = round(100 * least)
    return overlap * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])


def _tile_edges(table: pa.Table, size: int, least: float) -> pa.Table:
    """(a, b): each set of a tile with the smallest set it is linked to, directly or not."""
    table = table.combine_chunks()
    nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
    column = table.column("text").take(pa.array(first)).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    texts, grams = [], []
    for at, data, offsets in text_slices(column):
        text, gram = shingle_sets(data, offsets, size)
        texts.append(text + at)
        grams.append(gram)
    linked = links(np.concatenate(texts), np.concatenate(grams), len(nodes), least)
    np.fill_diagonal(linked, True)
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label[None, :], len(nodes)).min(axis=1)
        label = label[label]
    return pa.table({"a": pa.array(nodes), "b": pa.array(nodes[label])})


def _blocks(sent: DataFrame) -> DataFrame:
    """(node, root) of every set that shares a rare shingle with another, from (key, node, spare)."""
    same = Window.partitionBy("key")
    shared = (sent.select("*", F.count("*").over(same).alias("held"), F.min("node").over(same).alias("first"), F.max("node").over(same).alias("last"))
              .where("first != last").select("key", "node", "spare", "held"))
    often = Window.partitionBy("node").orderBy(F.desc("held"), F.desc("key"))
    rare = (shared.repartition("node").dropDuplicates(["node", "key"]).withColumn("place", F.row_number().over(often))
            .where("place > spare"))
    return connected_components(rare.select(F.col("node").alias("a"), F.min("node").over(same).alias("b")))


def _filter_of(nodes: DataFrame) -> np.ndarray:
    """A bit for each hash range of nodes, set where ``nodes`` has one; its size does not depend on their number."""
    place = F.shiftrightunsigned("node", 64 - FILTER_BITS)
    words = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits = nodes.groupBy(F.shiftrightunsigned(place, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(63).cast("int"))).alias("bits"))
    for word, value in bits.collect():
        words[word] = value & (1 << 64) - 1
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def near_duplicates(docs: DataFrame, size: int = 3, least: float = 0.9, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Rows link when the Jaccard similarity of their sets of ``size``-word shingles (A-Z read as a-z) is at
    least ``least``; component_id is the smallest doc_id that links lead to. A row without words links with
    nothing, not even with its like. Rows that repeat a doc_id are linked each by its own text, and so are rows
    without one, whose component_id is null if no linked row has a doc_id.
    """
    docs = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    common = _common(docs, size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                count = len(offsets) - 1
                sizes, keys = _set_keys(*shingle_sets(data, offsets, size), count)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, count), pa.array(sizes), pa.array(keys)],
                                                 ["doc_id", "n_shingles", "node"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                text_of, gram = shingle_sets(data, offsets, size)
                sizes, keys = _set_keys(text_of, gram, len(offsets) - 1)
                once = np.zeros(len(keys), bool)
                once[np.unique(keys, return_index=True)[1]] = True
                inside = once[text_of]
                owner, key, spare = signs(text_of[inside], gram[inside], np.where(once, sizes, 0), common, least)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(keys[owner]), pa.array(spare[owner])],
                                                 ["key", "node", "spare"])

    blocks = _blocks(docs.select("text").mapInArrow(send, "key bigint, node bigint, spare bigint"))
    wanted = _filter_of(blocks)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0)):
                _, keys = _set_keys(*shingle_sets(data, offsets, size), len(offsets) - 1)
                keys, at = np.unique(keys, return_index=True)
                near = wanted[(keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(keys[near]), batch.column(0).take(pa.array(first + at[near]))], ["node", "text"])

    described = docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, node bigint").checkpoint()
    tiles = blocks.groupBy("root").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = blocks.join(tiles, "root").withColumn("own", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    placed = members.select("node", "root", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    placed = placed.select("node", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    texts = docs.select("text").mapInArrow(pick, "node bigint, text string")
    linked = (texts.join(placed, "node").select("root", "i", "j", "node", "text").groupBy("root", "i", "j")
              .applyInArrow(lambda table: _tile_edges(table, size, least), "a bigint, b bigint").where("a != b"))
    groups = connected_components(linked)
    named = described.join(groups, "node", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))
    smallest = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "root", "left").select("doc_id", "n_shingles",
                                                       F.coalesce("component_id", "doc_id").alias("component_id"))
