"""Hard negatives: for an anchor and a row of its own label, the closest rows of other labels just behind it.

Closeness is the inner product of vectors of whole numbers. One more coordinate gives all rows
the same length, which turns inner products into distances, so a window of scores becomes a ring
around the anchor. Rows stand in a tree whose nodes have several split points: a row belongs to the
nearest, and each split point keeps the range of its distances to every subtree beside it. A subtree
is left out when some range shows that it does not meet the ring. Leaves are compared exactly.

The root's subtrees are shards, each searched by its own tasks; large ones are dealt to several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from feedwise.session import checkpoint_dir

SPLIT_SAMPLE = 2048
SHARDS, BRANCHES, LEAF_ROWS = 16, 8, 256
SHARD_ROWS, QUERY_ROWS, BLOCK_ROWS = 1 << 17, 1 << 16, 2048
NO_ID = np.iinfo(np.int64).max
# Distances are rounded; a subtree must miss the ring by more than this share of the largest distance.
MARGIN = 1e-6


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; short ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return out


class Space:
    """Distances between rows of one length, and between queries and rows. ``top`` is the largest squared length."""

    def __init__(self, top: float):
        self.top = top
        self.margin = MARGIN * (1 + 2 * np.sqrt(top))

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances of all rows of ``a`` to all rows of ``b``."""
        lifts = [np.sqrt(np.maximum(self.top - (x * x).sum(axis=1), 0)) for x in (a, b)]
        return np.sqrt(np.maximum(2 * (self.top - a @ b.T - lifts[0][:, None] * lifts[1]), 0))

    def ring(self, squares: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The distance at which a row has a given score for queries of the given squared lengths."""
        return np.sqrt(np.maximum(squares + self.top - 2 * np.maximum(scores, -self.top - squares), 0))


def spread_out(points: np.ndarray, count: int, space: Space) -> np.ndarray:
    """Indices of at most ``count`` different points, each far from those before it."""
    chosen, near = [0], space.between(points[:1], points)[0]
    while len(chosen) < count and near.max() > space.margin:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, space.between(points[chosen[-1:]], points)[0])
    return np.array(chosen)


def reachable(dist: np.ndarray, low: np.ndarray, high: np.ndarray, inner: np.ndarray, outer: np.ndarray,
              margin: float) -> tuple[np.ndarray, np.ndarray]:
    """(whether each query's ring can meet each subtree, its least distance), from the split points' ranges.

    ``dist`` has a row per query with its distances to the split points; ``low`` and ``high`` have a row per
    split point with its range to each subtree.
    """
    least, most = np.zeros((len(dist), low.shape[1])), np.full((len(dist), low.shape[1]), np.inf)
    for i in range(len(low)):
        own = dist[:, i, None]
        np.maximum(least, np.maximum(own - high[i], low[i] - own), out=least)
        np.minimum(most, own + high[i], out=most)
    return (least <= outer[:, None] + margin) & (most >= inner[:, None] - margin), least


class Queries:
    """Anchors with windows of scores, and the best rows that each has met: by score, then by smaller id."""

    def __init__(self, table: pa.Table, size: int, count: int, same: bool):
        self.anchor, self.label, self.least, self.most = (
            table.column(n).to_numpy() for n in ("anchor_id", "label", "least", "most"))
        self.vector = _matrix(table.column("vector"), size)
        self.squares = (self.vector ** 2).sum(axis=1)
        self.same, self.count = same, count
        self.score = np.full((len(self.anchor), count), -np.inf)
        self.found = np.full((len(self.anchor), count), NO_ID)

    def bound(self, which: np.ndarray) -> np.ndarray:
        """The smallest score that can still matter."""
        return np.maximum(self.least[which], self.score[which, -1])

    def meet(self, which: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare some queries with rows that stand in order of their ids."""
        score = self.vector[which] @ vectors.T
        last, last_id = self.score[which, -1, None], self.found[which, -1, None]
        fits = ((score > last) | ((score == last) & (ids < last_id))) & (ids != self.anchor[which, None])
        fits &= (score >= self.least[which, None]) & (score <= self.most[which, None])
        fits &= (labels == self.label[which, None]) == self.same
        query, row = np.nonzero(fits)
        changed = np.unique(query)
        if not len(changed):
            return
        held = np.repeat(changed, self.count)
        query, value = np.concatenate([held, query]), np.concatenate([self.score[which[changed]].ravel(), score[query, row]])
        ids = np.concatenate([self.found[which[changed]].ravel(), ids[row]])
        order = np.lexsort((ids, -value, query))
        query = query[order]
        starts = np.flatnonzero(np.concatenate([[True], query[1:] != query[:-1]]))
        best = order[starts[:, None] + np.arange(self.count)]
        self.score[which[changed]], self.found[which[changed]] = value[best], ids[best]


class Tree:
    """The rows of a shard below their split points."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, space: Space):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors, self.space = ids[order], labels[order], vectors[order], space
        self.nodes: list[tuple] = []
        waiting = [(np.arange(len(ids)), None, 0)]
        while waiting:
            rows, parent, place = waiting.pop()
            if parent is not None:
                self.nodes[parent][-1][place] = len(self.nodes)
            sample = rows[::-(-len(rows) // (LEAF_ROWS * BRANCHES)) or 1]
            splits = sample[spread_out(self.vectors[sample], BRANCHES, space)] if len(rows) > LEAF_ROWS else rows[:1]
            if len(splits) < 2:
                self.nodes.append((rows,))
                continue
            dist = space.between(self.vectors[splits], self.vectors[rows])
            nearest = dist.argmin(axis=0)
            low, high = np.full((len(splits), len(splits)), np.inf), np.zeros((len(splits), len(splits)))
            for j in range(len(splits)):
                own = dist[:, nearest == j]
                low[:, j], high[:, j] = own.min(axis=1), own.max(axis=1)
                waiting.append((rows[nearest == j], len(self.nodes), j))
            self.nodes.append((self.vectors[splits], low, high, [0] * len(splits)))

    def search(self, queries: Queries) -> None:
        space = self.space
        waiting = [(0, np.arange(len(queries.anchor)), np.zeros(len(queries.anchor)))]
        while waiting:
            node, which, least = waiting.pop()
            outer = space.ring(queries.squares[which], queries.bound(which))
            which = which[least <= outer + space.margin]
            if not len(which):
                continue
            if len(self.nodes[node]) == 1:
                rows = self.nodes[node][0]
                for a in range(0, len(which), BLOCK_ROWS):
                    for b in range(0, len(rows), BLOCK_ROWS):
                        part = rows[b:b + BLOCK_ROWS]
                        queries.meet(which[a:a + BLOCK_ROWS], self.ids[part], self.labels[part], self.vectors[part])
                continue
            splits, low, high, children = self.nodes[node]
            squares = queries.squares[which]
            dist = space.ring(squares[:, None], queries.vector[which] @ splits.T)
            meets, nearest_of = reachable(dist, low, high, space.ring(squares, queries.most[which]),
                                          space.ring(squares, queries.bound(which)), space.margin)
            # The subtree around a query comes first, so that its finds narrow the ring for the others.
            home = dist.argmin(axis=1)
            for own in (False, True):
                for j, child in enumerate(children):
                    chosen = meets[:, j] & ((home == j) == own)
                    waiting.append((child, which[chosen], nearest_of[chosen, j]))


class Shards:
    """The root of the tree: all rows stored by shard, and the ranges that decide which queries a shard gets."""

    def __init__(self, rows: DataFrame):
        checkpoint_dir(rows.sparkSession)
        square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
        self.size, top = rows.agg(F.max(F.size("vector")), F.max(square)).first()
        self.size, self.space = self.size or 0, Space(top or 0.0)
        sample = pa.array([r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SPLIT_SAMPLE).select("vector").collect()],
                          pa.list_(pa.int32()))
        points = _matrix(sample, self.size)
        self.splits = points[spread_out(points, SHARDS, self.space)] if len(points) else points
        size, space, splits = self.size, self.space, self.splits

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dist = space.between(_matrix(batch.column(2), size), splits)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(dist.argmin(axis=1)), pa.array(list(dist), pa.list_(pa.float64()))],
                    ["id", "label", "vector", "cell", "near"])

        placed = rows.mapInArrow(place, "id bigint, label bigint, vector array<int>, cell bigint, near array<double>").checkpoint()
        ranges = [f(F.col("near")[i]).alias(f"{name}{i}") for i in range(len(splits)) for name, f in (("low", F.min), ("high", F.max))]
        cells = sorted(placed.groupBy("cell").agg(F.count("*").alias("n"), *ranges).collect(), key=lambda r: r["cell"])
        # A cell with many rows is dealt to several shards, which share its ranges.
        parts = [-(-r["n"] // SHARD_ROWS) for r in cells]
        self.low, self.high = (np.array([[r[f"{name}{i}"] for r, n in zip(cells, parts) for _ in range(n)]
                                         for i in range(len(splits))]) for name in ("low", "high"))
        dealt = [F.struct(F.lit(int(a)).alias("first"), F.lit(n).alias("parts")) for a, n in zip(np.cumsum([0, *parts]), parts)]
        shard = F.lit(0)
        if cells:
            own = F.create_map(*[x for r, d in zip(cells, dealt) for x in (F.lit(r["cell"]), d)])[F.col("cell")]
            shard = own["first"] + F.pmod(F.xxhash64("id"), own["parts"])
        self.rows = placed.select("id", "label", "vector", shard.cast("int").alias("shard"))

    def search(self, queries: DataFrame, count: int, same: bool, home: bool = False) -> DataFrame:
        """(anchor_id, most, id, score): for each query the ``count`` best rows between ``least`` and ``most``.

        ``same`` asks for rows of the anchor's label, else of others. With ``home`` only the nearest shard is read.
        """
        size, space, splits, low, high = self.size, self.space, self.splits, self.low, self.high
        columns = ["anchor_id", "label", "vector", "least", "most"]
        kinds = "anchor_id bigint, label bigint, vector array<int>, least double, most double"
        blocks = queries.count() // QUERY_ROWS + 1

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = Queries(pa.Table.from_batches([batch]), size, 1, same)
                dist = space.ring(own.squares[:, None], own.vector @ splits.T)
                meets, least = reachable(dist, low, high, space.ring(own.squares, own.most), space.ring(own.squares, own.least), space.margin)
                if home:
                    meets = np.arange(low.shape[1]) == least.argmin(axis=1)[:, None]
                query, shard = np.nonzero(meets)
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(query)) for c in batch.columns), pa.array(shard.astype(np.int32))],
                                                 [*columns, "shard"])

        def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
            own = Queries(asked, size, count, same)
            if len(rows) and len(asked):
                Tree(rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"), size), space).search(own)
            query, place = np.nonzero(own.found != NO_ID)
            return pa.table({"anchor_id": own.anchor[query], "most": own.most[query], "id": own.found[query, place],
                             "score": own.score[query, place].astype(np.int64)})

        # Queries come in blocks of bounded size; each block meets every row of the shards that it needs.
        routed = queries.select(columns).mapInArrow(route, f"{kinds}, shard int").withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)))
        rows = self.rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
        found = rows.groupBy("shard", "block").cogroup(routed.groupBy("shard", "block")).applyInArrow(
            compare, "anchor_id bigint, most double, id bigint, score bigint")
        best = Window.partitionBy("anchor_id", "most").orderBy(F.col("score").desc(), "id")
        return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), exact and complete.

    A score is the inner product of two vectors whose components became floor(scale * x); scores must fit
    53 bits. Higher scores come first, ties by smaller key. The first ``positives`` other rows of an anchor's
    label are its positives; for each, the first ``negatives`` rows of other labels follow that score from
    ``least_percent`` per cent of the positive's score up to that score.

    Rows without key, label or vector, or with a null or non-finite component, take no part. Of rows that
    repeat a key, the one with the smallest label and vector counts. Short vectors end in zeros.
    """
    number = lambda x: F.floor(x.cast("double") * scale).cast("int")
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = (rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(sound)
            .select(F.col(key).cast("bigint").alias("id"), is_anchor.alias("anchor"),
                    F.struct(F.col(label).cast("bigint").alias("label"), F.transform(vector, number).alias("vector")).alias("row")))
    kept = kept.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "row.*", "anchor").checkpoint()
    shards = Shards(kept.drop("anchor"))
    anchors = kept.where("anchor").select(F.col("id").alias("anchor_id"), "label", "vector",
                                          F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most"))
    # A first look at the nearest shard tells how good a positive must be.
    near = shards.search(anchors, positives, same=True, home=True).where(F.col("place") == positives)
    asked = anchors.drop("least").join(near.select("anchor_id", F.col("score").cast("double").alias("least")), "anchor_id", "left")
    asked = asked.withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    pairs = shards.search(asked, positives, same=True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    least = F.ceil(F.col("positive_score") * least_percent / 100)
    windows = (pairs.where("positive_score >= 0").select("anchor_id", "positive_score").distinct()
               .select("anchor_id", least.cast("double").alias("least"), F.col("positive_score").cast("double").alias("most")))
    found = shards.search(anchors.drop("least", "most").join(windows, "anchor_id"), negatives, same=False)
    return (pairs.join(found.withColumn("positive_score", F.col("most").cast("bigint")), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
