"""The prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

A conversation becomes the sequence of its turns' digests. Sequences are sorted over the
cluster, so a shard is a range of them and holds the whole subtree of nearly every prefix it
contains. A shard numbers its distinct turns and keeps its sequences in a ternary search tree:
each node is a prefix, with the turns beside it as a binary tree that stays balanced because
sequences are added from the middle outwards.

Only the prefixes of a shard's first and last sequence can go on in the shards beside it. These
few nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedwise.session import checkpoint_dir

SHARD_TURNS = 1 << 19
ENDS_PER_ROW = 1 << 16
DIGEST = 16
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
COUNTS = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
NODE = f"{COUNTS}, ends_sha256 string, node binary, parent binary, last_bytes bigint, ends array<struct<first:bigint,ids:binary>>"
NO_ENDS = hashlib.sha256().hexdigest()


def median_order(count: int) -> Iterator[int]:
    """All numbers below ``count``, the middle one first and then those of both halves."""
    waiting = [(0, count)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(middle + 1, high), (low, middle)]


class TurnTree:
    """A ternary search tree of turn sequences. Node 0 is the empty prefix; a parent comes before its children."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.low, self.high, self.down = [-1], [-1], [-1]

    def _new(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1),
                              (self.low, -1), (self.high, -1), (self.down, -1)):
            column.append(value)
        return len(self.turn) - 1

    def add(self, turns: list[int]) -> int:
        """The node of a sequence, made if it is new."""
        node = 0
        for turn in turns:
            side, at, beside = self.down, node, self.down[node]
            while beside >= 0 and self.turn[beside] != turn:
                side, at = (self.low if turn < self.turn[beside] else self.high), beside
                beside = side[at]
            if beside < 0:
                beside = side[at] = self._new(turn, node)
            node = beside
        return node


def _numbers(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def shard_nodes(table: pa.Table) -> list[dict]:
    """The nodes of one shard: conv_id, key and sizes of conversations in order of key and conv_id.

    Nodes that other shards may share have a name in ``node``. They count members and ends of this shard
    alone, and of children, leaves and savings only what hangs below them on nodes without a name.
    """
    ids = table.column("conv_id").to_numpy()
    digests, sizes = _numbers(table.column("key"), f"S{DIGEST}"), _numbers(table.column("sizes"), "<i8")
    _, first, turns = np.unique(digests, return_index=True, return_inverse=True)
    last_bytes, digest = sizes[first].tolist(), digests[first].tolist()
    keys = table.column("key").to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(k) // DIGEST for k in keys])])
    starts = np.array([n for n, k in enumerate(keys) if n == 0 or k != keys[n - 1]])
    stops = np.append(starts[1:], len(keys))

    tree, ends = TurnTree(), {}
    for k in median_order(len(starts)):
        row = starts[k]
        ends[tree.add(turns[bounds[row]:bounds[row + 1]].tolist())] = (int(row), int(stops[k]))
    count = len(tree.turn)
    name: dict[int, bytes] = {0: b""}
    for row in (0, len(keys) - 1):
        node = next(n for n, (a, b) in ends.items() if a <= row < b)
        path = []
        while node not in name:
            path.append(node)
            node = tree.parent[node]
        for node in reversed(path):
            own = digest[tree.turn[node]].ljust(DIGEST, b"\0")
            name[node] = hashlib.md5(name[tree.parent[node]] + own).digest()

    members, least = [0] * count, [np.iinfo(np.int64).max] * count
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node, (a, b) in ends.items():
        members[node], least[node] = b - a, int(ids[a])
    for node in range(count - 1, 0, -1):
        parent = tree.parent[node]
        if node not in name:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * last_bytes[tree.turn[node]]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        members[parent] += members[node]
        least[parent] = min(least[parent], least[node])

    out = []
    for node in range(count):
        own, parent = ids[slice(*ends.get(node, (0, 0)))], tree.parent[node]
        shared = node in name
        out.append({
            "conv_id": least[node], "depth": tree.depth[node], "n_convs": members[node], "n_children": children[node],
            "n_leaves": leaves[node], "saved_tokens": saved[node],
            "parent_conv_id": None if parent in name or parent < 0 else least[parent], "parent": name.get(parent),
            "node": name.get(node), "last_bytes": last_bytes[tree.turn[node]] if node else 0,
            "ends_sha256": None if shared else hashlib.sha256(",".join(map(str, own.tolist())).encode()).hexdigest(),
            "ends": [{"first": int(own[k]), "ids": own[k:k + ENDS_PER_ROW].astype("<i8").tobytes()}
                     for k in range(0, len(own), ENDS_PER_ROW)] if shared else None})
    return out


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


_NODE_SCHEMA = pa.schema([(n, pa.int64()) for n in COLUMNS[:-1]] + [
    ("ends_sha256", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("last_bytes", pa.int64()), ("ends", pa.list_(pa.struct([("first", pa.int64()), ("ids", pa.binary())])))])


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of consecutive shards of bounded size."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch) + batch.column(1).nbytes // DIGEST
        if size >= SHARD_TURNS:
            yield _batch(shard_nodes(pa.Table.from_batches(held)), _NODE_SCHEMA)
            held, size = [], 0
    if sum(map(len, held)):
        yield _batch(shard_nodes(pa.Table.from_batches(held)), _NODE_SCHEMA)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from lists of ids in order; the lists themselves are never held together."""
    node, state = None, None

    def close() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    for batch in batches:
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            text = ",".join(map(str, np.frombuffer(ids, "<i8").tolist())).encode()
            if own == node:
                state.update(b"," + text)
                continue
            if state:
                yield close()
            node, state = own, hashlib.sha256(text)
    if state:
        yield close()


def _total(table: pa.Table) -> pa.Table:
    """Shared nodes with their whole subtrees: what hangs on each, and then its shared children from the deepest on."""
    rows = {r["node"]: r for r in table.to_pylist()}
    for r in sorted(rows.values(), key=lambda r: -r["depth"]):
        r["n_leaves"] = r["n_leaves"] or 1
        r["saved_tokens"] += (r["n_convs"] - 1) * r["last_bytes"]
        above = rows.get(r["parent"])
        r["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
    kept = [*COLUMNS[:-1], "node"]
    return pa.Table.from_pylist([{n: r[n] for n in kept} for r in rows.values()], pa.schema([_NODE_SCHEMA.field(n) for n in kept]))


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    The columns are conv_id (the smallest conversation that starts so), depth in turns, parent_conv_id (null for
    the empty opening), n_convs, n_children, n_leaves, saved_tokens (over the subtree, the bytes of each node's last
    text for every conversation but one) and ends_sha256 (of the ids that end here, ascending, joined by commas).

    Turns go by number, null first, ties in a fixed order; a null role or text is empty. ``members`` may name
    conversations without turns. Rows without a conv_id are left out; without conversations there is no node.
    One conversation's digests are held in one task, 24 bytes a turn.
    """
    checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(n, F.lit("")) for n in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    one = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size"))
    rows = turns.select("conv_id", one.alias("one"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id", F.lit(None).cast(rows.schema["one"].dataType).alias("one")))
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("turns"))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            talks = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b"".join(t["digest"] for t in talk) for talk in talks], pa.binary()),
                 pa.array([np.array([t["size"] for t in talk], "<i8").tobytes() for talk in talks], pa.binary())], ["conv_id", "key", "sizes"])

    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = (whole.selectExpr("CAST(conv_id AS bigint) AS conv_id", "turns").mapInArrow(key, "conv_id bigint, key binary, sizes binary")
             .repartitionByRange(parts, "key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_grow, NODE).checkpoint())

    shared = nodes.where("node IS NOT NULL")
    # A node's lists hold rising ranges of ids.
    digests = (shared.select("node", F.inline("ends")).repartition("node").sortWithinPartitions("node", "first")
               .mapInArrow(_digest_ends, "node binary, ends_sha256 string"))
    merged = shared.groupBy("node", "parent", "depth", "last_bytes").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(n).alias(n) for n in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    # At most two conversations of each shard are among the shared nodes, so one task can add them up.
    merged = (merged.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_total, f"{COUNTS}, node binary").join(digests, "node", "left")
              .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))).checkpoint()
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    own = nodes.where("node IS NULL").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return own.select(COLUMNS).unionByName(merged.select(COLUMNS))
