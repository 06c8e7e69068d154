import hashlib
import random

import pytest

from feedwise.llm import trie

KIND = "conv_id bigint, turn bigint, role string, text string"


def brute(talks):
    """The tree of {conv_id: [(role, text), ...]} by listing every opening of every conversation."""
    nodes = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for prefix in nodes:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(nodes, key=len, reverse=True):
        below = children.get(prefix, [])
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        own = (len(nodes[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in below)
    return sorted((min(m), len(p), min(nodes[p[:-1]]) if p else -1, len(m), len(children.get(p, [])), leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(talks[c]) == len(p)).encode()).hexdigest())
                  for p, m in nodes.items())


def found(table):
    return sorted(tuple(-1 if x is None else x for x in r) for r in table.collect())


@pytest.mark.parametrize("sizes", [(1 << 19, 1 << 16), (40, 3)])
def test_equals_listing_every_opening(spark, monkeypatch, sizes):
    """Conversations made up for the test: many share openings, and a third are the same."""
    monkeypatch.setattr(trie, "SHARD_TURNS", sizes[0])
    monkeypatch.setattr(trie, "ENDS_PER_ROW", sizes[1])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10000 if sizes[1] > 3 else 7)
    rnd = random.Random(6)
    said = [(r, t) for r in ("user", "assistant", "") for t in ("a", "é", "", "more words")]
    talks = {3 * k - 50: [rnd.choice(said[:3 + d]) for d in range(rnd.randrange(7))] for k in range(300)}
    talks |= {2000 + k: [said[0], said[5], said[1]] for k in range(150)} | {5000: [said[0]] * 3000, 5001: [said[0]] * 2999 + [said[1]]}
    rows = [(c, n, r or None, t or None) for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    members = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id bigint")
    table = spark.createDataFrame(rows + [(None, 1, "user", "x")], KIND).selectExpr("*", "1 as depth", "2 as node").repartition(5)
    try:
        assert found(trie.conversation_trie(table, members)) == brute(talks)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_null_turns_first_and_small_tables(spark):
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    a, b = ("user", "a"), ("user", "b")
    assert found(trie.conversation_trie(spark.createDataFrame(rows, KIND))) == brute({1: [a, b], 2: [a, a]})
    assert trie.conversation_trie(spark.createDataFrame([], KIND)).count() == 0
    only = spark.createDataFrame([(4,)], "conv_id bigint")
    assert found(trie.conversation_trie(spark.createDataFrame([], KIND), only)) == brute({4: []})
