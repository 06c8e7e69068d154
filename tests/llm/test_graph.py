import random

from feedwise.llm.graph import connected_components


def test_chains_loops_and_repeated_edges(spark):
    rnd = random.Random(6)
    names = rnd.sample(range(-10**9, 10**9), 700)
    chain, star, pair = names[:500], names[500:690], names[690:692]
    edges = [*zip(chain, chain[1:]), *((star[0], x) for x in star[1:]), tuple(pair), tuple(pair[::-1]), tuple(pair), (names[699],) * 2]
    rnd.shuffle(edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {x: min(group) for group in (chain, star, pair) for x in group}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
