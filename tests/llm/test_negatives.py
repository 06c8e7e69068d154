import math
import random

import pytest
from pyspark.sql import functions as F

from feedwise.llm import negatives


def brute(rows, anchor):
    """The contract of the operator, by comparing every anchor with every row."""
    kept = {}
    for i, vector, label in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        kept[i] = min(kept.get(i, row), row)
    out = set()
    for a, (label, vector) in kept.items():
        if not anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in kept.items() if i != a)
        for score, p, own in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            out |= {(a, p, n, i, -score, -s) for n, (s, i, _) in enumerate(fits, 1)}
    return out


def made_rows():
    """Vectors made up for the test: clusters, many equal vectors, ties, short vectors and unusable rows."""
    rnd = random.Random(3)
    centres = [[rnd.gauss(0, 0.3) for _ in range(6)] for _ in range(7)]
    rows = [(k, [x + rnd.gauss(0, rnd.choice([0.02, 0.2])) for x in rnd.choice(centres)], rnd.randrange(4)) for k in range(900)]
    rows += [(k, [0.5, 0.25, 0.0, 0.0, 0.1, 0.0], k % 3) for k in range(900, 1300)]
    rows += [(k, [round(rnd.random(), 1) for _ in range(rnd.randrange(7))], 1) for k in range(1300, 1400)]
    return rows + [(None, [1.0] * 6, 1), (1500, None, 1), (1600, [1.0, None, 1.0], 1), (1700, [float("nan")] * 6, 2),
                   (1800, [float("inf")] * 6, 2), (1900, [0.3] * 6, None), (10, [9.0] * 6, 3), (20, rows[20][1], rows[20][2])]


@pytest.mark.parametrize("sizes", [{}, {"LEAF_ROWS": 8, "BRANCHES": 3, "SHARDS": 4, "SHARD_ROWS": 100, "QUERY_ROWS": 60, "BLOCK_ROWS": 16}])
def test_equals_comparing_every_pair(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(negatives, name, value)
    rows = made_rows()
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as rank")
    got = [tuple(r) for r in negatives.mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows, lambda i: i % 10 == 0)


def test_tables_without_rows_or_anchors(spark):
    kind = "vec_id bigint, embedding array<float>, label int"
    assert negatives.mine_hard_negatives(spark.createDataFrame([], kind), F.col("vec_id") == 1).count() == 0
    few = spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 0)], kind)
    assert negatives.mine_hard_negatives(few, F.col("vec_id") == 5).count() == 0
    assert negatives.mine_hard_negatives(few, F.col("vec_id") == 1).count() == 0
