"""Replaying the past: lists come from older rows only and hits are counted as stated."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedwise.operators.recommend import best_scored, later_hits, likes_from_events, unliked_pairs
from feedwise.operators.split import attach_split
from feedwise.plans.common import tables
from tests.conftest import data_dir

PAIR = "user_id bigint, post_id bigint"


def test_unliked_pairs_and_best_scores_equal_plain_loops(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    posts = spark.createDataFrame([(p,) for p in (10, 20, 30, 40)], "post_id bigint")
    liked = {(1, 10), (1, 99), (2, 10), (2, 20), (2, 30), (2, 40), (9, 10)}
    pairs = unliked_pairs(users, posts, spark.createDataFrame(sorted(liked), PAIR))
    assert sorted(map(tuple, pairs.collect())) == [(u, p) for u in (1, 2, 3) for p in (10, 20, 30, 40) if (u, p) not in liked]
    assert unliked_pairs(users, posts.limit(0), spark.createDataFrame([], PAIR)).collect() == []
    best = best_scored(pairs.withColumn("score", (F.col("post_id") == 30).cast("double")), 2)
    assert sorted((r.user_id, r["rank"], r.post_id) for r in best.collect()) == [(1, 1, 30), (1, 2, 20), (3, 1, 30), (3, 2, 10)]


def test_unliked_pairs_keep_every_request_of_a_user(spark):
    requests = spark.createDataFrame([(7, 1), (8, 1), (9, 2)], "request_id bigint, user_id bigint")
    pairs = unliked_pairs(requests, spark.createDataFrame([(10,), (20,)], "post_id bigint"), spark.createDataFrame([(1, 10)], PAIR))
    assert sorted(map(tuple, pairs.collect())) == [(7, 1, 20), (8, 1, 20), (9, 2, 10), (9, 2, 20)]


def test_hits_count_later_likes_in_each_list(spark):
    later, first, second = (spark.createDataFrame(rows, PAIR) for rows in ([(1, 5), (1, 6), (2, 5)], [(1, 5), (1, 6), (3, 5)], [(1, 6)]))
    found = later_hits({"first": first, "second": second}, later)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 1), (2, 1, 0, 0)]
