"""Best matches by blocked products, and recommendations learned from likes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedwise.operators import nearest
from feedwise.operators.collaborative import liked_counts, recommend_by_taste
from feedwise.operators.recommend import likes_from_events
from feedwise.operators.split import attach_split
from feedwise.plans import recommend
from feedwise.plans.common import tables
from feedwise.plans.sampling import labelled_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("rows", [1 << 15, 13])
def test_best_matches_equal_all_pairs(spark, monkeypatch, rows):
    for name in ("LEFT_ROWS", "RIGHT_ROWS", "TILE_ROWS"):
        monkeypatch.setattr(nearest, name, rows)
    rnd = random.Random(5)
    vectors = {k: [rnd.choice([0.5, 1.0, rnd.random()]) for _ in range(3)] for k in range(60)}
    vectors |= {k: vectors[0] for k in range(60, 90)}
    skips = {k: rnd.sample(range(95), rnd.choice([0, 3, 80])) for k in vectors}
    left = spark.createDataFrame([(k, v, skips[k]) for k, v in vectors.items()], "id bigint, vector array<double>, skip array<bigint>")
    right = spark.createDataFrame(list(vectors.items()), "id bigint, vector array<double>")
    want = set()
    for k, v in vectors.items():
        scores = sorted((-round(sum(x * y for x, y in zip(v, w)), 9), m) for m, w in vectors.items() if m not in skips[k])
        want |= {(k, n, m) for n, (_, m) in enumerate(scores[:7], 1)}
    got = nearest.best_matches(left.repartition(3), right, 7, 9).collect()
    assert {(r.id, r.rank, r.match_id) for r in got} == want and len(got) == len(want)


def test_similarity_ignores_length_and_unusable_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0]), (6, [1.0, None]), (7, [float("nan"), 1.0])]
    units = nearest.unit_vectors(spark.createDataFrame(rows, "post_id bigint, embedding array<float>"), 2)
    assert sorted((r.id, r.vector) for r in units.collect()) == [(1, [1.0, 0.0]), (2, [1.0, 0.0])]


def test_lists_follow_the_rules_and_repeat(spark):
    path = data_dir("odd")
    rows = recommend.collaborative_recommendations(spark, path).collect()
    t = tables(spark, path)
    posts = {r.post_id for r in t.posts.collect()}
    liked = {(r.user_id, r.post_id) for r in likes_from_events(t.feed).collect() if r.post_id in posts}
    known, catalogue = {r.user_id for r in t.users.collect()}, {p for _, p in liked}
    lists = {}
    for r in rows:
        lists.setdefault(r.user_id, []).append((r["rank"], -r.score, r.id))
    assert set(lists) == {u for u, _ in liked if u in known and len(catalogue) > sum(v == u for v, _ in liked)}
    for user, own in lists.items():
        own.sort()
        assert [n for n, _, _ in own] == list(range(1, min(10, len(catalogue) - sum(u == user for u, _ in liked)) + 1))
        assert [x[1:] for x in own] == sorted(x[1:] for x in own)
        assert not {(user, p) for _, _, p in own} & liked and {p for _, _, p in own} <= catalogue
    again = recommend.collaborative_recommendations(spark, path).collect()
    assert sorted((r.user_id, r["rank"], r.id) for r in again) == sorted((r.user_id, r["rank"], r.id) for r in rows)


def test_lists_hold_later_likes(spark):
    """Learned from older rows, the lists hold at least three times as many later likes as random ones would."""
    t = tables(spark, data_dir("sf0.1"))
    rows = attach_split(labelled_rows(t, with_text=False))
    likes = liked_counts(rows.where("split = 'train'")).checkpoint()
    best = recommend_by_taste(likes, t.users).checkpoint()
    later = likes_from_events(rows.where("split = 'test'")).join(likes, ["user_id", "post_id"], "left_anti").checkpoint()
    hits = best.join(later, ["user_id", "post_id"]).count()
    # A random list of ten holds each of a user's later likes with probability ten by the number of unliked posts.
    catalogue = likes.select("post_id").distinct()
    mine = likes.groupBy("user_id").agg((catalogue.count() - F.count("*")).alias("open"))
    chance = (later.join(catalogue, "post_id", "left_semi").join(best.select("user_id").distinct(), "user_id", "left_semi")
              .join(mine, "user_id").agg(F.sum(F.least(F.lit(1.0), 10 / F.greatest("open", F.lit(1)))))).first()[0]
    assert hits >= 3 * chance, (hits, chance)
