"""Recommendations from the likes of people with similar taste, by latent factors.

Alternating least squares on implicit feedback gives every user and post a short vector; how
often a post was liked is the confidence in that like. A user's best posts are those whose
vectors fit best, found by blocked products over the catalogue.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, functions as F

from feedwise.operators.nearest import best_matches
from feedwise.operators.ordering import global_positions

RANK, ITERATIONS, PENALTY, CONFIDENCE = 16, 10, 0.1, 10.0
SCORE_DIGITS = 5


def liked_counts(events: DataFrame) -> DataFrame:
    """(user_id, post_id, times) of every liked pair, from one row per event."""
    return events.where("target = 1").groupBy("user_id", "post_id").agg(F.count("*").alias("times"))


def taste_vectors(likes: DataFrame, seed: int, rank: int = RANK) -> tuple[DataFrame, DataFrame]:
    """(id, vector) of every user and of every post in ``likes``."""
    # The solver takes 32-bit ids, so keys are numbered in their order.
    numbered = {c: global_positions(likes.select(c).distinct(), [c], f"{c}_place")[0] for c in ("user_id", "post_id")}
    rows = likes.join(numbered["user_id"], "user_id").join(numbered["post_id"], "post_id").select(
        F.col("user_id_place").cast("int"), F.col("post_id_place").cast("int"), F.col("times").cast("float"))
    solver = ALS(rank=rank, maxIter=ITERATIONS, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True, seed=seed,
                 userCol="user_id_place", itemCol="post_id_place", ratingCol="times")
    model = solver.fit(rows)
    return tuple(factors.join(numbered[c], factors["id"] == F.col(f"{c}_place")).select(F.col(c).alias("id"), F.col("features").alias("vector"))
                 for c, factors in (("user_id", model.userFactors), ("post_id", model.itemFactors)))


def recommend_by_taste(likes: DataFrame, users: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """(user_id, rank, post_id, score): for each of ``users`` with a like, the ``k`` best posts they have not liked.

    ``likes`` has user_id, post_id and times; users outside ``users`` shape the taste and get no list. Without
    likes there are no rows.
    """
    if likes.isEmpty():
        return likes.select("user_id", F.lit(0).alias("rank"), "post_id", F.lit(0.0).alias("score")).limit(0)
    people, posts = taste_vectors(likes, seed)
    # A user's liked posts are at most the catalogue.
    liked = likes.join(users.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(F.collect_set("post_id").alias("skip"))
    found = best_matches(people.join(liked, people["id"] == liked["user_id"]).select("id", "vector", "skip"), posts, k, SCORE_DIGITS)
    return found.select(F.col("id").alias("user_id"), "rank", F.col("match_id").alias("post_id"), "score")
