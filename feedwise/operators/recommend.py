"""Baseline post score and top-k unliked posts per user.

When a score depends only on the post, a user's k best unliked posts are
among the first k + L posts of one global ranking, L being how many posts
the user liked. So instead of pairing every user with every post, each
user's demand is expanded into rank slots 1..k+L (an equi-join on rank),
liked posts are removed with an anti join, and a per-user row_number keeps
the first k. Work grows with the sum of k + L, not with users x posts, and
no group exceeds k + (number of posts) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from feedwise.functions.events import normalized_action
from feedwise.operators.ordering import global_positions

DEFAULT_K = 10
PAIRS_PER_TASK = 1 << 22
LIKE_RULES = {"target": lambda: F.col("target") == 1, "action": lambda: normalized_action(F.col("action")) == "like"}


def baseline_post_scores(posts: DataFrame, events: DataFrame) -> DataFrame:
    """(sum of target + 1) / (labelled rows + 10) per post of ``posts``; 0.1 without labelled rows."""
    per_post = (events.filter(F.col("target").isNotNull()).groupBy("post_id")
                .agg(F.sum("target").alias("_pos"), F.count("target").alias("_n")))
    return (posts.select("post_id").join(per_post, "post_id", "left")
            .select("post_id", ((F.coalesce(F.col("_pos"), F.lit(0)) + 1).cast("double")
                                / (F.coalesce(F.col("_n"), F.lit(0)) + 10)).alias("score")))


def likes_from_events(events: DataFrame, rule: str = "target") -> DataFrame:
    """Distinct (user_id, post_id) pairs that count as liked.

    By the rule ``target`` a view with target = 1 counts, and a null target never does; by the rule
    ``action`` a like action counts.
    """
    if rule not in LIKE_RULES:
        raise ValueError(f"unknown like rule {rule!r}; expected one of {sorted(LIKE_RULES)}")
    return events.filter(LIKE_RULES[rule]()).select("user_id", "post_id").distinct()


def compare_like_rules(events: DataFrame) -> DataFrame:
    """(user_id, post_id, by_target, by_action) of every pair that is liked by at least one rule."""
    marks = [F.coalesce(F.bool_or(LIKE_RULES[rule]()), F.lit(False)).alias(f"by_{rule}") for rule in ("target", "action")]
    return events.groupBy("user_id", "post_id").agg(*marks).where("by_target OR by_action")


def rank_posts(scores: DataFrame) -> tuple[DataFrame, int]:
    """Global post ranking by score descending, post_id ascending: (post_id, score, post_rank)."""
    ranked, total = global_positions(scores.select("post_id", "score"),
                                     [F.col("score").desc(), F.col("post_id").asc()],
                                     position="post_rank")
    return ranked, total


def top_unliked(demand: DataFrame, scores: DataFrame, likes: DataFrame) -> DataFrame:
    """For each (user_id, k) of ``demand``, the min(k, candidates) best unliked posts.

    Returns user_id, rank, post_id, score. ``scores`` has one row per candidate post.
    """
    ranked, n_posts = rank_posts(scores)
    liked_counts = likes.groupBy("user_id").agg(F.count("*").alias("_liked"))
    reach = F.least(F.col("k") + F.coalesce(F.col("_liked"), F.lit(0)), F.lit(n_posts))
    slots = (demand.filter(F.col("k") > 0).join(liked_counts, "user_id", "left")
             .select("user_id", "k", F.explode(F.when(reach >= 1, F.sequence(F.lit(1).cast("bigint"), reach.cast("bigint")))
                                               .otherwise(F.array().cast("array<bigint>"))).alias("post_rank")))
    candidates = (slots.join(ranked, "post_rank")
                  .join(likes.select("user_id", "post_id"), ["user_id", "post_id"], "left_anti"))
    order = Window.partitionBy("user_id").orderBy("post_rank")
    return (candidates.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= F.col("k"))
            .select("user_id", F.col("rank").cast("int"), "post_id", "score"))


def unliked_pairs(users: DataFrame, posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Each row of ``users`` with the post_id of every post of the catalogue that its user has not liked.

    A user's likes travel as places in the catalogue, so the pairs are made inside the tasks and never shuffled.
    """
    ranked, n_posts = global_positions(posts.select("post_id"), ["post_id"], position="place")
    if not n_posts:
        return users.withColumn("post_id", F.lit(None).cast("bigint")).limit(0)
    liked = (likes.join(users.select("user_id"), "user_id", "left_semi").join(ranked, "post_id")
             .groupBy("user_id").agg(F.collect_set("place").alias("liked")))
    every = F.sequence(F.lit(1).cast("bigint"), F.lit(n_posts).cast("bigint"))
    unliked = F.array_except(every, F.coalesce("liked", F.array().cast("array<bigint>")))
    # Few small rows become many, so they are spread by what they become.
    tasks = users.count() * n_posts // PAIRS_PER_TASK + 1
    spread = users.join(liked, "user_id", "left").repartition(tasks)
    return spread.select(*users.columns, F.explode(unliked).alias("place")).join(F.broadcast(ranked), "place").select(*users.columns, "post_id")


def best_scored(scored: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, post_id, score): each user's ``k`` best rows by score, ties by post_id.

    The limit also holds within each task, so at most ``k`` rows of a user leave it.
    """
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("post_id").asc())
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "post_id", "score"))


def later_hits(lists: dict[str, DataFrame], later: DataFrame) -> DataFrame:
    """(user_id, later_likes, <name>_hits ...): how many of a user's ``later`` likes each list holds.

    ``later`` has distinct pairs of user_id and post_id, and so has each list.
    """
    marked = later.select("user_id", "post_id")
    for name, pairs in lists.items():
        marked = marked.join(pairs.select("user_id", "post_id", F.lit(1).alias(name)), ["user_id", "post_id"], "left")
    return marked.groupBy("user_id").agg(F.count("*").alias("later_likes"), *[F.count(n).alias(f"{n}_hits") for n in lists])


def request_demand(requests: DataFrame, users: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """Distinct requests of known users with k = max_posts (default when null) and k > 0."""
    return (requests.dropDuplicates(["request_id"])
            .join(users.select("user_id"), "user_id", "left_semi")
            .select("request_id", "user_id",
                    F.coalesce(F.col("max_posts"), F.lit(default_k)).alias("k"))
            .filter(F.col("k") > 0))


def recommend_for_requests(requests: DataFrame, users: DataFrame, posts: DataFrame,
                           scores: DataFrame, likes: DataFrame,
                           default_k: int = DEFAULT_K) -> DataFrame:
    """Per request, the top-k unliked posts with text and topic attached after ranking."""
    demand = request_demand(requests, users, default_k)
    per_user = demand.groupBy("user_id").agg(F.max("k").alias("k"))
    best = top_unliked(per_user, scores.join(posts.select("post_id"), "post_id", "left_semi"), likes)
    return (demand.join(best, "user_id").filter(F.col("rank") <= F.col("k"))
            .join(posts.select("post_id", "text", "topic"), "post_id")
            .select("request_id", "user_id", "rank", F.col("post_id").alias("id"), "text", "topic", "score"))
