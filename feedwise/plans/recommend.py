"""Recommendation jobs with the baseline post score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedwise.operators.collaborative import liked_counts, recommend_by_taste
from feedwise.operators.nearest import best_matches, unit_vectors
from feedwise.operators.posts import distinct_vectors
from feedwise.operators.recommend import (baseline_post_scores, likes_from_events, recommend_for_requests,
                                          top_unliked, unliked_pairs)
from feedwise.plans.common import EVENTS_CTE, events, tables
from feedwise.schemas import VECTOR_SIZE
from feedwise.session import new_run_folder
from feedwise.sources.store import save_table


def recommend_posts_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request of a known user: its top-k unliked posts by baseline score."""
    t = tables(spark, data_dir)
    ev = events(t, "post_id", "target")
    return recommend_for_requests(t.requests, t.users, t.posts, baseline_post_scores(t.posts, ev),
                                  likes_from_events(t.feed))


# DuckDB: candidate pairs of requests and unliked posts with the baseline score.
_CANDIDATES_CTE = f"""{EVENTS_CTE},
sc AS (SELECT p.post_id, CAST(COALESCE(sum(e.target), 0) + 1 AS DOUBLE) / (count(e.target) + 10) AS score
       FROM post_text p LEFT JOIN ev e USING (post_id) GROUP BY p.post_id),
lk AS (SELECT DISTINCT user_id, post_id FROM feed_data WHERE target = 1),
rq AS (SELECT DISTINCT request_id, user_id, COALESCE(max_posts, 10) AS k FROM rec_requests
       WHERE user_id IN (SELECT user_id FROM user_data)),
cand AS (SELECT rq.request_id, rq.user_id, rq.k, sc.post_id, sc.score FROM rq, sc
         WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.user_id = rq.user_id AND lk.post_id = sc.post_id))"""

RECOMMEND_POSTS_BASELINE_SQL = f"""
WITH {_CANDIDATES_CTE},
rk AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, post_id) AS rank FROM cand)
SELECT rk.request_id, rk.user_id, CAST(rk.rank AS INT) AS rank, rk.post_id AS id, p.text, p.topic, rk.score
FROM rk JOIN post_text p USING (post_id) WHERE rk.rank <= rk.k
"""


def recommend_active_users_baseline(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten best unliked posts by baseline score for every profile user active in the log, stored."""
    t = tables(spark, data_dir)
    ev = events(t, "post_id", "target")
    active = t.users.select("user_id").join(t.feed.select("user_id").distinct(), "user_id", "left_semi")
    best = top_unliked(active.withColumn("k", F.lit(int(k))), baseline_post_scores(t.posts, ev),
                       likes_from_events(t.feed))
    table = (best.join(t.posts.select("post_id", "text", "topic"), "post_id")
             .select("user_id", "rank", F.col("post_id").alias("id"), "text", "topic", "score"))
    return save_table(table, new_run_folder(spark, "recommend_active_users_baseline") + "/recommendations")


RECOMMEND_ACTIVE_USERS_BASELINE_SQL = f"""
WITH {EVENTS_CTE},
sc AS (SELECT p.post_id, CAST(COALESCE(sum(e.target), 0) + 1 AS DOUBLE) / (count(e.target) + 10) AS score
       FROM post_text p LEFT JOIN ev e USING (post_id) GROUP BY p.post_id),
lk AS (SELECT DISTINCT user_id, post_id FROM feed_data WHERE target = 1),
au AS (SELECT user_id FROM user_data WHERE user_id IN (SELECT user_id FROM feed_data)),
cand AS (SELECT au.user_id, sc.post_id, sc.score FROM au, sc
         WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.user_id = au.user_id AND lk.post_id = sc.post_id)),
rk AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, post_id) AS rank FROM cand)
SELECT rk.user_id, CAST(rk.rank AS INT) AS rank, rk.post_id AS id, p.text, p.topic, rk.score
FROM rk JOIN post_text p USING (post_id) WHERE rk.rank <= 10
"""


def unliked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (request, post) pair whose user has not liked the post: the set a scorer ranks.

    The output is the pair set itself, so its size is requests x posts by definition.
    """
    t = tables(spark, data_dir)
    requests = t.requests.dropDuplicates(["request_id"]).join(t.users.select("user_id"), "user_id", "left_semi")
    return unliked_pairs(requests.select("request_id", "user_id"), t.posts, likes_from_events(t.feed))


UNLIKED_CANDIDATES_SQL = f"WITH {_CANDIDATES_CTE} SELECT request_id, user_id, post_id FROM cand"


def recommendation_coverage(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How much of the catalogue the precomputed baseline recommendations reach, overall and per topic.

    One row per normalised topic (null topic its own group) plus an overall row with topic '*':
    posts in the catalogue, posts recommended to at least one active user, their share, and the
    number of (user, post) recommendations.
    """
    from feedwise.operators.engagement import normalized_topic
    t = tables(spark, data_dir)
    active = t.users.select("user_id").join(t.feed.select("user_id").distinct(), "user_id", "left_semi")
    best = top_unliked(active.withColumn("k", F.lit(int(k))),
                       baseline_post_scores(t.posts, events(t, "post_id", "target")), likes_from_events(t.feed))
    shown = best.groupBy("post_id").agg(F.count("*").alias("_shown"))
    catalogue = t.posts.select("post_id", normalized_topic(F.col("topic")).alias("topic")).join(shown, "post_id", "left")
    def summary() -> list:
        return [F.count("*").alias("posts"), F.count("_shown").alias("recommended_posts"),
                (F.count("_shown") / F.count("*")).cast("double").alias("share"),
                F.coalesce(F.sum("_shown"), F.lit(0)).cast("bigint").alias("recommendations")]
    per_topic = catalogue.groupBy("topic").agg(*summary())
    overall = catalogue.agg(*summary()).select(F.lit("*").alias("topic"), "*")
    return per_topic.unionByName(overall)


RECOMMENDATION_COVERAGE_SQL = f"""
WITH {EVENTS_CTE},
sc AS (SELECT p.post_id, CAST(COALESCE(sum(e.target), 0) + 1 AS DOUBLE) / (count(e.target) + 10) AS score
       FROM post_text p LEFT JOIN ev e USING (post_id) GROUP BY p.post_id),
lk AS (SELECT DISTINCT user_id, post_id FROM feed_data WHERE target = 1),
au AS (SELECT user_id FROM user_data WHERE user_id IN (SELECT user_id FROM feed_data)),
cand AS (SELECT au.user_id, sc.post_id, sc.score FROM au, sc
         WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.user_id = au.user_id AND lk.post_id = sc.post_id)),
rk AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, post_id) AS rank FROM cand),
shown AS (SELECT post_id, count(*) AS n FROM rk WHERE rank <= 10 GROUP BY post_id),
cat AS (SELECT p.post_id, lower(regexp_replace(p.topic, '^\\s+|\\s+$', '', 'g')) AS topic, s.n
        FROM post_text p LEFT JOIN shown s USING (post_id))
SELECT topic, count(*) AS posts, count(n) AS recommended_posts, CAST(count(n) AS DOUBLE) / count(*) AS share,
       CAST(COALESCE(sum(n), 0) AS BIGINT) AS recommendations FROM cat GROUP BY topic
UNION ALL
SELECT '*', count(*), count(n), CAST(count(n) AS DOUBLE) / count(*), CAST(COALESCE(sum(n), 0) AS BIGINT) FROM cat
"""


def collaborative_recommendations(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """For every profile user with a like, the ten posts that people of similar taste like best, stored."""
    t = tables(spark, data_dir)
    likes = liked_counts(events(t, "user_id", "post_id", "target")).join(t.posts.select("post_id"), "post_id", "left_semi")
    best = recommend_by_taste(likes, t.users, k, seed)
    table = (best.join(t.posts.select("post_id", "text", "topic"), "post_id")
             .select("user_id", "rank", F.col("post_id").alias("id"), "text", "topic", "score"))
    return save_table(table, new_run_folder(spark, "collaborative_recommendations") + "/recommendations")


def similar_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every post with a usable vector, the ten other posts whose vectors point most nearly the same way."""
    t = tables(spark, data_dir)
    vectors = distinct_vectors(t.vectors.join(t.posts.select("post_id"), "post_id", "left_semi"))
    posts = unit_vectors(vectors, VECTOR_SIZE)
    return best_matches(posts.withColumn("skip", F.array("id")), posts, k).select(
        F.col("id").alias("post_id"), "rank", F.col("match_id").alias("similar_post_id"), F.col("score").alias("similarity"))


SIMILAR_POSTS_SQL = """
WITH v AS (SELECT DISTINCT post_id, CAST(embedding AS DOUBLE[]) AS e FROM post_vectors JOIN post_text USING (post_id)
           WHERE len(embedding) = 32 AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
             AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
s AS (SELECT a.post_id, b.post_id AS similar_post_id, round(list_cosine_similarity(a.e, b.e), 12) AS similarity
      FROM v a JOIN v b ON a.post_id <> b.post_id),
r AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, similar_post_id) AS rank FROM s)
SELECT post_id, CAST(rank AS INT) AS rank, similar_post_id, similarity FROM r WHERE rank <= 10
"""
