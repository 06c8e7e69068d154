"""Jobs that build, publish and look up the user, post and like feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedwise.operators import activity
from feedwise.operators.posts import post_feature_table
from feedwise.operators.recommend import likes_from_events
from feedwise.plans.common import EVENTS_CTE, events, tables
from feedwise.session import new_run_folder
from feedwise.sources.store import TableStore, read_key_ranges, save_table

_STAT_INPUT = ("event_id", "timestamp", "user_id", "target")

# DuckDB: per (user, day) counts and the code-form user statistics.
USER_STATS_CTE = f"""{EVENTS_CTE},
daily AS (SELECT user_id, CAST(timestamp AS DATE) AS day, count(*) AS all_rows, count(target) AS labelled_rows,
                 count(*) FILTER (WHERE target = 1) AS positives FROM ev GROUP BY user_id, day),
stats AS (SELECT user_id, CAST(avg(labelled_rows) AS DOUBLE) AS user_avg_actions_per_day,
                 CAST(sum(labelled_rows) AS DOUBLE) / (SELECT count(*) FROM ev) AS user_target_ratio,
                 CASE WHEN sum(labelled_rows) = 0 THEN NULL
                      ELSE CAST(sum(positives) AS DOUBLE) / sum(labelled_rows) END AS user_like_ratio
          FROM daily GROUP BY user_id)"""


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, day): all rows, labelled rows and positives."""
    return activity.user_day_counts(events(tables(spark, data_dir), *_STAT_INPUT))


USER_DAILY_ACTIVITY_SQL = f"WITH {USER_STATS_CTE} SELECT * FROM daily"


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-form statistics per user in the log."""
    return activity.user_activity_stats(events(tables(spark, data_dir), *_STAT_INPUT))


USER_ACTIVITY_STATS_SQL = f"WITH {USER_STATS_CTE} SELECT * FROM stats"


def user_activity_stats_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration-form statistics, likes counted."""
    return activity.user_activity_stats_all_rows(events(tables(spark, data_dir), *_STAT_INPUT))


USER_ACTIVITY_STATS_ALL_ROWS_SQL = f"""
WITH {USER_STATS_CTE}
SELECT user_id, CAST(avg(all_rows) AS DOUBLE) AS avg_actions_per_day,
       CAST(sum(all_rows) AS DOUBLE) / (SELECT count(*) FROM ev) AS target_ratio,
       CAST(sum(positives) AS DOUBLE) / sum(all_rows) AS like_ratio
FROM daily GROUP BY user_id
"""


def user_features(t) -> DataFrame:
    return activity.user_feature_table(t.users, activity.user_activity_stats(events(t, *_STAT_INPUT)))


def build_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving user features, stored: profiles without country plus statistics over the whole log."""
    table = user_features(tables(spark, data_dir))
    return save_table(table, new_run_folder(spark, "build_user_features") + "/user_features")


BUILD_USER_FEATURES_SQL = f"""
WITH {USER_STATS_CTE}
SELECT u.user_id, u.gender, u.age, u.city, u.exp_group, u.os, u.source,
       s.user_avg_actions_per_day, s.user_target_ratio, s.user_like_ratio
FROM user_data u LEFT JOIN stats s USING (user_id)
"""


def post_features(t) -> DataFrame:
    return post_feature_table(t.posts, t.vectors)


def build_post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post features, stored: text length and the first ten vector elements."""
    table = post_features(tables(spark, data_dir))
    return save_table(table, new_run_folder(spark, "build_post_features") + "/post_features")


EMBEDDING_SELECT = ", ".join(f"v.embedding[{i + 1}] AS bert_embedding_{i}" for i in range(10))

POST_FEATURES_CTE = f"""pv AS (SELECT DISTINCT post_id, embedding FROM post_vectors),
pf AS (SELECT p.post_id, p.text, p.topic, CAST(length(p.text) AS INT) AS length, {EMBEDDING_SELECT}
       FROM post_text p LEFT JOIN pv v USING (post_id))"""

BUILD_POST_FEATURES_SQL = f"WITH {POST_FEATURES_CTE} SELECT * FROM pf"


def publish_feature_tables(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                           mode: str = "replace", users: bool = True, posts: bool = True,
                           likes: bool = True) -> DataFrame:
    """Build the switched-on tables and publish each under its name; report row counts.

    The default store is a new, empty one, so with replace the counts equal the builders' row counts.
    """
    for name, switch in (("users", users), ("posts", posts), ("likes", likes)):
        if not isinstance(switch, bool):
            raise TypeError(f"switch {name} must be a bool, got {switch!r}")
    t = tables(spark, data_dir)
    store = store or TableStore(spark, new_run_folder(spark, "publish_feature_tables"))
    builders = {"user_features": (users, lambda: user_features(t)),
                "post_features": (posts, lambda: post_features(t)),
                "likes": (likes, lambda: likes_from_events(t.feed))}
    counts = []
    for name, (switch, build) in builders.items():
        if switch:
            counts.append((name, store.write(name, build(), mode)))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


PUBLISH_FEATURE_TABLES_SQL = """
SELECT 'user_features' AS table_name, count(*) AS rows FROM user_data
UNION ALL SELECT 'post_features', count(*) FROM post_text
UNION ALL SELECT 'likes', count(*) FROM (SELECT DISTINCT user_id, post_id FROM feed_data WHERE target = 1)
"""


READ_KEYS = {"user_features": "user_id", "post_features": "post_id", "likes": "user_id"}


def read_published_features(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                            parts: int = 8) -> DataFrame:
    """Publish the three tables with replace, read them back in parallel key ranges, and check each
    equals its builder."""
    t = tables(spark, data_dir)
    store = store or TableStore(spark, new_run_folder(spark, "read_published_features"))
    expected = {"user_features": user_features(t), "post_features": post_features(t),
                "likes": likes_from_events(t.feed)}
    out = []
    for name, table in expected.items():
        store.write(name, table, "replace")
        back = read_key_ranges(store.read(name), READ_KEYS[name], parts).select(*table.columns)
        same = back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()
        out.append((name, back.count(), same))
    return spark.createDataFrame(out, "table_name string, rows bigint, matches boolean")


READ_PUBLISHED_FEATURES_SQL = """
SELECT table_name, rows, true AS matches FROM (
SELECT 'user_features' AS table_name, count(*) AS rows FROM user_data
UNION ALL SELECT 'post_features', count(*) FROM post_text
UNION ALL SELECT 'likes', count(*) FROM (SELECT DISTINCT user_id, post_id FROM feed_data WHERE target = 1))
"""


def user_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request of a known user: its feature row and sorted liked post ids."""
    t = tables(spark, data_dir)
    requests = t.requests.dropDuplicates(["request_id"]).select("request_id", "user_id")
    liked = (likes_from_events(t.feed).groupBy("user_id")
             .agg(F.array_sort(F.collect_list("post_id")).alias("liked_post_ids")))
    looked_up = requests.join(user_features(t), "user_id").join(liked, "user_id", "left")
    return looked_up.select("request_id", "user_id", "gender", "age", "city", "exp_group", "os", "source",
                            *activity.STAT_COLUMNS,
                            F.coalesce("liked_post_ids", F.array().cast("array<bigint>")).alias("liked_post_ids"))


USER_PROFILE_LOOKUP_SQL = f"""
WITH {USER_STATS_CTE},
likes AS (SELECT user_id, list_sort(list(DISTINCT post_id)) AS liked FROM feed_data WHERE target = 1 GROUP BY user_id),
r AS (SELECT DISTINCT request_id, user_id FROM rec_requests)
SELECT r.request_id, r.user_id, u.gender, u.age, u.city, u.exp_group, u.os, u.source,
       s.user_avg_actions_per_day, s.user_target_ratio, s.user_like_ratio,
       COALESCE(l.liked, CAST([] AS BIGINT[])) AS liked_post_ids
FROM r JOIN user_data u USING (user_id) LEFT JOIN stats s USING (user_id) LEFT JOIN likes l USING (user_id)
"""


def enriched(t) -> DataFrame:
    """Distinct events of known users and posts with profile, text and topic."""
    return (events(t).join(t.users, "user_id").join(t.posts, "post_id")
            .select("event_id", "timestamp", "user_id", "post_id", "action", "target", "gender", "age",
                    "country", "city", "exp_group", "os", "source", "text", "topic"))


def enriched_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events of known users and posts joined to the profile, text and topic."""
    return enriched(tables(spark, data_dir))


ENRICHED_CTE = f"""{EVENTS_CTE},
enr AS (SELECT e.event_id, e.timestamp, e.user_id, e.post_id, e.action, e.target, u.gender, u.age, u.country,
               u.city, u.exp_group, u.os, u.source, p.text, p.topic
        FROM ev e JOIN user_data u USING (user_id) JOIN post_text p USING (post_id))"""

ENRICHED_FEED_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enr"


def feed_with_post_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled enriched events of posts with a vector, with the ten kept elements."""
    from feedwise.operators.posts import embedding_columns
    t = tables(spark, data_dir)
    vectors = t.vectors.filter(F.col("embedding").isNotNull()).dropDuplicates(["post_id"])
    labelled = enriched(t).filter(F.col("target").isNotNull())
    return (labelled.join(vectors, "post_id")
            .select("event_id", "user_id", "post_id", "timestamp", "target", *embedding_columns(F.col("embedding"))))


FEED_WITH_POST_VECTORS_SQL = f"""
WITH {ENRICHED_CTE}, pv AS (SELECT DISTINCT post_id, embedding FROM post_vectors WHERE embedding IS NOT NULL)
SELECT e.event_id, e.user_id, e.post_id, e.timestamp, e.target, {EMBEDDING_SELECT}
FROM enr e JOIN pv v USING (post_id) WHERE e.target IS NOT NULL
"""
