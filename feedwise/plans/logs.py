"""Jobs over the action log: cleaning, ordering, likes and label counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from feedwise.operators import events as ev_ops
from feedwise.operators.ordering import adjacent_pairs, global_positions
from feedwise.operators.recommend import compare_like_rules, likes_from_events
from feedwise.operators.events import distinct_events
from feedwise.plans.common import EVENTS_CTE, events, tables
from feedwise.session import new_run_folder
from feedwise.sources.eventlog import EventStore
from feedwise.sources.store import save_table

FEED_COLS = "event_id, timestamp, user_id, post_id, action, target"


def ingest_feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw log, quarantine bad rows, and store the clean log by event_date.

    One pass writes both, partitioned by (status, event_date), into a new run folder;
    rerunning into the same store adds nothing. The clean log is returned.
    """
    store = EventStore(spark, new_run_folder(spark, "ingest_feed_log"), validate=True)
    store.merge(tables(spark, data_dir).feed, report_dates=False)
    return store.events()


INGEST_FEED_LOG_SQL = f"""
WITH {EVENTS_CTE},
n AS (SELECT *, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS act FROM ev)
SELECT event_id, timestamp, user_id, post_id, act AS action, target, CAST(timestamp AS DATE) AS event_date
FROM n
WHERE event_id IS NOT NULL AND timestamp IS NOT NULL AND user_id IS NOT NULL AND post_id IS NOT NULL
  AND ((act = 'view' AND target IN (0, 1)) OR (act = 'like' AND target IS NULL))
"""


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invalid events with the first rule each breaks."""
    return ev_ops.quarantine(tables(spark, data_dir).feed)


FEED_REJECTS_SQL = f"""
WITH {EVENTS_CTE},
n AS (SELECT *, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS act FROM ev),
r AS (
  SELECT {FEED_COLS},
    CASE WHEN event_id IS NULL OR timestamp IS NULL OR user_id IS NULL OR post_id IS NULL THEN 'missing_field'
         WHEN act IS NULL OR act NOT IN ('view', 'like') THEN 'bad_action'
         WHEN act = 'view' AND (target IS NULL OR target NOT IN (0, 1)) THEN 'bad_target'
         WHEN act = 'like' AND target IS NOT NULL THEN 'bad_target' END AS reason
  FROM n)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def positive_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events with target = 1."""
    return distinct_events(tables(spark, data_dir).feed.filter(F.col("target") == 1))


POSITIVE_VIEWS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM ev WHERE target = 1"


def likes_table(spark: SparkSession, data_dir: str, rule: str = "target") -> DataFrame:
    """Distinct liked (user_id, post_id) pairs, stored as a table: those with target = 1, or by the rule "action"."""
    likes = likes_from_events(tables(spark, data_dir).feed, rule)
    return save_table(likes, new_run_folder(spark, "likes_table") + "/likes")


LIKES_TABLE_SQL = "SELECT DISTINCT user_id, post_id FROM feed_data WHERE target = 1"


def like_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs liked by target or by a like action, and by which of the two rules."""
    return compare_like_rules(tables(spark, data_dir).feed)


LIKE_RULE_COMPARISON_SQL = r"""
WITH p AS (SELECT user_id, post_id, COALESCE(bool_or(target = 1), false) AS by_target,
                  COALESCE(bool_or(lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'like'), false) AS by_action
           FROM feed_data GROUP BY user_id, post_id)
SELECT * FROM p WHERE by_target OR by_action
"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events with target 1, with target 0 and unlabelled, as checked before fitting."""
    ev = events(tables(spark, data_dir), "target")
    return ev.agg(F.count_if(F.col("target") == 1).alias("positives"),
                  F.count_if(F.col("target") == 0).alias("negatives"),
                  F.count_if(F.col("target").isNull()).alias("unlabelled"))


CLASS_BALANCE_SQL = f"""
WITH {EVENTS_CTE}
SELECT count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negatives,
       count(*) FILTER (WHERE target IS NULL) AS unlabelled FROM ev
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: n and weight = largest class size / n."""
    counts = (events(tables(spark, data_dir), "target").filter(F.col("target").isNotNull())
              .groupBy("target").agg(F.count("*").alias("n")))
    return counts.select("target", "n", (counts.agg(F.max("n")).scalar() / F.col("n")).cast("double").alias("weight"))


CLASS_WEIGHTS_SQL = f"""
WITH {EVENTS_CTE}, c AS (SELECT target, count(*) AS n FROM ev WHERE target IS NOT NULL GROUP BY target)
SELECT target, n, CAST((SELECT max(n) FROM c) AS DOUBLE) / n AS weight FROM c
"""


def feed_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct event with its 1-based position by (timestamp, event_id)."""
    ev = events(tables(spark, data_dir), "timestamp")
    numbered, _ = global_positions(ev, [F.col("timestamp"), F.col("event_id")])
    return numbered.select("event_id", "timestamp", "position")


FEED_TIME_ORDER_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, timestamp, row_number() OVER (ORDER BY timestamp, event_id) AS position FROM ev
"""


def is_time_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether timestamps never decrease in event_id order, and the number of inversions."""
    ev = events(tables(spark, data_dir), "timestamp")
    numbered, _ = global_positions(ev, [F.col("event_id")])
    pairs = adjacent_pairs(numbered, keep=["timestamp"])
    inversions = pairs.agg(F.count_if(F.col("next_timestamp") < F.col("prev_timestamp")).alias("inversions"))
    return inversions.select((F.col("inversions") == 0).alias("ordered"), F.col("inversions").cast("bigint"))


IS_TIME_ORDERED_SQL = f"""
WITH {EVENTS_CTE},
p AS (SELECT timestamp, lag(timestamp) OVER (ORDER BY event_id) AS prev FROM ev)
SELECT count(*) FILTER (WHERE timestamp < prev) = 0 AS ordered, count(*) FILTER (WHERE timestamp < prev) AS inversions FROM p
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five distinct events by (timestamp, event_id) with position 1..5."""
    first = events(tables(spark, data_dir)).orderBy("timestamp", "event_id").limit(5)
    return first.select(F.row_number().over(Window.orderBy("timestamp", "event_id")).cast("int").alias("position"),
                        "event_id", "timestamp", "user_id", "post_id", "action", "target")


PREVIEW_ROWS_SQL = f"""
WITH {EVENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY timestamp, event_id) AS INT) AS position, {FEED_COLS}
FROM ev ORDER BY timestamp, event_id LIMIT 5
"""


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events naming a user or post missing from the profile or post tables."""
    t = tables(spark, data_dir)
    users = t.users.select("user_id", F.lit(True).alias("user_known"))
    posts = t.posts.select("post_id", F.lit(True).alias("post_known"))
    flagged = (events(t, "user_id", "post_id")
               .join(users, "user_id", "left").join(posts, "post_id", "left")
               .select("event_id", "user_id", "post_id",
                       F.coalesce("user_known", F.lit(False)).alias("user_known"),
                       F.coalesce("post_known", F.lit(False)).alias("post_known")))
    return flagged.filter(~F.col("user_known") | ~F.col("post_known"))


ORPHAN_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, user_id, post_id,
       user_id IN (SELECT user_id FROM user_data) AS user_known,
       post_id IN (SELECT post_id FROM post_text) AS post_known
FROM ev
WHERE user_id NOT IN (SELECT user_id FROM user_data) OR post_id NOT IN (SELECT post_id FROM post_text)
"""


def cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile users with no row of any kind in the log."""
    t = tables(spark, data_dir)
    return t.users.join(t.feed.select("user_id").distinct(), "user_id", "left_anti")


COLD_USERS_SQL = "SELECT * FROM user_data WHERE user_id NOT IN (SELECT user_id FROM feed_data)"


def request_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: distinct requests, those from users without any activity, and their share."""
    t = tables(spark, data_dir)
    cold = cold_users(spark, data_dir).select("user_id", F.lit(True).alias("cold"))
    requests = t.requests.select("request_id", "user_id", "request_time").distinct().join(cold, "user_id", "left")
    time = F.col("request_time")
    hour = F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))
    return (requests.groupBy(hour.alias("hour")).agg(F.count("*").alias("requests"), F.count("cold").alias("cold_requests"))
            .withColumn("cold_share", F.col("cold_requests") / F.col("requests")))


REQUEST_LATENCY_PROFILE_SQL = f"""
WITH cold AS ({COLD_USERS_SQL}), r AS (SELECT DISTINCT request_id, user_id, request_time FROM rec_requests),
h AS (SELECT date_trunc('hour', r.request_time) AS hour, count(*) AS requests, count(cold.user_id) AS cold_requests
      FROM r LEFT JOIN cold USING (user_id) GROUP BY 1)
SELECT *, CAST(cold_requests AS DOUBLE) / requests AS cold_share FROM h
"""
