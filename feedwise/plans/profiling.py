"""Profiling jobs: shapes, distinct and missing values, ranges, histograms, words, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedwise.functions.events import normalized_action
from feedwise.functions.text import distinct_words
from feedwise.operators import profile
from feedwise.operators.activity import user_activity_stats_all_rows
from feedwise.operators.ordering import prefix_max_before
from feedwise.plans.common import EVENTS_CTE, events, tables
from feedwise.plans.features import USER_STATS_CTE

SOURCE_NAMES = ["user_data", "post_text", "post_vectors", "feed_data", "rec_requests"]


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count (repeats included) and column count of each source table."""
    t = tables(spark, data_dir)
    return profile.table_shapes({name: t.table(name) for name in SOURCE_NAMES})


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, "
    f"(SELECT CAST(count(*) AS INT) FROM (DESCRIBE {n})) AS columns FROM {n}" for n in SOURCE_NAMES)


def _profiled(t):
    return {"user_data": t.users, "post_text": t.posts}


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of every user and post column."""
    return profile.distinct_profile(_profiled(tables(spark, data_dir)))


_USER_COLS = ["user_id", "gender", "age", "country", "city", "exp_group", "os", "source"]
_POST_COLS = ["post_id", "text", "topic"]
_FEED_COLS = ["event_id", "timestamp", "user_id", "post_id", "action", "target"]

DISTINCT_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT 'user_data' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM user_data"
     for c in _USER_COLS] +
    [f"SELECT 'post_text', '{c}', count(DISTINCT {c}) FROM post_text" for c in _POST_COLS])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per column and per table of the user, post and log tables."""
    t = tables(spark, data_dir)
    return profile.null_profile({"user_data": t.users, "post_text": t.posts, "feed_data": t.feed})


def _null_sql(table: str, cols: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_cells FROM {table}"
             for c in cols]
    total = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
    parts.append(f"SELECT '{table}', '*', {total} FROM {table}")
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = " UNION ALL ".join([_null_sql("user_data", _USER_COLS), _null_sql("post_text", _POST_COLS),
                                       _null_sql("feed_data", _FEED_COLS)])


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest post in code points and the first and last moments of the log."""
    t = tables(spark, data_dir)
    return profile.value_ranges(t.posts, t.feed)


VALUE_RANGES_SQL = """
SELECT (SELECT CAST(max(length(text)) AS INT) FROM post_text) AS longest_post_chars,
       min(timestamp) AS first_event, max(timestamp) AS last_event FROM feed_data
"""


def user_column_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Counts per category of each user column but city, and equal-width bins of age."""
    users = tables(spark, data_dir).users
    cats = profile.category_counts(users, ["gender", "country", "exp_group", "os", "source"])
    cats = cats.select("column_name", "value", F.lit(None).cast("double").alias("bin_low"),
                       F.lit(None).cast("double").alias("bin_high"), "users")
    return cats.unionByName(profile.equal_width_histogram(users, "age", bins))


def _hist_sql(bins: int = 10) -> str:
    cats = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS bin_low, "
        f"CAST(NULL AS DOUBLE) AS bin_high, count(*) AS users FROM user_data GROUP BY {c}"
        for c in ["gender", "country", "exp_group", "os", "source"])
    age = f"""
    SELECT 'age', CAST(b AS VARCHAR), lo + (b - 1) * ((hi - lo) / {bins}), lo + b * ((hi - lo) / {bins}), count(*)
    FROM (SELECT lo, hi, CASE WHEN age IS NULL THEN NULL WHEN hi = lo THEN 1
                 ELSE least(CAST(floor((age - lo) / ((hi - lo) / {bins})) AS BIGINT) + 1, {bins}) END AS b
          FROM user_data, (SELECT CAST(min(age) AS DOUBLE) AS lo, CAST(max(age) AS DOUBLE) AS hi FROM user_data))
    GROUP BY b, lo, hi"""
    return cats + " UNION ALL " + age


USER_COLUMN_HISTOGRAMS_SQL = _hist_sql(10)


def _all_rows_stats(t) -> DataFrame:
    return user_activity_stats_all_rows(events(t))


def user_stat_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of avg_actions_per_day and target_ratio (all-rows form) over users."""
    stats = _all_rows_stats(tables(spark, data_dir))
    return profile.box_stats(stats, "avg_actions_per_day", "user_id", "avg_actions_per_day").unionByName(
        profile.box_stats(stats, "target_ratio", "user_id", "target_ratio"))


def _box_sql(stat: str) -> str:
    return f"""
    SELECT '{stat}' AS statistic, count(*) AS n, any_value(q1) AS q1, any_value(med) AS median, any_value(q3) AS q3,
           min(CASE WHEN x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_low,
           max(CASE WHEN x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN x END) AS whisker_high,
           count(*) FILTER (WHERE NOT (x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS outliers
    FROM (SELECT {stat} AS x FROM s2),
         (SELECT quantile_cont({stat}, 0.25) AS q1, quantile_cont({stat}, 0.5) AS med,
                 quantile_cont({stat}, 0.75) AS q3 FROM s2)"""


USER_STAT_BOX_STATS_SQL = f"""
WITH {USER_STATS_CTE},
s2 AS (SELECT user_id, CAST(avg(all_rows) AS DOUBLE) AS avg_actions_per_day,
              CAST(sum(all_rows) AS DOUBLE) / (SELECT count(*) FROM ev) AS target_ratio FROM daily GROUP BY user_id)
{_box_sql("avg_actions_per_day")} UNION ALL {_box_sql("target_ratio")}
"""


def approx_user_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the all-rows user statistics, for full-scale box plots."""
    stats = _all_rows_stats(tables(spark, data_dir))
    qs = [0.25, 0.5, 0.75]
    return profile.approx_quantiles(stats, "avg_actions_per_day", qs, "avg_actions_per_day").unionByName(
        profile.approx_quantiles(stats, "target_ratio", qs, "target_ratio"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct estimates of every column of the user, post and log tables."""
    t = tables(spark, data_dir)
    return profile.distinct_profile({"user_data": t.users, "post_text": t.posts, "feed_data": t.feed},
                                    approximate=True)


def approx_post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per post over all log rows."""
    return (tables(spark, data_dir).feed.groupBy("post_id")
            .agg(F.approx_count_distinct("user_id", 0.02).cast("bigint").alias("approx_users")))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased words of each post."""
    posts = tables(spark, data_dir).posts
    return posts.select("post_id", F.explode(distinct_words(F.col("text"))).alias("word"))


_WORDS_SQL = r"""SELECT DISTINCT post_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word
FROM post_text WHERE text IS NOT NULL"""

POST_TOKENS_SQL = _WORDS_SQL


def popular_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, the number of posts containing it."""
    return post_tokens(spark, data_dir).groupBy("word").agg(F.count("*").alias("posts"))


POPULAR_WORDS_SQL = f"SELECT word, count(*) AS posts FROM ({_WORDS_SQL}) GROUP BY word"


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each known defect of the raw tables."""
    t = tables(spark, data_dir)
    ev = events(t)
    act = normalized_action(F.col("action"))
    known_users = t.users.select("user_id", F.lit(True).alias("_uk"))
    known_posts = t.posts.select("post_id", F.lit(True).alias("_pk"))
    flags = ev.join(known_users, "user_id", "left").join(known_posts, "post_id", "left")
    event_checks = flags.agg(
        F.count_if(F.col("_uk").isNull()).alias("unknown_user"),
        F.count_if(F.col("_pk").isNull()).alias("unknown_post"),
        F.count_if(~F.col("action").isin("view", "like")).alias("odd_action"),
        F.count_if((act == "view") & F.col("target").isNull()).alias("view_without_target"),
        F.count_if((act == "like") & F.col("target").isNotNull()).alias("like_with_target"))
    late = prefix_max_before(ev.select("event_id", "timestamp"), [F.col("event_id")], "timestamp")
    late_events = late.agg(F.count_if(F.col("timestamp") < F.col("max_before")).alias("late_events"))
    with_vector = t.vectors.filter(F.col("embedding").isNotNull()).select("post_id")
    scalars = {
        "repeated_deliveries": t.feed.agg(F.count("*") - F.count_distinct("event_id")).scalar(),
        "unknown_user": event_checks.select("unknown_user").scalar(),
        "unknown_post": event_checks.select("unknown_post").scalar(),
        "odd_action": event_checks.select("odd_action").scalar(),
        "view_without_target": event_checks.select("view_without_target").scalar(),
        "like_with_target": event_checks.select("like_with_target").scalar(),
        "late_events": late_events.scalar(),
        "cold_users": t.users.join(t.feed.select("user_id").distinct(), "user_id", "left_anti").agg(F.count("*")).scalar(),
        "posts_without_vector": t.posts.join(with_vector, "post_id", "left_anti").agg(F.count("*")).scalar(),
        "unknown_vector_posts": (t.vectors.select("post_id").distinct()
                                 .join(t.posts.select("post_id"), "post_id", "left_anti").agg(F.count("*")).scalar()),
        "repeated_requests": t.requests.agg(F.count("*") - F.count_distinct("request_id")).scalar(),
        "unknown_request_users": (t.requests.dropDuplicates(["request_id"])
                                  .join(t.users.select("user_id"), "user_id", "left_anti").agg(F.count("*")).scalar()),
    }
    names = list(scalars)
    row = spark.range(1).select(*[scalars[n].cast("bigint").alias(n) for n in names])
    return row.unpivot([], names, "check_name", "rows")


DATA_QUALITY_REPORT_SQL = f"""
WITH {EVENTS_CTE},
n AS (SELECT *, lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS act FROM ev),
late AS (SELECT timestamp, max(timestamp) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM ev)
SELECT 'repeated_deliveries' AS check_name, (SELECT count(*) - count(DISTINCT event_id) FROM feed_data) AS rows
UNION ALL SELECT 'unknown_user', (SELECT count(*) FROM ev WHERE user_id NOT IN (SELECT user_id FROM user_data))
UNION ALL SELECT 'unknown_post', (SELECT count(*) FROM ev WHERE post_id NOT IN (SELECT post_id FROM post_text))
UNION ALL SELECT 'odd_action', (SELECT count(*) FROM ev WHERE action NOT IN ('view', 'like'))
UNION ALL SELECT 'view_without_target', (SELECT count(*) FROM n WHERE act = 'view' AND target IS NULL)
UNION ALL SELECT 'like_with_target', (SELECT count(*) FROM n WHERE act = 'like' AND target IS NOT NULL)
UNION ALL SELECT 'late_events', (SELECT count(*) FROM late WHERE timestamp < mb)
UNION ALL SELECT 'cold_users', (SELECT count(*) FROM user_data WHERE user_id NOT IN (SELECT user_id FROM feed_data))
UNION ALL SELECT 'posts_without_vector', (SELECT count(*) FROM post_text WHERE post_id NOT IN
    (SELECT post_id FROM post_vectors WHERE embedding IS NOT NULL))
UNION ALL SELECT 'unknown_vector_posts', (SELECT count(DISTINCT post_id) FROM post_vectors
    WHERE post_id NOT IN (SELECT post_id FROM post_text))
UNION ALL SELECT 'repeated_requests', (SELECT count(*) - count(DISTINCT request_id) FROM rec_requests)
UNION ALL SELECT 'unknown_request_users', (SELECT count(DISTINCT request_id) FROM rec_requests
    WHERE user_id NOT IN (SELECT user_id FROM user_data))
"""
