"""Sampling and splitting jobs: quotas, seeded stratum order, training samples, time split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedwise.functions.hashing import seeded_key_sql
from feedwise.functions.text import text_length
from feedwise.operators import sampling
from feedwise.operators.activity import user_activity_stats_all_rows
from feedwise.operators.posts import distinct_vectors, embedding_columns
from feedwise.operators.split import time_split as split_rows
from feedwise.plans.common import EVENTS_CTE, events, tables
from feedwise.plans.features import EMBEDDING_SELECT, ENRICHED_CTE
from feedwise.session import new_run_folder
from feedwise.sources.store import save_table

DEFAULT_COUNT = 4_800_000
EXPLORATION_COUNT = 4_000_000
DEFAULT_SEED = 42
SAMPLE_COLUMNS = ["event_id", "timestamp", "user_id", "post_id", "action", "target", "gender", "age",
                  "country", "city", "exp_group", "os", "source", "text", "topic"]


def stratum_quotas(spark: SparkSession, data_dir: str, count: int = DEFAULT_COUNT) -> DataFrame:
    """Per (user_id, target) stratum: n and quota = min(n, ceil(n * count / N))."""
    ev = events(tables(spark, data_dir), "user_id", "target")
    return sampling.stratum_quotas(ev, count, ev.count())


def stratum_quotas_sql(count: int = DEFAULT_COUNT) -> str:
    return f"""
WITH {EVENTS_CTE}, s AS (SELECT user_id, target, count(*) AS n FROM ev
                         WHERE user_id IS NOT NULL AND target IS NOT NULL GROUP BY user_id, target)
SELECT user_id, target, n,
       CAST(least(n, (CAST(n AS HUGEINT) * {int(count)} + (SELECT count(*) FROM ev) - 1) // (SELECT count(*) FROM ev))
            AS BIGINT) AS quota
FROM s"""


STRATUM_QUOTAS_SQL = stratum_quotas_sql()


def stratum_row_number(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each labelled event's place in a seeded random order of its (user_id, target) stratum."""
    ev = events(tables(spark, data_dir), "user_id", "target")
    return sampling.stratum_row_numbers(ev, seed).select("event_id", "user_id", "target", "rn")


def stratum_row_number_sql(seed: int = DEFAULT_SEED) -> str:
    return f"""
WITH {EVENTS_CTE}
SELECT event_id, user_id, target,
       row_number() OVER (PARTITION BY user_id, target ORDER BY {seeded_key_sql(seed, 'event_id')}, event_id) AS rn
FROM ev WHERE user_id IS NOT NULL AND target IS NOT NULL"""


STRATUM_ROW_NUMBER_SQL = stratum_row_number_sql()


def training_sample(t, method: str, count: int, seed: int, with_text: bool = True,
                    ratios: DataFrame | None = None) -> DataFrame:
    """The sampled events joined to user and post attributes (unknown keys dropped).

    Without ``with_text`` the post's text is replaced by its length, computed once per post,
    so a post's text is not copied onto every sampled event. The log without repeated deliveries is
    stored first, with the keys of its events, since a draw reads it several times. Columns of
    ``ratios`` join the users, before any text does.
    """
    if method not in sampling.METHODS:
        raise ValueError(f"unknown sampling method {method!r}; expected one of {sampling.METHODS}")
    log = events(t) if method == "random" else sampling.with_key(events(t), seed)
    ev = save_table(log, new_run_folder(t.spark, "distinct_log") + "/events")
    drawn = sampling.draw(ev, method, count, seed, ev.count())
    if with_text:
        users = t.users if ratios is None else t.users.join(ratios, "user_id")
        more = [] if ratios is None else [c for c in ratios.columns if c != "user_id"]
        return drawn.join(users, "user_id").join(t.posts, "post_id").select(*SAMPLE_COLUMNS, *more)
    posts = t.posts.select("post_id", "topic", text_length(F.col("text")).cast("int").alias("length"))
    cols = [c for c in SAMPLE_COLUMNS if c != "text"] + ["length"]
    return drawn.join(t.users, "user_id").join(posts, "post_id").select(*cols)


def _saved_sample(spark, data_dir, method, count, seed, job):
    sample = training_sample(tables(spark, data_dir), method, count, seed)
    return save_table(sample, new_run_folder(spark, job) + "/sample")


def stratified_training_sample(spark: SparkSession, data_dir: str, count: int = DEFAULT_COUNT,
                               seed: int = DEFAULT_SEED, method: str = "stratified") -> DataFrame:
    """The repeatable stratified sample with user and post attributes, saved."""
    return _saved_sample(spark, data_dir, method, count, seed, "stratified_training_sample")


def random_training_sample(spark: SparkSession, data_dir: str, count: int = DEFAULT_COUNT,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """The repeatable Bernoulli sample with user and post attributes, saved."""
    return _saved_sample(spark, data_dir, "random", count, seed, "random_training_sample")


def exact_training_sample(spark: SparkSession, data_dir: str, count: int = DEFAULT_COUNT,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(count, N) seeded-random events with user and post attributes, saved."""
    return _saved_sample(spark, data_dir, "exact", count, seed, "exact_training_sample")


_JOINED = "JOIN user_data u USING (user_id) JOIN post_text p USING (post_id)"
_SAMPLE_SELECT = ("d.event_id, d.timestamp, d.user_id, d.post_id, d.action, d.target, u.gender, u.age, u.country, "
                  "u.city, u.exp_group, u.os, u.source, p.text, p.topic")


def stratified_sample_sql(count: int = DEFAULT_COUNT, seed: int = DEFAULT_SEED) -> str:
    return f"""
WITH {EVENTS_CTE},
lab AS (SELECT *, row_number() OVER (PARTITION BY user_id, target
                                     ORDER BY {seeded_key_sql(seed, 'event_id')}, event_id) AS rn,
               count(*) OVER (PARTITION BY user_id, target) AS n
        FROM ev WHERE user_id IS NOT NULL AND target IS NOT NULL),
d AS (SELECT * FROM lab WHERE {int(count)} >= (SELECT count(*) FROM ev)
        OR rn <= (CAST(n AS HUGEINT) * {int(count)} + (SELECT count(*) FROM ev) - 1) // (SELECT count(*) FROM ev))
SELECT {_SAMPLE_SELECT} FROM d {_JOINED}"""


def random_sample_sql(count: int = DEFAULT_COUNT, seed: int = DEFAULT_SEED) -> str:
    return f"""
WITH {EVENTS_CTE},
d AS (SELECT * FROM ev WHERE {int(count)} >= (SELECT count(*) FROM ev)
      OR {seeded_key_sql(seed, 'event_id')} < (CAST({int(count)} AS HUGEINT) * 1152921504606846976)
                                              // (SELECT count(*) FROM ev))
SELECT {_SAMPLE_SELECT} FROM d {_JOINED}"""


def exact_sample_sql(count: int = DEFAULT_COUNT, seed: int = DEFAULT_SEED) -> str:
    return f"""
WITH {EVENTS_CTE},
d AS (SELECT * FROM ev ORDER BY {seeded_key_sql(seed, 'event_id')}, event_id LIMIT {int(count)})
SELECT {_SAMPLE_SELECT} FROM d {_JOINED}"""


STRATIFIED_TRAINING_SAMPLE_SQL = stratified_sample_sql()
RANDOM_TRAINING_SAMPLE_SQL = random_sample_sql()
EXACT_TRAINING_SAMPLE_SQL = exact_sample_sql()


def sample_with_vectors(t, count: int, seed: int) -> DataFrame:
    """The stratified sample with the ten kept vector elements of each post (posts without one dropped)."""
    vectors = distinct_vectors(t.vectors.filter(F.col("embedding").isNotNull()))
    sample = training_sample(t, "stratified", count, seed)
    return sample.join(vectors, "post_id").select(*SAMPLE_COLUMNS, *embedding_columns(F.col("embedding")))


def training_set_with_embeddings(spark: SparkSession, data_dir: str, count: int = DEFAULT_COUNT,
                                 seed: int = DEFAULT_SEED) -> DataFrame:
    """The training notebook's input, saved: stratified sample plus post vector elements."""
    table = sample_with_vectors(tables(spark, data_dir), count, seed)
    return save_table(table, new_run_folder(spark, "training_set_with_embeddings") + "/training_set")


def training_set_with_embeddings_sql(count: int = DEFAULT_COUNT, seed: int = DEFAULT_SEED) -> str:
    cols = ", ".join(f"s.{c}" for c in SAMPLE_COLUMNS)
    return f"""
WITH s AS ({stratified_sample_sql(count, seed)}),
pv AS (SELECT DISTINCT post_id, embedding FROM post_vectors WHERE embedding IS NOT NULL)
SELECT {cols}, {EMBEDDING_SELECT} FROM s JOIN pv v USING (post_id)"""


TRAINING_SET_WITH_EMBEDDINGS_SQL = training_set_with_embeddings_sql()


def labelled_rows(t, with_text: bool = True) -> DataFrame:
    """Labelled events of known users and posts with their attributes.

    Without ``with_text`` the post contributes its length (computed once per post) instead of text.
    """
    from feedwise.plans.features import enriched
    if with_text:
        return enriched(t).filter(F.col("target").isNotNull())
    posts = t.posts.select("post_id", "topic", text_length(F.col("text")).cast("int").alias("length"))
    labelled = events(t).filter(F.col("target").isNotNull())
    cols = [c for c in SAMPLE_COLUMNS if c != "text"] + ["length"]
    return labelled.join(t.users, "user_id").join(posts, "post_id").select(*cols)


def time_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Labelled enriched rows split by time: the newest floor(R * test_size) rows are test."""
    return split_rows(labelled_rows(tables(spark, data_dir)), test_size)


# DuckDB: labelled enriched rows with their split (test_size 0.2 is exactly R // 5).
SPLIT_CTE = f"""{ENRICHED_CTE},
lab AS (SELECT * FROM enr WHERE target IS NOT NULL),
sp AS (SELECT lab.*, CASE WHEN row_number() OVER (ORDER BY timestamp, event_id) > count(*) OVER () - count(*) OVER () // 5
                          THEN 'test' ELSE 'train' END AS split FROM lab)"""

TIME_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT event_id, timestamp, split FROM sp"


def _bernoulli_events(t, count: int, seed: int) -> DataFrame:
    ev = events(t)
    return sampling.bernoulli_sample(ev, count, seed, ev.count())


def sample_user_coverage(spark: SparkSession, data_dir: str, count: int = EXPLORATION_COUNT,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """How many profile users the Bernoulli sample reaches and misses."""
    t = tables(spark, data_dir)
    users = t.users.select("user_id")
    sampled = _bernoulli_events(t, count, seed).select("user_id")
    flags = (users.join(sampled.distinct().withColumn("_in", F.lit(True)), "user_id", "left")
             .join(t.feed.select("user_id").distinct().withColumn("_log", F.lit(True)), "user_id", "left"))
    return flags.agg(F.count("*").alias("users_total"), F.count("_in").alias("users_in_sample"),
                     F.count_if(F.col("_in").isNull()).alias("users_missing"),
                     F.count_if(F.col("_log").isNull()).alias("log_users_missing"))


def sample_user_coverage_sql(count: int = EXPLORATION_COUNT, seed: int = DEFAULT_SEED) -> str:
    return f"""
WITH {EVENTS_CTE},
d AS (SELECT DISTINCT user_id FROM ev WHERE {int(count)} >= (SELECT count(*) FROM ev)
      OR {seeded_key_sql(seed, 'event_id')} < (CAST({int(count)} AS HUGEINT) * 1152921504606846976)
                                              // (SELECT count(*) FROM ev))
SELECT count(*) AS users_total, count(*) FILTER (WHERE user_id IN (SELECT user_id FROM d)) AS users_in_sample,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM d)) AS users_missing,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM feed_data)) AS log_users_missing
FROM user_data"""


SAMPLE_USER_COVERAGE_SQL = sample_user_coverage_sql()


def sample_profile_join(spark: SparkSession, data_dir: str, count: int = EXPLORATION_COUNT,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Bernoulli-sampled events with attributes and the user's all-rows like and target ratios."""
    t = tables(spark, data_dir)
    ratios = user_activity_stats_all_rows(events(t)).select(
        "user_id", F.col("like_ratio").alias("user_like_ratio"), F.col("target_ratio").alias("user_target_ratio"))
    return training_sample(t, "random", count, seed, ratios=ratios)


def sample_profile_join_sql(count: int = EXPLORATION_COUNT, seed: int = DEFAULT_SEED) -> str:
    cols = ", ".join(f"s.{c}" for c in SAMPLE_COLUMNS)
    return f"""
WITH s AS ({random_sample_sql(count, seed)}),
{EVENTS_CTE},
r AS (SELECT user_id, CAST(count(*) FILTER (WHERE target = 1) AS DOUBLE) / count(*) AS user_like_ratio,
             CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM ev) AS user_target_ratio FROM ev GROUP BY user_id)
SELECT {cols}, r.user_like_ratio, r.user_target_ratio FROM s JOIN r USING (user_id)"""


SAMPLE_PROFILE_JOIN_SQL = sample_profile_join_sql()
