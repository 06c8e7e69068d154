"""Baseline scoring, feature transforms and evaluation metrics on the time-split labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedwise.operators import encoding, metrics
from feedwise.operators.activity import STAT_COLUMNS
from feedwise.operators.drift import feature_drift
from feedwise.operators.features import ActivityFeatures
from feedwise.operators.model import ONE_HOT, TARGET_ENCODED, CategoryEncoder
from feedwise.operators.recommend import baseline_post_scores
from feedwise.operators.split import attach_split, time_split
from feedwise.plans.common import EVENTS_CTE, events, tables
from feedwise.plans.sampling import SPLIT_CTE, labelled_rows


def split_rows(t, test_size: float = 0.2, with_text: bool = True) -> DataFrame:
    """Labelled enriched rows with their train/test split."""
    return attach_split(labelled_rows(t, with_text), test_size)


def baseline_post_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed like rate per post over the whole log; 0.1 for posts without labelled rows."""
    t = tables(spark, data_dir)
    return baseline_post_scores(t.posts, events(t, "post_id", "target"))


BASELINE_POST_SCORE_SQL = f"""
WITH {EVENTS_CTE}
SELECT p.post_id, CAST(COALESCE(sum(e.target), 0) + 1 AS DOUBLE) / (count(e.target) + 10) AS score
FROM post_text p LEFT JOIN ev e USING (post_id) GROUP BY p.post_id
"""


def scored_test_rows(t, test_size: float = 0.2) -> DataFrame:
    rows = time_split(labelled_rows(t), test_size, keep=("user_id", "post_id", "target"))
    scores = baseline_post_scores(t.posts, rows.filter(F.col("split") == "train"))
    return (rows.filter(F.col("split") == "test").join(scores, "post_id", "left")
            .select("event_id", "user_id", "target", F.coalesce("score", F.lit(0.1)).alias("score")))


def baseline_scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored with the baseline fitted on train rows only."""
    return scored_test_rows(tables(spark, data_dir))


SCORED_CTE = f"""{SPLIT_CTE},
ps AS (SELECT post_id, CAST(sum(target) + 1 AS DOUBLE) / (count(*) + 10) AS score FROM sp WHERE split = 'train'
       GROUP BY post_id),
sc AS (SELECT sp.event_id, sp.user_id, sp.target, COALESCE(ps.score, 0.1) AS score
       FROM sp LEFT JOIN ps USING (post_id) WHERE sp.split = 'test')"""

BASELINE_SCORED_TEST_ROWS_SQL = f"WITH {SCORED_CTE} SELECT * FROM sc"

# DuckDB: per distinct score, positives and negatives with running totals from the top score down.
CURVE_CTE = f"""{SCORED_CTE},
g AS (SELECT score, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg
      FROM sc GROUP BY score),
cu AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM g)"""

_AUC = ("CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL "
        "ELSE CAST(sum(neg * (tp - pos / 2.0)) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END")
_AP = "CASE WHEN sum(pos) = 0 THEN NULL ELSE sum(pos * CAST(tp AS DOUBLE) / (tp + fp)) / sum(pos) END"
_HIT = f"""(SELECT avg(hit) FROM (SELECT user_id, max(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS hit FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, event_id) AS rk FROM sc)
        WHERE rk <= 5 GROUP BY user_id))"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the baseline-scored test rows, ties counted half."""
    return metrics.auc_and_average_precision(scored_test_rows(tables(spark, data_dir))).select("roc_auc")


ROC_AUC_SQL = f"WITH {CURVE_CTE} SELECT {_AUC} AS roc_auc FROM cu"


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of the baseline-scored test rows."""
    return metrics.auc_and_average_precision(scored_test_rows(tables(spark, data_dir))).select("average_precision")


AVERAGE_PRECISION_SQL = f"WITH {CURVE_CTE} SELECT {_AP} AS average_precision FROM cu"


def hit_rate_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test users with a positive among their five best-scored test rows."""
    return metrics.hit_rate_at_k(scored_test_rows(tables(spark, data_dir)), 5)


HIT_RATE_AT_5_SQL = f"WITH {SCORED_CTE} SELECT CAST({_HIT} AS DOUBLE) AS hit_rate_at_5"


def baseline_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC, average precision, hit rate at 5, test rows and test users of the baseline."""
    return metrics.evaluation_report(scored_test_rows(tables(spark, data_dir)), 5)


BASELINE_MODEL_REPORT_SQL = f"""
WITH {CURVE_CTE}
SELECT {_AUC} AS roc_auc, {_AP} AS average_precision, CAST({_HIT} AS DOUBLE) AS hit_rate_at_5,
       (SELECT count(*) FROM sc) AS test_rows, (SELECT count(DISTINCT user_id) FROM sc) AS test_users
FROM cu
"""


def top5_scored_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test user's five best-scored test rows with rank 1..5."""
    top = metrics.top_k_per_user(scored_test_rows(tables(spark, data_dir)), 5)
    return top.select("user_id", "rank", "event_id", "target", "score")


TOP5_SCORED_PER_USER_SQL = f"""
WITH {SCORED_CTE}
SELECT user_id, CAST(rk AS INT) AS rank, event_id, target, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, event_id) AS rk FROM sc) WHERE rk <= 5
"""


def with_activity_features(rows: DataFrame) -> DataFrame:
    """The model's feature columns on both splits, statistics learned on train rows only."""
    fitted = ActivityFeatures().fit(rows.filter(F.col("split") == "train"))
    return fitted.transform(rows)


def activity_feature_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's sorted feature columns on both splits, statistics fitted on train, nulls filled."""
    rows = with_activity_features(split_rows(tables(spark, data_dir), with_text=False))
    return rows.select("event_id", "split", "target", "age", "city", "exp_group", "gender", "length", "os", "source",
                       "topic", "user_avg_actions_per_day", "user_like_ratio", "user_target_ratio")


ACTIVITY_FEATURE_TRANSFORM_SQL = f"""
WITH {SPLIT_CTE},
tr AS (SELECT * FROM sp WHERE split = 'train'),
d AS (SELECT user_id, CAST(timestamp AS DATE) AS day, count(*) AS c, sum(target) AS p FROM tr GROUP BY ALL),
st AS (SELECT user_id, CAST(avg(c) AS DOUBLE) AS a, CAST(sum(c) AS DOUBLE) / (SELECT count(*) FROM tr) AS r,
              CAST(sum(p) AS DOUBLE) / sum(c) AS l FROM d GROUP BY user_id)
SELECT sp.event_id, sp.split, sp.target, COALESCE(sp.age, 0) AS age, COALESCE(sp.city, '0') AS city,
       COALESCE(sp.exp_group, 0) AS exp_group, COALESCE(sp.gender, 0) AS gender,
       CAST(COALESCE(length(sp.text), 0) AS INT) AS length, COALESCE(sp.os, '0') AS os,
       COALESCE(sp.source, '0') AS source, COALESCE(sp.topic, '0') AS topic,
       COALESCE(st.a, 0) AS user_avg_actions_per_day, COALESCE(st.l, 0) AS user_like_ratio,
       COALESCE(st.r, 0) AS user_target_ratio
FROM sp LEFT JOIN st USING (user_id)
"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature has moved between the train rows and the newest rows, to tell when to retrain."""
    rows = with_activity_features(split_rows(tables(spark, data_dir), with_text=False))
    return feature_drift(rows, ["age", "length", *STAT_COLUMNS], [*ONE_HOT, *TARGET_ENCODED])


_DRIFT_NUMBERS = " UNION ALL ".join(f"SELECT split, '{c}' AS feature, CAST({c} AS DOUBLE) AS x FROM ft" for c in ["age", "length", *STAT_COLUMNS])
_DRIFT_CATEGORIES = " UNION ALL ".join(f"SELECT split, '{c}' AS feature, CAST({c} AS VARCHAR) AS x FROM ft" for c in [*ONE_HOT, *TARGET_ENCODED])
_SHARES = """SELECT feature, x, CAST(count(*) FILTER (WHERE split = 'train') AS DOUBLE) / (SELECT count(*) FROM ft WHERE split = 'train')
       - CAST(count(*) FILTER (WHERE split = 'test') AS DOUBLE) / (SELECT count(*) FROM ft WHERE split = 'test') AS gap"""

FEATURE_DRIFT_REPORT_SQL = f"""
WITH ft AS MATERIALIZED ({ACTIVITY_FEATURE_TRANSFORM_SQL}),
nu AS ({_SHARES} FROM ({_DRIFT_NUMBERS}) GROUP BY feature, x),
ca AS ({_SHARES} FROM ({_DRIFT_CATEGORIES}) GROUP BY feature, x)
SELECT feature, max(abs(total)) AS drift FROM (SELECT feature, sum(gap) OVER (PARTITION BY feature ORDER BY x) AS total FROM nu) GROUP BY feature
UNION ALL SELECT feature, sum(abs(gap)) / 2 FROM ca GROUP BY feature
"""


def target_encode_city_topic(spark: SparkSession, data_dir: str, k: float = 1.0, f: float = 1.0) -> DataFrame:
    """city_te and topic_te: smoothed label means learned on train rows, for both splits."""
    rows = split_rows(tables(spark, data_dir)).select("event_id", "split", "target", "city", "topic")
    train = rows.filter(F.col("split") == "train")
    prior = encoding.label_prior(train)
    for column in ("city", "topic"):
        table = encoding.fit_target_encoding(train, column, prior, k=k, f=f)
        rows = encoding.apply_target_encoding(rows, column, table, prior, f"{column}_te")
    return rows.select("event_id", "split", "city_te", "topic_te")


def _te_sql(column: str) -> str:
    return f"""{column}_enc AS (SELECT {column}, CASE WHEN count(*) = 1 THEN (SELECT prior FROM pr) ELSE
    (1 / (1 + exp(-(count(*) - 1.0)))) * avg(target) + (1 - 1 / (1 + exp(-(count(*) - 1.0)))) * (SELECT prior FROM pr)
    END AS enc FROM sp WHERE split = 'train' AND {column} IS NOT NULL GROUP BY {column})"""


TARGET_ENCODE_CITY_TOPIC_SQL = f"""
WITH {SPLIT_CTE},
pr AS (SELECT avg(target) AS prior FROM sp WHERE split = 'train'),
{_te_sql("city")}, {_te_sql("topic")}
SELECT sp.event_id, sp.split, COALESCE(c.enc, (SELECT prior FROM pr)) AS city_te,
       COALESCE(t.enc, (SELECT prior FROM pr)) AS topic_te
FROM sp LEFT JOIN city_enc c USING (city) LEFT JOIN topic_enc t USING (topic)
"""


def one_hot_user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the one-hot encoding: each row's value per column and whether training saw it."""
    rows = split_rows(tables(spark, data_dir))
    vocab = encoding.fit_vocabulary(rows.filter(F.col("split") == "train"), ONE_HOT)
    cells = encoding.melt_categories(rows, ONE_HOT, keep=["event_id"])
    return encoding.mark_seen(cells, vocab).select("event_id", "column_name", "value", "seen")


ONE_HOT_USER_CATEGORIES_SQL = f"""
WITH {SPLIT_CTE},
cells AS (SELECT event_id, split, 'gender' AS column_name, CAST(gender AS VARCHAR) AS value FROM sp
          UNION ALL SELECT event_id, split, 'exp_group', CAST(exp_group AS VARCHAR) FROM sp
          UNION ALL SELECT event_id, split, 'os', os FROM sp
          UNION ALL SELECT event_id, split, 'source', source FROM sp),
vocab AS (SELECT DISTINCT column_name, value FROM cells WHERE split = 'train')
SELECT c.event_id, c.column_name, c.value,
       EXISTS (SELECT 1 FROM vocab v WHERE v.column_name = c.column_name AND v.value IS NOT DISTINCT FROM c.value) AS seen
FROM cells c
"""


def encode_train_test(spark: SparkSession, data_dir: str, k: float = 1.0, f: float = 1.0) -> DataFrame:
    """Fit activity statistics, target encodings and one-hot vocabularies on train; apply to both splits.

    Output: event_id, split, target and the encoded features in name order; one-hot features are sparse vectors.
    """
    rows = with_activity_features(split_rows(tables(spark, data_dir), with_text=False))
    encoded = CategoryEncoder.fit(rows.filter(F.col("split") == "train"), k, f).transform(rows)
    features = set(encoded.columns) - {"event_id", "split", "target", *ONE_HOT, *TARGET_ENCODED}
    return encoded.select("event_id", "split", "target", *sorted(features))
