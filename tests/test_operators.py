"""Operators on small hand-built tables, odd rows included."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedwise.functions.text import distinct_words, text_length
from feedwise.operators import activity, profile, recommend, sampling
from feedwise.operators.embedding import HashingEncoder, embed_texts
from feedwise.operators.events import clean_log, distinct_events, quarantine
from feedwise.operators.ordering import global_positions, prefix_max_before
from feedwise.operators.split import time_split

FEED_DDL = "event_id bigint, timestamp timestamp_ntz, user_id bigint, post_id bigint, action string, target int"

# A hand-sized log: users 1-4, posts 10-12; post 99 is unknown and user 4 never acts.
HAND_LOG = [
    (1, "2021-10-01 08:00:00", 1, 10, "view", 1),
    (2, "2021-10-01 08:01:00", 1, 10, "like", None),
    (3, "2021-10-01 09:00:00", 1, 11, "view", 0),
    (4, "2021-10-01 10:00:00", 2, 10, "view", 0),
    (5, "2021-10-02 08:00:00", 1, 10, "view", 1),
    (6, "2021-10-02 09:00:00", 1, 12, "view", 0),
    (7, "2021-10-02 10:00:00", 2, 11, "view", 0),
    (8, "2021-10-03 08:00:00", 1, 12, "like", None),
    (9, "2021-10-03 08:00:00", 3, 11, "like", None),
    (10, "2021-10-03 09:00:00", 2, 99, "view", 0),
]


@pytest.fixture()
def hand_log(spark):
    rows = [(e, datetime.fromisoformat(ts), u, p, a, t) for e, ts, u, p, a, t in HAND_LOG]
    return spark.createDataFrame(rows, FEED_DDL)


@pytest.fixture()
def hand_users(spark):
    return spark.createDataFrame([(u, 0, 30, "C", "c", 1, "iOS", "ads") for u in (1, 2, 3, 4)],
                                 "user_id bigint, gender int, age int, country string, city string, "
                                 "exp_group int, os string, source string")


def _scored(spark, labels, scores, users=None):
    users = users or [1] * len(labels)
    rows = [(i, u, y, s) for i, (u, y, s) in enumerate(zip(users, labels, scores))]
    return spark.createDataFrame(rows, "event_id bigint, user_id bigint, target int, score double")


def test_quota_is_exact_integer_ceiling(spark):
    df = spark.createDataFrame([(100,), (1,), (3,)], "n bigint")
    got = [r[0] for r in df.select(sampling.ceil_quota(F.col("n"), 7, 100)).collect()]
    assert got == [7, 1, 1]
    big = spark.createDataFrame([(3_000_000_000_000,)], "n bigint")
    assert big.select(sampling.ceil_quota(F.col("n"), 4_800_000, 9_000_000_000_000)).first()[0] == 1_600_000


def test_box_stats(spark):
    values = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])], "k bigint, x double")
    r = profile.box_stats(values, "x", "k", "x").first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["outliers"]) == (2, 3, 4, 1, 4, 1)


def test_text_rules(spark):
    df = spark.createDataFrame([("é😀я",), ("Été. été! мир",), (None,), ("",)], "t string")
    rows = df.select(text_length(F.col("t")).alias("n"), distinct_words(F.col("t")).alias("w")).collect()
    assert rows[0]["n"] == 3 and sorted(rows[1]["w"]) == ["été", "мир"]
    assert rows[2]["n"] is None and rows[3]["w"] == []


def test_hand_log_statistics(spark, hand_log, hand_users):
    stats = {r["user_id"]: r for r in activity.user_activity_stats(hand_log).collect()}
    assert stats[1]["user_avg_actions_per_day"] == pytest.approx(4 / 3)
    assert stats[1]["user_target_ratio"] == pytest.approx(0.4) and stats[1]["user_like_ratio"] == pytest.approx(0.5)
    assert stats[3]["user_avg_actions_per_day"] == 0 and stats[3]["user_like_ratio"] is None
    assert 4 not in stats
    table = {r["user_id"]: r for r in activity.user_feature_table(hand_users, activity.user_activity_stats(hand_log))
             .collect()}
    assert table[4]["user_target_ratio"] is None and "country" not in table[4].asDict()
    all_rows = {r["user_id"]: r for r in activity.user_activity_stats_all_rows(hand_log).collect()}
    assert all_rows[1]["avg_actions_per_day"] == 2 and all_rows[1]["like_ratio"] == pytest.approx(1 / 3)


def test_hand_log_likes_and_candidates(spark, hand_log):
    likes = recommend.likes_from_events(hand_log)
    assert [tuple(r) for r in likes.collect()] == [(1, 10)]
    posts = spark.createDataFrame([(10,), (11,), (12,)], "post_id bigint")
    scores = recommend.baseline_post_scores(posts, hand_log)
    demand = spark.createDataFrame([(u, 10) for u in (1, 2, 3, 4)], "user_id bigint, k int")
    pairs = recommend.top_unliked(demand, scores, likes)
    assert pairs.count() == 11
    assert pairs.filter("user_id = 1").select("post_id").collect() != [] and \
        pairs.filter("user_id = 1 and post_id = 10").count() == 0


def test_top_unliked_ties_and_limits(spark):
    scores = spark.createDataFrame([(p, 0.5 if p < 4 else 0.1) for p in range(1, 7)], "post_id bigint, score double")
    likes = spark.createDataFrame([(1, 1), (1, 2)], "user_id bigint, post_id bigint")
    demand = spark.createDataFrame([(1, 2), (2, 0), (3, 100)], "user_id bigint, k int")
    got = {(r["user_id"], r["rank"]): r["post_id"] for r in recommend.top_unliked(demand, scores, likes).collect()}
    assert got == {(1, 1): 3, (1, 2): 4, **{(3, i): i for i in range(1, 7)}}


def test_hand_log_sampling_and_split(spark, hand_log):
    ev = distinct_events(hand_log)
    sample = sampling.stratified_sample(ev, 5, seed=11, total=10)
    per_stratum = {(r["user_id"], r["target"]): r["count"] for r in sample.groupBy("user_id", "target").count().collect()}
    assert per_stratum == {(1, 0): 1, (1, 1): 1, (2, 0): 2}
    labelled = ev.filter(F.col("target").isNotNull())
    split = {r["event_id"]: r["split"] for r in time_split(ev, 0.2).collect()}
    assert {e for e, s in split.items() if s == "test"} == {9, 10}
    assert all(s == "train" for s in {r["split"] for r in time_split(ev, 0.05).collect()})
    assert labelled.count() == 7


def test_stratum_order_is_layout_independent(spark, hand_log, monkeypatch):
    ev = distinct_events(hand_log.unionByName(hand_log))
    a = sampling.stratum_row_numbers(ev, seed=3).select("event_id", "rn")
    b = sampling.stratum_row_numbers(ev.repartition(7), seed=3).select("event_id", "rn")
    assert sorted(a.collect()) == sorted(b.collect())
    monkeypatch.setattr(sampling, "RANGE_ROWS", 1)
    small = sampling.stratum_row_numbers(ev, seed=3)
    assert sorted(small.select("event_id", "rn").collect()) == sorted(a.collect())
    for (u, t), rns in _group(small.collect()).items():
        assert sorted(rns) == list(range(1, len(rns) + 1))


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault((r["user_id"], r["target"]), []).append(r["rn"])
    return out


def test_exact_and_bernoulli_samples(spark):
    ev = spark.range(5000).withColumnRenamed("id", "event_id")
    assert sampling.exact_sample(ev, 700, seed=1, total=5000).count() == 700
    assert sampling.exact_sample(ev, 9000, seed=1, total=5000).count() == 5000
    k = sampling.bernoulli_sample(ev, 1000, seed=1, total=5000).count()
    assert abs(k - 1000) <= 5 * (5000 * 0.2 * 0.8) ** 0.5 + 1
    with pytest.raises(ValueError):
        sampling.draw(ev, "systematic", 10, 1, 5000)


def test_global_positions_and_prefix_max(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(1, 200)], "event_id bigint, v int")
    numbered, total = global_positions(df, [F.col("v"), F.col("event_id")], partitions=5)
    rows = sorted(numbered.collect(), key=lambda r: r["position"])
    assert total == 199 and [r["position"] for r in rows] == list(range(1, 200))
    assert [(r["v"], r["event_id"]) for r in rows] == sorted((r["v"], r["event_id"]) for r in rows)
    pm = {r["event_id"]: r["max_before"] for r in prefix_max_before(df, [F.col("event_id")], "v", run_rows=16).collect()}
    values = {i: (i * 37) % 11 for i in range(1, 200)}
    assert pm[1] is None and all(pm[i] == max(values[j] for j in range(1, i)) for i in range(2, 200))


def test_validation_rules(spark):
    # Made-up raw log rows with the defects the validator must catch.
    rows = [(1, datetime(2021, 10, 1), 1, 1, " View", 0), (2, datetime(2021, 10, 1), 1, 1, "like", 1),
            (3, datetime(2021, 10, 1), None, 1, "view", 0), (4, datetime(2021, 10, 1), 1, 1, "click", 0),
            (5, datetime(2021, 10, 1), 1, 1, "view", None), (5, datetime(2021, 10, 1), 1, 1, "view", None),
            (6, datetime(2021, 10, 1), 1, 1, "LIKE", None)]
    feed = spark.createDataFrame(rows, FEED_DDL)
    clean = {r["event_id"]: r["action"] for r in clean_log(feed).collect()}
    rejected = {r["event_id"]: r["reason"] for r in quarantine(feed).collect()}
    assert clean == {1: "view", 6: "like"}
    assert rejected == {2: "bad_target", 3: "missing_field", 4: "bad_action", 5: "bad_target"}


def test_hashing_encoder_truncates_and_keeps_nulls(spark):
    enc = HashingEncoder(dim=16, max_tokens=512)
    long_text = " ".join(f"w{i}" for i in range(600))
    head = " ".join(f"w{i}" for i in range(512))
    df = spark.createDataFrame([(1, long_text), (2, head), (3, None), (4, "")], "post_id bigint, text string")
    got = {r["post_id"]: r["embedding"] for r in embed_texts(df, encoder_factory=lambda: enc).collect()}
    assert got[1] == got[2] and got[3] is None and len(got[1]) == 16
    assert sum(x * x for x in got[1]) == pytest.approx(1.0, abs=1e-5)


def test_sizing_conf_scales_with_input():
    from feedwise.session import sizing_conf
    small = sizing_conf(10 << 20, cores=8)
    big = sizing_conf(100 << 40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)


def test_words_are_matched_before_lower_casing(spark):
    from feedwise.functions.text import words
    row = spark.createDataFrame([("İstanbul Éa_1 x",)], "text string").select(words(F.col("text")).alias("w")).first()
    assert len(row.w) == 3 and row.w[1:] == ["éa_1", "x"]


def test_like_delay_ignores_clock_changes(spark):
    from feedwise.functions.events import clock_seconds
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = [clock_seconds(F.lit(t).cast("timestamp_ntz")) for t in ("2021-11-07 04:00:00.25", "2021-11-07 00:00:00")]
        assert spark.range(1).select((at[0] - at[1]).cast("double")).first()[0] == 14400.25
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
