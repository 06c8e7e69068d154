"""Laws of the jobs whose results SQL cannot pin down: error bounds, store modes, coverage."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from feedwise.plans import features, profiling, sampling
from feedwise.plans.common import events, tables
from feedwise.operators.activity import user_activity_stats_all_rows
from feedwise.sources.store import TableStore
from tests.conftest import data_dir


def test_approx_distinct_within_bound(spark):
    path = data_dir("odd")
    t = tables(spark, path)
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"]
           for r in profiling.approx_distinct_profile(spark, path).collect()}
    for name, df in {"user_data": t.users, "post_text": t.posts, "feed_data": t.feed}.items():
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
        for c in df.columns:
            assert abs(got[(name, c)] - exact[c]) <= 0.2 * exact[c] + 2, (name, c)


def test_approx_post_reach_within_bound(spark):
    path = data_dir("sf0.01")
    feed = tables(spark, path).feed
    exact = {r["post_id"]: r["n"] for r in feed.groupBy("post_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r["post_id"]: r["approx_users"] for r in profiling.approx_post_reach(spark, path).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[p] - exact[p]) <= 0.2 * exact[p] + 2 for p in exact)


def test_approx_quantiles_rank_error(spark):
    path = data_dir("sf0.01")
    stats = user_activity_stats_all_rows(events(tables(spark, path))).collect()
    got = profiling.approx_user_stat_quantiles(spark, path).collect()
    for r in got:
        values = sorted(s[r["statistic"]] for s in stats)
        n = len(values)
        lo = sum(v < r["value"] for v in values) + 1
        hi = sum(v <= r["value"] for v in values)
        target = r["quantile"] * n
        assert r["value"] in values
        assert lo - (0.01 * n + 1) <= target <= hi + 0.01 * n + 1


def test_bernoulli_sample_size_and_coverage(spark):
    path = data_dir("sf0.01")
    n = events(tables(spark, path)).count()
    kept = sampling._bernoulli_events(tables(spark, path), 5000, 9).count()
    p = 5000 / n
    assert abs(kept - p * n) <= 5 * (n * p * (1 - p)) ** 0.5 + 1
    cov = sampling.sample_user_coverage(spark, path, count=300, seed=1).first()
    assert cov["users_missing"] >= cov["log_users_missing"]
    assert cov["users_missing"] == cov["users_total"] - cov["users_in_sample"]
    full = sampling.sample_user_coverage(spark, path, count=n + 1, seed=1).first()
    assert full["users_missing"] == full["log_users_missing"]


def test_sample_is_repeatable_across_layouts(spark):
    path = data_dir("sf0.01")
    t = tables(spark, path)
    a = sampling.training_sample(t, "stratified", 3000, 5).select("event_id")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sampling.training_sample(tables(spark, path), "stratified", 3000, 5).select("event_id")
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    with pytest.raises(ValueError):
        sampling.training_sample(t, "systematic", 3000, 5)


def test_store_modes(spark):
    path = data_dir("sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    out = {r["table_name"]: r["rows"] for r in
           features.publish_feature_tables(spark, path, store=store, posts=False).collect()}
    assert set(out) == {"user_features", "likes"}
    with pytest.raises(FileExistsError):
        features.publish_feature_tables(spark, path, store=store, mode="fail", posts=False, likes=False)
    again = {r["table_name"]: r["rows"] for r in
             features.publish_feature_tables(spark, path, store=store, mode="append", posts=False,
                                             likes=False).collect()}
    assert again["user_features"] == 2 * out["user_features"]
    replaced = features.publish_feature_tables(spark, path, store=store, mode="replace", posts=False, likes=False)
    assert replaced.first()["rows"] == out["user_features"]
    with pytest.raises(ValueError):
        store.write("likes", spark.range(1), "upsert")
    with pytest.raises(TypeError):
        features.publish_feature_tables(spark, path, store=store, users="yes")


def test_read_published_features_match(spark):
    got = features.read_published_features(spark, data_dir("odd")).collect()
    assert {r["table_name"] for r in got} == {"user_features", "post_features", "likes"}
    assert all(r["matches"] for r in got)


def test_key_range_reads_do_not_depend_on_parts(spark):
    from feedwise.sources.store import read_key_ranges
    df = spark.createDataFrame([(i if i % 13 else None, i) for i in range(-20, 500, 3)], "k bigint, v bigint")
    for parts in (1, 3, 7, 1000):
        back = read_key_ranges(df, "k", parts)
        assert back.count() == df.count() and back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
    with pytest.raises(ValueError):
        read_key_ranges(df, "k", 0)
