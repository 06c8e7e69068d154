"""Seeded ranks and samples when strata are cut into many key ranges."""

from __future__ import annotations

import random
import re

import pytest

from feedwise.operators import sampling


@pytest.fixture
def events(spark, monkeypatch):
    """Rows made up for the test: one user has half of them; some strata have a single row or a null key."""
    monkeypatch.setattr(sampling, "RANGE_ROWS", 40)
    rnd = random.Random(9)
    rows = [(k, rnd.choice([1, 1, 1, None, *range(2, 40)] if k % 2 else [1]), rnd.choice([0, 0, 1, None])) for k in range(1200)]
    return spark.createDataFrame(rows, "event_id bigint, user_id bigint, target int").repartition(4)


def test_ranks_run_through_each_stratum(events):
    strata = {}
    for r in sampling.stratum_row_numbers(events, 3).collect():
        strata.setdefault((r.user_id, r.target), []).append(r.rn)
    sizes = {(r.user_id, r.target): r.n for r in sampling.stratum_sizes(events).collect()}
    assert {s: sorted(places) for s, places in strata.items()} == {s: list(range(1, n + 1)) for s, n in sizes.items()}


@pytest.mark.parametrize("count", [1, 100, 777, 1199])
def test_samples_are_the_first_ranks(events, count):
    ranks = {r.event_id: r for r in sampling.stratum_row_numbers(events, 3).collect()}
    quotas = {(r.user_id, r.target): r.quota for r in sampling.stratum_quotas(events, count, 1200).collect()}
    drawn = [r.event_id for r in sampling.stratified_sample(events, count, 3, 1200).collect()]
    assert sorted(drawn) == sorted(e for e, r in ranks.items() if r.rn <= quotas[r.user_id, r.target])
    assert sampling.exact_sample(events, count, 3, 1200).distinct().count() == count


def test_rows_are_never_dealt_by_stratum_alone(spark, events):
    """Only the histogram, which is marked by its sums, may be."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for drawn in (sampling.stratum_row_numbers(events, 3), sampling.stratified_sample(events, 100, 3, 1200)):
            plan = drawn._jdf.queryExecution().executedPlan().toString()
            dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)\).*\n(.*)", plan)
            assert dealt and all("_range" in keys or "HashAggregate" in below for keys, below in dealt)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_the_histogram_has_one_row_for_each_small_stratum(events, monkeypatch):
    monkeypatch.setattr(sampling, "RANGE_ROWS", 200)
    ranged, histogram = sampling.range_histogram(sampling._with_keys(events, 3, ("user_id", "target")), ("user_id", "target"))
    per_stratum = {}
    for r in histogram.collect():
        per_stratum.setdefault((r.user_id, r.target, r.n), []).append(r.rows)
    assert all((len(rows) > 1) == (n > 200) and sum(rows) == n for (_, _, n), rows in per_stratum.items())
    assert any(len(rows) > 1 for rows in per_stratum.values()) and ranged.count() == sum(n for _, _, n in per_stratum)


def test_ratios_join_users_before_texts_do(spark):
    from feedwise.plans.sampling import training_sample
    from feedwise.plans.common import tables
    from tests.conftest import data_dir
    t = tables(spark, data_dir("sf0.001"))
    ratios = t.users.selectExpr("user_id", "user_id * 0.5 AS half").where("user_id % 2 = 0")
    got = training_sample(t, "random", 500, 3, ratios=ratios)
    plain = training_sample(t, "random", 500, 3).where("user_id % 2 = 0")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    # The last table to be joined is that of the texts.
    assert re.findall(r"Relation \[(\w+)#", plan)[-1] == "post_id"
    assert got.where("half != user_id * 0.5").count() == 0
    assert sorted(r.event_id for r in got.collect()) == sorted(r.event_id for r in plain.collect())


def test_a_sample_deals_only_early_rows_and_those_of_few_ranges(spark, events, monkeypatch):
    """The late rows of short strata are found without dealing the whole log again."""
    monkeypatch.setattr(sampling, "RANGE_ROWS", 1 << 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        drawn = sampling.stratified_sample(events, 12, 3, 1200)
        plan = drawn._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") > plan.count("LeftOuter, BuildRight") and drawn.count()
        monkeypatch.setattr(sampling, "SENT_RANGES", 0)
        plain = sampling.stratified_sample(events, 12, 3, 1200)
        assert sorted(r.event_id for r in drawn.collect()) == sorted(r.event_id for r in plain.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_stored_log_is_not_hashed_again(events):
    stored = sampling.with_key(events, 3).checkpoint()
    drawn = sampling.stratified_sample(stored, 100, 3, 1200)
    assert "md5" not in drawn._jdf.queryExecution().optimizedPlan().toString()
    plain = sampling.stratified_sample(events, 100, 3, 1200)
    assert sorted(r.event_id for r in drawn.collect()) == sorted(r.event_id for r in plain.collect())
