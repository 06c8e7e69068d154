"""The activity feature stage: switches, columns, filling, saving, and the model runs built on it."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.ml import Pipeline, PipelineModel

from feedwise.operators.features import SWITCHES, ActivityFeatures, ActivityFeaturesModel
from feedwise.plans import evaluation, sampling
from tests.conftest import data_dir

KIND = "user_id bigint, timestamp timestamp_ntz, target int, text string, city string, age int"


@pytest.fixture
def rows(spark):
    """Four labelled rows made up for the test."""
    days = [datetime(2021, 10, d, 12) for d in (1, 1, 2, 3)]
    return spark.createDataFrame([(1, days[0], 1, "ab", "x", 30), (1, days[1], 0, "é😀c", None, None), (1, days[2], 0, None, "y", 20),
                                  (2, days[3], 1, "", "x", 40)], KIND)


def test_values_for_known_and_unknown_users(spark, rows):
    model = ActivityFeatures(drop_columns=["text", "timestamp"]).fit(rows)
    out = model.transform(rows.unionByName(spark.createDataFrame([(3, None, None, None, None, None)], KIND)))
    assert out.columns == ["age", "city", "length", "target", "user_avg_actions_per_day", "user_id", "user_like_ratio", "user_target_ratio"]
    assert sorted(tuple(r) for r in out.collect() if r.user_id != 3) == sorted([
        (30, "x", 2, 1, 1.5, 1, 1 / 3, 0.75), (0, "0", 3, 0, 1.5, 1, 1 / 3, 0.75), (20, "y", 0, 0, 1.5, 1, 1 / 3, 0.75),
        (40, "x", 0, 1, 1.0, 2, 1.0, 0.25)])
    assert [tuple(r) for r in out.where("user_id = 3").collect()] == [(0, "0", 0, None, 0.0, 3, 0.0, 0.0)]


@pytest.mark.parametrize("off", SWITCHES)
def test_each_switch_removes_its_feature(rows, off):
    column = "length" if off == "text_length" else off
    every = ActivityFeatures().fit(rows).transform(rows).columns
    assert ActivityFeatures(**{off: False}).fit(rows).transform(rows).columns == [c for c in every if c != column]
    assert column in every and not {"text", "user_id", "timestamp"} & set(every)


def test_all_switches_off_and_saving(rows, tmp_path):
    bare = ActivityFeatures(**dict.fromkeys(SWITCHES, False), drop_columns=[]).fit(rows)
    assert bare.transform(rows).columns == sorted(rows.columns)
    Pipeline(stages=[ActivityFeatures(user_like_ratio=False)]).fit(rows).save(str(tmp_path / "fitted"))
    back = PipelineModel.load(str(tmp_path / "fitted"))
    assert isinstance(back.stages[0], ActivityFeaturesModel) and not back.stages[0].getOrDefault("user_like_ratio")
    want = ActivityFeatures(user_like_ratio=False).fit(rows).transform(rows)
    assert sorted(back.transform(rows).collect()) == sorted(want.collect())


def test_encoded_splits(spark):
    rows = evaluation.encode_train_test(spark, data_dir("sf0.001")).collect()
    split = {r.event_id: r.split for r in sampling.time_split(spark, data_dir("sf0.001")).collect()}
    assert {r.event_id: r.split for r in rows} == split
    plain = {r.event_id: r for r in evaluation.activity_feature_transform(spark, data_dir("sf0.001")).collect()}
    hot = {}
    for r in rows:
        assert r.os_hot.numNonzeros() <= 1 and 0 <= r.city_te <= 1
        assert hot.setdefault((plain[r.event_id].os, r.os_hot.numNonzeros() > 0), r.os_hot) == r.os_hot
