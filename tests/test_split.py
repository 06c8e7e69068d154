"""The time split against sorting, with ties at the cut."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from feedwise.operators import split

KIND = "event_id bigint, timestamp timestamp_ntz"


def made_rows(seed: int) -> list[tuple]:
    """Times made up for the test: whole minutes that tie, single microseconds, several days, odd keys."""
    rnd = random.Random(seed)
    start = datetime(2021, 10, 30, 23, 59)
    steps = [timedelta(minutes=1), timedelta(microseconds=1), timedelta(seconds=1), timedelta(hours=7)]
    keys = [rnd.randrange(-2**63, 2**63) for _ in range(150)] + list(range(150))
    return [(k, start + rnd.choice(steps) * rnd.randrange(4)) for k in keys]


@pytest.mark.parametrize("test_size", [0.2, 0.5, 0.333, 1.0, 0.003])
def test_equals_sorting(spark, monkeypatch, test_size):
    monkeypatch.setattr(split, "KEY_RANGES", 7)
    rows = made_rows(int(test_size * 1000))
    cut = len(rows) - split.test_rows(len(rows), test_size)
    want = {k: "test" if n >= cut else "train" for n, (_, k) in enumerate(sorted((t, k) for k, t in rows))}
    got = split.time_split(spark.createDataFrame(rows, KIND).repartition(3), test_size).collect()
    assert {r.event_id: r.split for r in got} == want and len(got) == len(rows)


def test_all_rows_at_one_moment_and_no_rows(spark):
    moment = datetime(2021, 12, 1)
    rows = spark.createDataFrame([(k, moment) for k in range(10)], KIND)
    assert {r.event_id for r in split.attach_split(rows, 0.2).where("split = 'test'").collect()} == {8, 9}
    assert split.attach_split(rows.where("false")).count() == 0


def test_no_sort_and_no_join(spark):
    rows = spark.createDataFrame(made_rows(1), KIND)
    plan = split.attach_split(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Join" not in plan and "Exchange" not in plan
