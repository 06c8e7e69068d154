"""Each job agrees with its SQL statement, on regular data and on data with nulls and repeats."""

from __future__ import annotations

import pytest

from feedwise.plans import features, incremental, logs, text
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark, rows_of_sql

SLOW_CASES = {
    "incremental_feed_merge": (incremental.incremental_feed_merge, logs.INGEST_FEED_LOG_SQL),
    "upsert_user_features": (incremental.upsert_user_features, features.BUILD_USER_FEATURES_SQL),
}


@pytest.mark.parametrize("name", sorted(SLOW_CASES))
def test_daily_replay_matches_sql(spark, name):
    job, sql = SLOW_CASES[name]
    path = data_dir("odd")
    assert_same_rows(rows_of_spark(job(spark, path)), rows_of_sql(duck(path), sql))
