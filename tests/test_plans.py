"""Physical plans: no Python on the hot path, no unpartitioned window over the log, pruned scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from feedwise.plans import common, features, incremental, logs
from feedwise.sources.tables import table_path
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(logs.positive_views(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(target), EqualTo(target,1)]" in plan
    stats_plan = _plan(features.user_activity_stats(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<event_id:bigint,timestamp:timestamp_ntz,user_id:bigint,target:int>" in stats_plan


def test_a_longer_log_is_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "EVENTS_A_TASK", 500)
    rows = spark.range(6000).select((F.col("id") % 5000).alias("event_id"), F.lit("view").alias("action"))
    rows.write.parquet(table_path(str(tmp_path), "feed_data"))
    found = common.events(common.tables(spark, str(tmp_path)), "action")
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 5000 and max(tasks) < 700


def test_a_daily_batch_reads_no_file_of_another_day(spark, tmp_path):
    time = F.lit("2024-03-01").cast("timestamp_ntz") + F.make_dt_interval((F.col("id") % 3).cast("int"))
    spark.range(300).select(F.col("id").alias("event_id"), time.alias("timestamp")).coalesce(1).write.parquet(str(tmp_path / "log"))
    batches = incremental.daily_batches(spark.read.parquet(str(tmp_path / "log")))
    files = [{r[0] for r in batch.select(F.input_file_name()).distinct().collect()} for _, batch in batches]
    assert [(str(day), batch.count()) for day, batch in batches] == [(f"2024-03-0{k}", 100) for k in (1, 2, 3)]
    assert len(set.union(*files)) == sum(map(len, files))
