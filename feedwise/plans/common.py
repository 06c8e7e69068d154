"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwise.operators.events import distinct_events
from feedwise.sources.tables import FeedTables

# DuckDB: one row per event (repeated deliveries are identical copies).
EVENTS_CTE = "ev AS (SELECT DISTINCT * FROM feed_data)"

EVENTS_A_TASK = 500_000


def tables(spark: SparkSession, data_dir: str) -> FeedTables:
    return FeedTables(spark, data_dir)


def events(t: FeedTables, *columns: str) -> DataFrame:
    """One row per event, keeping only ``columns`` (all when none are given).

    Copies of an event are identical, so deduplicating a projection that
    keeps event_id is exact, and the scan reads only those columns. A longer
    log is dealt to more tasks, so the memory of one task does not grow with it.
    """
    parts = max(t.spark.sparkContext.defaultParallelism, t.feed.count() // EVENTS_A_TASK + 1)
    feed = t.feed
    if columns:
        feed = feed.select("event_id", *[c for c in columns if c != "event_id"])
    return distinct_events(feed.repartition(parts, "event_id"))
