"""Keeping stored tables current as daily batches of the log arrive.

The log is replayed as one batch per event date, in date order; each batch
is merged into the stores with the idempotent merges of
``sources.eventlog``. The log is stored by date once, so a batch reads its
own rows only, in whatever order the log holds them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedwise.functions.events import event_day
from feedwise.operators.activity import stats_from_daily, user_feature_table
from feedwise.session import new_run_folder
from feedwise.sources.eventlog import DailyActivityStore, EventStore
from feedwise.sources.store import save_table
from feedwise.sources.tables import read_table


def daily_batches(feed: DataFrame) -> list[tuple[date, DataFrame]]:
    """The log cut into one batch per calendar date of timestamp, in date order."""
    dated = feed.withColumn("arrival_day", event_day(F.col("timestamp"))).where(F.col("arrival_day").isNotNull())
    stored = save_table(dated, new_run_folder(feed.sparkSession, "daily_batches") + "/log", ["arrival_day"])
    days = sorted(r[0] for r in stored.select("arrival_day").distinct().collect())
    return [(day, stored.where(F.col("arrival_day") == F.lit(day)).select(feed.columns)) for day in days]


def incremental_feed_merge(spark: SparkSession, data_dir: str, store: EventStore | None = None) -> DataFrame:
    """Merge the log day by day into a stored clean log; the stored log afterwards."""
    feed = read_table(spark, data_dir, "feed_data")
    store = store or EventStore(spark, new_run_folder(spark, "incremental_feed_merge"), validate=True)
    for day, batch in daily_batches(feed):
        store.merge(batch, dates=[day])
    return store.events().select("event_id", "timestamp", "user_id", "post_id", "action", "target", "event_date")


def user_features_from_daily(users: DataFrame, daily: DataFrame) -> DataFrame:
    """The serving user feature table from stored (user, day) counts."""
    total = daily.agg(F.sum("all_rows")).scalar()
    return user_feature_table(users, stats_from_daily(daily, total))


def upsert_user_features(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the log day by day to stored (user, day) counts; the user feature table afterwards.

    Each batch adds only unseen events and rewrites only the days it touches.
    """
    root = root or new_run_folder(spark, "upsert_user_features")
    events = EventStore(spark, root)
    daily = DailyActivityStore(spark, root)
    for day, batch in daily_batches(read_table(spark, data_dir, "feed_data")):
        daily.refresh(events, events.merge(batch, dates=[day]))
    table = user_features_from_daily(read_table(spark, data_dir, "user_data"), daily.table())
    return save_table(table, f"{root}/user_features")
