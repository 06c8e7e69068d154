"""Cleaning the action log: repeated deliveries, validation and the quarantine split.

Repeated deliveries carry the same event_id and identical values, so a
row-level ``distinct`` is exact. It runs as a hash aggregate with a
map-side partial step, its shuffle spreads rows by the whole row (no hot
key), and filters on any column pass through it down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedwise.functions.events import event_day, normalized_action

FEED_COLUMNS = ["event_id", "timestamp", "user_id", "post_id", "action", "target"]

MISSING_FIELD = "missing_field"
BAD_ACTION = "bad_action"
BAD_TARGET = "bad_target"


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event_id (copies of an event are identical rows)."""
    return feed.distinct()


def reject_reason(feed: DataFrame) -> Column:
    """The first validation rule a row breaks, or null when it is valid."""
    action = normalized_action(F.col("action"))
    target = F.col("target")
    missing = (F.col("event_id").isNull() | F.col("timestamp").isNull()
               | F.col("user_id").isNull() | F.col("post_id").isNull())
    return (F.when(missing, F.lit(MISSING_FIELD))
            .when(action.isNull() | ~action.isin("view", "like"), F.lit(BAD_ACTION))
            .when((action == "view") & (target.isNull() | ~target.isin(0, 1)), F.lit(BAD_TARGET))
            .when((action == "like") & target.isNotNull(), F.lit(BAD_TARGET)))


def with_reason(feed: DataFrame) -> DataFrame:
    return feed.withColumn("reason", reject_reason(feed))


def valid_events(checked: DataFrame) -> DataFrame:
    """Rows of a ``with_reason`` frame that pass, action normalised, with event_date."""
    return (checked.filter(F.col("reason").isNull())
            .select("event_id", "timestamp", "user_id", "post_id",
                    normalized_action(F.col("action")).alias("action"), "target",
                    event_day(F.col("timestamp")).alias("event_date")))


def rejected_events(checked: DataFrame) -> DataFrame:
    """Rows of a ``with_reason`` frame that fail, raw values kept, with their reason."""
    return checked.filter(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def clean_log(feed: DataFrame) -> DataFrame:
    """Distinct valid events with normalised action and event_date."""
    return valid_events(with_reason(distinct_events(feed)))


def quarantine(feed: DataFrame) -> DataFrame:
    """Distinct invalid events with the first rule each breaks."""
    return rejected_events(with_reason(distinct_events(feed)))
