"""Per-user activity statistics from the log.

Everything is derived from one (user, day) aggregate, which Spark computes
with a map-side partial aggregate, so a user with a third of all rows adds
only one row per map task to the shuffle.

Two definitions exist. The code form counts labelled rows (non-null
target): a day with only likes counts 0. The exploration form counts every
row, likes included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedwise.functions.events import event_day

STAT_COLUMNS = ["user_avg_actions_per_day", "user_target_ratio", "user_like_ratio"]


def user_day_counts(events: DataFrame) -> DataFrame:
    """Per (user_id, day): all_rows, labelled_rows, positives."""
    return (events.groupBy("user_id", event_day(F.col("timestamp")).alias("day"))
            .agg(F.count("*").alias("all_rows"),
                 F.count("target").alias("labelled_rows"),
                 F.count_if(F.col("target") == 1).alias("positives")))


def stats_from_daily(daily: DataFrame, total: Column) -> DataFrame:
    """User statistics (code form) from (user, day) counts and the total row count."""
    return (daily.groupBy("user_id")
            .agg(F.avg("labelled_rows").alias("user_avg_actions_per_day"),
                 F.sum("labelled_rows").alias("_labelled"),
                 F.sum("positives").alias("_positives"))
            .select("user_id", F.col("user_avg_actions_per_day").cast("double"),
                    (F.col("_labelled") / total).cast("double").alias("user_target_ratio"),
                    F.try_divide(F.col("_positives"), F.col("_labelled")).cast("double")
                    .alias("user_like_ratio")))


def user_activity_stats(events: DataFrame) -> DataFrame:
    """Code-form statistics per user present in ``events`` (already one row per event).

    user_target_ratio divides by the number of all rows of ``events``.
    """
    total = events.select(F.count("*")).scalar()
    return stats_from_daily(user_day_counts(events), total)


def user_activity_stats_all_rows(events: DataFrame) -> DataFrame:
    """Exploration-form statistics: every row counts, likes included."""
    total = events.select(F.count("*")).scalar()
    return (user_day_counts(events).groupBy("user_id")
            .agg(F.avg("all_rows").alias("avg_actions_per_day"),
                 F.sum("all_rows").alias("_rows"), F.sum("positives").alias("_positives"))
            .select("user_id", F.col("avg_actions_per_day").cast("double"),
                    (F.col("_rows") / total).cast("double").alias("target_ratio"),
                    (F.col("_positives") / F.col("_rows")).cast("double").alias("like_ratio")))


def user_feature_table(users: DataFrame, stats: DataFrame) -> DataFrame:
    """Every profile without country, with the three statistics (nulls kept)."""
    return (users.drop("country").join(stats, "user_id", "left")
            .select("user_id", "gender", "age", "city", "exp_group", "os", "source", *STAT_COLUMNS))
