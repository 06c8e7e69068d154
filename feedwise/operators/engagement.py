"""Engagement summaries of the log: by day, hour, topic, post, experiment group and user.

Action compares after trimming and lower-casing; topic likewise, so
'Sport ' and 'sport' are one topic. Distinct counts use Spark's
distinct-aggregate plan, which partially aggregates (group, value) pairs
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from feedwise.functions.events import clock_seconds, event_day, normalized_action


def _act() -> Column:
    return normalized_action(F.col("action"))


def normalized_topic(topic: Column) -> Column:
    return F.lower(F.regexp_replace(topic, r"^\s+|\s+$", ""))


def daily_activity(events: DataFrame) -> DataFrame:
    return (events.groupBy(event_day(F.col("timestamp")).alias("day"))
            .agg(F.count("*").alias("events"), F.count_if(_act() == "view").alias("views"),
                 F.count_if(_act() == "like").alias("likes"),
                 F.count_if(F.col("target") == 1).alias("positives"),
                 F.count_distinct("user_id").alias("active_users")))


def hourly_activity(events: DataFrame) -> DataFrame:
    return (events.groupBy((F.weekday("timestamp") + 1).cast("int").alias("weekday"),
                           F.hour("timestamp").cast("int").alias("hour"))
            .agg(F.count("*").alias("events"), F.count("target").alias("labelled_rows"),
                 F.count_if(F.col("target") == 1).alias("positives"))
            .withColumn("like_rate", F.try_divide(F.col("positives"), F.col("labelled_rows")).cast("double")))


def topic_engagement(events: DataFrame, posts: DataFrame) -> DataFrame:
    post_topics = posts.select("post_id", normalized_topic(F.col("topic")).alias("topic"))
    per_topic = post_topics.groupBy("topic").agg(F.count_distinct("post_id").alias("posts"))
    per_post = (events.groupBy("post_id")
                .agg(F.count("target").alias("labelled_rows"),
                     F.count_if(F.col("target") == 1).alias("positives"),
                     F.count_if(_act() == "like").alias("likes")))
    event_stats = (per_post.join(post_topics, "post_id").groupBy("topic")
                   .agg(F.sum("labelled_rows").alias("labelled_rows"), F.sum("positives").alias("positives"),
                        F.sum("likes").alias("likes")))
    joined = per_topic.join(event_stats, per_topic["topic"].eqNullSafe(event_stats["topic"]), "left")
    labelled = F.coalesce(event_stats["labelled_rows"], F.lit(0))
    positives = F.coalesce(event_stats["positives"], F.lit(0))
    return joined.select(per_topic["topic"], "posts", labelled.alias("labelled_rows"),
                         positives.alias("positives"),
                         F.try_divide(positives, labelled).cast("double").alias("like_rate"),
                         F.coalesce(event_stats["likes"], F.lit(0)).alias("likes"))


def post_engagement(events: DataFrame, posts: DataFrame) -> DataFrame:
    view = _act() == "view"
    per_post = (events.groupBy("post_id")
                .agg(F.count_if(view).alias("views"), F.count_if(F.col("target") == 1).alias("positives"),
                     F.count_if(_act() == "like").alias("likes"),
                     F.count_distinct(F.when(view, F.col("user_id"))).alias("viewers"),
                     F.count_if(view & F.col("target").isNotNull()).alias("_labelled_views")))
    joined = posts.select("post_id").join(per_post, "post_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select("post_id", *[F.coalesce(F.col(c), zero).alias(c) for c in ("views", "positives", "likes", "viewers")],
                         F.try_divide(F.col("positives"), F.col("_labelled_views")).cast("double").alias("like_rate"))


def exp_group_like_rates(events: DataFrame, users: DataFrame) -> DataFrame:
    per_user = (events.groupBy("user_id")
                .agg(F.count("target").alias("labelled_rows"), F.count_if(F.col("target") == 1).alias("positives")))
    joined = users.select("user_id", "exp_group").join(per_user, "user_id", "left")
    return (joined.groupBy("exp_group")
            .agg(F.count("*").alias("users"), F.count("labelled_rows").alias("active_users"),
                 F.coalesce(F.sum("labelled_rows"), F.lit(0)).cast("bigint").alias("labelled_rows"),
                 F.coalesce(F.sum("positives"), F.lit(0)).cast("bigint").alias("positives"))
            .withColumn("like_rate", F.try_divide(F.col("positives"), F.col("labelled_rows")).cast("double")))


def user_topic_affinity(events: DataFrame, posts: DataFrame) -> DataFrame:
    post_topics = posts.select("post_id", normalized_topic(F.col("topic")).alias("topic"))
    per_pair = (events.filter(F.col("target").isNotNull()).groupBy("user_id", "post_id")
                .agg(F.count("*").alias("n"), F.count_if(F.col("target") == 1).alias("p")))
    return (per_pair.join(post_topics, "post_id").groupBy("user_id", "topic")
            .agg(F.sum("n").alias("labelled_rows"), F.sum("p").alias("positives"))
            .withColumn("like_rate", (F.col("positives") / F.col("labelled_rows")).cast("double")))


def view_to_like_delay(events: DataFrame) -> DataFrame:
    """For each like, the delay from the same user's latest view of the post at or before it.

    An as-of join done in two bounded steps. Within each (user, post, day) a window
    carries the last view forward to the likes after it (views sort before likes at
    the same time, later event_id wins). Likes with no earlier view that day take the
    last view of the most recent earlier day, found by a window over one row per
    (user, post, day). No window partition spans more than one day of one pair.
    """
    from pyspark.sql import Window
    act = _act()
    marked = (events.filter(act.isin("view", "like"))
              .select("event_id", "user_id", "post_id", "timestamp", "target",
                      (act == "like").alias("is_like"), event_day(F.col("timestamp")).alias("day")))
    view_info = F.when(~F.col("is_like"), F.struct(F.col("timestamp").alias("ts"), F.col("event_id").alias("id"),
                                                   F.col("target").alias("t")))
    within = (Window.partitionBy("user_id", "post_id", "day").orderBy("timestamp", "is_like", "event_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    likes = (marked.withColumn("_same_day", F.last(view_info, ignorenulls=True).over(within))
             .filter(F.col("is_like")))
    days = (marked.groupBy("user_id", "post_id", "day").agg(F.max(view_info).alias("_day_last")))
    earlier = Window.partitionBy("user_id", "post_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user_id", "post_id", "day", F.last("_day_last", ignorenulls=True).over(earlier)
                          .alias("_before"))
    joined = likes.join(carried, ["user_id", "post_id", "day"], "left")
    view = F.coalesce(F.col("_same_day"), F.col("_before"))
    delay = clock_seconds(F.col("timestamp")) - clock_seconds(view["ts"])
    return joined.select("event_id", "user_id", "post_id", delay.cast("double").alias("delay_seconds"),
                         F.when(view["t"] == 1, True).when(view["t"] == 0, False).alias("instant"))


def post_daily_trend(events: DataFrame, posts: DataFrame, days: int = 7) -> DataFrame:
    """Per known post and day with events: views, positives and trailing ``days``-day sums and like rate.

    The window runs over the per-(post, day) aggregate, so a post's partition holds at most
    one row per day however popular the post is.
    """
    from pyspark.sql import Window
    view = _act() == "view"
    daily = (events.join(posts.select("post_id"), "post_id", "left_semi")
             .groupBy("post_id", event_day(F.col("timestamp")).alias("day"))
             .agg(F.count_if(view).alias("views"), F.count_if(F.col("target") == 1).alias("positives"),
                  F.count_if(view & F.col("target").isNotNull()).alias("_labelled")))
    trailing = Window.partitionBy("post_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return (daily.withColumn("views_7d", F.sum("views").over(trailing))
            .withColumn("positives_7d", F.sum("positives").over(trailing))
            .withColumn("_labelled_7d", F.sum("_labelled").over(trailing))
            .select("post_id", "day", "views", "positives", "views_7d", "positives_7d",
                    F.try_divide(F.col("positives_7d"), F.col("_labelled_7d")).cast("double").alias("like_rate_7d")))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Weekly cohorts by each user's first active week, and how many are active in later weeks."""
    week = F.to_date(F.date_trunc("week", F.col("timestamp")))
    active = events.select("user_id", week.alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    cohort_sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    weekly = (active.join(first, "user_id")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count("*").alias("active_users")))
    return (weekly.join(cohort_sizes, "cohort_week")
            .withColumn("retention", (F.col("active_users") / F.col("cohort_users")).cast("double"))
            .select("cohort_week", "week_offset", "cohort_users", "active_users", "retention"))
