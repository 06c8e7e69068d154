"""Streaming jobs over the action log and the serving requests.

Sources are Parquet folders read as streams with a declared schema. Each
micro-batch is merged into a store with the idempotent merges of
``sources.eventlog`` inside ``foreachBatch``; with the query's checkpoint
this gives exactly-once results: a batch replayed after a restart finds its
events already stored and adds nothing. Deduplication state is the store
itself (pruned to the dates a batch touches), not an ever-growing
in-memory key set, and late rows are never dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwise.operators.activity import stats_from_daily
from feedwise.operators.recommend import baseline_post_scores, likes_from_events, recommend_for_requests
from feedwise.operators.events import distinct_events
from feedwise.sources.eventlog import DailyActivityStore, EventStore, LikesStore, _read_or_none
from feedwise.sources.tables import read_table


def read_stream(spark: SparkSession, folder: str, schema, pattern: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream, optionally only files matching ``pattern``."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _start(stream: DataFrame, handler, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_feed_ingest(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Validate, deduplicate and store the log by event_date, quarantining bad rows."""
    store = EventStore(stream.sparkSession, f"{root}/store", validate=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    return _start(stream, handle, f"{root}/checkpoint", once)


def start_activity_counts(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Keep distinct events and per (user, day) counts current; late rows count in their own day."""
    spark = stream.sparkSession
    events, daily = EventStore(spark, f"{root}/store"), DailyActivityStore(spark, f"{root}/store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily.refresh(events, events.merge(batch))

    return _start(stream, handle, f"{root}/checkpoint", once)


def user_stats_view(spark: SparkSession, root: str) -> DataFrame:
    daily = DailyActivityStore(spark, f"{root}/store").table()
    return stats_from_daily(daily, daily.agg(F.sum("all_rows")).scalar())


def daily_activity_view(spark: SparkSession, root: str) -> DataFrame:
    daily = DailyActivityStore(spark, f"{root}/store").table()
    return daily.groupBy("day").agg(F.sum("all_rows").alias("events"), F.sum("views").alias("views"),
                                    F.sum("likes").alias("likes"), F.sum("positives").alias("positives"),
                                    F.count("*").alias("active_users"))


def start_likes(stream: DataFrame, root: str, once: bool = True) -> StreamingQuery:
    """Append each new liked pair once."""
    likes = LikesStore(stream.sparkSession, f"{root}/store")

    def handle(batch: DataFrame, batch_id: int) -> None:
        likes.add(batch)

    return _start(stream, handle, f"{root}/checkpoint", once)


def start_request_answers(stream: DataFrame, data_dir: str, root: str, once: bool = True) -> StreamingQuery:
    """Answer each new request once with baseline recommendations against the static tables."""
    spark = stream.sparkSession
    users = read_table(spark, data_dir, "user_data")
    posts = read_table(spark, data_dir, "post_text")
    feed = read_table(spark, data_dir, "feed_data")
    scores = baseline_post_scores(posts, distinct_events(feed)).cache()
    likes = likes_from_events(feed).cache()
    answers_path = f"{root}/answers"
    schema = ("request_id bigint, user_id bigint, rank int, id bigint, text string, topic string, "
              "score double")

    def handle(batch: DataFrame, batch_id: int) -> None:
        answered = _read_or_none(spark, answers_path, schema)
        requests = batch.dropDuplicates(["request_id"])
        if answered is not None:
            requests = requests.join(answered.select("request_id").distinct(), "request_id", "left_anti")
        recommend_for_requests(requests, users, posts, scores, likes).write.mode("append").parquet(answers_path)

    return _start(stream, handle, f"{root}/checkpoint", once)


def answers_view(spark: SparkSession, root: str) -> DataFrame:
    schema = "request_id bigint, user_id bigint, rank int, id bigint, text string, topic string, score double"
    stored = _read_or_none(spark, f"{root}/answers", schema)
    return stored if stored is not None else spark.createDataFrame([], schema)

