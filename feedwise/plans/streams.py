"""The streaming jobs run over a data folder until every file present has been read.

Each job streams the folder's table file, waits for the stream to drain
(``availableNow``), and returns the table the stream keeps current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwise.schemas import FEED_DATA, REC_REQUESTS
from feedwise.session import new_run_folder
from feedwise.sources.eventlog import EventStore, LikesStore
from feedwise.streaming import jobs


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_stream(spark, data_dir, FEED_DATA, pattern="feed_data.parquet")


def streaming_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log kept by the streaming ingest once the log has been read."""
    root = new_run_folder(spark, "streaming_feed_ingest")
    jobs.start_feed_ingest(_feed(spark, data_dir), root).awaitTermination()
    return EventStore(spark, f"{root}/store", validate=True).events()


def streaming_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user activity statistics kept current from the streaming log."""
    root = new_run_folder(spark, "streaming_user_stats")
    jobs.start_activity_counts(_feed(spark, data_dir), root).awaitTermination()
    return jobs.user_stats_view(spark, root)


def streaming_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed totals kept current from the streaming log, late rows in their own day."""
    root = new_run_folder(spark, "streaming_daily_activity")
    jobs.start_activity_counts(_feed(spark, data_dir), root).awaitTermination()
    return jobs.daily_activity_view(spark, root)


def streaming_likes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked pairs kept current from the streaming log, each added once."""
    root = new_run_folder(spark, "streaming_likes_table")
    jobs.start_likes(_feed(spark, data_dir), root).awaitTermination()
    return LikesStore(spark, f"{root}/store").table()


def streaming_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline answers to the streamed serving requests, each request answered once."""
    root = new_run_folder(spark, "streaming_recommend_requests")
    stream = jobs.read_stream(spark, data_dir, REC_REQUESTS, pattern="rec_requests.parquet")
    jobs.start_request_answers(stream, data_dir, root).awaitTermination()
    return jobs.answers_view(spark, root)
