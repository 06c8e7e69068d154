"""Streaming jobs end with the batch results, however the stream is cut and restarted."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from feedwise.plans import logs, recommend
from feedwise.schemas import FEED_DATA, REC_REQUESTS
from feedwise.sources.eventlog import EventStore, LikesStore
from feedwise.sources.tables import read_table
from feedwise.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


def _split_into_files(spark, df, parts: int) -> str:
    """The table written as ``parts`` files, ordered by event_id so later files hold later rows."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    key = "event_id" if "event_id" in df.columns else "request_id"
    df.repartitionByRange(parts, key).write.mode("overwrite").parquet(folder + "/all")
    return folder + "/all"


def _stage(files_dir: str, count: int) -> str:
    """A source folder holding the first ``count`` part files."""
    import os
    names = sorted(n for n in os.listdir(files_dir) if n.endswith(".parquet"))
    target = tempfile.mkdtemp(prefix="stream-in-")
    for n in names[:count]:
        shutil.copy(os.path.join(files_dir, n), target)
    return target, names


def _add_rest(files_dir, target, names, start):
    import os
    for n in names[start:]:
        shutil.copy(os.path.join(files_dir, n), target)


@pytest.fixture(scope="module")
def odd_feed(spark):
    path = data_dir("odd")
    feed = read_table(spark, path, "feed_data")
    return path, _split_into_files(spark, feed, 6)


def _run_in_two_legs(spark, files_dir, start, schema, root):
    """Stream part of the files, stop, then restart on the same checkpoint with the rest."""
    source, names = _stage(files_dir, 2)
    start(jobs.read_stream(spark, source, schema, files_per_trigger=1), root).awaitTermination()
    _add_rest(files_dir, source, names, 2)
    start(jobs.read_stream(spark, source, schema, files_per_trigger=2), root).awaitTermination()


def test_ingest_stream_matches_batch_and_replay_adds_nothing(spark, odd_feed):
    path, files = odd_feed
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    _run_in_two_legs(spark, files, jobs.start_feed_ingest, FEED_DATA, root)
    store = EventStore(spark, f"{root}/store", validate=True)
    store.merge(read_table(spark, path, "feed_data"))
    assert_same_rows(rows_of_spark(store.events()), rows_of_spark(logs.ingest_feed_log(spark, path)))
    assert_same_rows(rows_of_spark(store.rejects()), rows_of_spark(logs.feed_rejects(spark, path)))


def test_likes_stream_matches_batch(spark, odd_feed):
    path, files = odd_feed
    root = tempfile.mkdtemp(prefix="stream-likes-")
    _run_in_two_legs(spark, files, jobs.start_likes, FEED_DATA, root)
    assert_same_rows(rows_of_spark(LikesStore(spark, f"{root}/store").table()),
                     rows_of_spark(logs.likes_table(spark, path)))


def test_request_stream_answers_each_request_once(spark):
    path = data_dir("odd")
    files = _split_into_files(spark, read_table(spark, path, "rec_requests"), 4)
    root = tempfile.mkdtemp(prefix="stream-req-")
    def start(stream, r):
        return jobs.start_request_answers(stream, path, r)
    _run_in_two_legs(spark, files, start, REC_REQUESTS, root)
    got = jobs.answers_view(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_spark(recommend.recommend_posts_baseline(spark, path)))
    assert got.groupBy("request_id", "rank").count().filter(F.col("count") > 1).count() == 0
