"""Stores kept current by merging batches of the log: idempotent, partition-local writes.

``EventStore`` keeps one row per event_id, partitioned by event_date. A
batch is deduplicated, then anti-joined on event_id against the stored
partitions of the dates it touches (a repeated delivery is an identical
copy, so it lives in the same date partition), and only new events are
appended into those partitions. Merging a batch twice therefore adds
nothing, and a restart after a failure simply merges the batch again.
With ``validate`` the store keeps the clean log and a quarantine of
rejected events instead of all events.

``DailyActivityStore`` holds per (user, day) counts. After a merge it
recomputes only the touched days from the event store and overwrites those
day partitions, so it is idempotent and never rebuilds unchanged days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedwise.functions.events import event_day, normalized_action
from feedwise.operators import events as ev_ops
from feedwise.schemas import REJECTED_FEED


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return None
        raise


def _partition_value(day) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if day is None else str(day)


class EventStore:
    """Distinct events partitioned by event_date, merged batch by batch.

    With ``validate`` each event is stored with ``status`` 'clean' (action
    normalised) or 'rejected' (raw values and the reason), partitioned by
    (status, event_date), so a batch is one write and one pruned lookup.
    """

    def __init__(self, spark: SparkSession, root: str, validate: bool = False):
        self.spark = spark
        self.path = root.rstrip("/") + ("/log" if validate else "/events")
        self.validate = validate

    @property
    def _partitions(self) -> list[str]:
        return ["status", "event_date"] if self.validate else ["event_date"]

    @property
    def _schema(self) -> str:
        base = "event_id bigint, timestamp timestamp_ntz, user_id bigint, post_id bigint, action string, target int"
        if self.validate:
            return base + ", reason string, status string, event_date date"
        return base + ", event_date date"

    def _stored(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.path, self._schema)

    def _all(self) -> DataFrame:
        stored = self._stored()
        return stored if stored is not None else self.spark.createDataFrame([], self._schema)

    def events(self) -> DataFrame:
        """Stored events (the clean ones when validating) with event_date."""
        rows = self._all()
        if self.validate:
            rows = rows.filter(F.col("status") == "clean")
        return rows.select("event_id", "timestamp", "user_id", "post_id", "action", "target", "event_date")

    def rejects(self) -> DataFrame:
        """Quarantined events with their reason (empty unless validating)."""
        rows = self._all()
        if not self.validate:
            return self.spark.createDataFrame([], REJECTED_FEED)
        return rows.filter(F.col("status") == "rejected").select(*ev_ops.FEED_COLUMNS, "reason")

    def _partition_dirs(self, dates: Sequence) -> list[str]:
        statuses = ["status=clean/", "status=rejected/"] if self.validate else [""]
        return [f"{self.path}/{s}event_date={_partition_value(d)}" for s in statuses for d in dates]

    def partition_rows(self, dates: Sequence, columns: str) -> DataFrame | None:
        """Rows of the given event dates, read from their partition folders only.

        Reading the folders directly avoids listing every partition of the store.
        """
        frames = [f for f in (_read_or_none(self.spark, d, columns) for d in self._partition_dirs(dates))
                  if f is not None]
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def merge(self, batch: DataFrame, dates: Sequence | None = None, report_dates: bool = True) -> list:
        """Append the batch's events not yet stored; return the event dates it touches.

        Into an empty store the batch is written in one pass without looking up dates
        (then the returned list is empty unless ``report_dates``).
        """
        distinct = ev_ops.distinct_events(batch)
        if self.validate:
            reason = ev_ops.reject_reason(distinct)
            rows = distinct.select(
                "event_id", "timestamp", "user_id", "post_id",
                F.when(reason.isNull(), normalized_action(F.col("action"))).otherwise(F.col("action")).alias("action"),
                "target", reason.alias("reason"),
                F.when(reason.isNull(), "clean").otherwise("rejected").alias("status"),
                event_day(F.col("timestamp")).alias("event_date"))
        else:
            rows = distinct.withColumn("event_date", event_day(F.col("timestamp")))
        if not report_dates and _read_or_none(self.spark, self.path, "event_id bigint") is None:
            rows.hint("rebalance", *self._partitions).write.mode("append").partitionBy(*self._partitions).parquet(
                self.path)
            return []
        if dates is None:
            dates = [r[0] for r in rows.select("event_date").distinct().collect()]
        if not dates:
            return []
        stored_ids = self.partition_rows(dates, "event_id bigint")
        if stored_ids is not None:
            ids = stored_ids.select(F.col("event_id").alias("_stored_id"))
            rows = rows.join(ids, rows["event_id"].eqNullSafe(ids["_stored_id"]), "left_anti")
        rows.write.mode("append").partitionBy(*self._partitions).parquet(self.path)
        return list(dates)


DAILY_SCHEMA = ("user_id bigint, all_rows bigint, labelled_rows bigint, positives bigint, views bigint, "
                "likes bigint, day date")


class DailyActivityStore:
    """Per (user_id, day) counts derived from an ``EventStore``, partitioned by day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = root.rstrip("/") + "/user_days"

    def refresh(self, events: EventStore, dates: Sequence) -> None:
        """Recompute the given days from the stored events and overwrite only those partitions."""
        if not dates:
            return
        act = normalized_action(F.col("action"))
        day_rows = events.partition_rows(dates, "event_id bigint, timestamp timestamp_ntz, user_id bigint, "
                                                "post_id bigint, action string, target int")
        if day_rows is None:
            return
        day_rows = day_rows.withColumn("event_date", event_day(F.col("timestamp")))
        counts = (day_rows.groupBy("user_id", F.col("event_date").alias("day"))
                  .agg(F.count("*").alias("all_rows"), F.count("target").alias("labelled_rows"),
                       F.count_if(F.col("target") == 1).alias("positives"),
                       F.count_if(act == "view").alias("views"), F.count_if(act == "like").alias("likes")))
        (counts.select("user_id", "all_rows", "labelled_rows", "positives", "views", "likes", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path))

    def table(self) -> DataFrame:
        stored = _read_or_none(self.spark, self.path)
        if stored is None:
            return self.spark.createDataFrame([], DAILY_SCHEMA)
        return stored.select("user_id", "day", "all_rows", "labelled_rows", "positives", "views", "likes")


class LikesStore:
    """Distinct liked (user_id, post_id) pairs, appended once each.

    Pairs are partitioned into ``buckets`` by a hash of user_id, so a batch is
    checked only against the stored partitions of the users it touches.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256):
        self.spark = spark
        self.path = root.rstrip("/") + "/likes"
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")

    def _stored(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.path, "user_id bigint, post_id bigint, bucket int")

    def table(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], "user_id bigint, post_id bigint")
        return stored.select("user_id", "post_id")

    def add(self, batch: DataFrame) -> None:
        """Append the batch's target-1 pairs that are not stored yet."""
        pairs = (batch.filter(F.col("target") == 1).select("user_id", "post_id").distinct()
                 .withColumn("bucket", self._bucket()))
        stored = self._stored()
        if stored is not None:
            touched = [r[0] for r in pairs.select("bucket").distinct().collect()]
            if not touched:
                return
            pairs = pairs.join(stored.filter(F.col("bucket").isin(touched)), ["bucket", "user_id", "post_id"],
                               "left_anti")
        pairs.write.mode("append").partitionBy("bucket").parquet(self.path)
