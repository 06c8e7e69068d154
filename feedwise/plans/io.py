"""Copying tables through CSV folders and reading many log batches as one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedwise.schemas import FEED_DATA, POST_TEXT
from feedwise.session import new_run_folder
from feedwise.sources.csv import read_csv, write_csv
from feedwise.sources.tables import read_table, table_path


def export_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole log, repeats included, to a folder of CSV files and read it back."""
    folder = new_run_folder(spark, "export_feed_csv") + "/feed_csv"
    write_csv(read_table(spark, data_dir, "feed_data"), folder)
    return read_csv(spark, folder, FEED_DATA, multiline=False)


EXPORT_FEED_CSV_SQL = "SELECT * FROM feed_data"


def post_text_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts to CSV and read them back byte for byte, multi-line texts included."""
    folder = new_run_folder(spark, "post_text_csv_roundtrip") + "/posts_csv"
    write_csv(read_table(spark, data_dir, "post_text"), folder)
    return read_csv(spark, folder, POST_TEXT, multiline=True)


POST_TEXT_CSV_ROUNDTRIP_SQL = "SELECT * FROM post_text"


def read_log_batches(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read many same-schema log files or folders as one table, keeping every row."""
    return spark.read.schema(FEED_DATA).parquet(*paths)


def union_feed_batches(spark: SparkSession, data_dir: str, paths: Sequence[str] | None = None) -> DataFrame:
    """The log read as one table from its parts (by default the data folder's log file)."""
    return read_log_batches(spark, list(paths) if paths else [table_path(data_dir, "feed_data")])


UNION_FEED_BATCHES_SQL = "SELECT * FROM feed_data"
