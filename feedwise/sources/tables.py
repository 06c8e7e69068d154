"""Reading the source tables of a data folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedwise.schemas import SOURCE_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table as Parquet with its declared schema (no inference)."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(data_dir, name))


@dataclass
class FeedTables:
    """The five source tables of one data folder, each read on first use."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "user_data")

    @cached_property
    def posts(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "post_text")

    @cached_property
    def vectors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "post_vectors")

    @cached_property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "feed_data")

    @cached_property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "rec_requests")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
