"""JDBC tables: parallel reads split into key ranges, and writes with a save mode.

Connection details (url, user, password, driver) are always caller
arguments. A read is cut into ``partitions`` ranges of an integer key between
its smallest and largest value, so each task fetches one range with a
bounded fetch size; Spark's range predicates cover the edges, so no row is
read twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def read_jdbc(spark: SparkSession, url: str, table: str, key: str | None = None,
              partitions: int = 8, fetch_size: int = 10_000,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or a ``(SELECT ...) AS q`` subquery, in parallel key ranges when ``key`` is given."""
    options = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in options.items():
        reader = reader.option(k, v)
    if key is None:
        return reader.load()
    bounds = (spark.read.format("jdbc").option("url", url).options(**options)
              .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first())
    if bounds is None or bounds[0] is None:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", int(bounds[0]))
            .option("upperBound", int(bounds[1]) + 1).option("numPartitions", partitions).load())


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "replace",
               properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Write a table with mode fail, replace or append."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(MODES)}")
    writer = (df.write.format("jdbc").mode(MODES[mode]).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
