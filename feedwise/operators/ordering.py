"""Exact global order without funnelling rows through one partition.

``global_positions`` numbers rows 1..n in a total order. Rows are range
partitioned on the sort key (Spark samples the key to balance partitions,
and a unique key cannot pile up on one value), sorted inside each
partition, and tagged with ``monotonically_increasing_id``, whose upper bits
are the partition index and lower bits the row's place in it. The tagged
keys are checkpointed to the shared checkpoint folder so that counting and
numbering see the same partitioning even after an executor is lost; the
per-partition counts (one row per partition) become offsets.

``running_totals`` builds on the positions: rows are cut into equal runs of
consecutive positions, so every window partition has the same bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from feedwise.session import checkpoint_dir

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def global_positions(df: DataFrame, order: Sequence[Column | str], position: str = "position",
                     partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add a 1-based ``position`` in the order given; return the frame and its row count.

    The order must be total (end it with a unique column). Pass only the
    columns needed downstream: they are what gets checkpointed.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = (df.repartitionByRange(_partitions(spark, partitions), *order)
              .sortWithinPartitions(*order)
              .withColumn("_row_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftrightunsigned(F.col("_row_tag"), _LOCAL_BITS)
    counts = sorted((r["_part"], r["n"]) for r in
                    tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("n")).collect())
    offsets, total = [], 0
    for part_id, n in counts:
        offsets.append((int(part_id), total))
        total += int(n)
    if not offsets:
        return tagged.drop("_row_tag").withColumn(position, F.lit(None).cast("bigint")), 0
    offset_df = spark.createDataFrame(offsets, "_part bigint, _offset bigint")
    numbered = (tagged.join(F.broadcast(offset_df), part == F.col("_part"))
                .withColumn(position, F.col("_offset") + F.col("_row_tag").bitwiseAND(_LOCAL_MASK) + 1)
                .drop("_row_tag", "_part", "_offset"))
    return numbered, total


def running_totals(df: DataFrame, order: Sequence[Column | str], columns: Sequence[str],
                   run_rows: int = 1 << 20, partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>``, the inclusive running sum of each column in the given order, and ``position``."""
    numbered, _ = global_positions(df, order, partitions=partitions)
    numbered = numbered.withColumn("_run", F.floor((F.col("position") - 1) / run_rows))
    run_sums = numbered.groupBy("_run").agg(*[F.sum(c).alias(f"_run_{c}") for c in columns])
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    run_offsets = run_sums.select("_run", *[F.coalesce(F.sum(f"_run_{c}").over(before), F.lit(0))
                                            .alias(f"_off_{c}") for c in columns])
    upto = (Window.partitionBy("_run").orderBy("position")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = numbered.join(F.broadcast(run_offsets), "_run")
    for c in columns:
        joined = joined.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(upto))
    return joined.drop("_run", *[f"_off_{c}" for c in columns])


def prefix_max_before(df: DataFrame, order: Sequence[Column | str], value: str,
                      out: str = "max_before", run_rows: int = 1 << 20,
                      partitions: int | None = None) -> DataFrame:
    """Add the largest ``value`` among rows strictly earlier in the order (null for the first)."""
    numbered, _ = global_positions(df, order, partitions=partitions)
    numbered = numbered.withColumn("_run", F.floor((F.col("position") - 1) / run_rows))
    run_max = numbered.groupBy("_run").agg(F.max(value).alias("_run_max"))
    before_runs = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    run_offsets = run_max.select("_run", F.max("_run_max").over(before_runs).alias("_prev_max"))
    before = Window.partitionBy("_run").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (numbered.join(F.broadcast(run_offsets), "_run")
            .withColumn(out, F.greatest(F.col("_prev_max"), F.max(value).over(before)))
            .drop("_run", "_prev_max"))


def adjacent_pairs(numbered: DataFrame, position: str = "position", keep: Sequence[str] = ()) -> DataFrame:
    """Join each row to its predecessor by position (an equi-join on a uniform key).

    Returns ``prev_<c>`` and ``next_<c>`` for each kept column.
    """
    prev = numbered.select((F.col(position) + 1).alias("_pos"), *[F.col(c).alias(f"prev_{c}") for c in keep])
    cur = numbered.select(F.col(position).alias("_pos"), *[F.col(c).alias(f"next_{c}") for c in keep])
    return cur.join(prev, "_pos").drop("_pos")
