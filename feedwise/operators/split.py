"""Time split: the newest share of rows is the test set.

The cut is exact: with R rows, the floor(R * test_size) last rows by (timestamp, event_id)
are test, computed in decimal arithmetic so 0.2 means exactly one fifth. The first test row is
found by counting, not by sorting: rows per second, then the rows of one second alone. Every
row is then compared with that cut.
"""

from __future__ import annotations

from decimal import Decimal
from math import floor

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedwise.session import checkpoint_dir

KEY_RANGES = 4096


def test_rows(total: int, test_size: float) -> int:
    return int(floor(Decimal(total) * Decimal(str(test_size))))


def _from_the_end(counts: list[tuple], place: int) -> tuple:
    """The value that holds the ``place``-th last row, and that row's place from the end within it."""
    for value, n in sorted(counts, reverse=True):
        if place <= n:
            return value, place
        place -= n
    raise ValueError("there are fewer rows than that")


def key_from_the_end(rows: DataFrame, key: str, place: int) -> int:
    """The ``place``-th largest value of a whole-number column, by counts of ever smaller ranges."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        width = (high - low) // KEY_RANGES + 1
        inside = rows.where(F.col(key).between(low, high))
        counts = inside.groupBy(F.call_function("div", F.col(key).cast("decimal(38,0)") - low, F.lit(width)).alias("part")).count().collect()
        part, place = _from_the_end([(r["part"], r["count"]) for r in counts], place)
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
    return low


def first_test_row(rows: DataFrame, test_size: float, time_col: str = "timestamp", key: str = "event_id") -> tuple | None:
    """(time, key) of the oldest test row, or None if no row is test."""
    checkpoint_dir(rows.sparkSession)
    time = F.col(time_col)
    second = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    # One row per second at most, however long the log is.
    counts = rows.groupBy(F.to_date(time).alias("day"), second.alias("second")).agg(F.count("*").alias("n")).checkpoint()
    days = [(r["day"], r["n"]) for r in counts.groupBy("day").agg(F.sum("n").alias("n")).collect()]
    place = test_rows(sum(n for _, n in days), test_size)
    if not place:
        return None
    day, place = _from_the_end(days, place)
    at, place = _from_the_end([(r["second"], r["n"]) for r in counts.where(F.col("day") == F.lit(day)).collect()], place)
    near = rows.where((F.to_date(time) == F.lit(day)) & (second == at)).select(time_col, key).checkpoint()
    later = Window.orderBy(time.desc())
    moments = near.groupBy(time_col).agg(F.count("*").alias("n")).withColumn("until", F.sum("n").over(later))
    moment = moments.where(F.col("until") >= place).orderBy("until").first()
    place -= moment["until"] - moment["n"]
    return moment[time_col], key_from_the_end(near.where(time == F.lit(moment[time_col])), key, place)


def split_column(cut: tuple | None, time_col: str = "timestamp", key: str = "event_id") -> Column:
    """'test' from the cut on, else 'train'."""
    if cut is None:
        return F.lit("train")
    time, moment = F.col(time_col), F.lit(cut[0])
    return F.when((time > moment) | ((time == moment) & (F.col(key) >= cut[1])), "test").otherwise("train")


def time_split(rows: DataFrame, test_size: float = 0.2, time_col: str = "timestamp",
               key: str = "event_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, time_col, split, *keep) for every row; split is 'train' or 'test'."""
    cut = first_test_row(rows, test_size, time_col, key)
    return rows.select(key, time_col, split_column(cut, time_col, key).alias("split"), *keep)


def attach_split(rows: DataFrame, test_size: float = 0.2) -> DataFrame:
    """``rows`` with its split column."""
    return rows.withColumn("split", split_column(first_test_row(rows, test_size)))
