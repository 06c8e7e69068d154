"""Repeatable samples of the log: stratified, Bernoulli and exact.

Every event gets a seeded key (see ``functions.hashing``), so a draw depends
on the seed and the event ids only. The keys of a large stratum are cut into
equal ranges, and a histogram tells how many rows lie in each. So a row's
place follows from its range's first place and its order within the range, and
rows are dealt by stratum and range: a user with a third of the log is ranked
by many tasks. A sample ranks only rows with early keys, wherever those suffice.

Quotas use exact integer arithmetic: ceil(n * count / N) is computed in
38-digit decimals, never as a float product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from feedwise.functions.hashing import HASH_SPACE, seeded_key
from feedwise.session import checkpoint_dir

RANGE_ROWS = 1 << 20
# Up to this many key ranges are sent to every task, so that only their rows are dealt again.
SENT_RANGES = 1_000_000
# Keys count as early up to this many times the share of rows that a sample takes.
EARLY = 16
METHODS = ("stratified", "random", "exact")


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _integral_divide(a: Column, b: Column) -> Column:
    """Exact integer quotient (SQL ``div``), never a rounded decimal."""
    return F.call_function("div", a, b)


def ceil_quota(n: Column, count: int, total: int) -> Column:
    """min(n, ceil(n * count / total)) in exact integer arithmetic."""
    if total <= 0:
        return F.lit(0).cast("bigint")
    if count >= total:
        return n.cast("bigint")
    numerator = _dec(n) * F.lit(int(count)).cast("decimal(38,0)") + F.lit(int(total) - 1).cast("decimal(38,0)")
    quota = _integral_divide(numerator, F.lit(int(total)).cast("decimal(38,0)"))
    return F.least(quota, n.cast("bigint"))


def stratum_sizes(events: DataFrame, strata: Sequence[str] = ("user_id", "target")) -> DataFrame:
    """Size of every stratum whose keys are all non-null."""
    keyed = events
    for c in strata:
        keyed = keyed.filter(F.col(c).isNotNull())
    return keyed.groupBy(*strata).agg(F.count("*").alias("n"))


def stratum_quotas(events: DataFrame, count: int, total: int,
                   strata: Sequence[str] = ("user_id", "target")) -> DataFrame:
    """(strata..., n, quota) with quota = min(n, ceil(n * count / total))."""
    return stratum_sizes(events, strata).withColumn("quota", ceil_quota(F.col("n"), count, total))


def range_histogram(keyed: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``keyed`` with _range, and per group and range: rows, rows in earlier ranges (before) and in the whole group (n).

    ``keyed`` has _key, a uniform integer in [0, 2^60). Only groups of more than ``RANGE_ROWS`` rows have several
    ranges, so the histogram has about one row for each group.
    """
    large = keyed.groupBy(*groups).agg(F.count("*").alias("_n")).where(F.col("_n") > RANGE_ROWS)
    width = _integral_divide(F.lit(HASH_SPACE), F.ceil(F.col("_n") / RANGE_ROWS)) + 1
    ranged = (keyed.join(F.broadcast(large.select(*groups, width.alias("_width"))), list(groups), "left")
              .withColumn("_range", F.coalesce(_integral_divide(F.col("_key"), F.col("_width")), F.lit(0).cast("bigint"))).drop("_width"))
    early = F.count_if("_early") if "_early" in keyed.columns else F.count("*")
    counts = ranged.groupBy(*groups, "_range").agg(F.count("*").alias("rows"), early.alias("early"))
    group = Window.partitionBy(*groups)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged, counts.select("*", (F.sum("rows").over(upto) - F.col("rows")).alias("before"), F.sum("rows").over(group).alias("n"))


def with_key(events: DataFrame, seed: int) -> DataFrame:
    """Events with their seeded key as _key. Draws with the same seed use it, so a stored log need not be hashed again."""
    return events.withColumn("_key", seeded_key(seed, F.col("event_id")))


def _with_keys(events: DataFrame, seed: int, strata: Sequence[str]) -> DataFrame:
    """Events of strata whose keys are all non-null, with their seeded key."""
    for c in strata:
        events = events.filter(F.col(c).isNotNull())
    return events if "_key" in events.columns else with_key(events, seed)


def _within_range(groups: Sequence[str]) -> Column:
    return F.row_number().over(Window.partitionBy(*groups, "_range").orderBy("_key", "event_id"))


def stratum_row_numbers(events: DataFrame, seed: int, strata: Sequence[str] = ("user_id", "target")) -> DataFrame:
    """Every event of a non-null stratum with ``rn``, its place in a seeded random order."""
    ranged, histogram = range_histogram(_with_keys(events, seed, strata), strata)
    placed = ranged.join(histogram.select(*strata, "_range", "before"), [*strata, "_range"])
    return placed.withColumn("rn", F.col("before") + _within_range(strata)).select(*events.columns, "rn")


def _first_rows(keyed: DataFrame, groups: Sequence[str], count: int, total: int) -> DataFrame:
    """The min(n, ceil(n * count / total)) rows with the smallest keys of each group of n rows.

    A share of the rows is wanted, so they nearly always have early keys. Only where a range holds too few of those
    are its later rows ranked too. Such ranges are few and small, so the log is filtered by them before it is dealt.
    """
    checkpoint_dir(keyed.sparkSession)
    columns = [c for c in keyed.columns if c != "_key"]
    limit = min(HASH_SPACE, EARLY * (int(count) * HASH_SPACE // int(total) + 1))
    ranged, histogram = range_histogram(keyed.withColumn("_early", F.col("_key") < F.lit(limit)), groups)
    open_rows = F.least(ceil_quota(F.col("n"), count, total) - F.col("before"), "rows")
    wanted = histogram.withColumn("open", open_rows).where("open > 0").select(*groups, "_range", "open", "early").checkpoint()

    def first(rows: DataFrame, ranges: DataFrame) -> DataFrame:
        ranked = rows.join(ranges.drop("early"), [*groups, "_range"]).withColumn("_place", _within_range(groups))
        return ranked.where("_place <= open").select(columns)

    early = first(ranged.where("_early"), wanted.where("early >= open"))
    late = wanted.where("early < open")
    ranges = late.count()
    if not ranges:
        return early
    return early.unionByName(first(ranged, F.broadcast(late) if ranges <= SENT_RANGES else late))


def stratified_sample(events: DataFrame, count: int, seed: int, total: int,
                      strata: Sequence[str] = ("user_id", "target")) -> DataFrame:
    """Exactly min(n, ceil(n * count / total)) seeded-random events from each stratum."""
    keyed = _with_keys(events, seed, strata)
    return keyed.drop("_key") if count >= total else _first_rows(keyed, strata, count, total)


def bernoulli_sample(events: DataFrame, count: int, seed: int, total: int) -> DataFrame:
    """Each event kept independently with probability min(1, count / total)."""
    if count >= total:
        return events
    threshold = (int(count) << 60) // int(total)
    return events.filter(seeded_key(seed, F.col("event_id")) < F.lit(threshold))


def exact_sample(events: DataFrame, count: int, seed: int, total: int) -> DataFrame:
    """Exactly min(count, total) events, every subset of that size equally likely."""
    if count >= total:
        return events
    return _first_rows(_with_keys(events, seed, []).withColumn("_all", F.lit(0)), ["_all"], count, total).drop("_all")


def draw(events: DataFrame, method: str, count: int, seed: int, total: int) -> DataFrame:
    """Sample by method name: stratified, random (Bernoulli) or exact."""
    if method == "stratified":
        return stratified_sample(events, count, seed, total)
    if method == "random":
        return bernoulli_sample(events, count, seed, total)
    if method == "exact":
        return exact_sample(events, count, seed, total)
    raise ValueError(f"unknown sampling method {method!r}; expected one of {METHODS}")
