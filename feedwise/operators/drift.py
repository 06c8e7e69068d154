"""How far the distribution of each feature has moved between two splits.

Numbers: the largest gap between the two cumulative distributions. Categories: half the sum of
the absolute differences between shares. Both are worked out from one count per feature and
value, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from feedwise.operators.ordering import running_totals
from feedwise.session import checkpoint_dir


def value_counts(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """(feature, number, category, train, test): how often each value occurs in each split."""
    cells = [F.struct(F.lit(c).alias("feature"), (F.col(c) if c in numbers else F.lit(None)).cast("double").alias("number"),
                      (F.col(c) if c in categories else F.lit(None)).cast("string").alias("category"))
             for c in (*numbers, *categories)]
    return (rows.select("split", F.inline(F.array(*cells))).groupBy("feature", "number", "category")
            .agg(*[F.count_if(F.col("split") == split).alias(split) for split in ("train", "test")]))


def feature_drift(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """(feature, drift) from 0, equal distributions, to 1, no overlap; null if a split has no rows.

    ``rows`` has the features and ``split``, 'train' or 'test'. A null counts as a value, below every number.
    """
    checkpoint_dir(rows.sparkSession)
    counts = value_counts(rows, numbers, categories).checkpoint()
    features = [*numbers, *categories]
    train, test = counts.where(F.col("feature") == features[0]).agg(F.sum("train"), F.sum("test")).first()
    train, test = train or 0, test or 0
    # The difference of two shares times both row counts; over one feature these add up to exactly 0.
    gap = (F.col("train").cast("decimal(19,0)") * F.lit(test).cast("decimal(18,0)")
           - F.col("test").cast("decimal(19,0)") * F.lit(train).cast("decimal(18,0)")).cast("decimal(38,0)")
    gaps = counts.withColumn("gap", gap)
    # So one running sum serves all features: it is back at 0 where the next one begins.
    sums = running_totals(gaps.where(F.col("feature").isin(*numbers)).select("feature", "number", "gap"), ["feature", "number"], ["gap"])
    moved = (sums.groupBy("feature").agg(F.max(F.abs("cum_gap")).cast("double").alias("moved"))
             .unionByName(gaps.where(F.col("feature").isin(*categories)).groupBy("feature")
                          .agg((F.sum(F.abs("gap")).cast("double") / 2).alias("moved"))))
    named = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    whole = F.lit(float(train) * float(test))
    return named.join(moved, "feature", "left").select("feature", F.try_divide(F.col("moved"), whole).alias("drift"))
