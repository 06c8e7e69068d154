"""Table profiling: shapes, distinct and missing values, ranges, histograms, box-plot numbers.

Each profile is one aggregate pass per table; per-column results are
unpivoted into long form.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType

from feedwise.functions.text import text_length
from feedwise.operators.ordering import global_positions


def _stack(table_name: str, row: DataFrame, columns: list[str], value_name: str) -> DataFrame:
    """Unpivot a one-row aggregate with one column per profiled column."""
    return (row.unpivot([], columns, "column_name", value_name)
            .select(F.lit(table_name).alias("table_name"), "column_name", value_name))


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows, columns) for each table, repeated rows counted."""
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows",
                                                       F.lit(len(df.columns)).cast("int").alias("columns"))
             for name, df in tables.items()]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def distinct_profile(tables: Mapping[str, DataFrame], approximate: bool = False,
                     relative_error: float = 0.02) -> DataFrame:
    """(table_name, column_name, distinct_values): distinct non-null values per column.

    With ``approximate`` the count is a HyperLogLog++ estimate (``approx_distinct``).
    """
    name = "approx_distinct" if approximate else "distinct_values"
    parts = []
    for table, df in tables.items():
        cols = df.columns
        if approximate:
            aggs = [F.approx_count_distinct(c, relative_error).alias(c) for c in cols]
        else:
            aggs = [F.count_distinct(c).alias(c) for c in cols]
        parts.append(_stack(table, df.agg(*aggs), cols, name))
    return _union(parts).withColumn(name, F.col(name).cast("bigint"))


def _is_missing(df: DataFrame, column: str):
    kind = df.schema[column].dataType
    missing = F.col(column).isNull()
    if isinstance(kind, (DoubleType, FloatType)):
        missing = missing | F.isnan(column)
    return missing


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null cells per column plus a '*' row per table with the table's total."""
    parts = []
    for table, df in tables.items():
        cols = df.columns
        row = df.agg(*[F.count_if(_is_missing(df, c)).alias(c) for c in cols])
        row = row.withColumn("_table_total", sum((F.col(c) for c in cols), F.lit(0)))
        parts.append(_stack(table, row, cols + ["_table_total"], "null_cells"))
    total_name = F.when(F.col("column_name") == "_table_total", "*").otherwise(F.col("column_name"))
    return _union(parts).select("table_name", total_name.alias("column_name"),
                                F.col("null_cells").cast("bigint").alias("null_cells"))


def value_ranges(posts: DataFrame, events: DataFrame) -> DataFrame:
    """longest_post_chars, first_event, last_event."""
    return events.agg(F.min("timestamp").alias("first_event"), F.max("timestamp").alias("last_event")).select(
        posts.agg(F.max(text_length(F.col("text")))).scalar().cast("int").alias("longest_post_chars"),
        "first_event", "last_event")


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, users): rows per stored value as text; null is its own value."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("cell")).select("cell.*")
    return stacked.groupBy("column_name", "value").agg(F.count("*").alias("users"))


def equal_width_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins between the smallest and largest value; the maximum goes in the last bin.

    Returns (column_name, value = bin number as text, bin_low, bin_high, users);
    null values form one row with null bin. If all values are equal they go to bin 1.
    """
    bounds = df.agg(F.min(column).cast("double").alias("lo"), F.max(column).cast("double").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    width = (hi - lo) / bins
    x = F.col(column).cast("double")
    raw_bin = F.floor((x - lo) / width) + 1
    bin_no = F.when(x.isNull(), None).when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    binned = df.select(bin_no.cast("int").alias("_bin")).groupBy("_bin").agg(F.count("*").alias("users"))
    return binned.select(F.lit(column).alias("column_name"), F.col("_bin").cast("string").alias("value"),
                         (lo + (F.col("_bin") - 1) * width).alias("bin_low"),
                         (lo + F.col("_bin") * width).alias("bin_high"), "users")


def exact_quartiles(values: DataFrame, value: str, key: str) -> DataFrame:
    """One row: n, q1, median, q3 with linear interpolation at position p*(n-1).

    The order statistics are found by global position, so no task holds all values.
    """
    numbered, n = global_positions(values.select(value, key), [F.col(value).asc(), F.col(key).asc()])
    spark = values.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, None, None, None)], "n bigint, q1 double, median double, q3 double")
    wanted = {}
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = p * (n - 1)
        lo = int(h)
        wanted[name] = (lo + 1, min(lo + 2, n), h - lo)
    needed = sorted({pos for lo, hi, _ in wanted.values() for pos in (lo, hi)})
    picked = numbered.filter(F.col("position").isin(needed)).select("position", F.col(value).cast("double").alias("v"))
    aggs = [F.max(F.when(F.col("position") == pos, F.col("v"))).alias(f"_p{pos}") for pos in needed]
    row = picked.agg(*aggs)
    cols = [F.lit(n).cast("bigint").alias("n")]
    for name, (lo, hi, frac) in wanted.items():
        cols.append((F.col(f"_p{lo}") + (F.col(f"_p{hi}") - F.col(f"_p{lo}")) * frac).alias(name))
    return row.select(*cols)


def box_stats(values: DataFrame, value: str, key: str, statistic: str) -> DataFrame:
    """Quartiles, whiskers (extreme values within 1.5 IQR of the box) and the outlier count.

    The quartiles are three numbers; they come back to the driver and bound
    a second aggregate pass for the whiskers and outliers.
    """
    q = exact_quartiles(values, value, key).first()
    spark = values.sparkSession
    schema = ("statistic string, n bigint, q1 double, median double, q3 double, whisker_low double, "
              "whisker_high double, outliers bigint")
    if q["n"] == 0:
        return spark.createDataFrame([(statistic, 0, None, None, None, None, None, 0)], schema)
    iqr = q["q3"] - q["q1"]
    low, high = q["q1"] - 1.5 * iqr, q["q3"] + 1.5 * iqr
    v = F.col(value).cast("double")
    inside = (v >= F.lit(low)) & (v <= F.lit(high))
    return values.agg(F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"),
                      F.count_if(~inside).cast("bigint").alias("outliers")).select(
        F.lit(statistic).alias("statistic"), F.lit(q["n"]).cast("bigint").alias("n"),
        F.lit(q["q1"]).cast("double").alias("q1"), F.lit(q["median"]).cast("double").alias("median"),
        F.lit(q["q3"]).cast("double").alias("q3"), "whisker_low", "whisker_high", "outliers")


def approx_quantiles(values: DataFrame, value: str, quantiles: list[float], statistic: str,
                     accuracy: int = 10_000) -> DataFrame:
    """(statistic, quantile, value): Greenwald-Khanna estimates that are actual values."""
    row = values.agg(F.percentile_approx(F.col(value).cast("double"), quantiles, accuracy).alias("qs"))
    return row.select(F.lit(statistic).alias("statistic"),
                      F.posexplode("qs").alias("_i", "value")).select(
        "statistic", F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("_i") + 1).alias("quantile"),
        "value")
