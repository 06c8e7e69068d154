"""Exact best matches between two tables of vectors, without storing all pairs.

Rows meet in blocks. A task multiplies one block of each side as matrices and passes on only
the best matches of each row, which a window then merges over the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

LEFT_ROWS, RIGHT_ROWS, TILE_ROWS = 1 << 15, 1 << 15, 1024
# Matrix products round differently by position; matches this close to the last place are summed again.
CLOSE = 1e-9


def _vectors(table: pa.Table, name: str) -> np.ndarray:
    values = table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(table), -1)


def block_matches(left: pa.Table, right: pa.Table, k: int, digits: int) -> pa.Table:
    """The best ``k`` rows of a block of ``right`` for each row of a block of ``left``."""
    right = right.sort_by("match_id")
    ids, own = right.column("match_id").to_numpy(), left.column("id").to_numpy()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(ids) and len(own):
        matrix, queries = _vectors(right, "match_vector"), _vectors(left, "vector")
        skips = left.column("skip").combine_chunks()
        for first in range(0, len(own), TILE_ROWS):
            tile, skip = queries[first:first + TILE_ROWS], skips.slice(first, TILE_ROWS)
            score = tile @ matrix.T
            row = np.repeat(np.arange(len(tile)), skip.value_lengths().to_numpy(zero_copy_only=False))
            skipped = skip.flatten().to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(ids, skipped), len(ids) - 1)
            score[row[ids[at] == skipped], at[ids[at] == skipped]] = -np.inf
            last = np.partition(score, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            row, at = np.nonzero((score >= last[:, None] - CLOSE * (1 + np.abs(last[:, None]))) & (score > -np.inf))
            value = np.round((tile[row] * matrix[at]).sum(axis=1), digits)
            order = np.lexsort((ids[at], -value, row))
            row, at, value = row[order], at[order], value[order]
            starts = np.searchsorted(row, row)
            best = np.arange(len(row)) - starts < k
            found.append((own[first + row[best]], ids[at[best]], value[best]))
    return pa.table(dict(zip(("id", "match_id", "score"), map(np.concatenate, zip(*found)))))


def best_matches(left: DataFrame, right: DataFrame, k: int, digits: int = 12) -> DataFrame:
    """(id, rank, match_id, score): for each row of ``left`` the ``k`` rows of ``right`` with the largest inner product.

    Both have id and vector, all of one length; ``left`` also has skip, the ids that are no match for it. Scores
    are rounded to ``digits`` places, and ties go by match_id.
    """
    # Both sides may be the same table; new column names tell them apart.
    right = right.select(F.col("id").alias("match_id"), F.col("vector").alias("match_vector"))
    parts, blocks = (table.count() // rows + 1 for table, rows in ((left, LEFT_ROWS), (right, RIGHT_ROWS)))

    def spread(table: DataFrame, key: str, own: str, count: int, other: str, copies: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    pairs = spread(left, "id", "part", parts, "block", blocks).groupBy("part", "block").cogroup(
        spread(right, "match_id", "block", blocks, "part", parts).groupBy("part", "block"))
    found = pairs.applyInArrow(lambda a, b: block_matches(a, b, k, digits), "id bigint, match_id bigint, score double")
    best = Window.partitionBy("id").orderBy(F.desc("score"), "match_id")
    return found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).select("id", "rank", "match_id", "score")


def unit_vectors(vectors: DataFrame, size: int, key: str = "post_id", vector: str = "embedding") -> DataFrame:
    """(id, vector) of length 1 for every row with ``size`` finite elements that are not all 0."""
    sound = (F.size(vector) == size) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where(sound & F.exists(vector, lambda x: x != 0)).withColumn("_v", F.transform(vector, lambda x: x.cast("double")))
    length = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda a, x: a + x * x))
    return whole.withColumn("_n", length).select(F.col(key).alias("id"), F.transform("_v", lambda x: x / F.col("_n")).alias("vector"))
