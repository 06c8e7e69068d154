"""Seeded, layout-independent pseudo-random keys for repeatable sampling.

A row's key is the first 15 hex digits of md5("<seed>:<id>"), a uniform
integer in [0, 2^60). It depends only on the seed and the row id, so the same
seed draws the same rows however the data is partitioned, and the value is
reproducible in any SQL engine with md5.
"""

from pyspark.sql import Column, functions as F

HASH_BITS = 60
HASH_SPACE = 1 << HASH_BITS


def seeded_key(seed: int, row_id: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_key_sql(seed: int, row_id: str) -> str:
    """The same key in DuckDB SQL."""
    return (f"('0x' || substr(md5('{int(seed)}:' || CAST({row_id} AS VARCHAR)), 1, 15))::BIGINT")
