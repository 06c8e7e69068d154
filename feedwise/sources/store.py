"""A path-based table store with fail / replace / append modes.

Each write goes to a new version folder under ``<root>/<table>/`` and is
recorded afterwards in a small commit log (``<root>/_commits``, Parquet).
A table's contents are the folders of its latest replace plus the appends
committed after it. A write that dies before its commit row is never seen,
so every table is published whole or not at all, and nothing is deleted:
replace only moves the table to a newer version.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}
_COMMITS = "table_name string, version string, mode string, rows bigint, committed_at timestamp_ntz"


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commit_path(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self, name: str) -> list:
        try:
            log = self.spark.read.schema(_COMMITS).parquet(self._commit_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        return (log.filter(F.col("table_name") == name)
                .orderBy("committed_at", "version").collect())

    def exists(self, name: str) -> bool:
        return bool(self._commits(name))

    def write(self, name: str, df: DataFrame, mode: str = "replace") -> int:
        """Publish ``df`` as table ``name``; return the table's row count afterwards."""
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(MODES)}")
        if mode == "fail" and self.exists(name):
            raise FileExistsError(f"table {name!r} already exists")
        stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
        version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{version}")
        written = self.spark.read.parquet(f"{self.root}/{name}/{version}").count()
        commit = self.spark.createDataFrame(
            [(name, version, mode, written, datetime.now(timezone.utc).replace(tzinfo=None))], _COMMITS)
        commit.coalesce(1).write.mode("append").parquet(self._commit_path)
        return self.read(name).count()

    def versions(self, name: str) -> list[str]:
        """Version folders that make up the table now."""
        live: list[str] = []
        for row in self._commits(name):
            if row["mode"] in ("replace", "fail"):
                live = [row["version"]]
            else:
                live.append(row["version"])
        return live

    def read(self, name: str) -> DataFrame:
        live = self.versions(name)
        if not live:
            raise FileNotFoundError(f"table {name!r} is not in the store")
        return self.spark.read.parquet(*[f"{self.root}/{name}/{v}" for v in live])


def read_key_ranges(df: DataFrame, key: str, parts: int) -> DataFrame:
    """``df`` read as ``parts`` disjoint ranges of an integer key plus one part for null keys.

    Ranges are half-open [lo, hi) except the last, which includes the maximum, so no row
    is read twice or lost at an edge. Each range is a filter the Parquet scan pushes down
    to row-group statistics; the union equals ``df`` whatever ``parts`` is.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    pieces = [df.filter(F.col(key).isNull())]
    if bounds["lo"] is not None:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        step = max(1, -(-(hi - lo + 1) // parts))
        edges = list(range(lo, hi + 1, step)) + [hi + 1]
        for start, end in zip(edges[:-1], edges[1:]):
            pieces.append(df.filter((F.col(key) >= start) & (F.col(key) < end)))
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back from it."""
    if partition_by:
        # Group rows by partition value so each value gets few files; adaptive execution
        # splits an oversized partition value across tasks and merges small ones.
        df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path).select(*df.columns)
