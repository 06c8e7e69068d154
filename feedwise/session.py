"""Session helpers: building a session and locating shared storage.

Jobs that cut lineage or keep state need a folder every executor can reach.
They read it from ``spark.checkpoint.dir`` (or the context's checkpoint
directory). Only a local-mode session without one gets a fresh private
folder, so a cluster run never falls back to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "feedwise",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Reads the session's setting. A local-mode session with none set gets a
    new private folder; any other session must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="feedwise-checkpoints-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    """Root folder for the table store: ``feedwise.store.dir`` or one under the checkpoint folder."""
    configured = spark.conf.get("feedwise.store.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/feedwise-store"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for the tables one job run writes."""
    stamp = datetime.now().strftime("%Y%m%d%H%M%S")
    return f"{store_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def sizing_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes`` on ``cores`` task slots.

    Aims at about ``target_partition_bytes`` per shuffle partition (never fewer than two waves
    of tasks), lets adaptive execution coalesce toward that size, and splits scans the same way.
    """
    partitions = max(2 * cores, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
