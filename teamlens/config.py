"""Session settings and the shared storage location.

Jobs store tables under the folder the cluster names in ``spark.checkpoint.dir``
(or ``spark.teamlens.store`` when set), never in a machine-local folder on a
cluster.  Only a local-mode session without either setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.teamlens.store"

# Settings a production session should carry.  Adaptive execution coalesces
# small shuffle partitions, turns joins into broadcasts when a side turns out
# small at run time, and splits skewed join partitions (one event may hold a
# large share of all RSVPs).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings above that the session has not set itself.

    The time zone is left alone: every time computation works on instants
    and day numbers, so results do not depend on it.
    """
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.sql.session.timeZone" and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder to store tables"
            )
        configured = tempfile.mkdtemp(prefix="teamlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.sc().getCheckpointDir().get()


def store_root(spark: SparkSession, source_root: str | None = None) -> str:
    """Folder of stored tables; one sub-folder per source folder of raw tables."""
    base = spark.conf.get(STORE_CONF, None) or checkpoint_dir(spark).rstrip("/") + "/teamlens-store"
    if source_root is None:
        return base
    scope = hashlib.sha1(os.path.abspath(source_root).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{scope}"
