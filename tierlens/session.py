"""Session settings and output locations.

Outputs, checkpoints and streaming state go under the shared folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder,
so a job only ever replaces output it wrote itself in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are designed for. Adaptive execution re-plans joins at
# run time (broadcasting a side only once its measured size is small) and
# splits skewed join partitions such as the one very busy group.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set first when it is unset in local mode.

    On a cluster the folder must be configured (``spark.checkpoint.dir``): a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierlens-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run's output under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/tierlens/{name}-{uuid.uuid4().hex}"
