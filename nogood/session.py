"""Session helpers: recommended settings and the shared work folder.

Iterative jobs cut their lineage by writing each level to a folder below the
session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster
must be shared storage. Only a local session without one gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: AQE (coalescing and skew-join splitting),
# UTC timestamps, and no broadcast chosen from guessed sizes -- every broadcast
# in this library is decided from a counted row total instead.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def builder(master: str = "local[*]", app_name: str = "nogood", shuffle_partitions: int = 8):
    """A SparkSession builder with the recommended settings applied."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nogood-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run's intermediate tables."""
    return f"{checkpoint_root(spark)}/nogood-runs/{name}-{uuid.uuid4().hex[:12]}"
