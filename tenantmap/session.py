"""Session defaults and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must name shared storage; only a
local-mode session without it gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans each stage from measured sizes: small shuffle partitions
# are merged towards the advisory size, a join side that turns out small is broadcast,
# and partitions of a skewed join key are split. On a cluster, set
# spark.sql.shuffle.partitions to about the largest shuffle's size divided by the
# advisory size; adaptive execution merges the excess for smaller stages.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoints go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tenantmap", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC timestamps."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables of this application.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the session
    runs in local mode, a new private folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenantmap-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the work root for one run's outputs."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    Used where a plan would otherwise be evaluated twice or grow without bound; the
    data survives the loss of the executors that computed it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` to the work folder as compressed Parquet and return a DataFrame reading it back.

    Takes a fraction of the space of :func:`materialize`, but rows come back in any order.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
