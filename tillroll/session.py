"""Session helpers: sensible defaults, checkpoint and output locations.

On a cluster the session is created by the platform; the library only reads
its settings. ``spark.checkpoint.dir`` names the shared folder used to cut
lineage, and ``spark.sql.warehouse.dir`` the shared folder where published
tables live. Both are read from the session; a fallback is chosen only when
they are unset (as in local runs and tests).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC session time, ANSI SQL, adaptive query
# execution with partition coalescing and skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # let Spark remove checkpoint files of this run once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tillroll", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under the session's warehouse directory where this library publishes tables."""
    base = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
    return base.rstrip("/") + "/tillroll"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder and return it.

    Uses the context's directory if set, else the session setting
    ``spark.checkpoint.dir``, else a folder under the warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (warehouse_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a later step must see exactly the rows an earlier action saw,
    even if executors are lost and stages re-run (for example sampled range
    partitioning followed by offset arithmetic).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    """Identifier for one run of a job, used to name the versions it writes."""
    return f"{os.getpid()}-{uuid.uuid4().hex[:12]}"
