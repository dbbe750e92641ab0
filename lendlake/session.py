"""Session settings and shared folders.

Jobs never choose machine-local folders.  Intermediate files (stand-in CSV
deliveries, stream checkpoints, lineage cuts) go under the shared folder the
cluster names in ``spark.checkpoint.dir``; layer tables go under the session's
``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps one key per distinct row: keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Wide (122-column) plans: keep whole-stage codegen on.
    "spark.sql.codegen.maxFields": "400",
}


def build_session(master: str | None = None, app_name: str = "lendlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Raises when the session names none: a machine-local default would break
    on a multi-node cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "intermediate files and stream checkpoints")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lendlake/{purpose}/{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """Where layer tables and saved models live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint()`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/lendlake/rdd")
