"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillwright",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the engine is tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a folder below its warehouse.  On a cluster
    that could be a disk of the driver alone, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_tillwright_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tillwright/{purpose}-{uuid.uuid4().hex}"
