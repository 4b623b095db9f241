"""Spark session settings and the shared work folder.

Every job in this package is a DataFrame plan, so the only session settings
that matter are the ones that shape the physical plan: UTC as the session time
zone (all stored times are UTC instants), adaptive execution for runtime
re-planning and skew splitting, and dynamic partition overwrite so a station
table rewrite touches only the partitions it changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; a cluster may add to them but should not undo them.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Broadcast only sides measured (at runtime) or estimated (from file sizes)
    # below these bounds; larger sides are joined with a shuffle.  File sizes are
    # those of compressed columns, several times smaller than the rows in memory.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "8MB",
}


def build_session(master: str | None = None, app_name: str = "breathline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (time zone, overwrite mode)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for staging tables, sinks and streaming checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session may do
    without: its warehouse folder is used then, which on a cluster could be each
    machine's own.  The same folder backs ``DataFrame.checkpoint()``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_breathline"
    root = root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
