"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "pricelake",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs assume.

    Session time zone is UTC so zone-less timestamps never shift, AQE is on so
    shuffle partitions coalesce and skewed joins split at run time, and the UI
    server stays off. Joins are broadcast only by adaptive execution, from the
    measured size of a finished shuffle stage; the planner's estimate from
    compressed file sizes is not trusted for that.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (targets of loads, staged files,
    streaming checkpoints) put them below this folder so any executor can read
    them back after a failure. Without that setting the warehouse folder is used.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        # The warehouse folder is shared storage too; job state goes beside tables.
        path = spark.conf.get("spark.sql.warehouse.dir") + "/_pricelake_work"
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one job run."""
    base = shared_dir(spark)
    return f"{base}/pricelake-{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be listed with the local file API."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
