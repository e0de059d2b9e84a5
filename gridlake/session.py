"""Spark session settings the jobs rely on, and the shared work folder.

Months and durations are computed in UTC, so every job pins
``spark.sql.session.timeZone`` to UTC before it builds a plan. Timestamps are
written as ``TIMESTAMP_MICROS`` so Parquet min/max statistics stay usable for
pushed-down time filters.

Jobs that write (landing, refresh, streaming) keep their files under the
folder the cluster names in ``spark.checkpoint.dir``; a local session without
that setting gets a fresh folder under the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings a gridlake job needs in any session it is given.
REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs depend on; returns the session."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "gridlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings gridlake expects.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (about 128-256 MB of shuffle input per partition); AQE coalesces
    small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        **REQUIRED_SQL_CONF,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return use_utc(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, stream progress and job output.

    Read from ``spark.checkpoint.dir``. When it is unset and Spark runs in
    local mode, a fresh folder under the system temp directory is created
    and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if configured:
        if not current.isDefined():
            # Let Dataset.checkpoint() use the shared folder as well.
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current.isDefined():
        return current.get().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="gridlake-")
    sc.setCheckpointDir(folder)
    # setCheckpointDir makes a random subfolder; use the registered path.
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used by local tools."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
