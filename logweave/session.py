"""Session helpers: a local session for development and the shared work folder.

Jobs that cut lineage or keep state (checkpoints, staged tables, stream progress) write under
the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage, so it is never invented there; only a local-mode session without the setting
gets a fresh private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_DIR_KEY = "logweave.localSharedDir"


def local_session(app_name: str = "logweave", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with the settings the jobs assume (UTC, AQE, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Return a folder under the session's checkpoint directory, creating nothing remote.

    Reads ``spark.checkpoint.dir`` (or the directory set on the SparkContext). When it is unset
    and the master is local, a private temporary folder is taken once per session and set as
    the checkpoint directory. On a cluster an unset directory is an error: a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = spark.conf.get(_LOCAL_DIR_KEY, None) or tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set(_LOCAL_DIR_KEY, root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    root = root.rstrip("/")
    return "/".join([root, *parts]) if parts else root


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` over one input folder, under the shared folder: a
    rerun over the same input writes to (and overwrites) the same place."""
    import hashlib
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    return shared_dir(spark, "outputs", f"{job}-{tag}")
