"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "coursepulse", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset so the launcher decides.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write tables, deltas and checkpoints into.

    It is the session's ``spark.checkpoint.dir``.  On a cluster that setting
    must name a shared file system.  Only a local-mode session without the
    setting gets a fresh folder of its own, which Spark then remembers as the
    session's checkpoint folder, so every later job of the session uses it.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not context.getCheckpointDir():
        if not configured and not is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder on a shared file system")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="coursepulse-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the work folder."""
    return os.path.join(work_dir(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def both(first: Callable[[], object], second: Callable[[], object]) -> None:
    """Run two independent Spark actions at the same time and wait for both;
    an error in either is raised."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = [pool.submit(first), pool.submit(second)]
        for future in futures:
            future.result()
