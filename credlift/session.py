"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SHARED_DIR_KEY = "spark.checkpoint.dir"
_LOCAL_KEY = "credlift.shared.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "credlift") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CREDLIFT_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is required: a folder on one
    machine's disk would be invisible to the other executors and lost with that
    machine.  Only a local session (tests, a laptop) that leaves the setting unset gets
    a fresh folder of its own, recorded in the session so later calls agree.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(_SHARED_DIR_KEY, None) or sc.getCheckpointDir() or spark.conf.get(_LOCAL_KEY, None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_SHARED_DIR_KEY} to a folder on shared storage before running credlift jobs")
        value = tempfile.mkdtemp(prefix="credlift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    spark.conf.set(_LOCAL_KEY, value)
    return value.rstrip("/")


def source_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the shared folder that a job keeps for one source, the same in every run."""
    return f"{shared_dir(spark)}/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
