"""Spark session settings and the shared working folder of the jobs.

Jobs that persist intermediate tables, models or stream checkpoints write
below ``spark.checkpoint.dir``, the shared folder a cluster names for this
purpose. Where it is unset, a local session (a laptop or a test run) registers
a temporary folder instead, and a session on a cluster fails.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM never compiles a method with more bytes of code than this.
_COMPILED_BYTES = 8000


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tripspark", driver_memory: str = "8g",
                  checkpoint: str | None = None) -> SparkSession:
    """A session for local runs and tests, with the settings the jobs assume."""
    builder = SparkSession.builder
    if checkpoint:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Run queries over many columns in methods that the JVM compiles.

    By default Spark may put all columns into one method that is too long for that, and is
    then interpreted for every row. The session's own setting is put back afterwards.
    """
    before = spark.conf.get(_METHOD_LIMIT_KEY)
    spark.conf.set(_METHOD_LIMIT_KEY, str(min(int(before), _COMPILED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(_METHOD_LIMIT_KEY, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    value = sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
    local = os.path.join(tempfile.gettempdir(), f"tripspark-{os.getuid()}")
    os.makedirs(local, exist_ok=True)
    sc.setCheckpointDir(local)
    return local


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), "tripspark", *parts])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared checkpoint folder, for one run."""
    return workspace(spark, *parts, uuid.uuid4().hex[:12])
