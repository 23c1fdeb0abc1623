"""Session helpers: the shared checkpoint folder and scratch locations in it.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``; it must be on storage every executor can
reach. The library never invents one: :func:`local_session` sets it only for
local runs where it is unset.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The configured shared checkpoint folder; raises if none is configured."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # setCheckpointDir adds a per-application sub-folder; use its parent.
        root = sc.getCheckpointDir().rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/orderscope/{name}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder of an application's own table ``name`` made from the tables in ``source``.

    It stays the same while the application runs, so running a job again replaces its
    table, but tables of other applications are never touched.
    """
    made_from = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/orderscope/{spark.sparkContext.applicationId}/{made_from}/{name}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for tests and single-machine runs.

    Adaptive execution stays on, the web UI stays off, time is UTC and, when
    the caller has not set one, checkpoints go to a new temporary folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("orderscope")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("ORDERSCOPE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderscope-checkpoints-"))
    checkpoint_root(spark)
    return spark


@contextmanager
def session_settings(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Set session options, written with ``__`` for each dot, and put the earlier values back."""
    names = {key.replace("__", "."): value for key, value in settings.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
