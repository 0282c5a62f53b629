"""Session-level locations: the shared checkpoint folder and the default warehouse."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "kontora.warehouse.dir"

_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    It also becomes the SparkContext checkpoint directory, so that
    ``DataFrame.checkpoint`` writes reliable copies there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor can reach")
        # A single-machine session has no shared folder; its own scratch folder serves.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kontora-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), "kontora", *parts])


def default_warehouse(spark: SparkSession, source_location: str) -> str:
    """Warehouse folder for a source: ``kontora.warehouse.dir`` if set, else one
    folder per source location under the shared checkpoint folder, so that a
    rerun on the same source replaces the same tables."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    # Only local paths depend on the working directory.
    location = source_location.rstrip("/") if "://" in source_location else os.path.abspath(source_location)
    digest = hashlib.sha1(location.encode()).hexdigest()[:12]
    return work_path(spark, "warehouse", digest)


def stage(df: DataFrame) -> DataFrame:
    """Freeze a DataFrame: write it once to the shared checkpoint folder and read it back.

    Later steps then see exactly the same rows, and a lost partition is
    re-read from the copy instead of re-running (possibly nondeterministic)
    upstream stages. One write job, where ``checkpoint(eager=True)`` would
    compute the rows twice.
    """
    spark = df.sparkSession
    path = work_path(spark, "stage", uuid.uuid4().hex)
    copies = _copies.get()
    if copies is not None:
        copies.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def release_copies(spark: SparkSession) -> Iterator[None]:
    """Remove the copies that ``stage`` makes inside the block when it ends.

    For jobs that publish their result inside the block: a DataFrame that still
    reads such a copy can't be used afterwards.
    """
    copies: list[str] = []
    outer = _copies.set(copies)
    try:
        yield
    finally:
        _copies.reset(outer)
        for copy in copies:
            path = spark._jvm.org.apache.hadoop.fs.Path(copy)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
