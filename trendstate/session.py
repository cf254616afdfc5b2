"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time, adaptive execution for
# partition coalescing, skew splitting and size-checked broadcast joins.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_CONF`` to a running session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Holds one setting for the frames that run inside; afterwards the session is as before."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def builder(master: str | None = None, app_name: str = "trendstate") -> SparkSession.Builder:
    """A session builder with ``SESSION_CONF`` and the web UI off."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    # Lineage cuts are deleted once nothing refers to them.
    b = b.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if master:
        b = b.master(master)
    for key, value in SESSION_CONF.items():
        b = b.config(key, value)
    return b


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, stream checkpoints and lineage cuts under it, so it
    must be on storage every executor can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # A single-process session has no other machine to share with, so a
        # fresh local folder serves; it is recorded in the session for reuse.
        path = tempfile.mkdtemp(prefix="trendstate-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def materialize(df):
    """Writes ``df`` once to the shared checkpoint folder and returns a frame reading it.

    Used where one costly intermediate (a parsed and deduplicated batch) feeds
    two branches of a plan: it is computed once, and a lost executor costs a
    re-read of the checkpoint instead of a re-parse of the payloads.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run below ``shared_dir``."""
    return f"{shared_dir(spark)}/trendstate/{label}-{uuid.uuid4().hex[:12]}"
