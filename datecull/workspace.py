"""Shared working folders for staged writes, stream checkpoints and copies.

Jobs that must cut lineage or stage data write under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster).
When that is unset, a local session uses its warehouse folder; on a cluster
that may be a disk of the driver alone, so the setting is required there.
Every call returns a new, unique sub-folder, so runs never collide and nothing
is ever cleared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data of this session."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.conf.get("spark.master", "local").partition("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under :func:`work_root` (not created yet)."""
    return f"{work_root(spark)}/datecull-{label}-{uuid.uuid4().hex[:12]}"


def new_run_id() -> str:
    """A new purge run id."""
    return f"run-{uuid.uuid4().hex[:16]}"
