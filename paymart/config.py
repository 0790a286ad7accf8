"""Where jobs keep their tables, checkpoints and scratch data.

Everything lives on the shared folder the cluster names in ``spark.checkpoint.dir``; when a
session on one machine has none, its warehouse folder ``spark.sql.warehouse.dir`` is used.  Each run
takes a fresh sub-folder, so runs never share or clean up each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/paymart-runs/{job}-{uuid.uuid4().hex[:12]}"
