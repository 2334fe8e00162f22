"""Where jobs keep checkpoints and the tables they write.

Streaming checkpoints and sink tables must live on storage every executor
and a restarted driver can reach, so they go under the cluster's shared
`spark.checkpoint.dir`.  Only a local-mode session without that setting
(a laptop or a test) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`; set to a new folder only in local mode when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage for this job")
        root = tempfile.mkdtemp(prefix="clickflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of `job` under the shared root."""
    return os.path.join(shared_root(spark), "clickflow", job, uuid.uuid4().hex)


def new_database(spark: SparkSession, job: str) -> str:
    """A fresh database for the tables that one run of `job` keeps, under the shared root."""
    name = f"{job}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_run_dir(spark, job)}'")
    return name
