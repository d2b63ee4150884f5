"""Where a job keeps its intermediate and output tables.

Everything the loader materialises goes under the folder the cluster names in
``spark.checkpoint.dir``, a location every executor can reach. Only a local
session with no such setting gets a fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# How tables are written. Customer tokens are hexadecimal digits, which Spark's default
# compression leaves at full length and this one about halves.
STORED = {"compression": "zstd"}


def checkpoint_root(spark: SparkSession) -> str:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by the cluster"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
