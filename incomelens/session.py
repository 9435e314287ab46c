"""Session helpers: the shared checkpoint folder and scratch locations.

Jobs never pick a machine-local folder on a cluster. The checkpoint folder
comes from the session (``spark.checkpoint.dir`` or the SparkContext's
checkpoint dir); only a local-mode session without one gets a fresh
temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one up in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running these jobs"
        )
    local = tempfile.mkdtemp(prefix="incomelens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the shared checkpoint folder for one job run."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`scratch_path` named and this run has written and finished with."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
