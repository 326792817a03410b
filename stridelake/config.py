"""Session settings the jobs depend on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it from the session if needed.

    The folder named by ``spark.checkpoint.dir`` must be shared storage on a
    cluster. When neither the context nor the configuration names one, a
    scratch folder is taken only for a ``local`` master, where the driver is the
    only executor; on a cluster that is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so that checkpointed stages survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="stridelake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def default_parallelism(spark: SparkSession) -> int:
    """Number of partitions used for explicit range repartitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location in the shared checkpoint folder for a job's own output."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/stridelake-{name}-{uuid.uuid4().hex}"
