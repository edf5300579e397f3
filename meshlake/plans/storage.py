"""Where jobs keep intermediate and staged data.

Intermediate results live under the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster must be a shared, fault-tolerant file system so that lost executors never lose
a staged table. Only a local session without the setting gets a private temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set to a fresh temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meshlake-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running meshlake jobs")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint directory for one run's staged table."""
    return f"{checkpoint_root(spark).rstrip('/')}/meshlake/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint so iterative plans stay short and recoverable."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

