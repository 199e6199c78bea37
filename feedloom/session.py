"""Where jobs keep checkpoints and written folders.

Jobs write streaming checkpoints, archives and quarantine folders under the
shared folder that the cluster names in ``spark.checkpoint.dir``. The setting
is read from the session. Only a local session that lacks it gets a private
folder of its own, so that tests and single-machine runs work unconfigured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises on a cluster session without ``spark.checkpoint.dir``: a folder on
    one machine's disk would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder; jobs keep checkpoints and outputs there")
    root = tempfile.mkdtemp(prefix="feedloom-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The result keeps ``df``'s partitioning, so a DataFrame hash-partitioned
    before the checkpoint can feed several joins or aggregations on that key
    without another shuffle, and the work behind it runs once.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
