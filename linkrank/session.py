"""Session helpers: the shared checkpoint folder and scratch paths.

Iterative jobs cut their lineage with reliable checkpoints, which Spark writes
to the folder named by ``spark.checkpoint.dir``.  On a cluster that folder must
be shared storage that outlives any executor, so it is read from the session
and never invented.  Only a local-mode session without the setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif re.fullmatch(r"local(\[.*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) so checkpoints survive executor loss"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/linkrank-{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; any other storage error is raised."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def require_new_path(spark: SparkSession, path: str | None) -> None:
    """Fail before any work if the path a job is to write to is taken."""
    if path is not None and path_exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return the stored copy.

    Reliable checkpoints are written to shared storage, so a lost executor does
    not force recomputation from the start of an iterative job, and the plan of
    the next step starts from a scan instead of growing with the step count.
    """
    checkpoint_root(df.sparkSession)
    # Writing a checkpoint runs the plan's last stage again unless its output
    # is held; hold it only while the checkpoint is written.
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = held.checkpoint(eager=True)
    held.unpersist()
    return stored
