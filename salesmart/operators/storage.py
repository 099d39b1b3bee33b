"""Run directories and materialisation.

Intermediate and published tables are written below one shared root: the
session's ``spark.checkpoint.dir`` (the folder every executor can reach on a
cluster).  Each run takes a fresh, uniquely named directory, so a rerun never
overwrites what an earlier run published and an interrupted run leaves the
published tables untouched.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only when the session names none (a local session, as in tests) is a fresh
    local folder taken and set as the session's checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        # The setting is fixed once the context starts, so an unset session
        # gets its checkpoint directory through the context instead.
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
            root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A new, unique directory path below the shared root (created lazily by writers)."""
    root = shared_root(spark)
    return f"{root}/salesmart/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back.

    Cuts the lineage: later actions read the written files instead of
    recomputing the plan, and a lost executor costs a re-read, not a rerun.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
