"""Where jobs keep their snapshots and checkpoints.

Jobs never write in place: each result goes to a new folder.  On a cluster the
folder is the shared one named by ``spark.checkpoint.dir``; a job refuses to
invent one there.  Only a local-mode session without that setting gets a fresh
temporary folder, which is then recorded as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session has none."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach; jobs keep snapshots there"
            )
        path = tempfile.mkdtemp(prefix="oplabel-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one snapshot."""
    base = checkpoint_dir(spark)
    sep = "" if base.endswith("/") else "/"
    return f"{base}{sep}{name}-{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str | None = None, name: str = "snapshot") -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back, cutting the lineage.

    The target must not exist: a snapshot never replaces a table, least of all
    the one it was computed from.  It is compressed with zstd, which takes about half the space of Spark's default.
    """
    spark = df.sparkSession
    path = path or new_path(spark, name)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return spark.read.parquet(path)
