"""Session helpers: the shared folder for checkpoints and written tables.

On a cluster every executor must see the folder, so it is never a
machine-local temporary path chosen here: it is read from the session's
``spark.checkpoint.dir`` setting, which the cluster names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, using the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where jobs write their tables: ``out_dir`` if given, else a
    ``textloom`` folder inside the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return shared_dir(spark) + "/textloom"
