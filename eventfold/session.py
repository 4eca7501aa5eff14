"""Session helpers: where jobs keep the tables they write.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``, so that written stages survive executor loss and
every executor can read them back.  The setting is read from the session;
nothing here picks a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job tables.

    ``spark.checkpoint.dir`` of the session, else the context's checkpoint
    folder.  Without either there is no folder that all executors are known to
    share, and jobs stop with an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under :func:`checkpoint_root`."""
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(job_dir(spark, "checkpoints"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables under the checkpoint root."""
    clean = [p.strip("/").replace("/", "_") for p in parts if p]
    return "/".join([checkpoint_root(spark), "eventfold", *clean])
