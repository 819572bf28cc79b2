"""Session helpers: a tuned local session for development and a shared scratch area for jobs.

Jobs that write intermediate or output folders on their own (the query functions in
:mod:`crowdsift.queries`, the streaming runners) place them under the folder named by the
session setting ``spark.checkpoint.dir``. On a cluster that setting must name a shared file
system (HDFS, object store) so that every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app_name: str = "crowdsift") -> SparkSession:
    """Build or reuse a local session configured the way the jobs expect.

    Only for development and tests: a cluster session is created by the deployment, and the
    jobs read whatever it configures.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, choosing a private one only when unset.

    A cluster names this folder in its configuration (``spark.checkpoint.dir``) on a file system
    every executor and a restarted driver can reach. Only a local session (``local[...]``
    master) without one gets a fresh temporary folder, so tests never share state; a cluster
    session without one is an error rather than a silent machine-local folder.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a shared folder (HDFS, object store) for this cluster"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crowdsift-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder, for one run of one job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage of iterative jobs: later steps re-read the files instead of computing ``df`` again,
    also after an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
