"""Session construction and the shared work folder.

Jobs that store tables write under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage that survives
the loss of an executor. The folder is read from the session; only local runs
and tests set their own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "paddock",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE, no UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Where none is configured, a session whose executors all run on this machine
    gets a fresh local folder; on a cluster that is an error, because every
    executor would write to its own disk.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set: configure a shared folder for stored tables")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that later work never repeats what led to it."""
    context = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def save_rows(df: DataFrame, label: str) -> DataFrame:
    """Like :func:`cut_lineage`, for large tables: Parquet takes a fraction of a checkpoint's space."""
    path = f"{new_run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared root."""
    return f"{shared_root(spark)}/paddock-runs/{label}-{uuid.uuid4().hex[:12]}"
