"""Session defaults and the shared output folder.

Jobs that write (landed files, tables, checkpoints) put their output under a folder taken from the
session: ``spark.checkpoint.dir`` names the shared, cluster-visible folder. Without it they use the session's
table warehouse.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 200, app_name: str = "quarry") -> SparkSession:
    """A session with the settings every job here assumes: UTC, adaptive execution, skew-join splitting."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Session-level settings the jobs rely on; safe to call on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def output_root(spark: SparkSession) -> str:
    """The shared folder named by the session, where jobs land files, tables and checkpoints.

    ``spark.checkpoint.dir`` first; a session without one uses a folder inside its table warehouse
    (``spark.sql.warehouse.dir``), which a cluster also places on shared storage.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(OUTPUT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(f"{OUTPUT_CONF} is not set: give the session a shared folder for job output")
        root = warehouse.rstrip("/") + "/quarry-output"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared output folder."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be handed to Python file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
