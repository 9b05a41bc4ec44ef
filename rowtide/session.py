"""Spark session settings and shared working folders.

Every job in this package is a plain DataFrame function; this module only
holds the few session-level choices they rely on (UTC time, adaptive
execution) and the helper that places intermediate tables and streaming
checkpoints in the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs assume: event times are UTC, and adaptive
# execution re-plans joins and partition counts from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rowtide", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a fresh private folder, so that tests and
    single-machine runs work; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = (sc.getConf().get("spark.checkpoint.dir", None)
                      or spark.conf.get("spark.checkpoint.dir", None))
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir() or configured
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="rowtide-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the table read back.

    Later steps then read the written rows: nothing is computed twice, the
    plan's lineage ends here, and a lost executor costs no earlier work.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
