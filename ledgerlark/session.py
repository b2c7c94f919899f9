"""Session helpers shared by every job.

All order times are UTC. Jobs pin the session time zone to UTC so that
timestamps parse, truncate and print the same on every executor.

Jobs that store intermediate or published tables write under the shared
folder the cluster names in ``spark.checkpoint.dir``. When a session has no
such folder (a laptop or a unit test), one is made under the system temp
folder and registered on the Spark context, so that later jobs in the same
session find it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and Spark runs in local mode, a local folder is
    created and registered; on a cluster the setting is required.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="ledgerlark-")
        spark.sparkContext.setCheckpointDir(folder)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    base = shared_folder(spark)
    path = f"{base}/ledgerlark/{label}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local or remote)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder within one file system."""
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(source)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.rename(src, jvm.org.apache.hadoop.fs.Path(target)))
