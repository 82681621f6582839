"""Where jobs keep the data they materialise (checkpoints, stream state, sinks).

A cluster names one shared folder in ``spark.checkpoint.dir``; every
materialised intermediate and every streaming checkpoint goes below it, so a
lost executor never takes the only copy with it.  Only a local-mode session
without that setting gets a fresh folder of its own (one machine, so a local
folder is shared by every task).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder (``spark.checkpoint.dir``), stable across applications.

    Spark checkpoints RDDs into a per-application subfolder of it; paths built
    here (stream checkpoints, saved models, outputs) use the configured folder
    itself, so a new session finds what an earlier one wrote.  Only a
    local-mode session without the setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # Set programmatically: the application subfolder sits below the chosen folder.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tablewise-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder for one run's output."""
    base = shared_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that is the same on every run (for restartable streams)."""
    base = shared_dir(spark)
    return "/".join([base, *[p.strip("/") for p in parts]])


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def materialised(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and return a frame reading it back.

    Later uses repeat no work and all see the same rows, also after an executor
    is lost.  Spark knows the written size in bytes, so it decides by itself
    whether a join with the table broadcasts it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The path and its file system, on any Hadoop-compatible store."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
