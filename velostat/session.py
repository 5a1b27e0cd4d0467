"""Where jobs keep the tables they write.

Written tables and streaming checkpoints live under the shared folder that
the session names in ``spark.checkpoint.dir``, so every executor and a
restarted driver see them. Only a local-mode session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for a local session lacking it."""
    path = spark.conf.get(_CONF_KEY, None)
    if path:
        return path
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CONF_KEY} must name a folder shared by the cluster")
    # The setting is fixed once the context starts; the context's own
    # checkpoint folder is what later calls find.
    path = tempfile.mkdtemp(prefix="velostat-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/velostat/{job}/run-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def complete_versions(spark: SparkSession, table: str) -> list[str]:
    """Folders of a table's finished versions, oldest first; a stopped write leaves none."""
    names = sorted(n for n in list_dirs(spark, table) if n.startswith("version-"))
    return [f"{table}/{n}" for n in names if path_exists(spark, f"{table}/{n}/_SUCCESS")]


def next_version(spark: SparkSession, table: str) -> str:
    """A new version folder, later than all others of the table. Nothing is ever overwritten."""
    numbers = [int(n.removeprefix("version-")) for n in list_dirs(spark, table) if n.startswith("version-")]
    return f"{table}/version-{max(numbers, default=0) + 1:08d}"


def complete_parts(spark: SparkSession, folder: str) -> list[str]:
    """Folders of the finished parts of a table that grows by parts, oldest first, from the last whole one on.

    A part may hold several tables. That named rows is written last, so a
    stopped write leaves no part.
    """
    done = [n for n in list_dirs(spark, folder) if path_exists(spark, f"{folder}/{n}/rows/_SUCCESS")]
    done.sort(key=lambda n: n.rpartition("-")[2])
    whole = max((i for i, n in enumerate(done) if n.startswith("whole-")), default=0)
    return [f"{folder}/{n}" for n in done[whole:]]


def next_part(spark: SparkSession, folder: str, whole: bool = False) -> str:
    """A new part's folder. A whole part stands for all before it, any other adds to them."""
    number = max((int(n.rpartition("-")[2]) for n in list_dirs(spark, folder)), default=0) + 1
    return f"{folder}/{'whole' if whole else 'change'}-{number:08d}"
