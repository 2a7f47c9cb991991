"""Session helpers: a tuned local session and the shared work folders.

Cluster jobs get their session from the platform; these helpers only read
its settings.  ``local_session`` is for tests, notebooks and benchmarks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_DIR_CONF = "spokewise.work.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "spokewise", driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A local session with AQE, skew-join splitting and a UTC clock."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, made active.

    Reads ``spark.checkpoint.dir`` (or the context's folder if one is already
    set).  Raises when neither is set: checkpoints must live on storage every
    executor can reach, so no machine-local default is invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for a job's intermediate tables.

    Lives under ``spokewise.work.dir`` if set, else under the shared
    checkpoint folder, so every executor can read and write it.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_dir(spark)
    return join_path(root, f"spokewise-{name}-{uuid.uuid4().hex[:12]}")


def join_path(root: str, *parts: str) -> str:
    """Join path parts, keeping URI schemes such as ``s3a://`` intact."""
    path = root.rstrip("/")
    for part in parts:
        path = f"{path}/{part.strip('/')}"
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local file APIs can open a path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) for every entry of a folder on any file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted((st.getPath().getName(), bool(st.isDirectory()))
                  for st in fs.listStatus(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path this library created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


__all__ = ["local_session", "checkpoint_dir", "work_dir", "join_path",
           "local_path", "is_local", "path_exists", "list_dir", "delete_path"]
