"""Session construction and shared-storage locations."""

from __future__ import annotations

import atexit
import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "ticklake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    AQE stays on so shuffle partition counts adapt to the data; the session
    time zone is pinned to UTC so that instants and dates read the same on
    every executor; ANSI mode stays at Spark's default (on).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job work tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  A
    local session that names none uses a ``ticklake-work`` folder in its
    warehouse; a cluster session must name one, because executors on other
    machines cannot see the driver's folders.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {master} share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ticklake-work"
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store_for_session(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it read back.

    Later steps start from the stored files, so a lost executor costs only
    the tasks it ran.  The folder goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(p)
    return spark.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging data), through the cluster file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.exists(p) and files.getFileStatus(p).isDirectory())


_SHIPPED: set[str] = set()


def package_archive(folder: str) -> str:
    """Zip this package's Python files into ``folder`` and return the archive's path."""
    package = os.path.dirname(os.path.abspath(__file__))
    path = os.path.join(folder, "ticklake.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for at, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(at, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (grouped maps, Pandas UDFs).

    One archive is added to the session per application; Spark serves it to
    every executor and puts it on the workers' path.  It is made in a folder
    of its own on the driver, which goes when the driver's Python ends.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    folder = tempfile.TemporaryDirectory(prefix="ticklake-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    sc.addPyFile(package_archive(folder.name))
    _SHIPPED.add(sc.applicationId)
