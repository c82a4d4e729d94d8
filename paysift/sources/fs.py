"""Small file-system helpers over the Hadoop FileSystem of the session.

Paths may live on any file system Spark can write (HDFS, object stores,
local). Only metadata and tiny marker files pass through the Spark driver.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Give ``path`` the name ``target``, which must not exist yet."""
    p, fs = _path(spark, path)
    if not fs.rename(p, _path(spark, target)[0]):
        raise OSError(f"could not rename {path} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove an intermediate file or folder that the caller itself wrote in this run."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file (a manifest or a marker); refuses to overwrite."""
    p, fs = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file written by :func:`write_small_text`, or None."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    On a cluster this is a shared, reliable location (``spark.checkpoint.dir``)
    that every executor can reach, and it must be set. Only a local-mode
    session without one gets a fresh temporary folder, since there the driver
    and the executors share one machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint directory: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a shared folder before running jobs that stage data"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paysift-checkpoints-"))
        d = sc.getCheckpointDir()
    return str(d).rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under :func:`work_dir` for one run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
