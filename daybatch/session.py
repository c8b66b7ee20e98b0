"""Session-level helpers: the shared scratch folder and Hadoop file-system access.

Spark's JVM gateway gives the driver the cluster's Hadoop ``FileSystem`` for
any lake URI (local, HDFS, object stores). Only metadata passes through it:
listings and completion markers, never the content of data files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; scratch output needs a shared folder")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/daybatch-{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class FileStatus:
    path: str
    name: str
    size: int
    mtime_ms: int
    is_dir: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # The local file system hides its own checksum files from listings; use
    # the raw one so a listing shows every object, as an object store does.
    if jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem").isInstance(fs):
        fs = fs.getRawFileSystem()
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, replacing one that is there."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def set_mtime(spark: SparkSession, path: str, mtime_ms: int) -> None:
    fs, hpath = _fs(spark, path)
    fs.setTimes(hpath, int(mtime_ms), -1)


def glob(spark: SparkSession, pattern: str) -> list[FileStatus]:
    """Statuses matching a Hadoop glob; empty when nothing matches."""
    fs, hpath = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    return [
        FileStatus(
            path=str(s.getPath().toString()),
            name=str(s.getPath().getName()),
            size=int(s.getLen()),
            mtime_ms=int(s.getModificationTime()),
            is_dir=bool(s.isDirectory()),
        )
        for s in found
    ]
