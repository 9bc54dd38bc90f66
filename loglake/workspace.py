"""Where jobs keep their staging data, checkpoints and default output folders.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``, never a
machine-local temporary folder, so any executor (and a restarted driver) can reach it. Each run
takes a new sub-folder, and a job only ever removes folders it created itself in the same run.

File-system checks use Hadoop's FileSystem through the session's JVM when there is one; on a
Spark Connect session they fall back to DataFrame reads, and staging folders are left in place.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


# Name prefix of the folders that hold a view's versions; the names sort by time of writing.
VERSION = "version-"


def _has_jvm(spark: SparkSession) -> bool:
    """Whether the session is a classic one with a JVM behind it (not Spark Connect)."""
    return hasattr(spark, "_jsparkSession")


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if _has_jvm(spark):
        sc = spark.sparkContext
        root = root or sc.getCheckpointDir()
        if root and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/loglake/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that holds it."""
    if _has_jvm(spark):
        jpath, fs = _fs(spark, path)
        return bool(fs.exists(jpath))
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def _versions(spark: SparkSession, path: str) -> list[str]:
    jpath, fs = _fs(spark, path)
    names = sorted(f.getPath().getName() for f in fs.listStatus(jpath))
    return [f"{path}/{n}" for n in names if n.startswith(VERSION)]


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions inside a view's folder, oldest first; none where the folder is missing."""
    if not _has_jvm(spark) or not path_exists(spark, path):
        return []
    return [v for v in _versions(spark, path) if path_exists(spark, f"{v}/_SUCCESS")]


def written_at(version: str) -> float:
    """When the write of a version's folder began, in seconds since 1970."""
    return int(version.rsplit(f"/{VERSION}", 1)[1].split("-")[0]) / 1e9


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version inside a view's folder; the folder itself when it holds none but
    exists, as for views that streams append to; None when nothing has been published."""
    if not _has_jvm(spark) or not path_exists(spark, path):
        return path if path_exists(spark, path) else None
    complete = complete_versions(spark, path)
    return complete[-1] if complete else None if _versions(spark, path) else path


def move_own_dir(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder this run created; on file systems that rename, all its files appear at once."""
    jpath, fs = _fs(spark, path)
    jtarget, _ = _fs(spark, target)
    fs.mkdirs(jtarget.getParent())
    if not fs.rename(jpath, jtarget):
        raise OSError(f"could not move {path} to {target}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created (never call it on a caller's path)."""
    if not _has_jvm(spark):
        log.info("staging folder %s left in place: no file-system access from this session", path)
        return
    jpath, fs = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
