"""Parquet views published as versions.

Spark's overwrite first empties the target and then writes, so a job that fails half way would
leave a view empty, and a reader could meet it half replaced. Each new state of a view is therefore
written to a folder of its own inside the view's. It counts once its write has succeeded, which
Spark marks with a ``_SUCCESS`` file; until then readers stay with the version before.

A version that has been replaced stays for a time, so that readers that began with it can finish.
A job removes only versions that it wrote itself; ``expired_versions`` names those of all jobs, for
the storage's own retention.
"""

from __future__ import annotations

import time
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loglake.workspace import VERSION, complete_versions, remove_own_dir, written_at

#: Seconds that a replaced version stays for readers that began with it.
KEEP_SECONDS = 600.0
# Versions that this process has published, by view.
_published: dict[str, list[str]] = defaultdict(list)


def _replaced(versions: Sequence[str], keep_seconds: float) -> list[str]:
    """Those of the versions, oldest first, whose successor is older than ``keep_seconds``."""
    return [old for old, new in zip(versions, versions[1:]) if time.time() - written_at(new) > keep_seconds]


def expired_versions(spark: SparkSession, path: str, keep_seconds: float = KEEP_SECONDS) -> list[str]:
    """Folders of the view's versions that were replaced over ``keep_seconds`` ago, whichever job wrote them."""
    return _replaced(complete_versions(spark, path), keep_seconds)


def publish_version(df: DataFrame, path: str, keep_seconds: float = KEEP_SECONDS,
                    partition_by: Sequence[str] = (), note: str = "") -> str:
    """Make ``df`` the current version of the view at ``path`` and return the version's folder, whose name
    ends in ``note``. This job's versions that were replaced over ``keep_seconds`` ago are removed."""
    spark = df.sparkSession
    folder = f"{path}/{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{note}"
    try:
        df.write.partitionBy(*partition_by).parquet(folder)
    except Exception:
        remove_own_dir(spark, folder)
        raise
    own = _published[path]
    own.append(folder)
    for old in _replaced(own, keep_seconds):
        remove_own_dir(spark, old)
        own.remove(old)
    return folder


def publish_from_staging(
    spark: SparkSession,
    staged: str,
    targets: list[tuple[str, str | None, list[str]]],
) -> None:
    """Publish parts of a finished staging folder as new versions of views, in order, then drop it.

    ``targets`` lists (view path, SQL filter on the staged rows or None, columns to keep).
    """
    rows = spark.read.parquet(staged)
    for path, where, columns in targets:
        part = rows.where(where) if where else rows
        publish_version(part.select(*columns), path)
    remove_own_dir(spark, staged)
