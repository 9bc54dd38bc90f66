"""The stored views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake.spec import REPORT, Layout
from loglake.workspace import current_version


def read_view(spark: SparkSession, path: str, layout: Layout = REPORT) -> DataFrame:
    """A snapshot of a Parquet view: its newest complete version, or all that a stream appended.

    A view written by a streaming file sink is read through its commit log, so files of an
    unfinished micro-batch are never seen. The schema is given, so an empty view still loads.
    """
    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no view has been published at {path}")
    return spark.read.schema(layout.schema()).parquet(current).select(*layout.names)
