"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.workspace import new_run_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table written to the folder all executors share and read back, so that later steps
    neither recompute it nor depend on the executors that made it."""
    spark = table.sparkSession
    folder = new_run_dir(spark, purpose)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def stored_small(table: DataFrame, purpose: str) -> DataFrame:
    """``stored`` for narrow rows from many tasks, gathered into few files of a good size."""
    return stored(table.hint("rebalance"), purpose)


def sent_whole_if_small(table: DataFrame, values: F.Column, most: int = 1_000_000) -> DataFrame:
    """The stored ``table``, marked to be broadcast if its rows hold ``most`` values or fewer, so that
    wide rows joined with it need no shuffle; a larger one is joined by shuffling."""
    return F.broadcast(table) if (table.agg(F.sum(values)).first()[0] or 0) <= most else table
