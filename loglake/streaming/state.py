"""Choosing how many partitions a stateful stream keeps its state in.

A stateful query (aggregation, de-duplication) fixes its number of state partitions at its first
start, from ``spark.sql.shuffle.partitions``, and keeps it for the life of its checkpoint. A
count sized for batch shuffles is rarely right for state, so streams are started with an
explicit count: each state partition is one state store, served by one task per trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Enough for some hundred million keys; streams over more of them are started with more.
STATE_PARTITIONS = 16


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use ``values`` for queries started inside the block, then restore the session's own."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_with_state_partitions(
    spark: SparkSession, start: Callable[[], StreamingQuery], n: int = STATE_PARTITIONS
) -> StreamingQuery:
    """Start a stateful query with ``n`` state partitions, kept in RocksDB, whose state may exceed
    an executor's memory.

    The session is cloned when a query starts, so the settings hold for that query only. A query
    restarted from its checkpoint keeps the count it was first started with.
    """
    with settings(spark, {SHUFFLE_PARTITIONS: str(n), STATE_STORE: ROCKSDB}):
        return start()
