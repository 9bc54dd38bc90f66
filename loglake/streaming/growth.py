"""How the state of the stateful stream jobs grows, from a replay of archived topic records.

The jobs run side by side on one stream. Each day's records are moved into its folder at once, so that
each trigger takes one day, and every job's state is read from its progress before the next day comes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglake.sources.topic import MESSAGE_SCHEMA
from loglake.streaming import counts, records
from loglake.streaming.state import start_with_state_partitions
from loglake.workspace import move_own_dir, new_run_dir

#: The stateful jobs by name, with the output mode that each runs in.
STATEFUL: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "stream_count_by_arrival": (counts.arrival_counts, "append"),
    "stream_complete_counts": (counts.complete_counts, "complete"),
    "stream_daily_counts_update": (counts.daily_counts, "update"),
    "stream_hourly_sms_mt_windows": (counts.hourly_sms_mt_windows, "update"),
    "stream_operator_revenue_hourly": (counts.hourly_operator_revenue, "update"),
    "stream_dedup_by_transaction": (records.first_arrival_per_transaction, "append"),
}
COLUMNS = "job STRING, day DATE, n_records BIGINT, state_rows BIGINT, state_bytes BIGINT"


def state_size(query: StreamingQuery) -> tuple[int, int]:
    """Rows and bytes of the state a query holds after its last trigger: bytes in memory and, for a state
    store that keeps its rows in files, those of the files."""
    operators = query.lastProgress["stateOperators"]
    return (sum(op["numRowsTotal"] for op in operators),
            sum(op["memoryUsedBytes"] + op["customMetrics"].get("rocksdbSstFileSize", 0) for op in operators))


def state_growth(messages: DataFrame, state_partitions: int) -> DataFrame:
    """A row for each stateful job and UTC day of record time: the day's records, and the rows and bytes
    of state that the job holds once it has taken all days up to it."""
    spark, run = messages.sparkSession, new_run_dir(messages.sparkSession, "state-growth")
    day = F.date_from_unix_date((F.unix_seconds("timestamp") / 86400).cast("int"))
    by_day = messages.withColumn("day", day)
    by_day.write.partitionBy("day").parquet(f"{run}/days")
    days: list[tuple[dt.date, int]] = [tuple(r) for r in by_day.groupBy("day").count().orderBy("day").collect()]
    if not days:
        return spark.createDataFrame([], COLUMNS)
    first = spark.createDataFrame([], MESSAGE_SCHEMA)
    first.write.parquet(f"{run}/topic")
    archive = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{run}/topic")
    queries: dict[str, StreamingQuery] = {}
    out = []
    try:
        for name, (job, mode) in STATEFUL.items():
            writer = job(archive).writeStream.format("noop").outputMode(mode).option("checkpointLocation", f"{run}/{name}")
            queries[name] = start_with_state_partitions(spark, writer.start, state_partitions)
            queries[name].processAllAvailable()
        for date, n_records in days:
            move_own_dir(spark, f"{run}/days/day={date}", f"{run}/topic/{date}")
            for query in queries.values():
                query.processAllAvailable()
            out += [(name, date, n_records, *state_size(query)) for name, query in queries.items()]
    finally:
        for query in queries.values():
            query.stop()
    return spark.createDataFrame(out, COLUMNS)
