"""Publishing a stream of lines to the transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_topic_records(lines: DataFrame) -> DataFrame:
    """One record per line: the line text as value, its source file as a ``file_path`` header.

    Keys are left unset, so the producer spreads records over the partitions.
    """
    header = F.struct(F.lit("file_path").alias("key"), F.col("file_path").cast("binary").alias("value"))
    return lines.select(F.col("value"), F.array(header).alias("headers"))


def publish_stream_to_topic(
    lines: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start shipping a stream of (value, file_path) lines to a Kafka topic.

    The checkpoint records which files are done, so a restart does not resend them. Needs the
    Spark Kafka connector on the classpath.
    """
    writer = (
        as_topic_records(lines).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    try:
        return writer.start()
    except Exception as exc:
        if "kafka" in str(exc).lower() and "data source" in str(exc).lower():
            raise RuntimeError(
                "Spark's Kafka connector is not on the classpath; add the spark-sql-kafka package "
                "matching this Spark version (for example with spark-submit --packages)"
            ) from exc
        raise
