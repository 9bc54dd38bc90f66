"""Shipping spooled log files to the transaction topic.

Files dropped into a spool folder are read once each (the file source's checkpoint lists the
files taken), and every line becomes one topic record tagged with its source file. The record
shape is the same whether it goes to Kafka or to a Parquet record folder, which stands in for the
topic where no broker is reachable (replays, tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglake.sinks.topic import as_topic_records, publish_stream_to_topic


def start_spool_to_topic(
    lines: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish every spooled line to a Kafka topic, exactly once across restarts."""
    return publish_stream_to_topic(lines, bootstrap_servers, topic, checkpoint, trigger)


def start_spool_to_record_folder(
    lines: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the same records (value, headers) to a Parquet folder through a file sink."""
    writer = (
        as_topic_records(lines).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(folder)


def read_record_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped records as (value, file_path), the source file taken from the record header."""
    records = spark.read.parquet(folder)
    source = F.filter("headers", lambda h: h["key"] == F.lit("file_path"))
    return records.select(
        F.col("value").cast("string").alias("value"),
        F.get(source, 0)["value"].cast("string").alias("file_path"),
    )
