"""Topic records: the transaction topic itself, or an archive of its records in Parquet.

Both give rows in the topic record shape (key, value, topic, partition, offset, timestamp,
timestampType), so everything downstream is written once against that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])


def subscribe_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame over Kafka topics (comma-separated names) on the given servers.

    Without ``starting_offsets`` a new query starts at the latest offsets; a restarted query
    always continues from its checkpoint. Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
    )
    if starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    try:
        return reader.load()
    except Exception as exc:
        if "kafka" in str(exc).lower() and "data source" in str(exc).lower():
            raise RuntimeError(
                "Spark's Kafka connector is not on the classpath; add the spark-sql-kafka package "
                "matching this Spark version (for example with spark-submit --packages)"
            ) from exc
        raise


def stream_message_archive(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records archived as Parquet files, read as a stream in arrival (file) order."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Archived topic records as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
