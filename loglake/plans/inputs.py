"""Loading the lake's tables from a root folder that holds one Parquet entry per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake.sources import read_log_lines_table, read_messages, table_path

LINES = "sdp_log_lines"
MESSAGES = "sdp_messages"
FIELD_SPECS = "log_field_specs"
PUBLISHED_REPORT = "published_report"
PUBLISHED_SUMMARY = "published_summary"


def lines_of(spark: SparkSession, root: str) -> DataFrame:
    """Landed log lines: value, file_path, file_mtime."""
    return read_log_lines_table(spark, table_path(root, LINES))


def messages_of(spark: SparkSession, root: str) -> DataFrame:
    """Topic records in the Kafka record shape."""
    return read_messages(spark, table_path(root, MESSAGES))


def table_of(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any other table of the lake by name."""
    return spark.read.parquet(table_path(root, name))
