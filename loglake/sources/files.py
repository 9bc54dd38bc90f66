"""Landed log files: one row per text line, tagged with the file it came from.

Lines are split on ``\\n`` only, so a carriage return before the line break stays part of the
last field, exactly as the platform wrote it. Every line is kept, blank ones included. The rows
have the shape of the ``sdp_log_lines`` table: ``value``, ``file_path``, ``file_mtime``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_COLUMNS = ("value", "file_path", "file_mtime")
#: Spark's limit for the tasks that look up the files of a micro-batch: one for each file, up to 10,000.
LISTING_LIMIT = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: More than most clusters run at once; starting a task takes far longer than looking up a file.
LISTING_TASKS = 128


def _with_file_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
    )


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` (searched recursively) as a batch DataFrame."""
    df = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
    )
    return _with_file_columns(df)


def stream_landed_lines(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files dropped into a spool folder as a stream of lines.

    The file source records every file it has taken in its checkpoint, so a file is read once;
    lines appended to it later are not read again. Files are taken oldest first. ``maxFileAge``
    is lifted so a file that lands late with an old modification time is still taken.

    Unless the session has its own ``LISTING_LIMIT``, it is set to ``LISTING_TASKS`` and stays so,
    since the stream reads it from the session for each micro-batch.
    """
    if spark.conf.get(LISTING_LIMIT, None) is None:
        spark.conf.set(LISTING_LIMIT, str(LISTING_TASKS))
    reader = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _with_file_columns(reader.text(folder))


def read_log_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines already stored as a Parquet table of (value, file_path, file_mtime)."""
    return spark.read.parquet(path).select(*LINES_COLUMNS)
