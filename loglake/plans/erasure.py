"""Erasing subscribers who ask for it from the landed log lines.

A subscriber's number can stand anywhere in a line: in its own field, inside an address, or in another
field where a quoted delimiter has shifted the rest. Every run of digits that equals an erased number is
therefore replaced, and the pseudonym in the field after a number is emptied. Lines, their order of fields
and their amounts stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions import field_of, has_fields, split_fields
from loglake.plans.inputs import lines_of
from loglake.sinks.files import publish_version
from loglake.spec import MIN_REPORT_FIELDS, position_of
from loglake.workspace import current_version, new_run_dir

ERASED = "erased"


def without_subscribers(lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """``lines`` after the erasure of every number in the only column of ``numbers``, however many there are.

    Only digit runs as long as some erased number are looked up, under a hash of their line, and only
    numbers that were found go back to the lines. Should two lines share a hash, each is also searched for
    the other's numbers, which it does not hold or must lose as well. Null numbers, repeated ones and
    those with other characters than digits change nothing; null lines stay.
    """
    number = numbers.toDF("_number").where(F.col("_number").rlike(r"\A[0-9]+\z")).distinct()
    lengths = [row[0] for row in number.select(F.length("_number")).distinct().collect()]
    runs = F.filter(F.regexp_extract_all("value", F.lit("[0-9]+"), F.lit(0)), lambda run: F.length(run).isin(lengths))
    keyed = lines.withColumn("_line", F.xxhash64("value"))
    found = keyed.select("_line", F.explode(F.array_distinct(runs)).alias("_number")).join(number, "_number") \
        .groupBy("_line").agg(F.collect_set("_number").alias("_gone"))
    whole_run = F.concat(F.lit("(?<![0-9])(?:"), F.array_join("_gone", "|"), F.lit(")(?![0-9])"))
    fields = split_fields("value")

    def after_erasure(field, i):
        pseudonym = F.array_contains("_gone", F.get(fields, i - 1))
        return F.when(pseudonym, F.lit("")).otherwise(F.regexp_replace(field, F.col("_pattern"), F.lit(ERASED)))

    value = F.when(F.col("_gone").isNull(), F.col("value")).otherwise(F.array_join(F.transform(fields, after_erasure), "|"))
    return keyed.join(found, "_line", "left").withColumn("_pattern", whole_run).withColumn("value", value).select(*lines.columns)


def erase_subscribers(lines: DataFrame, numbers: DataFrame, path: str) -> None:
    """Replace the stored lines at ``path`` by ``lines`` without the numbers, once all are written. ``lines``
    may be read from ``path`` itself. The version before, which still holds the numbers, stays for readers that
    began with it until it expires (see ``sinks.files.expired_versions``)."""
    publish_version(without_subscribers(lines, numbers), path)


def numbers_ending_in(lines: DataFrame, digit: int) -> DataFrame:
    """The ten-digit subscriber numbers of complete lines that end in ``digit``."""
    number = field_of("value", position_of("msisdn"))
    return lines.where(has_fields("value", MIN_REPORT_FIELDS) & number.rlike(rf"\A[0-9]{{9}}{digit}\z")) \
        .select(number.alias("msisdn")).distinct()


def run_subscriber_erasure(spark: SparkSession, root: str) -> DataFrame:
    """The stored lines after the erasure of all subscribers whose numbers end in 7."""
    lines, stored = lines_of(spark, root), f"{new_run_dir(spark, 'erasure')}/lines"
    erase_subscribers(lines, numbers_ending_in(lines, 7), stored)
    return spark.read.parquet(current_version(spark, stored)).select("file_path", "value")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SUBSCRIBER_ERASURE_SQL = r"""
WITH lines AS (
  SELECT file_path, string_split(value, '|') AS t FROM sdp_log_lines
), gone AS (
  SELECT coalesce(list(DISTINCT t[24]), []) AS g FROM lines WHERE len(t) >= 50 AND regexp_full_match(t[24], '[0-9]{9}7')
)
SELECT file_path, array_to_string(list_transform(range(1, len(t) + 1), lambda i:
         CASE WHEN i > 1 AND list_contains(g, t[i - 1]) THEN ''
              ELSE array_to_string(list_transform(regexp_extract_all(t[i], '[0-9]+|[^0-9]+'), lambda x:
                CASE WHEN list_contains(g, x) THEN 'erased' ELSE x END), '') END), '|') AS value
FROM lines, gone
"""
