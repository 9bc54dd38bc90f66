"""One row per transaction id across both layers.

Landed lines are re-sent, topic records are re-published and the two layers overlap, so any
per-transaction measure must first reduce the occurrences of an id to one. The chosen occurrence
is the first one: landed lines before topic records; among lines the least (file_mtime,
file_path, value); among records the least (timestamp, partition, offset).

The reduction is a single aggregation by id: each occurrence carries an ordering struct and its
text, and ``min`` of the struct picks the first. Ids are unique per transaction, so no group is
hot; repeats are a handful per id. A report that names the last field it reads shuffles texts only up
to that field, which leaves out the long advertisement texts in most cases: texts cut there still sort
as whole ones do, except where they are equal in all that the report reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions import field_at, field_of, first_fields, has_fields, is_transaction_id, payload_text, split_fields
from loglake.operators.parse import TEXT, TOKENS
from loglake.spec import MIN_REPORT_FIELDS, position_of


def transaction_occurrences(lines: DataFrame, messages: DataFrame, last_field: str | None = None) -> DataFrame:
    """Every line and record that names a transaction: 50+ fields and a 15-digit field 1.

    Columns: id, from_files (bool), first (struct that sorts occurrences first-to-last and
    carries the text). A line's text is its own tie-breaker, so it travels once, inside the
    ordering fields; a record's text rides after them. Texts end after ``last_field`` if it is given.
    """
    upto = position_of(last_field) if last_field else MIN_REPORT_FIELDS

    def kept(text: Column) -> Column:
        return first_fields(text, upto) if upto < MIN_REPORT_FIELDS else text

    line_rows = lines.select(
        F.col("value").alias(TEXT),
        F.lit(True).alias("from_files"),
        F.struct(
            F.lit(0).alias("layer"),
            F.col("file_mtime").alias("time"),
            F.col("file_path").alias("path"),
            kept(F.col("value")).alias("line"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("bigint").alias("offset"),
            F.lit(None).cast("string").alias("payload"),
        ).alias("first"),
    )
    message_rows = messages.select(
        payload_text("value").alias(TEXT),
        F.lit(False).alias("from_files"),
        F.struct(
            F.lit(1).alias("layer"),
            F.col("timestamp").alias("time"),
            F.lit(None).cast("string").alias("path"),
            F.lit(None).cast("string").alias("line"),
            F.col("partition").alias("partition"),
            F.col("offset").alias("offset"),
            kept(payload_text("value")).alias("payload"),
        ).alias("first"),
    )
    occ = line_rows.unionByName(message_rows)
    id_field = field_of(TEXT, position_of("id"))
    return occ.where(
        has_fields(TEXT, MIN_REPORT_FIELDS) & is_transaction_id(id_field)
    ).select(id_field.alias("id"), "from_files", "first")


def first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Reduce occurrences to one row per id: the chosen text plus how often and where it occurs.

    Columns: id, text, tokens, n_seen, in_files, in_topic.
    """
    chosen = occurrences.groupBy("id").agg(
        F.min("first").alias("first"),
        F.count(F.lit(1)).alias("n_seen"),
        F.max(F.col("from_files")).alias("in_files"),
        F.max(~F.col("from_files")).alias("in_topic"),
    )
    text = F.coalesce(F.col("first.line"), F.col("first.payload"))
    return chosen.select(
        "id",
        text.alias(TEXT),
        split_fields(text).alias(TOKENS),
        "n_seen",
        "in_files",
        "in_topic",
    )


def store_unique_transactions(lines: DataFrame, messages: DataFrame, path: str) -> None:
    """Write the de-duplicated transactions (id, text, n_seen, in_files, in_topic) as Parquet."""
    unique_transaction_texts(lines, messages).drop(TOKENS).write.mode("overwrite").parquet(path)


def read_unique_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Stored de-duplicated transactions, with their tokens split again on read."""
    return spark.read.parquet(path).withColumn(TOKENS, split_fields(TEXT))


def unique_transaction_texts(lines: DataFrame, messages: DataFrame, last_field: str | None = None) -> DataFrame:
    """One row per transaction id with its chosen text and tokens, up to ``last_field`` if it is given
    (see module docstring)."""
    return first_occurrences(transaction_occurrences(lines, messages, last_field))


def unique_transactions(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """The deduplicated transaction table with its main fields."""
    u = unique_transaction_texts(lines, messages)

    def fld(name: str):
        return field_at(TOKENS, position_of(name))

    return u.select(
        "id",
        F.substring(fld("time_stamp"), 1, 10).alias("time_stamp"),
        fld("sp_id").alias("sp_id"),
        fld("app_id").alias("app_id"),
        fld("channel_type").alias("channel_type"),
        fld("travel_direction").alias("travel_direction"),
        fld("operator_name").alias("operator_name"),
        fld("sp_revenue").alias("sp_revenue"),
        fld("total_amount_sp").alias("total_amount_sp"),
        F.col("n_seen").cast("bigint").alias("n_seen"),
        "in_files",
        "in_topic",
    )
