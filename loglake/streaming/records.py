"""Record-level stream jobs: payload quarantine, de-duplication by transaction, and a console
preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglake.functions import field_at, field_of, has_fields, is_transaction_id, payload_text, split_fields
from loglake.operators.parse import TOKENS, payload_problem, select_layout, speed_report_rows
from loglake.spec import MIN_REPORT_FIELDS, REPORT, position_of
from loglake.streaming.sinks import write_batch_partition


def quarantined_payloads(records: DataFrame) -> DataFrame:
    """Records that cannot give a report row, with the first reason that applies:
    null_payload, bad_utf8, short_line (under 50 fields), short_time_stamp."""
    parsed = records.withColumn("payload", payload_text("value")).withColumn(
        TOKENS, split_fields("payload")
    )
    return parsed.select(
        "topic", "partition", "offset", "timestamp", payload_problem().alias("reason"), "payload"
    ).where(F.col("reason").isNotNull())


def start_payload_quarantine(
    records: DataFrame, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the quarantined records of a topic stream to a Parquet folder, exactly once."""
    writer = (
        quarantined_payloads(records).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(quarantine_path)


def first_arrival_per_transaction(records: DataFrame) -> DataFrame:
    """One report row per transaction id over the whole stream: re-sent records are dropped.

    Seen ids stay in the query's state, partitioned by id over the shuffle partitions; with no
    watermark an id is remembered however late its copy arrives.
    """
    text = records.select(payload_text("value").alias("text"))
    usable = has_fields("text", MIN_REPORT_FIELDS) & is_transaction_id(field_of("text", position_of("id")))
    parsed = text.where(usable).select(split_fields("text").alias(TOKENS))
    ident = field_at(TOKENS, position_of("id"))
    rows = parsed
    return select_layout(rows, REPORT, keep=(ident.alias("id"),)).select(
        "id", *REPORT.names
    ).dropDuplicates(["id"])


def start_dedup_view(
    records: DataFrame, view_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the first report row of every transaction id to a Parquet view, exactly once."""
    writer = (
        first_arrival_per_transaction(records).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(view_path)


def start_console_sink(
    records: DataFrame, checkpoint: str, num_rows: int = 20, trigger: dict | None = None
) -> StreamingQuery:
    """Print the new speed-view rows of every micro-batch with Spark's console sink."""
    writer = (
        speed_report_rows(records).writeStream.format("console").outputMode("append")
        .option("numRows", str(num_rows)).option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_console_preview(
    records: DataFrame, checkpoint: str, num_rows: int = 20, trigger: dict | None = None,
    record_path: str | None = None,
) -> StreamingQuery:
    """Print up to ``num_rows`` new speed-view rows of every micro-batch to the console.

    With ``record_path`` the printed rows are also kept, per micro-batch, for later inspection.
    """
    rows = speed_report_rows(records)

    def show(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(num_rows)
        if record_path:
            write_batch_partition(head, batch_id, record_path)
            head = batch.sparkSession.read.parquet(record_path).where(F.col("batch_id") == batch_id)
        print(f"-------- micro-batch {batch_id} --------")
        head.show(num_rows, truncate=False)

    writer = rows.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
