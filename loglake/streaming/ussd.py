"""USSD requests on the topic and the replies in their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions import field_of, has_fields, payload_text
from loglake.spec import MIN_REPORT_FIELDS, position_of

LONGEST_WAIT = "24 hours"
REQUEST = ("topic", "partition", "offset", "session_id", "app_id", "requested_at")
EXCHANGE_COLUMNS = ("topic STRING, partition INT, offset BIGINT, session_id STRING, app_id STRING, "
                    "requested_at TIMESTAMP, replied_at TIMESTAMP")


def ussd_exchanges(records: DataFrame, longest_wait: str = LONGEST_WAIT, watermark: str | None = None) -> DataFrame:
    """A row for each request as it comes, with no reply, and one for each reply within ``longest_wait``
    of it, whichever of the two arrives first.

    Requests and replies wait for each other in the join's state. With a ``watermark`` they leave it once
    no partner can come any more, and records behind it are not matched; without one nothing is late.
    """
    source = records if watermark is None else records.withWatermark("timestamp", watermark)
    texts = source.select("topic", "partition", "offset", "timestamp", payload_text("value").alias("text")) \
        .where(has_fields("text", MIN_REPORT_FIELDS))

    def field(name: str) -> F.Column:
        return field_of("text", position_of(name))

    ussd = texts.where((field("channel_type") == "ussd") & (field("session_id_ussd") != ""))
    requests = ussd.where(field("travel_direction") == "mo").select(
        "topic", "partition", "offset", field("session_id_ussd").alias("session_id"), field("app_id").alias("app_id"),
        F.col("timestamp").alias("requested_at"))
    replies = ussd.where(field("travel_direction") == "mt").select(
        field("session_id_ussd").alias("reply_session"), F.col("timestamp").alias("replied_at"))
    matched = requests.join(replies, F.expr(
        f"session_id = reply_session AND replied_at >= requested_at AND replied_at <= requested_at + INTERVAL {longest_wait}"))
    return requests.withColumn("replied_at", F.lit(None).cast("timestamp")).unionByName(matched.drop("reply_session"))


def first_replies(exchanges: DataFrame) -> DataFrame:
    """Every request with its first reply, or NULL."""
    return exchanges.groupBy(*REQUEST).agg(F.min("replied_at").alias("replied_at"))
