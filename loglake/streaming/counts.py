"""Streaming SMS MT counts and hourly windows over the topic.

The parse and filter are the same expressions as in batch; only the aggregation's output mode
and sink differ:

* ``arrival_counts`` (append): counts per record time, day and application behind a one-second
  watermark; a group is emitted once the watermark passes it, later rows for it are dropped.
* ``complete_counts`` (complete): the same groups, the whole table at every trigger.
* ``daily_counts`` (update): running counts per day and application, changed groups each trigger.
* ``chosen_counts`` (update): running counts for any condition and grouping fields.
* ``operator_windows`` (update): failures per operator in overlapping windows, for alerts.
* ``hourly_sms_mt_windows`` / ``hourly_operator_revenue`` (update): one-hour record-time windows.

Aggregation state is partitioned by the group keys across the shuffle partitions; for large
state use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions import day_prefix, field_at, has_fields, money, payload_text, split_fields
from loglake.operators.counts import count_by_keys, filter_predicate, is_sms_mt
from loglake.operators.parse import TOKENS, parse_records
from loglake.spec import MIN_REPORT_FIELDS, position_of

# The watermark delay of the speed layer's arrival counts.
ARRIVAL_WATERMARK = "1 second"
HOUR = "1 hour"
# How often a window of the failure alerts starts, and what makes an alert.
ALERT_STEP = "15 minutes"
ALERT_RECORDS, ALERT_SHARE = 5, 0.2


def _texts(records: DataFrame) -> DataFrame:
    return records.select("timestamp", payload_text("value").alias("text"))


def _parsed(texts: DataFrame) -> DataFrame:
    return texts.select("timestamp", split_fields("text").alias(TOKENS))


def _f(name: str):
    return field_at(TOKENS, position_of(name))


def sms_mt_records(records: DataFrame) -> DataFrame:
    """(timestamp, time_stamp, app_id) of the SMS MT records of a topic stream."""
    return _parsed(_texts(records).where(is_sms_mt("text"))).select(
        "timestamp",
        day_prefix(_f("time_stamp")).alias("time_stamp"),
        _f("app_id").alias("app_id"),
    )


def arrival_counts(records: DataFrame, delay: str = ARRIVAL_WATERMARK) -> DataFrame:
    """Counts per (record time, day, app) in append mode behind a watermark; record time is
    dropped from the output, so one day and app can have several rows."""
    rows = sms_mt_records(records.withWatermark("timestamp", delay))
    return (
        rows.groupBy("timestamp", "time_stamp", "app_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .drop("timestamp")
    )


def complete_counts(records: DataFrame) -> DataFrame:
    """The same groups without a watermark: nothing is late, no group is ever closed."""
    return (
        sms_mt_records(records)
        .groupBy("timestamp", "time_stamp", "app_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .drop("timestamp")
    )


def daily_counts(records: DataFrame) -> DataFrame:
    """Running SMS MT counts per (time_stamp, app_id); no record is dropped as late."""
    return sms_mt_records(records).groupBy("time_stamp", "app_id").agg(
        F.count(F.lit(1)).alias("count")
    )


def chosen_counts(records: DataFrame, condition: str, keys: Sequence[str]) -> DataFrame:
    """Running counts of the records that meet a SQL ``condition`` on the named log fields, per
    combination of ``keys``. ``time_stamp`` is the event's day; no record is dropped as late."""
    rows = parse_records(records).withColumn("time_stamp", day_prefix("time_stamp"))
    return count_by_keys(filter_predicate(rows, condition), keys)


def operator_windows(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Records and failed ones per mobile operator in one-hour windows of record time that start
    every quarter of an hour. Records with fewer than 50 fields are left out."""
    src = records if watermark is None else records.withWatermark("timestamp", watermark)
    rows = _parsed(_texts(src).where(has_fields("text", MIN_REPORT_FIELDS))).select(
        "timestamp", _f("operator_name").alias("operator_name"), (_f("response_code") != F.lit("S1000")).alias("failed"))
    win = F.window("timestamp", HOUR, ALERT_STEP)
    return rows.groupBy(win.alias("w"), "operator_name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("n_failed"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "operator_name", "n", "n_failed")


def failure_alerts(windows: DataFrame, least: int = ALERT_RECORDS, share: float = ALERT_SHARE) -> DataFrame:
    """The windows of ``operator_windows`` with at least ``least`` records and that share failed."""
    return windows.withColumn("failed_share", F.col("n_failed") / F.col("n")) \
        .where((F.col("n") >= least) & (F.col("failed_share") >= share))


def hourly_sms_mt_windows(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """SMS MT counts per application in one-hour windows of record time.

    Without ``watermark`` no record is ever dropped and window state is kept; a watermark (wider
    than any lateness in the data) lets Spark drop finished windows from state.
    """
    rows = sms_mt_records(records if watermark is None else records.withWatermark("timestamp", watermark))
    win = F.window("timestamp", HOUR)
    return rows.groupBy(win.alias("w"), "app_id").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "app_id", "count"
    )


def hourly_operator_revenue(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Records and provider revenue per mobile operator in one-hour windows of record time.

    Records with fewer than 50 fields are left out; revenue that is not a money amount is not
    summed.
    """
    src = records if watermark is None else records.withWatermark("timestamp", watermark)
    rows = _parsed(_texts(src).where(has_fields("text", MIN_REPORT_FIELDS))).select(
        "timestamp", _f("operator_name").alias("operator_name"),
        money(_f("sp_revenue")).alias("revenue"),
    )
    win = F.window("timestamp", HOUR)
    return rows.groupBy(win.alias("w"), "operator_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("revenue"),
    ).select(F.col("w.start").alias("window_start"), "operator_name", "n", "revenue")
