"""Streaming jobs run end to end over the lake's archived topic records.

Each entry point streams the whole ``sdp_messages`` archive through the job with an
``availableNow`` trigger (every record available at start, then stop), so the job's checkpoint,
state and sink behave as in production, and returns what the job's sink holds afterwards.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loglake.plans import sql_fragments as _sql
from loglake.plans.inputs import PUBLISHED_REPORT, messages_of, table_of
from loglake.plans.serving import table_name_for_run, build_views, publish_report
from loglake.sources.tables import table_stream_path
from loglake.sources.topic import stream_message_archive
from loglake.sources.views import read_view
from loglake.spec import REPORT
from loglake.streaming import counts, records
from loglake.streaming.cases import CHANGES, current_cases, failure_cases
from loglake.streaming.growth import state_growth
from loglake.streaming.serving_loop import RefreshGate, start_report_refresh_loop
from loglake.streaming.sessions import subscriber_sessions
from loglake.streaming.sinks import read_last_batch, read_latest_values, start_changelog
from loglake.streaming.speed import start_speed_view
from loglake.streaming.state import start_with_state_partitions
from loglake.streaming.ussd import EXCHANGE_COLUMNS, first_replies, ussd_exchanges
from loglake.workspace import new_run_dir

TO_END = {"availableNow": True}
CASE_KEYS = ("msisdn", "opened")


def archived_records(spark: SparkSession, root: str) -> DataFrame:
    """The archived topic records of the lake as a stream, oldest file first."""
    return stream_message_archive(spark, table_stream_path(root, "sdp_messages"))


def run_speed_view_from_topic(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "speed")
    start_speed_view(archived_records(spark, root), f"{run}/view", f"{run}/checkpoint", TO_END) \
        .awaitTermination()
    return read_view(spark, f"{run}/view")


def run_stream_count_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Closed groups appended by the arrival counts once the whole archive arrived."""
    run = new_run_dir(spark, "arrival-counts")
    writer = (
        counts.arrival_counts(archived_records(spark, root)).writeStream
        .format("parquet").outputMode("append")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
    )
    start_with_state_partitions(spark, lambda: writer.start(f"{run}/counts")).awaitTermination()
    return spark.read.schema("time_stamp STRING, app_id STRING, count BIGINT").parquet(f"{run}/counts")


def run_stream_complete_counts(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "complete-counts")
    start_with_state_partitions(spark, lambda: start_changelog(
        counts.complete_counts(archived_records(spark, root)), f"{run}/counts",
        f"{run}/checkpoint", "complete", TO_END,
    )).awaitTermination()
    return read_last_batch(spark, f"{run}/counts", "time_stamp STRING, app_id STRING, count BIGINT")


def run_stream_daily_counts_update(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "daily-counts")
    start_with_state_partitions(spark, lambda: start_changelog(
        counts.daily_counts(archived_records(spark, root)), f"{run}/changes",
        f"{run}/checkpoint", "update", TO_END, ["time_stamp", "app_id"],
    )).awaitTermination()
    return read_latest_values(spark, f"{run}/changes", ["time_stamp", "app_id"],
                              "time_stamp STRING, app_id STRING, count BIGINT")


def run_stream_hourly_sms_mt_windows(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "hourly-windows")
    start_with_state_partitions(spark, lambda: start_changelog(
        counts.hourly_sms_mt_windows(archived_records(spark, root)), f"{run}/changes",
        f"{run}/checkpoint", "update", TO_END, ["window_start", "app_id"],
    )).awaitTermination()
    latest = read_latest_values(spark, f"{run}/changes", ["window_start", "app_id"],
                                "window_start TIMESTAMP, window_end TIMESTAMP, app_id STRING, count BIGINT")
    return latest.select("window_start", "window_end", "app_id", "count")


def run_stream_operator_revenue_hourly(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "operator-revenue")
    start_with_state_partitions(spark, lambda: start_changelog(
        counts.hourly_operator_revenue(archived_records(spark, root)), f"{run}/changes",
        f"{run}/checkpoint", "update", TO_END, ["window_start", "operator_name"],
    )).awaitTermination()
    return read_latest_values(spark, f"{run}/changes", ["window_start", "operator_name"],
                              "window_start TIMESTAMP, operator_name STRING, n BIGINT, revenue DECIMAL(38,2)")


def run_stream_counts_by_chosen_query(
    spark: SparkSession, root: str, condition: str = "channel_type = 'ussd' AND response_code <> 'S1000'",
    keys: Sequence[str] = ("time_stamp", "operator_name"),
) -> DataFrame:
    """Running counts for the caller's condition and grouping fields; by default failed USSD
    transactions per day and mobile operator."""
    run = new_run_dir(spark, "chosen-counts")
    start_with_state_partitions(spark, lambda: start_changelog(
        counts.chosen_counts(archived_records(spark, root), condition, keys), f"{run}/changes",
        f"{run}/checkpoint", "update", TO_END, keys,
    )).awaitTermination()
    columns = ", ".join([*(f"`{key}` STRING" for key in keys), "count BIGINT"])
    return read_latest_values(spark, f"{run}/changes", keys, columns)


def run_stream_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Operators and hours with a high share of failures, judged on all records of each window."""
    run = new_run_dir(spark, "failure-alerts")
    start_with_state_partitions(spark, lambda: start_changelog(
        counts.operator_windows(archived_records(spark, root)), f"{run}/changes",
        f"{run}/checkpoint", "update", TO_END, ["window_start", "operator_name"],
    )).awaitTermination()
    windows = read_latest_values(
        spark, f"{run}/changes", ["window_start", "operator_name"],
        "window_start TIMESTAMP, window_end TIMESTAMP, operator_name STRING, n BIGINT, n_failed BIGINT")
    return counts.failure_alerts(windows).select(
        "window_start", "window_end", "operator_name", "n", "n_failed", "failed_share")


def run_stream_subscriber_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every subscriber's sessions once the whole archive arrived."""
    run = new_run_dir(spark, "sessions")
    start_with_state_partitions(spark, lambda: start_changelog(
        subscriber_sessions(archived_records(spark, root)), f"{run}/sessions", f"{run}/checkpoint", "complete", TO_END,
    )).awaitTermination()
    return read_last_batch(spark, f"{run}/sessions", "msisdn STRING, session_start TIMESTAMP, session_end TIMESTAMP, n BIGINT, n_apps BIGINT")


def run_stream_ussd_replies(spark: SparkSession, root: str) -> DataFrame:
    """Every USSD request of the archive with the first reply in its session."""
    run = new_run_dir(spark, "ussd-replies")
    writer = ussd_exchanges(archived_records(spark, root)).writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True)
    start_with_state_partitions(spark, lambda: writer.start(f"{run}/exchanges")).awaitTermination()
    return first_replies(spark.read.schema(EXCHANGE_COLUMNS).parquet(f"{run}/exchanges"))


def run_stream_repeated_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every subscriber's cases of successive failures once the whole archive arrived."""
    run = new_run_dir(spark, "failure-cases")
    start_with_state_partitions(spark, lambda: start_changelog(
        failure_cases(archived_records(spark, root)), f"{run}/changes", f"{run}/checkpoint", "update", TO_END, CASE_KEYS,
    )).awaitTermination()
    return current_cases(read_latest_values(spark, f"{run}/changes", CASE_KEYS, CHANGES)).drop("status")


def run_stream_dedup_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "dedup")
    start_with_state_partitions(spark, lambda: records.start_dedup_view(
        archived_records(spark, root), f"{run}/view", f"{run}/checkpoint", TO_END
    )).awaitTermination()
    schema = "id STRING, " + REPORT.ddl()
    return spark.read.schema(schema).parquet(f"{run}/view")


def run_stream_state_growth_report(spark: SparkSession, root: str, state_partitions: int = 4) -> DataFrame:
    """Rows and bytes of state of every stateful job after each day of the archived topic."""
    return state_growth(messages_of(spark, root), state_partitions)


def run_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "payload-quarantine")
    records.start_payload_quarantine(
        archived_records(spark, root), f"{run}/quarantine", f"{run}/checkpoint", TO_END
    ).awaitTermination()
    schema = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, reason STRING, "
              "payload STRING")
    return spark.read.schema(schema).parquet(f"{run}/quarantine")


def run_stream_console_preview(spark: SparkSession, root: str) -> DataFrame:
    """The rows the console preview printed, per micro-batch."""
    run = new_run_dir(spark, "console")
    records.start_console_preview(
        archived_records(spark, root), f"{run}/checkpoint", trigger=TO_END,
        record_path=f"{run}/shown",
    ).awaitTermination()
    return spark.read.parquet(f"{run}/shown").select(*REPORT.names)


def run_serving_report_refresh_loop(
    spark: SparkSession, root: str, period: str = "10 seconds"
) -> DataFrame:
    """Both layers run to completion, the refresh loop publishes, and the table is returned after
    the first successful refresh, however long that takes, once no other one is running."""
    run = new_run_dir(spark, "serving-loop")
    batch_view, speed_view = build_views(spark, root, run)
    table = table_name_for_run(run, "report")
    publish_report(spark, table_of(spark, root, PUBLISHED_REPORT), table, f"{run}/report")
    outcomes: list = []
    gate = RefreshGate()
    q = start_report_refresh_loop(
        spark, batch_view, speed_view, table, f"{run}/loop_checkpoint", period=period,
        outcomes=outcomes, gate=gate,
    )
    try:
        while not any(ok for _, ok in outcomes):
            if not q.isActive:
                raise RuntimeError(f"the refresh loop ended: {outcomes}, {q.exception()}")
            time.sleep(0.5)
    finally:
        gate.close()
        q.stop()
    return spark.table(table)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SPEED_VIEW_SQL = f"SELECT * FROM {_sql.SPEED_REPORT_ROWS}"

_SMS_MT_RECORDS = f"""(
  SELECT "timestamp", substr(t[2], 1, 10) AS time_stamp, t[5] AS app_id
  FROM (SELECT "timestamp", string_split({_sql.PAYLOAD_TEXT}, '|') AS t FROM sdp_messages)
  WHERE t[10] = 'sms' AND t[16] = 'mt'
)"""

# Append mode behind a one-second watermark, all records in one trigger: only groups at least
# one second older than the newest SMS MT record are closed and emitted.
ARRIVAL_COUNTS_SQL = f"""
SELECT time_stamp, app_id, count(*) AS count FROM {_SMS_MT_RECORDS}
WHERE "timestamp" <= (SELECT max("timestamp") FROM {_SMS_MT_RECORDS}) - INTERVAL 1 SECOND
GROUP BY "timestamp", time_stamp, app_id
"""

COMPLETE_COUNTS_SQL = f"""
SELECT time_stamp, app_id, count(*) AS count FROM {_SMS_MT_RECORDS}
GROUP BY "timestamp", time_stamp, app_id
"""

DAILY_COUNTS_SQL = f"""
SELECT time_stamp, app_id, count(*) AS count FROM {_SMS_MT_RECORDS} GROUP BY 1, 2
"""

HOURLY_SMS_MT_WINDOWS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end, app_id, count(*) AS count
FROM {_SMS_MT_RECORDS} GROUP BY 1, 2, 3
"""

OPERATOR_REVENUE_HOURLY_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, t[32] AS operator_name, count(*) AS n,
       {_sql.sum_money('t[35]')} AS revenue
FROM (SELECT "timestamp", string_split({_sql.PAYLOAD_TEXT}, '|') AS t FROM sdp_messages)
WHERE len(t) >= 50
GROUP BY 1, 2
"""

REPEATED_FAILURES_SQL = f"""
WITH r AS (
  SELECT t[24] AS msisdn, "timestamp" AS ts, t[1] AS id, t[27] = 'S1000' AS ok
  FROM (SELECT "timestamp", string_split({_sql.PAYLOAD_TEXT}, '|') AS t FROM sdp_messages) WHERE len(t) >= 50 AND t[24] <> ''
), failed AS (
  SELECT *, lag(ts) OVER (PARTITION BY msisdn ORDER BY ts) AS before FROM (SELECT DISTINCT msisdn, ts FROM r WHERE NOT ok)
), marked AS (
  SELECT *, before IS NULL OR ts - before > INTERVAL 24 HOUR OR EXISTS (
    SELECT 1 FROM r s WHERE s.ok AND s.msisdn = f.msisdn AND s.ts >= before AND s.ts < f.ts) AS opens FROM failed f
), numbered AS (
  SELECT msisdn, ts, number, id FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msisdn ORDER BY ts ROWS UNBOUNDED PRECEDING) AS number FROM marked)
  JOIN (SELECT msisdn, ts, id FROM r WHERE NOT ok) USING (msisdn, ts)
), firsts AS (
  SELECT msisdn, number, id, min(ts) AS ts FROM numbered GROUP BY ALL
), cases AS (
  SELECT msisdn, number, min(ts) AS opened_at, max(ts) AS last_failed_at, count(DISTINCT id) AS n_failed FROM numbered GROUP BY 1, 2
)
SELECT msisdn, opened_at, last_failed_at, n_failed,
       (SELECT list_sort(list(f.ts))[3] FROM firsts f WHERE f.msisdn = c.msisdn AND f.number = c.number) AS alerted_at,
       (SELECT min(s.ts) FROM r s WHERE s.ok AND s.msisdn = c.msisdn AND s.ts >= last_failed_at
                                        AND s.ts <= last_failed_at + INTERVAL 24 HOUR) AS solved_at
FROM cases c
"""

USSD_REPLIES_SQL = f"""
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp" AS ts, t[47] AS session_id, t[5] AS app_id, t[16] AS way
  FROM (SELECT *, string_split({_sql.PAYLOAD_TEXT}, '|') AS t FROM sdp_messages)
  WHERE len(t) >= 50 AND t[47] <> '' AND t[10] = 'ussd'
)
SELECT q.topic, q."partition", q."offset", q.session_id, q.app_id, q.ts AS requested_at, min(a.ts) AS replied_at
FROM (SELECT * FROM r WHERE way = 'mo') q LEFT JOIN (SELECT * FROM r WHERE way = 'mt') a
  ON a.session_id = q.session_id AND a.ts >= q.ts AND a.ts <= q.ts + INTERVAL 24 HOUR
GROUP BY 1, 2, 3, 4, 5, 6
"""

SUBSCRIBER_SESSIONS_SQL = f"""
WITH r AS (
  SELECT t[24] AS msisdn, "timestamp" AS ts, t[1] AS id, t[5] AS app_id
  FROM (SELECT "timestamp", string_split({_sql.PAYLOAD_TEXT}, '|') AS t FROM sdp_messages)
  WHERE len(t) >= 50 AND t[24] <> ''
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM r WINDOW w AS (PARTITION BY msisdn ORDER BY ts)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY msisdn ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT msisdn, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT id) AS n, count(DISTINCT app_id) AS n_apps
FROM numbered GROUP BY msisdn, session
"""

CHOSEN_COUNTS_SQL = f"""
SELECT substr(t[2], 1, 10) AS time_stamp, t[32] AS operator_name, count(*) AS count
FROM (SELECT string_split({_sql.PAYLOAD_TEXT}, '|') AS t FROM sdp_messages)
WHERE t[10] = 'ussd' AND t[27] <> 'S1000'
GROUP BY 1, 2
"""

FAILURE_ALERTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, operator_name, count(*) AS n,
       count(*) FILTER (code <> 'S1000') AS n_failed, count(*) FILTER (code <> 'S1000') / count(*) AS failed_share
FROM (
  SELECT time_bucket(INTERVAL 15 MINUTE, "timestamp") - INTERVAL 15 MINUTE * unnest([0, 1, 2, 3]) AS window_start,
         t[32] AS operator_name, t[27] AS code
  FROM (SELECT "timestamp", string_split({_sql.PAYLOAD_TEXT}, '|') AS t FROM sdp_messages)
  WHERE len(t) >= 50
)
GROUP BY 1, 2, 3 HAVING count(*) >= 5 AND 5 * count(*) FILTER (code <> 'S1000') >= count(*)
"""

PAYLOAD_QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", reason, payload FROM (
  SELECT topic, "partition", "offset", "timestamp", {_sql.PAYLOAD_TEXT} AS payload,
    CASE WHEN value IS NULL THEN 'null_payload'
         WHEN try(decode(value)) IS NULL THEN 'bad_utf8'
         WHEN len(string_split({_sql.PAYLOAD_TEXT}, '|')) < 50 THEN 'short_line'
         WHEN length(string_split({_sql.PAYLOAD_TEXT}, '|')[2]) < 10 THEN 'short_time_stamp'
    END AS reason
  FROM sdp_messages
) WHERE reason IS NOT NULL
"""
