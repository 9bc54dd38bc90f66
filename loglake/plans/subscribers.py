"""Reports on subscribers: how many come back week after week, how many an application reached in any
span of days, when a failing number last worked, and an export that names none."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions import calendar_day, day_prefix, event_time, field_at, has_fields
from loglake.operators.dedup import unique_transaction_texts
from loglake.operators.layers import layer_texts
from loglake.operators.order import with_running_max_before
from loglake.operators.parse import TEXT, TOKENS
from loglake.plans import sql_fragments as _sql
from loglake.plans.inputs import lines_of, messages_of
from loglake.sinks.files import publish_version
from loglake.spec import MIN_REPORT_FIELDS, position_of
from loglake.workspace import current_version, new_run_dir

# Fields of a transaction that the masked export holds as they are.
EXPORTED_FIELDS = ("time_stamp", "sp_id", "app_id", "channel_type", "travel_direction", "charge_amount",
                   "response_code", "operator_name")
HOUR_US = 3_600_000_000
#: Size of the sketches (base-2 logarithm): their standard error is 0.8%.
SKETCH_LG_K = 14


def _f(name: str):
    return field_at(TOKENS, position_of(name))


def weekly_retention(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Per week of first use (the cohort) and later week: the cohort's size and how many of it were
    active, weeks named by their Monday.

    One shuffle by subscriber gathers each one's distinct weeks, already reduced in every task, so
    repeats, re-sent records and a very busy subscriber add nothing to it.
    """
    stamp = _f("time_stamp")
    week = F.when(event_time(stamp).isNotNull(), F.trunc(F.to_date(day_prefix(stamp)), "week"))
    active = layer_texts(lines, messages).where(has_fields(TEXT, MIN_REPORT_FIELDS)).select(
        _f("msisdn").alias("subscriber"), week.alias("week")).where("subscriber <> '' AND week IS NOT NULL")
    weeks = active.groupBy("subscriber").agg(F.collect_set("week").alias("weeks"))
    counts = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")) \
        .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n_active"))
    # Everyone is active in their first week, so that week's count is the cohort's size.
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("n_active"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "week", size.alias("cohort_size"), "n_active",
                         (F.col("n_active") / size).alias("share"))


def masked_transactions(transactions: DataFrame, key: bytes) -> DataFrame:
    """De-duplicated transactions with a token in place of the subscriber number.

    The token is the number's HMAC-SHA256 under ``key``: equal for equal numbers, and useless to
    anyone without the key, even by trying all numbers. The key travels inside the function's code,
    not as a literal, so that it appears in no query plan or event log.
    """

    @F.pandas_udf("string")
    def token(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda n: hmac.new(key, n.encode(), hashlib.sha256).hexdigest() if n else None)

    return transactions.select("id", *[_f(name).alias(name) for name in EXPORTED_FIELDS],
                               token(_f("msisdn")).alias("subscriber"))


def last_success_before_failure(transactions: DataFrame) -> DataFrame:
    """Every failed transaction of a subscriber with the last success before it, or NULL: an as-of join
    as a running maximum, taken within each hour of a subscriber and carried over from hour to hour, so
    that a very busy number is spread over many tasks."""
    rows = transactions.select(
        "id", _f("msisdn").alias("msisdn"), F.unix_micros(event_time(_f("time_stamp"))).alias("t"),
        (_f("response_code") == F.lit("S1000")).alias("ok")).where("msisdn <> '' AND t IS NOT NULL")
    rows = rows.withColumn("success", F.when(F.col("ok"), F.struct("t", "id")))
    found = with_running_max_before(rows, ["msisdn"], "t", "success", "last", HOUR_US)
    return found.where("NOT ok").select(
        "id", "msisdn", F.timestamp_micros("t").alias("failed_at"), F.timestamp_micros("last.t").alias("last_success_at"),
        F.col("last.id").alias("last_success_id"))


def daily_reach(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """A sketch of the distinct subscribers of every application and day, a few KB at most, which can be
    merged with those of other days."""
    stamp = _f("time_stamp")
    used = layer_texts(lines, messages).where(has_fields(TEXT, MIN_REPORT_FIELDS)).select(
        calendar_day(day_prefix(stamp)).alias("day"), _f("app_id").alias("app_id"), _f("msisdn").alias("subscriber"))
    return used.where("day IS NOT NULL AND subscriber <> ''").groupBy("day", "app_id").agg(
        F.hll_sketch_agg("subscriber", SKETCH_LG_K).alias("sketch"))


def store_daily_reach(lines: DataFrame, messages: DataFrame, path: str) -> None:
    """Replace the stored daily sketches at ``path``."""
    publish_version(daily_reach(lines, messages), path)


def read_daily_reach(spark: SparkSession, path: str) -> DataFrame:
    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no daily sketches have been stored at {path}")
    return spark.read.schema("day DATE, app_id STRING, sketch BINARY").parquet(current)


def reach_between(daily: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Estimated distinct subscribers of each application from ``first_day`` to ``last_day``, from daily sketches."""
    return daily.where(F.col("day").between(first_day, last_day)).groupBy("app_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("subscribers"))


def rolling_reach(daily: DataFrame, days: int = 7) -> DataFrame:
    """The same for every span of ``days`` that ends on a day on which the application was used."""
    spans = daily.select("app_id", "sketch", "day", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("last_day"))
    return spans.groupBy("app_id", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("subscribers"), F.max("day").alias("newest")) \
        .where("newest = last_day").select("app_id", F.date_sub("last_day", days - 1).alias("first_day"), "last_day", "subscribers")


def run_last_success_before_failure(spark: SparkSession, root: str) -> DataFrame:
    return last_success_before_failure(unique_transaction_texts(lines_of(spark, root), messages_of(spark, root), "response_code"))


def run_subscriber_reach_by_span(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    stored = f"{new_run_dir(spark, 'reach')}/daily"
    store_daily_reach(lines_of(spark, root), messages_of(spark, root), stored)
    return rolling_reach(read_daily_reach(spark, stored), days)


def run_weekly_subscriber_retention(spark: SparkSession, root: str) -> DataFrame:
    return weekly_retention(lines_of(spark, root), messages_of(spark, root))


def run_masked_transaction_export(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """The export under the caller's ``key``; without one, under a new random key that is then
    forgotten, so its tokens cannot be matched with those of any other export."""
    transactions = unique_transaction_texts(lines_of(spark, root), messages_of(spark, root), "operator_name")
    return masked_transactions(transactions, key or secrets.token_bytes(32))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LAST_SUCCESS_BEFORE_FAILURE_SQL = f"""
WITH seen AS (
  SELECT id, t[24] AS msisdn, {_sql.event_time('t[2]')} AS seen_at, t[27] = 'S1000' AS ok
  FROM {_sql.UNIQUE_TRANSACTIONS} WHERE t[24] <> '' AND {_sql.event_time('t[2]')} IS NOT NULL
)
SELECT f.id, f.msisdn, f.seen_at AS failed_at, max(s.seen_at) AS last_success_at, arg_max(s.id, (s.seen_at, s.id)) AS last_success_id
FROM seen f LEFT JOIN (SELECT * FROM seen WHERE ok) s ON s.msisdn = f.msisdn AND s.seen_at < f.seen_at
WHERE NOT f.ok GROUP BY 1, 2, 3
"""

# Exact numbers, which the estimates are compared with.
SUBSCRIBER_REACH_SQL = f"""
WITH used AS (
  SELECT DISTINCT t[5] AS app_id, {_sql.calendar_day('substr(t[2], 1, 10)')} AS day, t[24] AS subscriber
  FROM {_sql.LAYER_TEXTS} WHERE len(t) >= 50 AND t[24] <> ''
)
SELECT e.app_id, e.day - 6 AS first_day, e.day AS last_day, count(DISTINCT subscriber) AS subscribers
FROM (SELECT DISTINCT app_id, day FROM used WHERE day IS NOT NULL) e
JOIN used u ON u.app_id = e.app_id AND u.day BETWEEN e.day - 6 AND e.day
GROUP BY 1, 2, 3
"""

WEEKLY_SUBSCRIBER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT t[24] AS subscriber, CAST(date_trunc('week', {_sql.event_time('t[2]')}) AS DATE) AS week
  FROM {_sql.LAYER_TEXTS}
  WHERE len(t) >= 50 AND t[24] <> '' AND {_sql.event_time('t[2]')} IS NOT NULL
), cohorts AS (
  SELECT subscriber, min(week) AS cohort_week FROM active GROUP BY 1
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT cohort_week, week, any_value(cohort_size) AS cohort_size, count(*) AS n_active,
       count(*) / any_value(cohort_size) AS share
FROM active JOIN cohorts USING (subscriber) JOIN sizes USING (cohort_week)
GROUP BY 1, 2
"""
