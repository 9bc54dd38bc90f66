"""Periods in which a mobile operator completed no transaction, and the subscribers they affected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions import event_time, field_at
from loglake.operators.dedup import unique_transaction_texts
from loglake.operators.parse import TOKENS
from loglake.plans import sql_fragments as _sql
from loglake.plans.inputs import lines_of, messages_of
from loglake.spec import position_of

SUCCESS = "S1000"
LONGEST_SILENCE_MINUTES = 30


def _f(name: str):
    return field_at(TOKENS, position_of(name))


def _gaps_and_failures(transactions: DataFrame, longest_silence: int) -> tuple[DataFrame, DataFrame]:
    """Per operator, the gaps (begin, end; in microseconds) of over ``longest_silence`` minutes between one
    success and the next, and the failures inside them (t, msisdn, and how many they are, n).

    Time is cut into slots as long as the longest normal silence. No such gap fits inside a slot, so
    the first and last success of each slot are enough to find them all. Ordered windows over the
    slots that hold a transaction give each its successes before and after, however far away; a
    failure then finds its gap in its own slot's row, which spreads a busy operator over many tasks.
    """
    slot_us = longest_silence * 60 * 1_000_000
    rows = transactions.select(
        _f("operator_name").alias("operator_name"), F.unix_micros(event_time(_f("time_stamp"))).alias("t"),
        (_f("response_code") == F.lit(SUCCESS)).alias("ok"), _f("msisdn").alias("msisdn"),
    ).where("t IS NOT NULL").withColumn("slot", F.expr(f"(t - pmod(t, {slot_us}L)) div {slot_us}L"))
    success = F.when(F.col("ok"), F.col("t"))
    earlier = Window.partitionBy("operator_name").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("operator_name").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy("operator_name", "slot").agg(F.min(success).alias("first"), F.max(success).alias("last")) \
        .withColumn("before", F.last("last", ignorenulls=True).over(earlier)) \
        .withColumn("after", F.last("first", ignorenulls=True).over(later))
    long = F.col("end") - F.col("begin") > slot_us
    gaps = slots.select("operator_name", F.col("last").alias("begin"), F.col("after").alias("end")).where(long)
    failed = rows.where("NOT ok").groupBy("operator_name", "slot", "t", "msisdn").agg(F.count(F.lit(1)).alias("n"))
    inside = failed.join(slots, ["operator_name", "slot"]).where("first IS NULL OR t < first OR t > last").select(
        "operator_name", F.expr("CASE WHEN t > last THEN last ELSE before END").alias("begin"),
        F.expr("CASE WHEN t < first THEN first ELSE after END").alias("end"), "t", "msisdn", "n").where(long)
    return gaps, inside


def outage_windows(transactions: DataFrame, longest_silence: int = LONGEST_SILENCE_MINUTES) -> DataFrame:
    """Per operator, the gaps of over ``longest_silence`` minutes between one success and the next,
    with the number of failures inside them."""
    gaps, failures = _gaps_and_failures(transactions, longest_silence)
    # The gaps themselves count as zero failures, so those without any stay.
    return gaps.withColumn("n", F.lit(0).cast("long")).unionByName(failures.drop("t", "msisdn")) \
        .groupBy("operator_name", "begin", "end").agg(F.sum("n").alias("n_failed")).select(
            "operator_name", F.timestamp_micros("begin").alias("gap_start"), F.timestamp_micros("end").alias("gap_end"),
            F.expr("(end - begin) div 1000000").alias("gap_s"), "n_failed")


def affected_subscribers(transactions: DataFrame, longest_silence: int = LONGEST_SILENCE_MINUTES) -> DataFrame:
    """Per outage and subscriber with a failure in it: how many failed, and the first and last of them."""
    failures = _gaps_and_failures(transactions, longest_silence)[1].where("msisdn <> ''")
    return failures.groupBy("operator_name", "begin", "end", "msisdn").agg(
        F.sum("n").alias("n_failed"), F.min("t").alias("first"), F.max("t").alias("last")).select(
            "operator_name", F.timestamp_micros("begin").alias("gap_start"), F.timestamp_micros("end").alias("gap_end"),
            "msisdn", "n_failed", F.timestamp_micros("first").alias("first_failed_at"), F.timestamp_micros("last").alias("last_failed_at"))


def run_operator_outage_windows(spark: SparkSession, root: str) -> DataFrame:
    return outage_windows(unique_transaction_texts(lines_of(spark, root), messages_of(spark, root), "operator_name"))


def run_outage_affected_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return affected_subscribers(unique_transaction_texts(lines_of(spark, root), messages_of(spark, root), "operator_name"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SEEN_AND_GAPS = f"""
WITH seen AS (
  SELECT t[32] AS operator_name, t[24] AS msisdn, {_sql.event_time('t[2]')} AS seen_at, t[27] = 'S1000' AS ok
  FROM {_sql.UNIQUE_TRANSACTIONS}
), gaps AS (
  SELECT operator_name, seen_at AS gap_start,
         lead(seen_at) OVER (PARTITION BY operator_name ORDER BY seen_at) AS gap_end
  FROM (SELECT DISTINCT operator_name, seen_at FROM seen WHERE ok AND seen_at IS NOT NULL)
)"""

OPERATOR_OUTAGE_WINDOWS_SQL = f"""{_SEEN_AND_GAPS}
SELECT g.operator_name, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_s, count(f.seen_at) AS n_failed
FROM gaps g LEFT JOIN (SELECT * FROM seen WHERE NOT ok) f
  ON f.operator_name = g.operator_name AND f.seen_at > gap_start AND f.seen_at < gap_end
WHERE gap_end - gap_start > INTERVAL 30 MINUTE
GROUP BY 1, 2, 3
"""

OUTAGE_AFFECTED_SUBSCRIBERS_SQL = f"""{_SEEN_AND_GAPS}
SELECT g.operator_name, gap_start, gap_end, msisdn, count(*) AS n_failed, min(seen_at) AS first_failed_at,
       max(seen_at) AS last_failed_at
FROM gaps g JOIN seen f
  ON f.operator_name = g.operator_name AND f.seen_at > gap_start AND f.seen_at < gap_end AND NOT ok
WHERE gap_end - gap_start > INTERVAL 30 MINUTE AND msisdn <> ''
GROUP BY 1, 2, 3, 4
"""
