"""Daily close of the providers' revenue, with later lines booked as corrections.

A day stays open for a while after it ends. Transactions that land by then are booked on their own day;
those that land later are booked on the day they land. No landing can therefore change a day that has
closed, and its stored rows are carried over as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions import day_prefix, event_time, field_of, first_fields, has_fields, is_transaction_id, sum_money
from loglake.plans import sql_fragments as _sql
from loglake.plans.inputs import lines_of
from loglake.sinks.files import publish_version
from loglake.spec import MIN_REPORT_FIELDS, position_of
from loglake.workspace import current_version, new_run_dir

OPEN_DAYS = 1
COLUMNS = ["booked_day", "event_day", "sp_id", "n", "revenue"]
DAY_US = 86_400_000_000


def _f(name: str, text: str = "value"):
    return field_of(text, position_of(name))


def _landing_day():
    return F.date_from_unix_date(F.floor(F.unix_micros("file_mtime") / F.lit(DAY_US)).cast("int"))


def booked_revenue(lines: DataFrame, open_days: int = OPEN_DAYS) -> DataFrame:
    """Transactions and revenue per booked day, event day and provider. Each transaction counts once, by
    its first landed line with a real time; of a line, only the fields up to the revenue are shuffled."""
    taken = lines.where(has_fields("value", MIN_REPORT_FIELDS) & is_transaction_id(_f("id")) & event_time(_f("time_stamp")).isNotNull())
    first = taken.groupBy(_f("id").alias("id")).agg(F.min(F.struct(
        "file_mtime", "file_path", first_fields("value", position_of("sp_revenue")).alias("text"))).alias("first"))
    rows = first.select("first.*").select(
        day_prefix(_f("time_stamp", "text")).cast("date").alias("event_day"), _landing_day().alias("landing_day"),
        _f("sp_id", "text").alias("sp_id"), _f("sp_revenue", "text").alias("sp_revenue"))
    late = F.datediff("landing_day", "event_day") > open_days
    return rows.groupBy(F.when(late, F.col("landing_day")).otherwise(F.col("event_day")).alias("booked_day"), "event_day", "sp_id") \
        .agg(F.count(F.lit(1)).alias("n"), sum_money("sp_revenue").alias("revenue"))


def close_days(lines: DataFrame, path: str, today: dt.date, open_days: int = OPEN_DAYS) -> None:
    """Bring the book at ``path`` up to the start of ``today``, given all lines that have landed before.
    Days that an earlier run closed keep their rows; all later ones are booked anew."""
    spark = lines.sparkSession
    booked = booked_revenue(lines, open_days).withColumn("closed", F.datediff(F.lit(today), "booked_day") > open_days)
    current = current_version(spark, path)
    if current:
        closed = spark.read.schema(booked.schema).parquet(current).where("closed")
        last = closed.agg(F.max("booked_day")).first()[0]
        if last:
            booked = closed.unionByName(booked.where(F.col("booked_day") > F.lit(last)))
    publish_version(booked, path)


def read_book(spark: SparkSession, path: str) -> DataFrame:
    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no day has been booked at {path}")
    return spark.read.parquet(current).select(*COLUMNS)


def run_daily_close_with_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The book after two runs: one half way through the landing days, and one at their end."""
    lines, book = lines_of(spark, root), f"{new_run_dir(spark, 'close')}/book"
    first, last = lines.select(_landing_day().alias("d")).agg(F.min("d"), F.max("d")).first()
    if first is None:
        return booked_revenue(lines).select(*COLUMNS)
    for today in (first + (last - first) / 2, last + dt.timedelta(days=1)):
        close_days(lines.where(_landing_day() < F.lit(today)), book, today)
    return read_book(spark, book)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_CLOSE_SQL = f"""
WITH taken AS (
  SELECT t, file_mtime, CAST({_sql.event_time('t[2]')} AS DATE) AS event_day, CAST(file_mtime AS DATE) AS landing_day,
         row_number() OVER (PARTITION BY t[1] ORDER BY file_mtime, file_path, value) AS rn
  FROM (SELECT *, string_split(value, '|') AS t FROM sdp_log_lines)
  WHERE len(t) >= 50 AND regexp_full_match(t[1], '[0-9]{{15}}') AND {_sql.event_time('t[2]')} IS NOT NULL
)
SELECT CASE WHEN landing_day - event_day < 2 THEN event_day ELSE landing_day END AS booked_day, event_day,
       t[3] AS sp_id, count(*) AS n, {_sql.sum_money('t[35]')} AS revenue
FROM taken WHERE rn = 1 GROUP BY 1, 2, 3
"""
