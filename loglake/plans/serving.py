"""The serving layer: publishing the report and the daily summary as catalog tables.

The report is the multiset union of the batch and the speed view (six strings per row, no key,
nothing deduplicated). The daily summary counts mobile-terminated SMS per day and application.
Every publish is idempotent: running it twice on the same input leaves the same table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.operators.counts import count_by_keys, filter_predicate, sum_counts
from loglake.operators.layers import merge_views
from loglake.operators.parse import batch_report_rows, select_layout, speed_report_rows, with_tokens
from loglake.plans import sql_fragments as _sql
from loglake.plans.batch import build_batch_view_quarantine
from loglake.plans.inputs import PUBLISHED_REPORT, PUBLISHED_SUMMARY, lines_of, messages_of, table_of
from loglake.plans.traffic import sms_mt_daily_counts
from loglake.sinks.files import publish_version
from loglake.sinks.tables import create_table_if_absent, overwrite_table, overwrite_table_partitions
from loglake.sources.tables import table_stream_path
from loglake.sources.topic import stream_message_archive
from loglake.sources.views import read_view
from loglake.spec import REPORT, SUMMARY_INPUT, SUMMARY_KEYS
from loglake.streaming.speed import start_speed_view
from loglake.workspace import new_run_dir

log = logging.getLogger(__name__)

SUMMARY_DDL = "time_stamp STRING, app_id STRING, count BIGINT"
MERGED_VIEW = "merged_report"
# Partition column of the day-partitioned report: the day text tagged so that NULL and '' stay
# distinct partitions ('' alone would land in the same default partition as NULL).
DAY_KEY = "day_key"


def refresh_report(
    spark: SparkSession,
    batch_view: str,
    speed_view: str,
    table: str,
    location: str | None = None,
) -> None:
    """Replace the whole report table with the batch view plus the speed view.

    Both views are read afresh; if either cannot be read, this raises before the table is
    touched. The merged rows are also exposed to SQL as ``merged_report``.
    """
    batch = read_view(spark, batch_view)
    speed = read_view(spark, speed_view)
    merged = merge_views(batch, speed)
    merged.createOrReplaceTempView(MERGED_VIEW)
    create_table_if_absent(spark, table, REPORT.ddl(), location)
    overwrite_table(merged, table)


def publish_report(spark: SparkSession, rows: DataFrame, table: str, location: str | None = None) -> None:
    """Replace the report table with ``rows`` (six strings, by position)."""
    create_table_if_absent(spark, table, REPORT.ddl(), location)
    overwrite_table(rows.select(*REPORT.names), table)


def rows_with_layer_cutoff(batch_rows: DataFrame, speed_rows: DataFrame, cutoff_day: str) -> DataFrame:
    """Batch rows of days before the cut-off plus speed rows from it on (text comparison)."""
    early = batch_rows.where(F.col("time_stamp") < F.lit(cutoff_day))
    late = speed_rows.where(F.col("time_stamp") >= F.lit(cutoff_day))
    return merge_views(early, late)


def _day_key():
    ts = F.col("time_stamp")
    return F.when(ts.isNull(), F.lit("null")).otherwise(F.concat(F.lit("d"), ts)).alias(DAY_KEY)


def create_report_by_day(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the report table stored by day (partitioned by the tagged day), if absent."""
    create_table_if_absent(
        spark, table, f"{REPORT.ddl()}, {DAY_KEY} STRING", location, partitioned_by=(DAY_KEY,)
    )


def replace_report_days(fresh: DataFrame, table: str) -> None:
    """Replace exactly the days that ``fresh`` has rows for; other days keep their rows.

    The table is stored by day, so only the touched day folders are rewritten. Rows are
    rebalanced by day first, so each day is written by a few tasks (adaptive execution splits
    a hot day over several) instead of every task writing a small file into every day.
    """
    rows = fresh.select(*REPORT.names, _day_key()).hint("rebalance", DAY_KEY)
    overwrite_table_partitions(rows, table)


def read_report_by_day(spark: SparkSession, table: str) -> DataFrame:
    """The six report columns of the day-partitioned report table."""
    return spark.table(table).select(*REPORT.names)


def merge_summary_counts(fresh: DataFrame, existing: DataFrame) -> DataFrame:
    """One row per (time_stamp, app_id): the fresh count where there is one, otherwise the sum of
    the existing partial counts. One aggregation over the union; no join."""
    both = fresh.select(*SUMMARY_KEYS, "count", F.lit(True).alias("fresh")).unionByName(
        existing.select(*SUMMARY_KEYS, "count", F.lit(False).alias("fresh"))
    )
    return both.groupBy(*SUMMARY_KEYS).agg(
        F.coalesce(
            F.sum(F.when(F.col("fresh"), F.col("count"))),
            F.sum(F.when(~F.col("fresh"), F.col("count"))),
        ).cast("bigint").alias("count")
    )


def publish_daily_summary(spark: SparkSession, counts: DataFrame, table: str, location: str | None = None) -> None:
    """Replace the daily summary table with counts per (time_stamp, app_id), adding up any
    partial counts of the same key first."""
    create_table_if_absent(spark, table, SUMMARY_DDL, location)
    overwrite_table(sum_counts(counts), table)


def upsert_daily_summary(spark: SparkSession, fresh: DataFrame, table: str, location: str | None = None) -> None:
    """Merge fresh counts into the summary table, which the merge itself reads."""
    create_table_if_absent(spark, table, SUMMARY_DDL, location)
    overwrite_table(merge_summary_counts(fresh, spark.table(table)), table)


def publish_chosen_summary(
    spark: SparkSession, batch_view: str, speed_view: str, table: str, condition: str, keys: Sequence[str],
    location: str | None = None,
) -> None:
    """Count the rows of both stored summary-layout views that meet a SQL ``condition``, per
    combination of ``keys``, and make the counts the whole of ``table``."""
    rows = merge_views(read_view(spark, batch_view, SUMMARY_INPUT), read_view(spark, speed_view, SUMMARY_INPUT))
    create_table_if_absent(spark, table, ", ".join([*(f"`{key}` STRING" for key in keys), "count BIGINT"]), location)
    overwrite_table(count_by_keys(filter_predicate(rows, condition), keys), table)


def reconcile_report_by_day(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per day: rows published, rows a refresh would publish, their difference, and whether the
    two multisets of rows are equal. NULL days and NULL columns group together.

    Each side's rows are counted per distinct row in one aggregation over the union, then per
    day; no join on nullable columns is needed.
    """
    tagged = published.select(*REPORT.names, F.lit(1).alias("p"), F.lit(0).alias("f")).unionByName(
        fresh.select(*REPORT.names, F.lit(0).alias("p"), F.lit(1).alias("f"))
    )
    per_row = tagged.groupBy(*REPORT.names).agg(F.sum("p").alias("p"), F.sum("f").alias("f"))
    return per_row.groupBy(F.col("time_stamp").alias("day")).agg(
        F.sum("p").cast("bigint").alias("published"),
        F.sum("f").cast("bigint").alias("fresh"),
        (F.sum("f") - F.sum("p")).cast("bigint").alias("diff"),
        F.min(F.col("p") == F.col("f")).alias("same_rows"),
    )


def fresh_report_rows(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """The rows a refresh publishes: well-formed batch rows plus every speed row."""
    return merge_views(batch_report_rows(lines, strict=False), speed_report_rows(messages))


# ---------------------------------------------------------------- (spark, root) entry points


def build_views(spark: SparkSession, root: str, run: str) -> tuple[str, str]:
    """Run both layers over the lake's tables: the batch view from the landed lines and the
    speed view by streaming the archived topic records to the end."""
    batch_view, speed_view = f"{run}/batch_view", f"{run}/speed_view"
    build_batch_view_quarantine(spark, lines_of(spark, root), batch_view, f"{run}/quarantine")
    records = stream_message_archive(spark, table_stream_path(root, "sdp_messages"))
    start_speed_view(records, speed_view, f"{run}/speed_checkpoint", {"availableNow": True}).awaitTermination()
    return batch_view, speed_view


def table_name_for_run(run: str, stem: str) -> str:
    """A catalog table name unique to one run folder."""
    return f"{stem}_{run.rsplit('-', 1)[-1]}"


def run_serving_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "serving")
    batch_view, speed_view = build_views(spark, root, run)
    table = table_name_for_run(run, "report")
    publish_report(spark, table_of(spark, root, PUBLISHED_REPORT), table, f"{run}/report")
    refresh_report(spark, batch_view, speed_view, table)
    return spark.table(table)


def run_summary_by_chosen_query(
    spark: SparkSession, root: str, condition: str = "channel_type = 'subscription'",
    keys: Sequence[str] = ("time_stamp", "app_id", "travel_direction"),
) -> DataFrame:
    """Both layers stored in the summary layout, every line and record a row, then counted for the
    caller's condition and keys; by default subscription traffic per day, application and direction."""
    run = new_run_dir(spark, "summary")
    batch_view, speed_view = f"{run}/batch_view", f"{run}/speed_view"
    lines = with_tokens(lines_of(spark, root), upto=SUMMARY_INPUT.max_position)
    publish_version(select_layout(lines, SUMMARY_INPUT), batch_view)
    records = stream_message_archive(spark, table_stream_path(root, "sdp_messages"))
    start_speed_view(records, speed_view, f"{run}/speed_checkpoint", {"availableNow": True}, SUMMARY_INPUT) \
        .awaitTermination()
    table = table_name_for_run(run, "summary")
    publish_chosen_summary(spark, batch_view, speed_view, table, condition, keys, f"{run}/summary")
    return spark.table(table)


def run_report_with_layer_cutoff(spark: SparkSession, root: str, cutoff_day: str = "2026-03-20") -> DataFrame:
    run = new_run_dir(spark, "serving")
    lines, messages = lines_of(spark, root), messages_of(spark, root)
    rows = rows_with_layer_cutoff(
        batch_report_rows(lines, strict=False), speed_report_rows(messages), cutoff_day
    )
    table = table_name_for_run(run, "report")
    publish_report(spark, rows, table, f"{run}/report")
    return spark.table(table)


def run_report_refresh_by_day(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "serving")
    table = table_name_for_run(run, "report_by_day")
    create_report_by_day(spark, table, f"{run}/report_by_day")
    seed = table_of(spark, root, PUBLISHED_REPORT).select(*REPORT.names, _day_key())
    overwrite_table_partitions(seed.hint("rebalance", DAY_KEY), table)
    replace_report_days(fresh_report_rows(lines_of(spark, root), messages_of(spark, root)), table)
    return read_report_by_day(spark, table)


def run_report_reconciliation_by_day(spark: SparkSession, root: str) -> DataFrame:
    fresh = fresh_report_rows(lines_of(spark, root), messages_of(spark, root))
    return reconcile_report_by_day(table_of(spark, root, PUBLISHED_REPORT), fresh)


def run_daily_summary_publish(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "serving")
    table = table_name_for_run(run, "daily_summary")
    counts = sms_mt_daily_counts(lines_of(spark, root), messages_of(spark, root))
    publish_daily_summary(spark, counts, table, f"{run}/daily_summary")
    return spark.table(table)


def run_daily_summary_upsert(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "serving")
    table = table_name_for_run(run, "daily_summary")
    create_table_if_absent(spark, table, SUMMARY_DDL, f"{run}/daily_summary")
    overwrite_table(table_of(spark, root, PUBLISHED_SUMMARY).select(*SUMMARY_KEYS, "count"), table)
    fresh = sms_mt_daily_counts(lines_of(spark, root), messages_of(spark, root))
    upsert_daily_summary(spark, fresh, table)
    return spark.table(table)


def run_scan_report_table(spark: SparkSession, root: str) -> DataFrame:
    """The published report read whole through the catalog."""
    run = new_run_dir(spark, "serving")
    table = table_name_for_run(run, "report")
    publish_report(spark, table_of(spark, root, PUBLISHED_REPORT), table, f"{run}/report")
    return spark.table(table)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPORT_REFRESH_SQL = f"""
SELECT * FROM {_sql.BATCH_REPORT_ROWS}
UNION ALL
SELECT * FROM {_sql.SPEED_REPORT_ROWS}
"""

REPORT_WITH_LAYER_CUTOFF_SQL = f"""
SELECT * FROM {_sql.BATCH_REPORT_ROWS} WHERE time_stamp < '2026-03-20'
UNION ALL
SELECT * FROM {_sql.SPEED_REPORT_ROWS} WHERE time_stamp >= '2026-03-20'
"""

REPORT_REFRESH_BY_DAY_SQL = f"""
WITH fresh AS ({REPORT_REFRESH_SQL})
SELECT * FROM published_report p
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.time_stamp IS NOT DISTINCT FROM p.time_stamp)
UNION ALL
SELECT * FROM fresh
"""

REPORT_RECONCILIATION_BY_DAY_SQL = f"""
WITH fresh AS ({REPORT_REFRESH_SQL}),
pc AS (SELECT time_stamp, sp_id, ncs, operator_name, sp_revenue, total_amount_sp, count(*) AS c
       FROM published_report GROUP BY ALL),
fc AS (SELECT time_stamp, sp_id, ncs, operator_name, sp_revenue, total_amount_sp, count(*) AS c
       FROM fresh GROUP BY ALL),
j AS (
  SELECT coalesce(pc.time_stamp, fc.time_stamp) AS day, coalesce(pc.c, 0) AS p, coalesce(fc.c, 0) AS f
  FROM pc FULL OUTER JOIN fc
    ON pc.time_stamp IS NOT DISTINCT FROM fc.time_stamp AND pc.sp_id IS NOT DISTINCT FROM fc.sp_id
   AND pc.ncs IS NOT DISTINCT FROM fc.ncs AND pc.operator_name IS NOT DISTINCT FROM fc.operator_name
   AND pc.sp_revenue IS NOT DISTINCT FROM fc.sp_revenue
   AND pc.total_amount_sp IS NOT DISTINCT FROM fc.total_amount_sp
)
SELECT day, sum(p)::BIGINT AS published, sum(f)::BIGINT AS fresh, (sum(f) - sum(p))::BIGINT AS diff,
       bool_and(p = f) AS same_rows
FROM j GROUP BY day
"""

DAILY_SUMMARY_PUBLISH_SQL = f"SELECT * FROM {_sql.SMS_MT_DAILY_COUNTS}"

DAILY_SUMMARY_UPSERT_SQL = f"""
WITH fresh AS (SELECT * FROM {_sql.SMS_MT_DAILY_COUNTS}),
old AS (SELECT time_stamp, app_id, sum(count) AS count FROM published_summary GROUP BY 1, 2)
SELECT coalesce(f.time_stamp, o.time_stamp) AS time_stamp, coalesce(f.app_id, o.app_id) AS app_id,
       coalesce(f.count, o.count)::BIGINT AS count
FROM fresh f FULL OUTER JOIN old o ON f.time_stamp = o.time_stamp AND f.app_id = o.app_id
"""

SCAN_REPORT_TABLE_SQL = "SELECT * FROM published_report"

SUMMARY_BY_CHOSEN_QUERY_SQL = f"""
SELECT substr(t[2], 1, 10) AS time_stamp, t[5] AS app_id, t[16] AS travel_direction, count(*) AS count
FROM {_sql.LAYER_TEXTS} WHERE t[10] = 'subscription' GROUP BY 1, 2, 3
"""
