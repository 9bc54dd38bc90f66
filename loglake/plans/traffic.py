"""Traffic and revenue measures over every log row of both layers.

Each occurrence counts, as the published report counts it: a repeated line or a re-sent record
is counted again. All of these are one scan of each layer, a union and one partially aggregated
shuffle on the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions import (
    calendar_day,
    day_prefix,
    field_at,
    has_fields,
    is_money,
    sum_money,
)
from loglake.operators.counts import count_by_keys, filter_predicate, is_sms_mt
from loglake.operators.layers import layer_texts
from loglake.operators.parse import TEXT, TOKENS, parse_all_fields, select_layout, with_tokens
from loglake.operators.ranking import top_k_per_group
from loglake.plans import sql_fragments as _sql
from loglake.plans.inputs import FIELD_SPECS, lines_of, messages_of, table_of
from loglake.spec import (
    MIN_REPORT_FIELDS,
    SMS_MT_PREDICATE,
    SUMMARY_INPUT,
    SUMMARY_KEYS,
    layout_from_table,
    position_of,
)


def _f(name: str):
    return field_at(TOKENS, position_of(name))


def _day():
    return day_prefix(_f("time_stamp"))


# ---------------------------------------------------------------- landed lines only


def all_fields(lines: DataFrame) -> DataFrame:
    """Every landed line with the list of all its tokens and their number."""
    return parse_all_fields(lines)


def fields_by_spec(lines: DataFrame, specs: DataFrame, order_column: str) -> DataFrame:
    """The fields a format table selects with ``order_column``, in that order and slicing."""
    layout = layout_from_table(specs, order_column)
    return select_layout(with_tokens(lines, upto=layout.max_position), layout)


def sms_mt_lines(lines: DataFrame, predicate: str = SMS_MT_PREDICATE) -> DataFrame:
    """Summary columns of the landed lines that satisfy the configured predicate."""
    tokens = with_tokens(lines, upto=SUMMARY_INPUT.max_position)
    return filter_predicate(select_layout(tokens, SUMMARY_INPUT), predicate)


def count_by_day_app(lines: DataFrame) -> DataFrame:
    """Mobile-terminated SMS lines per day and application over the landed files."""
    return count_by_keys(sms_mt_lines(lines), SUMMARY_KEYS)


# ---------------------------------------------------------------- both layers


def sms_mt_daily_counts(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """SMS MT count per (time_stamp, app_id) over every line and record of both layers."""
    rows = layer_texts(lines, messages).where(is_sms_mt(TEXT))
    return (
        rows.groupBy(_day().alias("time_stamp"), _f("app_id").alias("app_id"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_traffic_by_channel(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows per day, channel type and direction (as written: 'SMS' and 'sms' differ) over every
    line and record with at least 16 fields; the general form of the SMS MT count."""
    rows = layer_texts(lines, messages).where(has_fields(TEXT, position_of("travel_direction")))
    return rows.groupBy(
        _day().alias("day"),
        _f("channel_type").alias("channel_type"),
        _f("travel_direction").alias("travel_direction"),
    ).agg(F.count(F.lit(1)).alias("n"))


# Reports that keep nearly every row behind a field-count check fold the check into their
# aggregates instead of filtering: a filter would be pushed below the projection and split each
# line a second time, while a condition inside the aggregates reuses the one split. Groups left
# without a qualifying row are dropped after the aggregation.


def _has_at_least(n: int):
    return F.size(TOKENS) >= n


def daily_revenue_by_provider(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day and service provider over report-length rows of both layers: rows, provider
    revenue and billed amount (money fields only), and rows whose revenue is not money."""
    ok = _has_at_least(MIN_REPORT_FIELDS)
    rows = layer_texts(lines, messages)
    return rows.groupBy(_day().alias("day"), _f("sp_id").alias("sp_id")).agg(
        F.count(F.when(ok, 1)).alias("n_rows"),
        sum_money(F.when(ok, _f("sp_revenue"))).alias("revenue"),
        sum_money(F.when(ok, _f("total_amount_sp"))).alias("billed"),
        F.count(F.when(ok & ~is_money(_f("sp_revenue")), 1)).alias("n_unpriced"),
    ).where(F.col("n_rows") > 0)


def daily_revenue_by_operator(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day and mobile operator over report-length rows of both layers: rows, provider revenue
    (money fields only) and rows whose revenue is not money."""
    ok = _has_at_least(MIN_REPORT_FIELDS)
    rows = layer_texts(lines, messages)
    return rows.groupBy(_day().alias("day"), _f("operator_name").alias("operator_name")).agg(
        F.count(F.when(ok, 1)).alias("n_rows"),
        sum_money(F.when(ok, _f("sp_revenue"))).alias("revenue"),
        F.count(F.when(ok & ~is_money(_f("sp_revenue")), 1)).alias("n_unpriced"),
    ).where(F.col("n_rows") > 0)


# Standard channel types and their column names in the operator cross table.
CHANNEL_COLUMNS = (
    ("sms", "sms"),
    ("ussd", "ussd"),
    ("cas", "cas"),
    ("wap-push", "wap_push"),
    ("subscription", "subscription"),
    ("downloadable", "downloadable"),
)


def traffic_pivot_operator_channel(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows per mobile operator, one count column per standard channel, plus other and total.

    Written as conditional counts in one aggregation rather than ``pivot``, which would first
    run a job to find the distinct channels.
    """
    ok = _has_at_least(position_of("operator_name"))
    rows = layer_texts(lines, messages)
    channel = _f("channel_type")
    standard = [v for v, _ in CHANNEL_COLUMNS]
    return rows.groupBy(_f("operator_name").alias("operator_name")).agg(
        *[F.count(F.when(ok & (channel == F.lit(v)), 1)).alias(c) for v, c in CHANNEL_COLUMNS],
        F.count(F.when(ok & ~F.coalesce(channel.isin(*standard), F.lit(False)), 1)).alias("other"),
        F.count(F.when(ok, 1)).alias("total"),
    ).where(F.col("total") > 0)


def top_apps_by_sms_mt_per_day(lines: DataFrame, messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest applications of each day by SMS MT count, ties broken by app id."""
    counts = sms_mt_daily_counts(lines, messages)
    ranked = top_k_per_group(counts, ["time_stamp"], [F.col("count").desc(), F.col("app_id")], k)
    return ranked.select("time_stamp", F.col("rank").cast("int"), "app_id", "count")


def top_apps_per_provider(lines: DataFrame, messages: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` applications of each service provider with the most SMS MT rows over the whole
    period, ties broken by app id."""
    rows = layer_texts(lines, messages).where(is_sms_mt(TEXT))
    counts = rows.groupBy(_f("sp_id").alias("sp_id"), _f("app_id").alias("app_id")).agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = top_k_per_group(counts, ["sp_id"], [F.col("count").desc(), F.col("app_id")], k)
    return ranked.select("sp_id", F.col("rank").cast("int"), "app_id", "count")


def app_traffic_day_over_day(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Each (day, app) SMS MT count beside the same app's count on the calendar day before.

    A lag over each app's days (one row per day, never raw rows) finds the previous row, which
    is the previous calendar day only when the dates are one apart.
    """
    counts = (
        sms_mt_daily_counts(lines, messages)
        .withColumn("day", calendar_day("time_stamp"))
        .where(F.col("day").isNotNull())
        .groupBy("day", "app_id")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )
    w = Window.partitionBy("app_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_count = F.lag("count").over(w)
    out = counts.withColumn(
        "prev_count",
        F.when(F.date_add(prev_day, 1) == F.col("day"), prev_count).otherwise(F.lit(0)).cast("bigint"),
    )
    return out.select(
        "day", "app_id", "count", "prev_count",
        (F.col("count") - F.col("prev_count")).alias("change"),
    )


def hot_app_skew_report(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Each application's share of all rows and its rank, to plan for hot keys.

    The global total and the ranking run over the per-app aggregate (one row per app).
    """
    rows = layer_texts(lines, messages).where(has_fields(TEXT, position_of("app_id")))
    per_app = rows.groupBy(_f("app_id").alias("app_id")).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("n").desc(), F.col("app_id"))
    return per_app.select(
        "app_id",
        "n",
        (F.col("n") / F.sum("n").over(everything)).cast("double").alias("share"),
        F.row_number().over(ordered).cast("int").alias("rank"),
    )


# Relative standard error of the distinct-subscriber sketch: lgConfigK 14 gives about 0.8%, so a
# 5% bound is over six standard errors; small groups are counted almost exactly.
SUBSCRIBER_SKETCH_LG_K = 14


def approx_subscribers_by_app_day(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct subscribers per (day, app) with mergeable HLL sketches.

    The sketch state per group is bounded (a few KB when dense, less for small groups) and
    merges across tasks, so a hot application costs no more than any other group.
    """
    ok = _has_at_least(MIN_REPORT_FIELDS)
    msisdn = _f("msisdn")
    rows = layer_texts(lines, messages).select(
        _day().alias("day"), _f("app_id").alias("app_id"), ok.alias("ok"),
        F.when(ok & (msisdn != F.lit("")), msisdn).alias("subscriber"),
    )
    grouped = rows.groupBy("day", "app_id").agg(
        F.count(F.when(F.col("ok"), 1)).alias("n_rows"),
        F.hll_sketch_agg("subscriber", SUBSCRIBER_SKETCH_LG_K).alias("_sketch"),
        F.count("subscriber").alias("_n_subscriber_rows"),
    ).where(F.col("n_rows") > 0)
    estimate = F.when(F.col("_n_subscriber_rows") == 0, F.lit(0)).otherwise(
        F.hll_sketch_estimate("_sketch")
    )
    return grouped.select("day", "app_id", "n_rows", estimate.cast("bigint").alias("subscribers"))


def time_stamp_formats(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Shapes of the event time field per layer: digits as '9', every other character kept."""
    stamps = layer_texts(lines, messages).select("layer", _f("time_stamp").alias("stamp"))
    shaped = stamps.select("layer", F.translate("stamp", "0123456789", "9999999999").alias("shape"), "stamp")
    return shaped.groupBy("layer", "shape").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("stamp").alias("example"),
    )


# ---------------------------------------------------------------- (spark, root) entry points


def run_parse_all_fields(spark: SparkSession, root: str) -> DataFrame:
    return all_fields(lines_of(spark, root))


def run_parse_by_field_specs(spark: SparkSession, root: str) -> DataFrame:
    return fields_by_spec(lines_of(spark, root), table_of(spark, root, FIELD_SPECS), "summary_order")


def run_filter_sms_mt(spark: SparkSession, root: str) -> DataFrame:
    return sms_mt_lines(lines_of(spark, root))


def run_count_by_day_app(spark: SparkSession, root: str) -> DataFrame:
    return count_by_day_app(lines_of(spark, root))


def run_sms_mt_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return sms_mt_daily_counts(lines_of(spark, root), messages_of(spark, root))


def run_daily_traffic_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return daily_traffic_by_channel(lines_of(spark, root), messages_of(spark, root))


def run_daily_revenue_by_provider(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue_by_provider(lines_of(spark, root), messages_of(spark, root))


def run_daily_revenue_by_operator(spark: SparkSession, root: str) -> DataFrame:
    return daily_revenue_by_operator(lines_of(spark, root), messages_of(spark, root))


def run_traffic_pivot_operator_channel(spark: SparkSession, root: str) -> DataFrame:
    return traffic_pivot_operator_channel(lines_of(spark, root), messages_of(spark, root))


def run_top_apps_by_sms_mt_per_day(spark: SparkSession, root: str) -> DataFrame:
    return top_apps_by_sms_mt_per_day(lines_of(spark, root), messages_of(spark, root))


def run_top_apps_per_provider(spark: SparkSession, root: str) -> DataFrame:
    return top_apps_per_provider(lines_of(spark, root), messages_of(spark, root))


def run_app_traffic_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return app_traffic_day_over_day(lines_of(spark, root), messages_of(spark, root))


def run_hot_app_skew_report(spark: SparkSession, root: str) -> DataFrame:
    return hot_app_skew_report(lines_of(spark, root), messages_of(spark, root))


def run_approx_subscribers_by_app_day(spark: SparkSession, root: str) -> DataFrame:
    return approx_subscribers_by_app_day(lines_of(spark, root), messages_of(spark, root))


def run_time_stamp_formats(spark: SparkSession, root: str) -> DataFrame:
    return time_stamp_formats(lines_of(spark, root), messages_of(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ALL_FIELDS_SQL = """
SELECT file_path, value, string_split(value, '|') AS tokens,
       CAST(len(string_split(value, '|')) AS INTEGER) AS n_fields
FROM sdp_log_lines
"""

SUMMARY_FIELDS_SQL = """
SELECT substr(t[2], 1, 10) AS time_stamp, t[5] AS app_id, t[10] AS channel_type,
       t[16] AS travel_direction
FROM (SELECT string_split(value, '|') AS t FROM sdp_log_lines)
"""

SMS_MT_LINES_SQL = """
SELECT substr(t[2], 1, 10) AS time_stamp, t[5] AS app_id, t[10] AS channel_type,
       t[16] AS travel_direction
FROM (SELECT string_split(value, '|') AS t FROM sdp_log_lines)
WHERE t[10] = 'sms' AND t[16] = 'mt'
"""

COUNT_BY_DAY_APP_SQL = """
SELECT substr(t[2], 1, 10) AS time_stamp, t[5] AS app_id, count(*) AS count
FROM (SELECT string_split(value, '|') AS t FROM sdp_log_lines)
WHERE t[10] = 'sms' AND t[16] = 'mt'
GROUP BY 1, 2
"""

SMS_MT_DAILY_COUNTS_SQL = f"SELECT * FROM {_sql.SMS_MT_DAILY_COUNTS}"

DAILY_TRAFFIC_BY_CHANNEL_SQL = f"""
SELECT substr(t[2], 1, 10) AS day, t[10] AS channel_type, t[16] AS travel_direction,
       count(*) AS n
FROM {_sql.LAYER_TEXTS}
WHERE len(t) >= 16
GROUP BY 1, 2, 3
"""

DAILY_REVENUE_BY_PROVIDER_SQL = f"""
SELECT substr(t[2], 1, 10) AS day, t[3] AS sp_id, count(*) AS n_rows,
       {_sql.sum_money('t[35]')} AS revenue, {_sql.sum_money('t[50]')} AS billed,
       count(*) FILTER (WHERE {_sql.money('t[35]')} IS NULL) AS n_unpriced
FROM {_sql.LAYER_TEXTS}
WHERE len(t) >= 50
GROUP BY 1, 2
"""

DAILY_REVENUE_BY_OPERATOR_SQL = f"""
SELECT substr(t[2], 1, 10) AS day, t[32] AS operator_name, count(*) AS n_rows,
       {_sql.sum_money('t[35]')} AS revenue,
       count(*) FILTER (WHERE {_sql.money('t[35]')} IS NULL) AS n_unpriced
FROM {_sql.LAYER_TEXTS}
WHERE len(t) >= 50
GROUP BY 1, 2
"""

TRAFFIC_PIVOT_OPERATOR_CHANNEL_SQL = f"""
SELECT t[32] AS operator_name,
       count(*) FILTER (WHERE t[10] = 'sms') AS sms,
       count(*) FILTER (WHERE t[10] = 'ussd') AS ussd,
       count(*) FILTER (WHERE t[10] = 'cas') AS cas,
       count(*) FILTER (WHERE t[10] = 'wap-push') AS wap_push,
       count(*) FILTER (WHERE t[10] = 'subscription') AS subscription,
       count(*) FILTER (WHERE t[10] = 'downloadable') AS downloadable,
       count(*) FILTER (WHERE t[10] NOT IN
         ('sms', 'ussd', 'cas', 'wap-push', 'subscription', 'downloadable')) AS other,
       count(*) AS total
FROM {_sql.LAYER_TEXTS}
WHERE len(t) >= 32
GROUP BY 1
"""

TOP_APPS_BY_SMS_MT_PER_DAY_SQL = f"""
SELECT time_stamp, CAST(rank AS INTEGER) AS rank, app_id, count FROM (
  SELECT *, row_number() OVER (PARTITION BY time_stamp ORDER BY count DESC, app_id) AS rank
  FROM {_sql.SMS_MT_DAILY_COUNTS}
) WHERE rank <= 10
"""

TOP_APPS_PER_PROVIDER_SQL = f"""
SELECT sp_id, CAST(rank AS INTEGER) AS rank, app_id, count FROM (
  SELECT *, row_number() OVER (PARTITION BY sp_id ORDER BY count DESC, app_id) AS rank
  FROM (
    SELECT t[3] AS sp_id, t[5] AS app_id, count(*) AS count
    FROM {_sql.LAYER_TEXTS}
    WHERE t[10] = 'sms' AND t[16] = 'mt'
    GROUP BY 1, 2
  )
) WHERE rank <= 3
"""

APP_TRAFFIC_DAY_OVER_DAY_SQL = f"""
WITH c AS (
  SELECT {_sql.calendar_day('time_stamp')} AS day, app_id, sum(count)::BIGINT AS count
  FROM {_sql.SMS_MT_DAILY_COUNTS}
  WHERE {_sql.calendar_day('time_stamp')} IS NOT NULL
  GROUP BY 1, 2
)
SELECT c.day, c.app_id, c.count, coalesce(p.count, 0)::BIGINT AS prev_count,
       (c.count - coalesce(p.count, 0))::BIGINT AS change
FROM c LEFT JOIN c AS p ON p.app_id = c.app_id AND p.day = c.day - INTERVAL 1 DAY
"""

HOT_APP_SKEW_REPORT_SQL = f"""
SELECT app_id, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, app_id) AS INTEGER) AS rank
FROM (
  SELECT t[5] AS app_id, count(*) AS n FROM {_sql.LAYER_TEXTS} WHERE len(t) >= 5 GROUP BY 1
)
"""

TIME_STAMP_FORMATS_SQL = f"""
SELECT layer, translate(t[2], '0123456789', '9999999999') AS shape, count(*) AS n,
       min(t[2]) AS example
FROM {_sql.LAYER_TEXTS}
GROUP BY 1, 2
"""
