"""Per-transaction measures: every id counted once across repeats, re-sends and layer overlap.

Each report is a function of the de-duplicated transaction table (``unique_transaction_texts``:
one aggregation by id, the only shuffle of raw rows) and parses the chosen text of each
transaction. A reporting run can store that table once (``store_unique_transactions``) and
compute every report from it, paying for the raw shuffle once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions import (
    calendar_day,
    day_prefix,
    event_time,
    field_at,
    field_of,
    has_fields,
    is_transaction_id,
    money,
    payload_text,
    split_fields,
    sum_money,
)
from loglake.operators.dedup import (
    read_unique_transactions,
    store_unique_transactions,
    unique_transaction_texts,
    unique_transactions,
)
from loglake.operators.parse import TOKENS, line_problem, select_layout, with_tokens
from loglake.operators.ranking import top_k
from loglake.plans import sql_fragments as _sql
from loglake.plans.inputs import lines_of, messages_of
from loglake.spec import MIN_REPORT_FIELDS, REPORT, position_of


def _f(name: str):
    return field_at(TOKENS, position_of(name))


def _day():
    return day_prefix(_f("time_stamp"))


def app_catalog(transactions: DataFrame) -> DataFrame:
    """Latest name, provider and state of each application, from its newest transaction.

    ``max_by`` over (event time, id) keeps one candidate per app per task before the shuffle, so
    a hot application costs one row per task.
    """
    t = transactions.select(
        event_time(_f("time_stamp")).alias("t"),
        "id",
        _f("app_id").alias("app_id"),
        _f("app_name").alias("app_name"),
        _f("sp_id").alias("sp_id"),
        _f("service_provider").alias("service_provider"),
        _f("state_app").alias("state_app"),
    ).where(F.col("t").isNotNull() & (F.col("app_id") != F.lit("")))
    latest = t.groupBy("app_id").agg(
        F.max_by(
            F.struct("app_name", "sp_id", "service_provider", "state_app", "t"),
            F.struct("t", "id"),
        ).alias("latest"),
        F.count(F.lit(1)).alias("n"),
    )
    return latest.select(
        "app_id",
        "latest.app_name",
        "latest.sp_id",
        "latest.service_provider",
        "latest.state_app",
        F.col("latest.t").alias("last_seen"),
        "n",
    )


def top_subscribers_by_spend(transactions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` subscriber numbers with the highest total charge over all transactions, for fraud
    and loyalty review; ties broken by the number in byte order."""
    per_msisdn = subscriber_totals(transactions)
    ranked = top_k(per_msisdn, [F.col("spend").desc(), F.col("msisdn")], k)
    return ranked.select(F.col("rank").cast("int"), "msisdn", "n", "spend")


def subscriber_totals(transactions: DataFrame) -> DataFrame:
    """Transactions and total charge per subscriber number (numbers left empty are skipped)."""
    msisdn = _f("msisdn")
    return (
        transactions.where(msisdn != F.lit(""))
        .groupBy(msisdn.alias("msisdn"))
        .agg(F.count(F.lit(1)).alias("n"), sum_money(_f("charge_amount")).alias("spend"))
    )


def subscriber_daily_spend(transactions: DataFrame) -> DataFrame:
    """Transactions and total charge per subscriber number and day: a high-cardinality grouping."""
    msisdn = _f("msisdn")
    return (
        transactions.where(msisdn != F.lit(""))
        .groupBy(msisdn.alias("msisdn"), _day().alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), sum_money(_f("charge_amount")).alias("spend"))
    )


def monthly_provider_statement(transactions: DataFrame) -> DataFrame:
    """Per month and service provider: transactions, successful ones (S1000), billed amount and
    provider revenue. Transactions whose time does not start with a real date are left out."""
    stamp = _f("time_stamp")
    month = F.when(calendar_day(F.substring(stamp, 1, 10)).isNotNull(), F.substring(stamp, 1, 7))
    return (
        transactions.select(month.alias("month"), _f("sp_id").alias("sp_id"), TOKENS)
        .where(F.col("month").isNotNull())
        .groupBy("month", "sp_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(_f("response_code") == F.lit("S1000"), 1)).alias("n_success"),
            sum_money(_f("total_amount_sp")).alias("billed"),
            sum_money(_f("sp_revenue")).alias("revenue"),
        )
    )


def response_codes_by_day(transactions: DataFrame) -> DataFrame:
    """Transactions per day and response code, the code's most frequent description, and its
    share of the day. The description vote is a count per (day, code, description), then one
    ``min_by`` per (day, code): most frequent first, smallest text on ties.
    """
    votes = transactions.groupBy(
        _day().alias("day"), _f("response_code").alias("response_code"),
        _f("response_desc").alias("response_desc"),
    ).agg(F.count(F.lit(1)).alias("c"))
    per_code = votes.groupBy("day", "response_code").agg(
        F.sum("c").cast("bigint").alias("n"),
        F.min_by("response_desc", F.struct((-F.col("c")).alias("neg"), F.col("response_desc"))).alias(
            "response_desc"
        ),
    )
    day_total = F.sum("n").over(Window.partitionBy("day"))
    return per_code.select(
        "day", "response_code", "response_desc", "n",
        (F.col("n") / day_total).cast("double").alias("share"),
    )


def failure_rate_by_app_day(transactions: DataFrame) -> DataFrame:
    """Share of transactions per day and application whose response code is not S1000."""
    failed = F.coalesce(_f("response_code") != F.lit("S1000"), F.lit(True))
    return (
        transactions.groupBy(_day().alias("day"), _f("app_id").alias("app_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(failed, 1)).alias("n_failed"))
        .withColumn("failure_rate", (F.col("n_failed") / F.col("n")).cast("double"))
    )


# Rollup levels by the grouping id of (sp_id, app_id, day): a set bit marks a rolled-up column.
ROLLUP_LEVELS = {0: "sp_app_day", 1: "sp_app", 3: "sp", 7: "all"}


def revenue_rollup_provider_app_day(transactions: DataFrame) -> DataFrame:
    """Revenue and transactions at four levels for drill-down: provider-app-day, provider-app,
    provider and grand total, each row naming its level."""
    rows = transactions.select(
        _f("sp_id").alias("sp_id"), _f("app_id").alias("app_id"), _day().alias("day"),
        _f("sp_revenue").alias("sp_revenue"),
    )
    rolled = rows.rollup("sp_id", "app_id", "day").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"),
        sum_money("sp_revenue").alias("revenue"),
    )
    level = F.create_map(*[x for k, v in ROLLUP_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return rolled.select(
        level[F.col("_gid")].alias("level"), "sp_id", "app_id", "day", "n", "revenue"
    )


def ussd_session_summary(transactions: DataFrame) -> DataFrame:
    """Per USSD session id: transactions, distinct applications, first and last real event time."""
    session = _f("session_id_ussd")
    t = event_time(_f("time_stamp"))
    return (
        transactions.where(session != F.lit(""))
        .groupBy(session.alias("session_id"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct(_f("app_id")).alias("n_apps"),
            F.min(t).alias("first_time"),
            F.max(t).alias("last_time"),
        )
    )


# Accuracy of the quantile sketch: rank error at most 1/accuracy of n, here 0.01%.
QUANTILE_ACCURACY = 10000


def approx_charge_quantiles_by_app(transactions: DataFrame) -> DataFrame:
    """Median and 95th percentile of charges per app with a mergeable quantile sketch.

    The sketch answers with values seen in the data, within 1/accuracy of n of the exact rank,
    and its state is bounded per group, so a hot application is no harder than a small one.
    """
    charges = transactions.select(_f("app_id").alias("app_id"), money(_f("charge_amount")).alias("charge")) \
        .where(F.col("charge").isNotNull())
    q = F.percentile_approx("charge", [0.5, 0.95], QUANTILE_ACCURACY)
    out = charges.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    price = T.DecimalType(20, 2)
    return out.select(
        "app_id", "n",
        F.col("_q")[0].cast(price).alias("p50"),
        F.col("_q")[1].cast(price).alias("p95"),
    )


def layer_overlap_by_day(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day, transactions seen in the files, in the topic, in both, and the extra rows a plain
    union of the layers carries. Two aggregations: by id, then by the id's first day.
    """
    occ_lines = lines.select(F.col("value").alias("text"), F.lit(True).alias("from_files"))
    occ_msgs = messages.select(payload_text("value").alias("text"), F.lit(False).alias("from_files"))
    occ = occ_lines.unionByName(occ_msgs)
    occ = occ.where(
        has_fields("text", MIN_REPORT_FIELDS) & is_transaction_id(field_of("text", position_of("id")))
    ).select("from_files", split_fields("text", position_of("time_stamp")).alias(TOKENS)) \
        .select(_f("id").alias("id"), _day().alias("day"), "from_files")
    per_id = occ.groupBy("id").agg(
        F.min("day").alias("day"),
        F.count(F.lit(1)).alias("occurrences"),
        F.max("from_files").alias("in_files"),
        F.max(~F.col("from_files")).alias("in_topic"),
    )
    return per_id.groupBy("day").agg(
        F.count(F.when(F.col("in_files"), 1)).alias("n_batch_ids"),
        F.count(F.when(F.col("in_topic"), 1)).alias("n_speed_ids"),
        F.count(F.when(F.col("in_files") & F.col("in_topic"), 1)).alias("n_both"),
        (F.sum("occurrences") - F.count(F.lit(1))).cast("bigint").alias("n_extra_rows"),
    )


def batch_stream_agreement(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Ids whose distinct batch report rows and distinct stream report rows differ.

    Both sides become (id, report row, side) rows; one aggregation by (id, row) tells whether a
    row occurs on both sides, a second by id compares the sets. No join is needed.
    """
    batch = with_tokens(lines, upto=MIN_REPORT_FIELDS).where(line_problem("value").isNull())
    batch = select_layout(batch, REPORT, keep=(_f("id").alias("id"),)).withColumn("side", F.lit(0))
    stream = with_tokens(messages.select(payload_text("value").alias("text")), "text", MIN_REPORT_FIELDS)
    stream = select_layout(stream, REPORT, keep=(_f("id").alias("id"),)).withColumn("side", F.lit(1))
    rows = batch.unionByName(stream).where(is_transaction_id("id"))
    per_row = rows.groupBy("id", *REPORT.names).agg(
        F.max(F.col("side") == 0).alias("in_batch"),
        F.max(F.col("side") == 1).alias("in_stream"),
    )
    per_id = per_row.groupBy("id").agg(
        F.count(F.when(F.col("in_batch"), 1)).alias("n_batch_rows"),
        F.count(F.when(F.col("in_stream"), 1)).alias("n_stream_rows"),
        F.min(F.col("in_batch") & F.col("in_stream")).alias("same"),
    )
    return per_id.where(
        (F.col("n_batch_rows") > 0) & (F.col("n_stream_rows") > 0) & ~F.col("same")
    ).select("id", "n_batch_rows", "n_stream_rows")


# ---------------------------------------------------------------- (spark, root) entry points


def _both(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(lines_of(spark, root), messages_of(spark, root))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


def _per_transaction(fn, last_field: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(unique_transaction_texts(lines_of(spark, root), messages_of(spark, root), last_field))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


# Reports computed from one stored de-duplicated transaction table by ``build_transaction_reports``.
TRANSACTION_REPORTS = {
    "app_catalog": app_catalog,
    "top_subscribers_by_spend": top_subscribers_by_spend,
    "subscriber_daily_spend": subscriber_daily_spend,
    "monthly_provider_statement": monthly_provider_statement,
    "response_codes_by_day": response_codes_by_day,
    "failure_rate_by_app_day": failure_rate_by_app_day,
    "revenue_rollup_provider_app_day": revenue_rollup_provider_app_day,
    "ussd_session_summary": ussd_session_summary,
    "approx_charge_quantiles_by_app": approx_charge_quantiles_by_app,
}


def build_transaction_reports(
    spark: SparkSession, lines: DataFrame, messages: DataFrame, out_dir: str
) -> None:
    """Store the de-duplicated transactions once, then write every per-transaction report from
    them as Parquet under ``out_dir/<report>``: one shuffle of the raw rows for all reports."""
    store_unique_transactions(lines, messages, f"{out_dir}/unique_transactions")
    stored = read_unique_transactions(spark, f"{out_dir}/unique_transactions")
    for name, report in TRANSACTION_REPORTS.items():
        report(stored).write.mode("overwrite").parquet(f"{out_dir}/{name}")


run_unique_transactions = _both(unique_transactions)
run_app_catalog = _per_transaction(app_catalog, "state_app")
run_top_subscribers_by_spend = _per_transaction(top_subscribers_by_spend, "msisdn")
run_subscriber_daily_spend = _per_transaction(subscriber_daily_spend, "msisdn")
run_monthly_provider_statement = _per_transaction(monthly_provider_statement, "total_amount_sp")
run_response_codes_by_day = _per_transaction(response_codes_by_day, "response_desc")
run_failure_rate_by_app_day = _per_transaction(failure_rate_by_app_day, "response_code")
run_revenue_rollup_provider_app_day = _per_transaction(revenue_rollup_provider_app_day, "sp_revenue")
run_ussd_session_summary = _per_transaction(ussd_session_summary, "session_id_ussd")
run_approx_charge_quantiles_by_app = _per_transaction(approx_charge_quantiles_by_app, "charge_amount")
run_layer_overlap_by_day = _both(layer_overlap_by_day)
run_batch_stream_agreement = _both(batch_stream_agreement)


# ---------------------------------------------------------------- reference SQL (DuckDB)

UNIQUE_TRANSACTIONS_SQL = f"""
SELECT id, substr(t[2], 1, 10) AS time_stamp, t[3] AS sp_id, t[5] AS app_id,
       t[10] AS channel_type, t[16] AS travel_direction, t[32] AS operator_name,
       t[35] AS sp_revenue, t[50] AS total_amount_sp, n_seen, in_files, in_topic
FROM {_sql.UNIQUE_TRANSACTIONS}
"""

APP_CATALOG_SQL = f"""
WITH u AS (
  SELECT id, t, {_sql.event_time('t[2]')} AS ts FROM {_sql.UNIQUE_TRANSACTIONS}
), v AS (
  SELECT * FROM u WHERE ts IS NOT NULL AND t[5] <> ''
)
SELECT t[5] AS app_id, t[6] AS app_name, t[3] AS sp_id, t[4] AS service_provider,
       t[7] AS state_app, ts AS last_seen, n
FROM (
  SELECT *, row_number() OVER (PARTITION BY t[5] ORDER BY ts DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY t[5]) AS n
  FROM v
) WHERE rn = 1
"""

TOP_SUBSCRIBERS_BY_SPEND_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, msisdn, n, spend FROM (
  SELECT *, row_number() OVER (ORDER BY spend DESC, msisdn) AS rank FROM (
    SELECT t[24] AS msisdn, count(*) AS n, {_sql.sum_money('t[20]')} AS spend
    FROM {_sql.UNIQUE_TRANSACTIONS} WHERE t[24] <> '' GROUP BY 1
  )
) WHERE rank <= 100
"""

SUBSCRIBER_DAILY_SPEND_SQL = f"""
SELECT t[24] AS msisdn, substr(t[2], 1, 10) AS day, count(*) AS n,
       {_sql.sum_money('t[20]')} AS spend
FROM {_sql.UNIQUE_TRANSACTIONS} WHERE t[24] <> '' GROUP BY 1, 2
"""

MONTHLY_PROVIDER_STATEMENT_SQL = f"""
SELECT substr(t[2], 1, 7) AS month, t[3] AS sp_id, count(*) AS n,
       count(*) FILTER (WHERE t[27] = 'S1000') AS n_success,
       {_sql.sum_money('t[50]')} AS billed, {_sql.sum_money('t[35]')} AS revenue
FROM {_sql.UNIQUE_TRANSACTIONS}
WHERE {_sql.calendar_day('substr(t[2], 1, 10)')} IS NOT NULL
GROUP BY 1, 2
"""

RESPONSE_CODES_BY_DAY_SQL = f"""
WITH v AS (
  SELECT substr(t[2], 1, 10) AS day, t[27] AS response_code, t[28] AS response_desc,
         count(*) AS c
  FROM {_sql.UNIQUE_TRANSACTIONS} GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day, response_code ORDER BY c DESC, response_desc) AS rn,
         sum(c) OVER (PARTITION BY day, response_code) AS n
  FROM v
)
SELECT day, response_code, response_desc, n::BIGINT AS n,
       (n / sum(n) OVER (PARTITION BY day))::DOUBLE AS share
FROM r WHERE rn = 1
"""

FAILURE_RATE_BY_APP_DAY_SQL = f"""
SELECT substr(t[2], 1, 10) AS day, t[5] AS app_id, count(*) AS n,
       count(*) FILTER (WHERE t[27] IS DISTINCT FROM 'S1000') AS n_failed,
       (count(*) FILTER (WHERE t[27] IS DISTINCT FROM 'S1000') / count(*))::DOUBLE AS failure_rate
FROM {_sql.UNIQUE_TRANSACTIONS} GROUP BY 1, 2
"""

REVENUE_ROLLUP_PROVIDER_APP_DAY_SQL = f"""
SELECT CASE grouping(sp_id, app_id, day) WHEN 0 THEN 'sp_app_day' WHEN 1 THEN 'sp_app'
         WHEN 3 THEN 'sp' ELSE 'all' END AS level,
       sp_id, app_id, day, count(*) AS n, {_sql.sum_money('sp_revenue')} AS revenue
FROM (
  SELECT t[3] AS sp_id, t[5] AS app_id, substr(t[2], 1, 10) AS day, t[35] AS sp_revenue
  FROM {_sql.UNIQUE_TRANSACTIONS}
)
GROUP BY ROLLUP (sp_id, app_id, day)
"""

USSD_SESSION_SUMMARY_SQL = f"""
SELECT t[47] AS session_id, count(*) AS n, count(DISTINCT t[5]) AS n_apps,
       min({_sql.event_time('t[2]')}) AS first_time, max({_sql.event_time('t[2]')}) AS last_time
FROM {_sql.UNIQUE_TRANSACTIONS} WHERE t[47] <> '' GROUP BY 1
"""

LAYER_OVERLAP_BY_DAY_SQL = f"""
WITH occ AS (
  SELECT layer, t FROM {_sql.LAYER_TEXTS}
  WHERE len(t) >= 50 AND regexp_full_match(t[1], '[0-9]{{15}}')
), per_id AS (
  SELECT t[1] AS id, min(substr(t[2], 1, 10)) AS day, count(*) AS occurrences,
         bool_or(layer = 'files') AS in_files, bool_or(layer = 'topic') AS in_topic
  FROM occ GROUP BY 1
)
SELECT day, count(*) FILTER (WHERE in_files) AS n_batch_ids,
       count(*) FILTER (WHERE in_topic) AS n_speed_ids,
       count(*) FILTER (WHERE in_files AND in_topic) AS n_both,
       (sum(occurrences) - count(*))::BIGINT AS n_extra_rows
FROM per_id GROUP BY 1
"""

BATCH_STREAM_AGREEMENT_SQL = f"""
WITH b AS (
  SELECT DISTINCT t[1] AS id, substr(t[2], 1, 10) AS time_stamp, t[3] AS sp_id, t[17] AS ncs,
         t[32] AS operator_name, t[35] AS sp_revenue, t[50] AS total_amount_sp
  FROM (SELECT string_split(value, '|') AS t FROM sdp_log_lines)
  WHERE len(t) >= 50 AND length(t[2]) >= 10 AND regexp_full_match(t[1], '[0-9]{{15}}')
), s AS (
  SELECT DISTINCT t[1] AS id, substr(t[2], 1, 10) AS time_stamp, t[3] AS sp_id, t[17] AS ncs,
         t[32] AS operator_name, t[35] AS sp_revenue, t[50] AS total_amount_sp
  FROM (SELECT string_split({_sql.PAYLOAD_TEXT}, '|') AS t FROM sdp_messages)
  WHERE regexp_full_match(t[1], '[0-9]{{15}}')
), both_ids AS (
  SELECT id FROM b INTERSECT SELECT id FROM s
), diff AS (
  SELECT id FROM ((SELECT * FROM b EXCEPT SELECT * FROM s) UNION ALL (SELECT * FROM s EXCEPT SELECT * FROM b))
)
SELECT i.id, (SELECT count(*) FROM b WHERE b.id = i.id) AS n_batch_rows,
       (SELECT count(*) FROM s WHERE s.id = i.id) AS n_stream_rows
FROM both_ids i WHERE i.id IN (SELECT id FROM diff)
"""
