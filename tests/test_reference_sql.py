"""Each batch plan equals its reference SQL (run in DuckDB over the same tables).

Runs on the sf0.01 tables and on the small table copy with NULLs, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from loglake.plans import audits, closing, erasure, outages, subscribers, traffic, transactions, typed
from tests.conftest import assert_same_rows, duck_for, tables_dir

CASES = [
    (traffic.run_parse_all_fields, traffic.ALL_FIELDS_SQL),
    (traffic.run_parse_by_field_specs, traffic.SUMMARY_FIELDS_SQL),
    (traffic.run_filter_sms_mt, traffic.SMS_MT_LINES_SQL),
    (traffic.run_count_by_day_app, traffic.COUNT_BY_DAY_APP_SQL),
    (traffic.run_sms_mt_daily_counts, traffic.SMS_MT_DAILY_COUNTS_SQL),
    (traffic.run_daily_traffic_by_channel, traffic.DAILY_TRAFFIC_BY_CHANNEL_SQL),
    (traffic.run_daily_revenue_by_provider, traffic.DAILY_REVENUE_BY_PROVIDER_SQL),
    (traffic.run_daily_revenue_by_operator, traffic.DAILY_REVENUE_BY_OPERATOR_SQL),
    (traffic.run_traffic_pivot_operator_channel, traffic.TRAFFIC_PIVOT_OPERATOR_CHANNEL_SQL),
    (traffic.run_top_apps_by_sms_mt_per_day, traffic.TOP_APPS_BY_SMS_MT_PER_DAY_SQL),
    (traffic.run_top_apps_per_provider, traffic.TOP_APPS_PER_PROVIDER_SQL),
    (traffic.run_app_traffic_day_over_day, traffic.APP_TRAFFIC_DAY_OVER_DAY_SQL),
    (traffic.run_hot_app_skew_report, traffic.HOT_APP_SKEW_REPORT_SQL),
    (traffic.run_time_stamp_formats, traffic.TIME_STAMP_FORMATS_SQL),
    (transactions.run_unique_transactions, transactions.UNIQUE_TRANSACTIONS_SQL),
    (transactions.run_app_catalog, transactions.APP_CATALOG_SQL),
    (transactions.run_top_subscribers_by_spend, transactions.TOP_SUBSCRIBERS_BY_SPEND_SQL),
    (transactions.run_subscriber_daily_spend, transactions.SUBSCRIBER_DAILY_SPEND_SQL),
    (transactions.run_monthly_provider_statement, transactions.MONTHLY_PROVIDER_STATEMENT_SQL),
    (transactions.run_response_codes_by_day, transactions.RESPONSE_CODES_BY_DAY_SQL),
    (transactions.run_failure_rate_by_app_day, transactions.FAILURE_RATE_BY_APP_DAY_SQL),
    (transactions.run_revenue_rollup_provider_app_day,
     transactions.REVENUE_ROLLUP_PROVIDER_APP_DAY_SQL),
    (transactions.run_ussd_session_summary, transactions.USSD_SESSION_SUMMARY_SQL),
    (transactions.run_layer_overlap_by_day, transactions.LAYER_OVERLAP_BY_DAY_SQL),
    (transactions.run_batch_stream_agreement, transactions.BATCH_STREAM_AGREEMENT_SQL),
    (audits.run_line_quality_by_file, audits.LINE_QUALITY_BY_FILE_SQL),
    (audits.run_repeated_lines, audits.REPEATED_LINES_SQL),
    (audits.run_late_lines_by_day, audits.LATE_LINES_BY_DAY_SQL),
    (audits.run_topic_partition_audit, audits.TOPIC_PARTITION_AUDIT_SQL),
    (audits.run_late_messages, audits.LATE_MESSAGES_SQL),
    (audits.run_landing_lag_by_node, audits.LANDING_LAG_BY_NODE_SQL),
    (subscribers.run_weekly_subscriber_retention, subscribers.WEEKLY_SUBSCRIBER_RETENTION_SQL),
    (outages.run_operator_outage_windows, outages.OPERATOR_OUTAGE_WINDOWS_SQL),
    (outages.run_outage_affected_subscribers, outages.OUTAGE_AFFECTED_SUBSCRIBERS_SQL),
    (subscribers.run_last_success_before_failure, subscribers.LAST_SUCCESS_BEFORE_FAILURE_SQL),
    (closing.run_daily_close_with_corrections, closing.DAILY_CLOSE_SQL),
    (erasure.run_subscriber_erasure, erasure.SUBSCRIBER_ERASURE_SQL),
    (typed.run_typed_transaction_table, typed.TYPED_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_reference_sql(spark, dataset, run, sql):
    folder = tables_dir(dataset)
    n = assert_same_rows(run(spark, folder), duck_for(folder), sql)
    assert n > 0
