"""The batch view, serving and streaming jobs end with the rows their reference SQL states.

These jobs write views, tables, checkpoints and stream sinks under the session's shared
checkpoint folder; the comparison is on what the job's output holds afterwards.
"""

from __future__ import annotations

import pytest

from loglake.plans import batch, serving
from loglake.streaming import jobs
from tests.conftest import assert_same_rows, duck_for, tables_dir

CASES = [
    (batch.run_batch_view_strict, batch.BATCH_VIEW_STRICT_SQL),
    (batch.run_batch_view_quarantine, batch.BATCH_VIEW_SQL),
    (serving.run_serving_report_refresh, serving.REPORT_REFRESH_SQL),
    (serving.run_report_with_layer_cutoff, serving.REPORT_WITH_LAYER_CUTOFF_SQL),
    (serving.run_report_refresh_by_day, serving.REPORT_REFRESH_BY_DAY_SQL),
    (serving.run_report_reconciliation_by_day, serving.REPORT_RECONCILIATION_BY_DAY_SQL),
    (serving.run_scan_report_table, serving.SCAN_REPORT_TABLE_SQL),
    (serving.run_daily_summary_publish, serving.DAILY_SUMMARY_PUBLISH_SQL),
    (serving.run_daily_summary_upsert, serving.DAILY_SUMMARY_UPSERT_SQL),
    (jobs.run_speed_view_from_topic, jobs.SPEED_VIEW_SQL),
    (jobs.run_stream_count_by_arrival, jobs.ARRIVAL_COUNTS_SQL),
    (jobs.run_stream_complete_counts, jobs.COMPLETE_COUNTS_SQL),
    (jobs.run_stream_daily_counts_update, jobs.DAILY_COUNTS_SQL),
    (jobs.run_stream_hourly_sms_mt_windows, jobs.HOURLY_SMS_MT_WINDOWS_SQL),
    (serving.run_summary_by_chosen_query, serving.SUMMARY_BY_CHOSEN_QUERY_SQL),
    (jobs.run_stream_counts_by_chosen_query, jobs.CHOSEN_COUNTS_SQL),
    (jobs.run_stream_failure_alerts, jobs.FAILURE_ALERTS_SQL),
    (jobs.run_stream_operator_revenue_hourly, jobs.OPERATOR_REVENUE_HOURLY_SQL),
    (jobs.run_payload_quarantine, jobs.PAYLOAD_QUARANTINE_SQL),
    (jobs.run_stream_subscriber_sessions, jobs.SUBSCRIBER_SESSIONS_SQL),
    (jobs.run_stream_repeated_failure_alerts, jobs.REPEATED_FAILURES_SQL),
    (jobs.run_stream_ussd_replies, jobs.USSD_REPLIES_SQL),
    (jobs.run_serving_report_refresh_loop, serving.REPORT_REFRESH_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_output_matches_reference_sql(spark, dataset, run, sql):
    folder = tables_dir(dataset)
    assert_same_rows(run(spark, folder), duck_for(folder), sql)
