"""Behaviour of the serving jobs over time: retries, idempotence, per-day replacement.

All rows are made up for the tests.
"""

from __future__ import annotations

import time

from loglake.plans.serving import (
    create_report_by_day,
    read_report_by_day,
    replace_report_days,
    upsert_daily_summary,
)
from loglake.sinks.tables import create_table_if_absent, overwrite_table
from loglake.spec import REPORT
from loglake.streaming.serving_loop import start_report_refresh_loop

ROW_A = ("2024-01-01", "s1", "sms", "op", "1.00", "2.00")
ROW_B = ("2024-01-02", "s2", "sms", "op", "", "0.00")


def rows(spark, *values):
    return spark.createDataFrame(list(values), REPORT.schema())


def test_refresh_loop_survives_a_failed_refresh(spark, scratch):
    batch_view, speed_view = f"{scratch}/batch", f"{scratch}/speed"
    rows(spark, ROW_A).write.parquet(batch_view)
    table = "report_loop_test"
    outcomes: list = []
    q = start_report_refresh_loop(spark, batch_view, speed_view, table, f"{scratch}/ckpt",
                                  location=f"{scratch}/table", period="1 second", outcomes=outcomes)
    try:
        deadline = time.monotonic() + 120
        while not outcomes and time.monotonic() < deadline:
            time.sleep(0.2)
        assert outcomes and outcomes[0][1] is False, outcomes   # the speed view is missing
        rows(spark, ROW_B).write.parquet(speed_view)
        while not any(ok for _, ok in outcomes) and time.monotonic() < deadline:
            time.sleep(0.2)
        assert any(ok for _, ok in outcomes), outcomes
        assert q.isActive
    finally:
        q.stop()
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [ROW_A, ROW_B]


def test_daily_summary_upsert_is_idempotent(spark, scratch):
    table = "summary_upsert_test"
    create_table_if_absent(spark, table, "time_stamp STRING, app_id STRING, count BIGINT", f"{scratch}/t")
    schema = "time_stamp string, app_id string, count long"
    overwrite_table(spark.createDataFrame([("d1", "A", 1), ("d1", "A", 2), ("d0", "B", 5)], schema), table)
    fresh = spark.createDataFrame([("d1", "A", 7), ("d2", "C", 1)], schema)
    upsert_daily_summary(spark, fresh, table)
    first = sorted(tuple(r) for r in spark.table(table).collect())
    upsert_daily_summary(spark, fresh, table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == first
    assert first == [("d0", "B", 5), ("d1", "A", 7), ("d2", "C", 1)]


def test_report_refresh_by_day_replaces_only_touched_days(spark, scratch):
    table = "report_by_day_test"
    create_report_by_day(spark, table, f"{scratch}/t")
    null_day = (None, "s", "n", "o", "r", "t")
    empty_day = ("", "s", "n", "o", "r", "t")
    replace_report_days(rows(spark, ROW_A, ROW_B, null_day, empty_day), table)
    fresh = rows(spark, ("2024-01-02", "new", "sms", "op", "3.00", "4.00"), null_day)
    replace_report_days(fresh, table)
    once = sorted(map(str, read_report_by_day(spark, table).collect()))
    replace_report_days(fresh, table)
    assert sorted(map(str, read_report_by_day(spark, table).collect())) == once
    got = sorted((tuple(r) for r in read_report_by_day(spark, table).collect()), key=str)
    want = [ROW_A, empty_day, null_day, ("2024-01-02", "new", "sms", "op", "3.00", "4.00")]
    assert got == sorted(want, key=str)
