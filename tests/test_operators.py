"""Unit tests of the operators on small rows built here, odd rows included.

All log lines and topic records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loglake.operators.order import with_running_max_before
from loglake.operators.parse import batch_report_rows, classify_lines, speed_report_rows
from loglake.plans.batch import MalformedLogError, build_batch_view_strict
from loglake.plans.serving import merge_summary_counts, reconcile_report_by_day, refresh_report
from loglake.sources.topic import MESSAGE_SCHEMA
from loglake.sources.views import read_view
from loglake.spec import REPORT
from loglake.streaming.counts import arrival_counts
from loglake.streaming.records import first_arrival_per_transaction

BASE_ROW = ("2024-01-02", "f3", "f17", "f32", "f35", "f50")


def base_fields() -> list[str]:
    fields = [f"f{i}" for i in range(1, 61)]
    fields[1] = "2024-01-02 03:04:05"
    return fields


def line(fields: list[str]) -> str:
    return "|".join(fields)


def lines_df(spark, values):
    return spark.createDataFrame(
        [(v, "file:/landing/a.log", dt.datetime(2024, 1, 2, 4)) for v in values],
        "value string, file_path string, file_mtime timestamp",
    )


def messages_df(spark, payloads, times=None):
    rows = []
    for i, p in enumerate(payloads):
        t = times[i] if times else dt.datetime(2024, 1, 2, 4, 0, i)
        value = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        rows.append((None, value, "tx", 0, i, t, 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def report_rows(df):
    return [tuple(r) for r in df.collect()]


# ---------------------------------------------------------------- malformed lines


def test_well_formed_variants_give_the_base_row_in_both_parsers(spark):
    f = base_fields()
    variants = [
        line(f + ["x", "y"]),            # 62 fields
        line(f[:50]),                    # 50 fields
    ]
    for v in variants:
        assert report_rows(batch_report_rows(lines_df(spark, [v]), strict=True)) == [BASE_ROW]
        assert report_rows(speed_report_rows(messages_df(spark, [v]))) == [BASE_ROW]


@pytest.mark.parametrize("value", [line(base_fields()[:49]), "", line(
    ["f1", "2024-01"] + base_fields()[2:])])
def test_strict_parser_fails_on_malformed_line(spark, value):
    with pytest.raises(Exception, match="malformed log line"):
        batch_report_rows(lines_df(spark, [value]), strict=True).collect()


def test_lenient_parser_fills_missing_fields_with_null(spark):
    short = line(base_fields()[:49])
    cut_time = line(["f1", "2024-01"] + base_fields()[2:])
    rows = report_rows(speed_report_rows(messages_df(spark, [short, "", None, cut_time])))
    assert rows[0] == BASE_ROW[:5] + (None,)
    assert rows[1] == (None,) * 6
    assert rows[2] == (None,) * 6
    assert rows[3] == ("2024-01",) + BASE_ROW[1:]


def test_values_are_kept_byte_for_byte(spark):
    f = base_fields()
    f[1] = "not-a-date-at-all"
    f[2] = "  f3 "
    f[34] = ""
    got = report_rows(batch_report_rows(lines_df(spark, [line(f)]), strict=True))
    assert got == [("not-a-date", "  f3 ", "f17", "f32", "", "f50")]


def test_quoted_pipe_still_splits_and_shifts_later_fields(spark):
    f = base_fields()
    f[3] = '"a|b"'
    got = report_rows(batch_report_rows(lines_df(spark, [line(f)]), strict=True))
    assert got == [("2024-01-02", "f3", "f16", "f31", "f34", "f49")]


def test_invalid_utf8_is_replaced_not_dropped(spark):
    f = base_fields()
    payload = line(f).encode("utf-8").replace(b"f12", b"f\xff\xfe12")
    got = report_rows(speed_report_rows(messages_df(spark, [payload])))
    assert got == [BASE_ROW]


def test_classify_lines_names_the_first_reason(spark):
    short_and_cut = line(["f1", "2024"] + base_fields()[2:40])
    cut = line(["f1", "2024"] + base_fields()[2:])
    rows = classify_lines(lines_df(spark, [short_and_cut, cut, line(base_fields()), ""])).collect()
    assert [r["reason"] for r in rows] == ["short_line", "short_time_stamp", None, "short_line"]


# ---------------------------------------------------------------- blockwise running maximum


@pytest.mark.parametrize("block", [1, 3, 7, 1 << 20])
def test_running_max_before_matches_brute_force(spark, block):
    rng = random.Random(block)
    rows = []
    for part in range(3):
        offset = 0
        for _ in range(40):
            offset += rng.choice([1, 1, 1, 2, 5])
            rows.append(Row(topic="t", partition=part, offset=offset, v=rng.randint(0, 50)))
    df = spark.createDataFrame(rows)
    got = {
        (r.partition, r.offset): r.prev
        for r in with_running_max_before(df, ["topic", "partition"], "offset", "v", "prev", block).collect()
    }
    for r in rows:
        earlier = [x.v for x in rows if x.partition == r.partition and x.offset < r.offset]
        assert got[(r.partition, r.offset)] == (max(earlier) if earlier else None)


# ---------------------------------------------------------------- streams, step by step


def _sms_payload(day: str, app: str, channel: str) -> str:
    f = base_fields()
    f[1] = f"{day} 00:00:00"
    f[4] = app
    f[9] = channel
    f[15] = "mt"
    return line(f)


def test_arrival_counts_watermark_steps(spark, scratch):
    """One-second watermark, append mode: groups close once the watermark passes them; a late row
    is dropped, and a row the filter rejects does not move the watermark."""
    archive, out, ckpt = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ckpt"
    t0 = dt.datetime(2024, 1, 2, 0, 0, 0)
    steps = [
        [(10, "A", "sms"), (10, "A", "sms"), (11, "A", "sms"), (20, "A", "sms")],
        [(12, "A", "sms"), (20, "A", "sms"), (21, "B", "sms")],
        [(100, "Z", "ussd")],
        [(200, "Z", "sms")],
    ]
    expected = [
        {("A", 2), ("A", 1)},
        {("A", 2)},
        set(),
        {("B", 1)},
    ]
    seen: list = []
    for i, step in enumerate(steps):
        payloads = [_sms_payload("2024-01-02", app, ch) for _, app, ch in step]
        times = [t0 + dt.timedelta(seconds=s) for s, _, _ in step]
        messages_df(spark, payloads, times).write.mode("append").parquet(archive)
        records = spark.readStream.schema(MESSAGE_SCHEMA).parquet(archive)
        q = (arrival_counts(records).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
        q.awaitTermination()
        now = [(r.app_id, r["count"]) for r in spark.read.parquet(out).collect()]
        new = list(now)
        for x in seen:
            new.remove(x)
        assert set(new) == expected[i] and len(new) == len(expected[i]), (i, new)
        seen = now


def test_stream_dedup_keeps_one_row_per_id_across_triggers(spark, scratch):
    archive, out, ckpt = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ckpt"
    f = base_fields()
    f[0] = "000000000000001"
    first = line(f)
    f2 = list(f)
    f2[2] = "resent"
    other = base_fields()
    other[0] = "000000000000002"
    for batch in ([first, line(other)], [line(f2), first]):
        messages_df(spark, batch).write.mode("append").parquet(archive)
        records = spark.readStream.schema(MESSAGE_SCHEMA).parquet(archive)
        (first_arrival_per_transaction(records).writeStream.format("parquet")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out).awaitTermination())
    rows = spark.read.parquet(out).collect()
    assert sorted(r.id for r in rows) == ["000000000000001", "000000000000002"]
    assert {r.sp_id for r in rows if r.id.endswith("1")} == {"f3"}


# ---------------------------------------------------------------- sinks and serving


def test_strict_failure_leaves_the_earlier_view(spark, scratch):
    view = f"{scratch}/view"
    build_batch_view_strict(spark, lines_df(spark, [line(base_fields())]), view)
    with pytest.raises(MalformedLogError):
        build_batch_view_strict(spark, lines_df(spark, [line(base_fields()), ""]), view)
    assert report_rows(read_view(spark, view)) == [BASE_ROW]


def test_refresh_is_idempotent_and_a_missing_view_keeps_the_table(spark, scratch):
    batch_view, speed_view = f"{scratch}/batch", f"{scratch}/speed"
    rows = spark.createDataFrame([BASE_ROW, BASE_ROW, (None,) * 6], REPORT.schema())
    rows.write.parquet(batch_view)
    rows.limit(1).write.parquet(speed_view)
    table = "report_refresh_test"
    refresh_report(spark, batch_view, speed_view, table, f"{scratch}/table")
    first = sorted(map(str, spark.table(table).collect()))
    refresh_report(spark, batch_view, speed_view, table)
    assert sorted(map(str, spark.table(table).collect())) == first
    assert len(first) == 4
    with pytest.raises(Exception):
        refresh_report(spark, batch_view, f"{scratch}/missing", table)
    assert sorted(map(str, spark.table(table).collect())) == first


def test_summary_merge_prefers_fresh_counts_and_sums_old_partials(spark):
    fresh = spark.createDataFrame([("d1", "A", 5), ("d2", "B", 1)], "time_stamp string, app_id string, count long")
    old = spark.createDataFrame(
        [("d1", "A", 2), ("d1", "A", 1), ("d0", "A", 3), ("d0", "A", 4), ("d0", " A", 1)],
        "time_stamp string, app_id string, count long",
    )
    got = {(r.time_stamp, r.app_id): r["count"] for r in merge_summary_counts(fresh, old).collect()}
    assert got == {("d1", "A"): 5, ("d2", "B"): 1, ("d0", "A"): 7, ("d0", " A"): 1}


def test_reconcile_treats_null_columns_and_days_as_equal(spark):
    schema = REPORT.schema()
    published = spark.createDataFrame([(None,) * 6, ("d1", "s", None, "o", "", "1")], schema)
    fresh = spark.createDataFrame([(None,) * 6, ("d1", "s", None, "o", "", "1"),
                                   ("d1", "s", None, "o", "", "1")], schema)
    got = {r.day: (r.published, r.fresh, r.diff, r.same_rows)
           for r in reconcile_report_by_day(published, fresh).collect()}
    assert got == {None: (1, 1, 0, True), "d1": (1, 2, 1, False)}


def test_bad_utf8_and_short_payloads_are_quarantined_with_reasons(spark):
    from loglake.streaming.records import quarantined_payloads

    cut = line(["f1", "2024"] + base_fields()[2:])
    df = messages_df(spark, [None, b"\xff|x", "a|b", cut, line(base_fields())])
    got = [r.reason for r in quarantined_payloads(df).orderBy("offset").collect()]
    assert got == ["null_payload", "bad_utf8", "short_line", "short_time_stamp"]
    assert quarantined_payloads(df).where(F.col("reason") == "bad_utf8").first().payload == "�|x"


def test_console_sink_takes_every_new_row(spark, scratch):
    """The rows are printed by the JVM; the query's progress shows they were all written."""
    from loglake.streaming.records import start_console_sink

    archive = f"{scratch}/topic"
    messages_df(spark, [line(base_fields()), "", None]).write.parquet(archive)
    records = spark.readStream.schema(MESSAGE_SCHEMA).parquet(archive)
    q = start_console_sink(records, f"{scratch}/ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    assert sum(p["numInputRows"] for p in q.recentProgress) == 3
    assert q.exception() is None


def test_topic_subscription_explains_a_missing_connector(spark):
    from loglake.sources.topic import subscribe_topic

    try:
        df = subscribe_topic(spark, "localhost:9", "sdp.tx")
    except RuntimeError as exc:
        assert "Kafka connector" in str(exc)
    else:
        assert df.isStreaming and "value" in df.columns


def test_topic_publishing_explains_a_missing_connector(spark, scratch):
    import os

    from loglake.sinks.topic import publish_stream_to_topic
    from loglake.sources.files import stream_landed_lines

    os.makedirs(f"{scratch}/spool")
    lines = stream_landed_lines(spark, f"{scratch}/spool")
    try:
        q = publish_stream_to_topic(lines, "localhost:9", "sdp.tx", f"{scratch}/ckpt")
    except RuntimeError as exc:
        assert "Kafka connector" in str(exc)
    else:
        q.stop()


def test_files_of_a_micro_batch_are_looked_up_by_few_tasks(spark, scratch):
    import os

    from loglake.sources.files import LISTING_TASKS, stream_landed_lines
    from loglake.streaming.speed import start_spool_view

    os.makedirs(f"{scratch}/spool")
    for n in range(LISTING_TASKS + 50):
        with open(f"{scratch}/spool/{n}.log", "w") as f:
            f.write("a|b\n")
    query = start_spool_view(stream_landed_lines(spark, f"{scratch}/spool"), f"{scratch}/view", f"{scratch}/checkpoint",
                             {"availableNow": True})
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) == LISTING_TASKS
    assert spark.read.parquet(f"{scratch}/view").count() == LISTING_TASKS + 50
