"""Records leave the speed view once landed, while its stream goes on. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from loglake.sources.topic import MESSAGE_SCHEMA, stream_message_archive
from loglake.streaming import expiry
from tests.log_lines import line


def record(number: int, ident: str) -> tuple:
    return None, line(id=ident, time_stamp="2026-03-01 10:00:00").encode(), "t", 0, number, dt.datetime(2026, 3, 1, 10), 0


def test_records_that_arrive_during_an_expiry_stay(spark, scratch, monkeypatch):
    archive, view = f"{scratch}/topic", f"{scratch}/view"
    first, second, third = (f"{n:015d}" for n in (1, 2, 3))

    def send(*records: tuple) -> None:
        # One file, so that the stream takes them in one micro-batch.
        spark.createDataFrame(list(records), MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(archive)

    def start():
        return expiry.start_expirable_view(stream_message_archive(spark, archive), view, f"{scratch}/checkpoint", keep_seconds=0)

    def holds(*ids: str | None) -> bool:
        return Counter(r["id"] for r in expiry.read_expirable_view(spark, view).collect()) == Counter(ids)

    def publish_late(*args, **options):
        send(record(5, first), record(6, third))
        query.processAllAvailable()
        return publish(*args, **options)

    landed = spark.createDataFrame([(line(id=i, time_stamp="2026-03-01 10:00:00"), "f") for i in (first, "")]
                                   + [(line(id=second, time_stamp="2026"), "f"), (second, "f")], "value string, file_path string")
    publish = expiry.publish_version
    assert holds()
    send(record(1, first), record(2, first), record(3, second), record(4, ""), (None, None, "t", 0, 9, dt.datetime(2026, 3, 1), 0))
    query = start()
    try:
        query.processAllAvailable()
        assert holds(first, first, second, "", None)
        with monkeypatch.context() as late:
            late.setattr(expiry, "publish_version", publish_late)
            expiry.expire_landed(landed, view)
        assert holds(second, "", None, first, third)
        for _ in range(2):
            expiry.expire_landed(landed, view)
            assert holds(second, "", None, third)
        send(record(7, third))
        query.processAllAvailable()
        # What the versions cover is gone from the stream's own folders.
        assert [folder for folder in os.listdir(f"{view}/records") if folder.startswith("batch_id")] == ["batch_id=2"]
    finally:
        query.stop()
    send(record(8, third))
    query = start()
    query.processAllAvailable()
    query.stop()
    assert holds(second, "", None, third, third, third)
