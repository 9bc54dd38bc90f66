"""Changelogs stay short, and join state is dropped, however long a stream runs. All records are made up."""

from __future__ import annotations

import datetime as dt
import os

from loglake.sources.topic import MESSAGE_SCHEMA, stream_message_archive
from loglake.streaming.counts import daily_counts
from loglake.streaming.state import start_with_state_partitions
from loglake.streaming.ussd import EXCHANGE_COLUMNS, first_replies, ussd_exchanges
from tests.log_lines import line

NOON = dt.datetime(2026, 3, 1, 12)


def send(spark, folder: str, minute: int, **fields: str) -> None:
    row = (None, line(**fields).encode(), "t", 0, minute, NOON + dt.timedelta(minutes=minute), 0)
    spark.createDataFrame([row], MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def test_waiting_requests_survive_a_restart_and_leave_the_state(spark, scratch):
    archive = f"{scratch}/topic"

    def take() -> tuple[dict, int]:
        writer = ussd_exchanges(stream_message_archive(spark, archive), "1 hour", "10 minutes").writeStream.format("parquet") \
            .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True)
        query = start_with_state_partitions(spark, lambda: writer.start(f"{scratch}/out"), 1)
        query.awaitTermination()
        found = first_replies(spark.read.schema(EXCHANGE_COLUMNS).parquet(f"{scratch}/out")).collect()
        replies = {r["offset"]: r["replied_at"] and (r["replied_at"] - NOON).seconds // 60 for r in found}
        return replies, query.lastProgress["stateOperators"][0]["numRowsTotal"]

    ussd = {"channel_type": "ussd", "session_id_ussd": "s"}
    send(spark, archive, 0, travel_direction="mo", **ussd)
    send(spark, archive, 9, travel_direction="mt", **(ussd | {"session_id_ussd": "other"}))
    assert take() == ({0: None}, 2)
    send(spark, archive, 20, travel_direction="mt", **ussd)
    send(spark, archive, 15, travel_direction="mt", **ussd)
    assert take()[0] == {0: 15}
    send(spark, archive, 600, travel_direction="mo", **ussd)
    replies, held = take()
    assert replies == {0: 15, 600: None} and held == 1
