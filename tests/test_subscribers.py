"""Sessions, last successes and reach of subscribers. All records are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglake.functions import split_fields
from loglake.plans import subscribers
from loglake.sources.topic import MESSAGE_SCHEMA
from tests.conftest import duck_for, tables_dir
from tests.log_lines import line

NOON = dt.datetime(2026, 3, 1, 12)


def test_last_success_of_a_busy_subscriber(spark):
    # Every 20 minutes a success and two failures, one of them at the success's own time.
    texts = [(f"{kind}{n:04d}", line(time_stamp=f"{NOON + dt.timedelta(minutes=20 * n + late):%Y-%m-%d %H:%M:%S}", msisdn="m", response_code=code))
             for n in range(400) for kind, late, code in (("b", 0, "S1000"), ("a", 0, "S1000"), ("f", 0, "E1"), ("g", 5, "E1"))]
    table = spark.createDataFrame(texts, "id string, text string").select("id", split_fields("text").alias("tokens"))
    got = {r["id"]: r["last_success_id"] for r in subscribers.last_success_before_failure(table).collect()}
    assert got == {f"f{n:04d}": f"b{n - 1:04d}" if n else None for n in range(400)} | {f"g{n:04d}": f"b{n:04d}" for n in range(400)}


def test_reach_is_within_its_error(spark, scratch):
    folder = tables_dir("odd")
    exact = {tuple(r[:3]): r[3] for r in duck_for(folder).execute(subscribers.SUBSCRIBER_REACH_SQL).fetchall()}
    got = {tuple(r)[:3]: r["subscribers"] for r in subscribers.run_subscriber_reach_by_span(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - n) <= max(5 if n < 100 else 0, 0.05 * n) for key, n in exact.items())
    lines = spark.range(90000).select(F.format_string(line(time_stamp="2026-03-%02d", app_id="a", msisdn="%d"),
                                                      F.col("id") % 9 + 1, F.col("id") % 40000).alias("value"))
    subscribers.store_daily_reach(lines, spark.createDataFrame([], MESSAGE_SCHEMA), f"{scratch}/daily")
    daily = subscribers.read_daily_reach(spark, f"{scratch}/daily")
    days = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    seen = len({i % 40000 for i in range(90000) if i % 9 + 1 in (2, 3)})
    assert abs(subscribers.reach_between(daily, *days).first()["subscribers"] - seen) <= 0.05 * seen
