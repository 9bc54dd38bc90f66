"""Outages that last for centuries take no more memory than others. All lines are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglake.functions import split_fields
from loglake.plans.outages import outage_windows
from tests.log_lines import line


def test_gaps_between_far_away_times(spark):
    seen = [("0001-01-02 00:00:00", "S1000"), ("1900-05-05 05:05:05", "E1"), ("2026-03-01 10:00:00", "E1"),
            ("2026-03-01 10:05:00", "S1000"), ("2026-03-01 10:06:00", "E1"), ("2026-03-01 10:10:00", "S1000"),
            ("2026-03-01 10:10:00", "E1"), ("2026-03-01 10:40:00", "S1000"), ("2026-03-01 10:41:00", "E1"),
            ("9999-12-30 00:00:00", "S1000"), ("9999-12-30 00:01:00", "E1")]
    texts = [(line(time_stamp=at, response_code=code, operator_name="op"),) for at, code in seen]
    table = spark.createDataFrame(texts, "text string").select(split_fields("text").alias("tokens"))
    got = outage_windows(table).select(F.date_format("gap_start", "yyyy-MM-dd HH:mm"), F.date_format("gap_end", "yyyy-MM-dd HH:mm"),
                                       "n_failed").collect()
    assert sorted(map(tuple, got)) == [("0001-01-02 00:00", "2026-03-01 10:05", 2), ("2026-03-01 10:40", "9999-12-30 00:00", 1)]
