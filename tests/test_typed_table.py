"""The typed table's layout on disk and its quarantine. All lines are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loglake.plans import typed
from tests.log_lines import line


def test_a_day_reads_its_own_folder_and_columns(spark, scratch):
    good = line(id="1", time_stamp="2026-03-01 23:59:59.5", sp_revenue="1.5", charge_amount="1,5", balance_sp="0" * 37)
    texts = [good, good, good.replace("03-01", "03-02"), line(time_stamp="2026-02-30 00:00:00"), "", "a|b", "|" * 48, "|" * 49]
    lines = spark.createDataFrame([(text, f"file {i}") for i, text in enumerate(texts)], "value string, file_path string")
    typed.build_typed_transactions(lines, f"{scratch}/table", f"{scratch}/quarantine")
    table = typed.read_typed_transactions(spark, f"{scratch}/table")
    day = table.where(F.col("day") == dt.date(2026, 3, 1)).select("id", "time_stamp", "sp_revenue", "charge_amount", "balance_sp", "ad_name")
    assert [tuple(r) for r in day.collect()] == [("1", dt.datetime(2026, 3, 1, 23, 59, 59, 500000), Decimal("1.50"), None, None, "")] * 2
    plan = day.select("id")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "ReadSchema: struct<id:string>" in plan
    rejected = spark.read.parquet(f"{scratch}/quarantine/*").collect()
    assert {(r["file_path"], r["reason"]) for r in rejected} == {
        ("file 3", "bad_time"), ("file 4", "short_line"), ("file 5", "short_line"), ("file 6", "short_line"), ("file 7", "bad_time")}
    with pytest.raises(Exception):
        typed.build_typed_transactions(lines.withColumn("value", F.raise_error(F.lit("made-up failure"))),
                                       f"{scratch}/table", f"{scratch}/quarantine")
    assert typed.read_typed_transactions(spark, f"{scratch}/table").count() == 3
