"""A failed publish leaves views and tables as they were. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglake.plans.batch import build_batch_view_quarantine
from loglake.plans.serving import refresh_report
from loglake.sinks.files import expired_versions, publish_version
from loglake.sources.views import read_view
from loglake.spec import REPORT
from loglake.workspace import VERSION, complete_versions

ROW = ("2024-01-01", "s1", "sms", "op", "1.00", "2.00")


def rows(spark, *values):
    return spark.createDataFrame(list(values), REPORT.schema())


def failing(df):
    return df.withColumn("sp_id", F.raise_error(F.lit("made-up failure")).cast("string"))


def test_failed_publish_keeps_the_view(spark, scratch):
    view = f"{scratch}/view"
    with pytest.raises(FileNotFoundError):
        read_view(spark, view)
    for _ in range(4):
        publish_version(rows(spark, ROW), view)
    with pytest.raises(Exception, match="made-up failure"):
        publish_version(failing(rows(spark, ROW, ROW)), view)
    assert [tuple(r) for r in read_view(spark, view).collect()] == [ROW]


def test_a_reader_outlives_replacements(spark, scratch):
    view = f"{scratch}/view"
    publish_version(rows(spark, ROW), view)
    reader = read_view(spark, view)
    for _ in range(5):
        publish_version(rows(spark, ROW, ROW), view)
    assert reader.count() == 1 and read_view(spark, view).count() == 2


def test_replaced_versions_go_by_age(spark, scratch):
    view = f"{scratch}/view"
    # Made up: the folder of a version that another job wrote long ago.
    foreign = f"{view}/{VERSION}{1:020d}-00000000"
    rows(spark, ROW).write.parquet(foreign)
    own = [publish_version(rows(spark, ROW), view, keep_seconds=0) for _ in range(3)]
    assert complete_versions(spark, view) == [foreign, own[-1]]
    assert expired_versions(spark, view, keep_seconds=0) == [foreign] and expired_versions(spark, view) == []


def test_a_failed_quarantine_leaves_the_view(spark, scratch):
    lines = spark.createDataFrame([("|".join(["2024-01-01"] * 50), "a"), ("short", "b")], "value string, file_path string")
    view, blocked = f"{scratch}/view", f"{scratch}/file"
    publish_version(rows(spark, ROW), view)
    with open(blocked, "w"):
        pass  # a file where the quarantine's folder should be
    with pytest.raises(Exception):
        build_batch_view_quarantine(spark, lines, view, f"{blocked}/quarantine")
    assert [tuple(r) for r in read_view(spark, view).collect()] == [ROW]


def test_failed_refresh_keeps_the_table(spark, scratch):
    batch, speed, table = f"{scratch}/batch", f"{scratch}/speed", "failed_refresh_test"
    publish_version(rows(spark, ROW), batch)
    rows(spark, ROW).write.parquet(speed)
    refresh_report(spark, batch, speed, table, f"{scratch}/table")
    with open(f"{speed}/part-broken.parquet", "wb") as file:
        file.write(b"made-up damage")
    with pytest.raises(Exception, match="(?i)parquet"):
        refresh_report(spark, batch, speed, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [ROW, ROW]
