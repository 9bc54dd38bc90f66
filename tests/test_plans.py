"""Physical plan shape: everything stays in the JVM, the view pipelines never shuffle, scans read
only the columns a query needs, and counts aggregate partially before their shuffle."""

from __future__ import annotations

import pytest

from loglake.operators.layers import merge_views
from loglake.operators.parse import batch_report_rows, classify_lines, speed_report_rows
from loglake.plans import audits, inputs, serving, traffic, transactions
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas", "AggregateInPandas", "WindowInPandas")

BATCH_PLANS = [
    getattr(m, name)
    for m in (traffic, transactions, audits)
    for name in sorted(dir(m))
    if name.startswith("run_")
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", BATCH_PLANS, ids=[r.__name__ for r in BATCH_PLANS])
def test_no_python_evaluation(spark, run):
    text = plan_text(run(spark, tables_dir("sf0.01")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_view_pipelines_do_not_shuffle(spark):
    root = tables_dir("sf0.01")
    lines, messages = inputs.lines_of(spark, root), inputs.messages_of(spark, root)
    for df in (
        batch_report_rows(lines, strict=True),
        classify_lines(lines),
        speed_report_rows(messages),
        merge_views(batch_report_rows(lines, strict=False), speed_report_rows(messages)),
        serving.fresh_report_rows(lines, messages),
    ):
        text = plan_text(df)
        assert "Exchange" not in text, text


def test_flagship_reads_one_column_and_aggregates_partially(spark):
    df = traffic.run_count_by_day_app(spark, tables_dir("sf0.01"))
    text = plan_text(df)
    assert "FileScan parquet [value#" in text and "ReadSchema: struct<value:string>" in text, text
    assert "partial_count" in text
    assert text.count("Exchange") == 1


def test_predicates_split_lines_only_as_far_as_they_read(spark):
    """The SMS MT filter reads fields 10 and 16 through splits capped at 17 tokens."""
    df = traffic.run_count_by_day_app(spark, tables_dir("sf0.01"))
    condition = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines()
                 if "Filter" in line][0]
    assert "split(value#" in condition, condition
    assert ", -1)" not in condition and ", 17)" in condition, condition
