"""Reports that need a few bytes of each line neither sort nor shuffle whole lines."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from loglake.operators.dedup import unique_transaction_texts
from loglake.plans import audits, traffic, transactions
from loglake.plans.inputs import messages_of
from tests.conftest import tables_dir
from tests.log_lines import line


@pytest.mark.parametrize("run", [
    audits.run_topic_partition_audit, audits.run_late_messages, traffic.run_time_stamp_formats,
    traffic.run_approx_subscribers_by_app_day, transactions.run_layer_overlap_by_day,
])
def test_no_text_in_sorts_and_aggregations(spark, run):
    plan = run(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan()
    found, stack = [], [plan]
    while stack:
        node = stack.pop()
        kids = node.inputPlan().children() if node.nodeName() == "AdaptiveSparkPlan" else node.children()
        stack += [kids.apply(i) for i in range(kids.size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.inputPlan())
        if re.search("Sort|Exchange|Aggregate", node.nodeName()):
            found += [str(c.output().mkString(",")) for c in (node.children().apply(0),)]
    assert found
    assert not [columns for columns in found if re.search(r"\b(value|text|tokens)#", columns)]


def test_texts_end_after_the_last_field_read(spark):
    """Cut texts choose the same occurrence as whole ones, also where one field begins like another."""
    values = [line(id="1" * 15, sp_id=sp_id, ad_content=ad) for sp_id, ad in (("b", "x"), ("a", "y" * 5000), ("a!", "z"))]
    lines = spark.createDataFrame([(v, "f", dt.datetime(2026, 3, 1)) for v in values], "value string, file_path string, file_mtime timestamp")
    messages = messages_of(spark, tables_dir("sf0.001")).limit(0)
    cut, whole = (unique_transaction_texts(lines, messages, last).first() for last in ("sp_id", None))
    assert cut["tokens"][2] == whole["tokens"][2] == "a!" and cut["n_seen"] == 3
    assert len(cut["text"]) < 30


def test_lines_landed_once_are_not_shuffled(spark):
    """Whole lines meet by value only after the join that leaves those landed twice."""
    rows = [(f"line {i}", f"f{i % 7}") for i in range(500)] + [("line 3", "a"), ("", "a"), ("", "b"), (None, "a"), (None, "b")]
    found = audits.repeated_lines(spark.createDataFrame(rows, "value string, file_path string"))
    assert [tuple(r) for r in found.collect()] == [("line 3", 2, 2, "a")]
    plan = audits.run_repeated_lines(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    below_join = plan[plan.index("BroadcastHashJoin"):]
    assert "hashpartitioning" not in below_join
