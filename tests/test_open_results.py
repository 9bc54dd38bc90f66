"""Queries whose result is not fixed row for row, checked against brute force within their bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from loglake.operators.parse import speed_report_rows
from loglake.plans import batch, traffic, transactions
from loglake.plans.inputs import messages_of
from loglake.streaming import jobs
from tests.conftest import duck_for, rows_as_multiset, tables_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_charge_quantiles_are_observed_values_within_one_percent_of_rank(spark, dataset):
    folder = tables_dir(dataset)
    got = {r.app_id: r for r in transactions.run_approx_charge_quantiles_by_app(spark, folder).collect()}
    sql = f"""
        SELECT t[5] AS app_id, CAST(t[20] AS DECIMAL(20,2)) AS charge
        FROM {transactions._sql.UNIQUE_TRANSACTIONS}
        WHERE regexp_full_match(t[20], '[0-9]+(\\.[0-9]{{1,2}})?')
    """
    charges = defaultdict(list)
    for app, charge in duck_for(folder).execute(sql).fetchall():
        charges[app].append(charge)
    assert set(got) == set(charges)
    for app, values in charges.items():
        values.sort()
        n = len(values)
        row = got[app]
        assert row.n == n
        for q, estimate in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            assert estimate in values
            first = values.index(estimate) + 1
            last = n - values[::-1].index(estimate)
            slack = 0.01 * n
            assert first - slack <= target <= last + slack, (app, q, estimate, first, last, target)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_subscribers_within_stated_error(spark, dataset):
    folder = tables_dir(dataset)
    got = {(r.day, r.app_id): r for r in traffic.run_approx_subscribers_by_app_day(spark, folder).collect()}
    from loglake.plans.sql_fragments import LAYER_TEXTS

    sql = f"""
        SELECT substr(t[2], 1, 10), t[5], count(*), count(DISTINCT nullif(t[24], ''))
        FROM {LAYER_TEXTS} WHERE len(t) >= 50 GROUP BY 1, 2
    """
    exact = {(d, a): (n, x) for d, a, n, x in duck_for(folder).execute(sql).fetchall()}
    assert set(got) == set(exact)
    for key, (n, x) in exact.items():
        assert got[key].n_rows == n
        est = got[key].subscribers
        if x < 100:
            assert abs(est - x) <= 5, (key, est, x)
        else:
            assert abs(est - x) <= 0.05 * x, (key, est, x)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_dedup_keeps_one_row_per_id_from_one_of_its_records(spark, dataset):
    folder = tables_dir(dataset)
    got = jobs.run_stream_dedup_by_transaction(spark, folder).collect()
    sql = f"""
        SELECT t[1], substr(t[2], 1, 10), t[3], t[17], t[32], t[35], t[50]
        FROM (SELECT string_split({transactions._sql.PAYLOAD_TEXT}, '|') AS t FROM sdp_messages)
        WHERE len(t) >= 50 AND regexp_full_match(t[1], '[0-9]{{15}}')
    """
    candidates = defaultdict(set)
    for row in duck_for(folder).execute(sql).fetchall():
        candidates[row[0]].add(tuple(row[1:]))
    ids = Counter(r.id for r in got)
    assert set(ids) == set(candidates) and max(ids.values()) == 1
    for r in got:
        assert tuple(r)[1:] in candidates[r.id]


def test_preview_is_twenty_rows_of_the_view(spark):
    folder = tables_dir("sf0.01")
    shown = Counter(tuple(r) for r in batch.run_preview_rows(spark, folder).collect())
    view = Counter(tuple(r) for r in duck_for(folder).execute(batch.BATCH_VIEW_SQL).fetchall())
    assert sum(shown.values()) == min(20, sum(view.values()))
    assert not shown - view


def test_reports_from_stored_transactions_equal_direct_reports(spark, scratch):
    from loglake.plans.inputs import lines_of, messages_of

    folder = tables_dir("sf0.01")
    transactions.build_transaction_reports(
        spark, lines_of(spark, folder), messages_of(spark, folder), f"{scratch}/reports"
    )
    for name in ("app_catalog", "monthly_provider_statement", "revenue_rollup_provider_app_day"):
        stored = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/reports/{name}").collect())
        direct = Counter(tuple(r) for r in getattr(transactions, f"run_{name}")(spark, folder).collect())
        assert stored == direct, name


def test_console_preview_shows_twenty_rows_of_its_batch(spark):
    """The small archive arrives as one micro-batch."""
    folder = tables_dir("sf0.001")
    shown = rows_as_multiset(jobs.run_stream_console_preview(spark, folder).collect())
    assert sum(shown.values()) == 20
    assert not shown - rows_as_multiset(speed_report_rows(messages_of(spark, folder)).collect())
