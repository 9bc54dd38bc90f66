"""The export for outside analysts names no subscriber but lets each be followed."""

from __future__ import annotations

from loglake.operators.dedup import unique_transaction_texts
from loglake.plans.inputs import lines_of, messages_of
from loglake.plans.subscribers import run_masked_transaction_export
from tests.conftest import tables_dir

# Made up for the test.
KEY, OTHER_KEY = b"first test key", b"second test key"


def _tokens(spark, key):
    return {r["id"]: r["subscriber"] for r in run_masked_transaction_export(spark, tables_dir("sf0.001"), key).collect()}


def test_tokens_follow_subscribers_and_key(spark):
    folder = tables_dir("sf0.001")
    found = unique_transaction_texts(lines_of(spark, folder), messages_of(spark, folder))
    numbers = {r["id"]: r["tokens"][23] for r in found.collect()}
    tokens = _tokens(spark, KEY)
    assert tokens.keys() == numbers.keys()
    pairs = {(numbers[i], tokens[i]) for i in numbers}
    assert len(pairs) == len(set(numbers.values())) == len(set(tokens.values()))
    assert all((token is None) == (number == "") for number, token in pairs)
    assert tokens == _tokens(spark, KEY)
    assert not set(filter(None, tokens.values())) & set(_tokens(spark, OTHER_KEY).values())
