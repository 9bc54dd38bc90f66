"""Property: the typed-value column functions agree with plain Python on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglake.functions import calendar_day, event_time, is_transaction_id, money

TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
MONEY_RE = re.compile(r"[0-9]+(\.[0-9]{1,2})?")
DAY_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

two = st.integers(0, 99).map(lambda v: f"{v:02d}")
stamp = st.builds(
    lambda y, mo, d, h, mi, s, frac, tail: f"{y:04d}-{mo}-{d} {h}:{mi}:{s}{frac}{tail}",
    st.integers(1, 9999), two, two, two, two, two,
    st.sampled_from(["", ".", ".5", ".123456", ".1234567", ",5"]),
    st.sampled_from(["", "", "", "\r", " ", "Z", "\n"]),
)
amount = st.one_of(
    st.from_regex(r"[0-9]{1,12}(\.[0-9]{0,3})?", fullmatch=True),
    st.sampled_from(["", " 1.00", "1.00 ", "-1", "1e3", "١٢", "0.5\n", ".5", "5."]),
)


def python_time(s: str):
    if not TIME_RE.fullmatch(s):
        return None
    try:
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S"
        return dt.datetime.strptime(s, fmt)
    except ValueError:
        return None


def python_money(s: str):
    return Decimal(s).quantize(Decimal("0.01")) if MONEY_RE.fullmatch(s) else None


def python_day(s: str):
    if not DAY_RE.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d").date()
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(stamp, min_size=20, max_size=60), st.lists(amount, min_size=20, max_size=60))
def test_value_functions_match_python(spark, stamps, amounts):
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = df.select("s", F.unix_micros(event_time("s")).alias("us"),
                    calendar_day(F.substring("s", 1, 10)).alias("d")).collect()
    epoch = dt.datetime(1970, 1, 1)
    for r in got:
        want = python_time(r.s)
        want_us = None if want is None else (want - epoch) // dt.timedelta(microseconds=1)
        assert r.us == want_us, r.s
        assert r.d == python_day(r.s[:10]), r.s
    mf = spark.createDataFrame([(a,) for a in amounts], "a string")
    for r in mf.select("a", money("a").alias("m"), is_transaction_id("a").alias("tid")).collect():
        assert r.m == python_money(r.a), repr(r.a)
        assert r.tid == bool(re.fullmatch(r"[0-9]{15}", r.a)), repr(r.a)
