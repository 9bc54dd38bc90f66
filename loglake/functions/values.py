"""Column expressions that read typed values out of log text fields.

Log fields are text. These expressions accept only the exact shapes the platform writes and give
NULL for anything else, so a dirty value is never silently reinterpreted. ASCII digits only: Java's
``\\d`` and ``[0-9]`` match nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions.text import _col

# Money as the platform writes it: digits, optionally a point and one or two decimals.
MONEY_PATTERN = r"\A[0-9]+(\.[0-9]{1,2})?\z"
# An event time: yyyy-MM-dd HH:mm:ss, optionally a point and 1 to 6 fraction digits, nothing else.
EVENT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# A calendar day, yyyy-MM-dd.
DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A transaction id: exactly fifteen digits.
TRANSACTION_ID_PATTERN = r"\A[0-9]{15}\z"

MONEY_TYPE = T.DecimalType(38, 2)


def money(text: Column | str) -> Column:
    """A money field as DECIMAL(38,2), or NULL when it is not digits with up to two decimals."""
    c = _col(text)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(MONEY_TYPE))


def is_money(text: Column | str) -> Column:
    """True when the field is a money amount (NULL text counts as not money)."""
    return F.coalesce(money(text).isNotNull(), F.lit(False))


def sum_money(text: Column | str) -> Column:
    """Sum of the money amounts of a group, 0.00 when no value of the group is money."""
    return F.coalesce(F.sum(money(text)), F.lit(0).cast(MONEY_TYPE)).cast(MONEY_TYPE)


def event_time(text: Column | str) -> Column:
    """A real UTC instant written exactly yyyy-MM-dd HH:mm:ss[.f{1,6}], else NULL.

    Impossible dates and hours (2026-02-30, 24:00:00) give NULL. The zone is fixed to UTC in the
    text itself (a 'Z' suffix), so the session time zone does not matter. Once the shape is
    checked, Spark's built-in string-to-timestamp cast does the parsing: about twice as fast as a
    pattern-driven parser and with the same results.
    """
    c = _col(text)
    return F.when(c.rlike(EVENT_TIME_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def calendar_day(text: Column | str) -> Column:
    """A real calendar day written exactly yyyy-MM-dd, as DATE; NULL otherwise."""
    c = _col(text)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_transaction_id(text: Column | str) -> Column:
    """Whether a field is a transaction id: exactly fifteen ASCII digits (NULL is false)."""
    return F.coalesce(_col(text).rlike(TRANSACTION_ID_PATTERN), F.lit(False))
