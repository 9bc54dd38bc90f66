"""Filters and counts over parsed rows.

Counts are hash aggregates with a partial (map-side) step, so a hot key such as one application
with a tenth of all traffic is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions import field_of
from loglake.spec import SMS_MT_PREDICATE, SUMMARY_KEYS, position_of


def filter_predicate(df: DataFrame, predicate: str = SMS_MT_PREDICATE) -> DataFrame:
    """Rows where a Spark SQL predicate is true (NULL counts as false)."""
    return df.where(F.expr(predicate))


def count_by_keys(df: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """One row per key combination present, with ``count`` as BIGINT."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def is_sms_mt(text: str):
    """Field 10 exactly 'sms' and field 16 exactly 'mt' of a log text: case and spaces matter;
    a missing field or NULL text is false."""
    return F.coalesce(
        (field_of(text, position_of("channel_type")) == F.lit("sms"))
        & (field_of(text, position_of("travel_direction")) == F.lit("mt")),
        F.lit(False),
    )


def sum_counts(df: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Add up partial counts of the same keys into one row per key."""
    return df.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count"))
