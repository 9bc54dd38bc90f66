"""Scalar column functions over log text: splitting, field access, slicing and typed values."""

from loglake.functions.text import (
    char_slice,
    day_prefix,
    field_at,
    field_count,
    field_of,
    first_fields,
    has_fields,
    is_valid_utf8,
    payload_text,
    spec_column,
    split_fields,
)
from loglake.functions.values import (
    MONEY_TYPE,
    calendar_day,
    event_time,
    is_money,
    is_transaction_id,
    money,
    sum_money,
)

__all__ = [
    "MONEY_TYPE",
    "calendar_day",
    "char_slice",
    "day_prefix",
    "event_time",
    "field_at",
    "field_count",
    "field_of",
    "first_fields",
    "has_fields",
    "is_money",
    "is_transaction_id",
    "is_valid_utf8",
    "money",
    "payload_text",
    "spec_column",
    "split_fields",
    "sum_money",
]
