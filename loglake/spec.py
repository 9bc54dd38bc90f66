"""Declarative description of the transaction log format and of the layouts cut from it.

A log line is 60 pipe-delimited text fields. A layout names some of those fields, in an output
order, optionally cutting a field to a character range. The same layout drives the batch parser,
the streaming parser and the schemas of the stored views, so the column lists cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Names of the 60 fields of a transaction log line, in field order (position 1 first).
LOG_FIELD_NAMES = (
    "id", "time_stamp", "sp_id", "service_provider", "app_id", "app_name", "state_app",
    "source_entity_address", "source_entity_masked", "channel_type", "source_protocol",
    "dest_address", "dest_masked", "dest_channel_type", "dest_protocol", "travel_direction",
    "ncs", "billing", "part_entity_type", "charge_amount", "currency", "exchange_rates",
    "charging_service_code", "msisdn", "masked_msisdn", "billing_event", "response_code",
    "response_desc", "transaction_state", "transaction_keyword", "request_receive",
    "operator_name", "configured_charge_amount", "percentage_message", "sp_revenue", "ad_name",
    "ad_content", "multiple_recipient", "overall_status_mt", "overall_response_mt",
    "trans_id_pgw", "charging_type", "number_masked", "order_number_passed",
    "invoice_number_passed", "external_id_passed", "session_id_ussd", "ussd_oper_type",
    "balance_sp", "total_amount_sp", "col_51", "col_52", "col_53", "col_54", "col_55", "col_56",
    "col_57", "col_58", "col_59", "col_60",
)

# The field separator of a log line (a literal pipe) and the regular expression that splits on it.
DELIMITER = "|"
DELIMITER_PATTERN = r"\|"

# A line shorter than this many fields lacks a report field; the batch layer rejects it.
MIN_REPORT_FIELDS = 50
# The event time field must hold at least a whole day, yyyy-MM-dd.
DAY_LENGTH = 10


def position_of(name: str) -> int:
    """1-based position of a named log field."""
    return LOG_FIELD_NAMES.index(name) + 1


@dataclass(frozen=True)
class FieldSpec:
    """One output column: a log field by 1-based position, optionally cut to [begin, end).

    Positions count from 1; slice bounds count Unicode code points from 0, end exclusive.
    """

    name: str
    position: int
    slice_begin: int | None = None
    slice_end: int | None = None

    @property
    def sliced(self) -> bool:
        return self.slice_begin is not None and self.slice_end is not None


@dataclass(frozen=True)
class Layout:
    """An ordered list of fields cut from a log line: a report row, a summary row, ..."""

    fields: tuple[FieldSpec, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def max_position(self) -> int:
        return max(f.position for f in self.fields)

    def schema(self) -> T.StructType:
        """All layout columns are nullable strings: logs carry text, never typed values."""
        return T.StructType([T.StructField(n, T.StringType(), True) for n in self.names])

    def ddl(self) -> str:
        return ", ".join(f"`{n}` STRING" for n in self.names)


def _day_field() -> FieldSpec:
    return FieldSpec("time_stamp", position_of("time_stamp"), 0, DAY_LENGTH)


# The six columns of the batch view, the speed view and the published report.
REPORT = Layout((
    _day_field(),
    FieldSpec("sp_id", position_of("sp_id")),
    FieldSpec("ncs", position_of("ncs")),
    FieldSpec("operator_name", position_of("operator_name")),
    FieldSpec("sp_revenue", position_of("sp_revenue")),
    FieldSpec("total_amount_sp", position_of("total_amount_sp")),
))

# The four columns the daily traffic summary is computed from.
SUMMARY_INPUT = Layout((
    _day_field(),
    FieldSpec("app_id", position_of("app_id")),
    FieldSpec("channel_type", position_of("channel_type")),
    FieldSpec("travel_direction", position_of("travel_direction")),
))

# The predicate that selects mobile-terminated SMS, written over summary column names.
SMS_MT_PREDICATE = "channel_type = 'sms' AND travel_direction = 'mt'"

# Keys of the daily traffic summary.
SUMMARY_KEYS = ("time_stamp", "app_id")


def layout_from_table(specs: DataFrame, order_column: str) -> Layout:
    """Build a layout from a format table (position, field_name, slice_begin, slice_end, orders).

    Rows whose ``order_column`` is set are selected and output in that order; names are trimmed
    of surrounding spaces. The format table describes one log format, one row per field position,
    so it is read on the driver to build the column expressions of the plan.
    """
    if order_column not in specs.columns:
        raise ValueError(f"format table has no order column {order_column!r}")
    rows = (
        specs.where(specs[order_column].isNotNull())
        .select("position", "field_name", "slice_begin", "slice_end", order_column)
        .orderBy(order_column)
        .collect()
    )
    fields = []
    for r in rows:
        begin, end = r["slice_begin"], r["slice_end"]
        fields.append(FieldSpec(r["field_name"].strip(), int(r["position"]),
                                None if begin is None else int(begin),
                                None if end is None else int(end)))
    if not fields:
        raise ValueError(f"no field has a {order_column}")
    return Layout(tuple(fields))
