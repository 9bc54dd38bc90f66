"""Turning log text into rows: tokens, layout columns and line classification.

One set of DataFrame -> DataFrame functions serves the batch layer (landed lines) and the speed
layer (topic records). Everything is a projection or filter of built-in expressions: no Python
runs per row, and Catalyst prunes the fields a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions import (
    field_count,
    field_of,
    has_fields,
    is_valid_utf8,
    payload_text,
    spec_column,
    split_fields,
)
from loglake.spec import DAY_LENGTH, LOG_FIELD_NAMES, MIN_REPORT_FIELDS, REPORT, Layout, position_of

TOKENS = "tokens"
TEXT = "text"

# Reasons a landed line or a topic record is set aside, checked in this order.
NULL_PAYLOAD = "null_payload"
BAD_UTF8 = "bad_utf8"
SHORT_LINE = "short_line"
SHORT_TIME_STAMP = "short_time_stamp"


def with_tokens(df: DataFrame, text: str = "value", upto: int | None = None) -> DataFrame:
    """Add the ``tokens`` array: the text split on every pipe, empty tokens kept.

    ``upto`` stops splitting after that field (see ``split_fields``); a query that reads fields
    up to position 17 then never scans the rest of a long line, however often Catalyst copies
    the expression into pushed-down filters.
    """
    return df.withColumn(TOKENS, split_fields(text, upto))


def with_payload_text(messages: DataFrame) -> DataFrame:
    """Add ``text``: the record payload decoded as UTF-8 with U+FFFD for invalid bytes."""
    return messages.withColumn(TEXT, payload_text("value"))


def parse_all_fields(lines: DataFrame) -> DataFrame:
    """Every line as the list of all its tokens and their number, however many there are."""
    tokens = split_fields("value")
    return lines.select(
        "file_path",
        "value",
        tokens.alias(TOKENS),
        field_count(tokens).cast("int").alias("n_fields"),
    )


def parse_named_fields(
    df: DataFrame, text: str = TEXT, names: tuple[str, ...] = LOG_FIELD_NAMES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Expand a text column into one column per named field, in field order.

    Missing fields are NULL and fields past the last name are dropped. Every column is a nullable
    string. Catalyst keeps only the columns a later step reads, so naming all fields costs one
    split per row.
    """
    tokens = split_fields(text, len(names))
    return df.select(*keep, *[F.get(tokens, i).alias(n.strip()) for i, n in enumerate(names)])


def parse_records(messages: DataFrame) -> DataFrame:
    """Topic records as their record time followed by the 60 named log fields."""
    return parse_named_fields(with_payload_text(messages), TEXT, keep=("timestamp",))


def select_layout(df: DataFrame, layout: Layout, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project a layout's columns from ``tokens``; fields past the end of a line are NULL."""
    return df.select(*[spec_column(TOKENS, f) for f in layout.fields], *keep)


def line_problem(text: Column | str = "value") -> Column:
    """Why a line cannot give a batch report row, or NULL for a well-formed line.

    A line is short when it has fewer than 50 fields, so a report field is missing; a line
    whose event time holds less than a whole day has a short time stamp. The first applies.
    """
    return (
        F.when(~has_fields(text, MIN_REPORT_FIELDS), F.lit(SHORT_LINE))
        .when(F.length(field_of(text, position_of("time_stamp"))) < DAY_LENGTH,
              F.lit(SHORT_TIME_STAMP))
    )


def token_problem(tokens: str = TOKENS) -> Column:
    """``line_problem`` computed from an already split line; for projections that also read
    fields from the same tokens, so the line is split once."""
    return (
        F.when(field_count(tokens) < MIN_REPORT_FIELDS, F.lit(SHORT_LINE))
        .when(F.length(F.get(F.col(tokens), position_of("time_stamp") - 1)) < DAY_LENGTH,
              F.lit(SHORT_TIME_STAMP))
    )


def payload_problem(messages_value: str = "value", text: str = "payload") -> Column:
    """Why a topic record is unusable, or NULL: no payload, invalid UTF-8, then as for lines."""
    v = F.col(messages_value)
    return (
        F.when(v.isNull(), F.lit(NULL_PAYLOAD))
        .when(~is_valid_utf8(v), F.lit(BAD_UTF8))
        .otherwise(line_problem(text))
    )


def fail_on_problem(df: DataFrame, problem: Column, where: Column) -> DataFrame:
    """Keep every row, but fail the job on the first row that has a problem.

    Written as a filter so the check cannot be pruned away; the error names the problem and the
    place (for instance the file) of the offending row.
    """
    error = F.raise_error(
        F.concat(F.lit("malformed log line ("), problem, F.lit(") in "),
                 F.coalesce(where, F.lit("?")))
    )
    return df.where(F.when(problem.isNotNull(), error).isNull())


def batch_report_rows(lines: DataFrame, layout: Layout = REPORT, strict: bool = True) -> DataFrame:
    """Report rows of landed lines, one per line, repeats kept.

    ``strict`` fails the job on a malformed line (the batch layer's default); otherwise
    malformed lines are dropped (see ``classify_lines`` to keep them aside).
    """
    df = with_tokens(lines, upto=layout.max_position)
    problem = line_problem("value")
    if strict:
        df = fail_on_problem(df, problem, F.col("file_path"))
    else:
        df = df.where(problem.isNull())
    return select_layout(df, layout)


def classify_lines(lines: DataFrame, layout: Layout = REPORT) -> DataFrame:
    """Every line with its ``reason`` (NULL when well-formed) and its layout columns.

    Bad lines keep ``value`` and ``file_path`` so they can be quarantined; one pass serves both
    the view and the quarantine.
    """
    df = with_tokens(lines, upto=max(layout.max_position, MIN_REPORT_FIELDS))
    return df.select(
        token_problem().alias("reason"),
        *[spec_column(TOKENS, f) for f in layout.fields],
        "value",
        "file_path",
    )


def speed_report_rows(messages: DataFrame, layout: Layout = REPORT) -> DataFrame:
    """Report rows of topic records: lenient, one row per record, missing fields NULL.

    Record time, key, topic, partition and offset are dropped; a NULL payload gives a row of
    NULLs, as the speed layer always did.
    """
    return select_layout(with_tokens(with_payload_text(messages), TEXT, layout.max_position), layout)
