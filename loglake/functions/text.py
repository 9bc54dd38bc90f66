"""Column expressions that cut log text into fields.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never leave the JVM. They take and return ``Column`` objects and work the same on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglake.spec import DAY_LENGTH, DELIMITER, DELIMITER_PATTERN, FieldSpec


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, upto: int | None = None, pattern: str = DELIMITER_PATTERN) -> Column:
    """Split on every match of a Java regular expression, keeping empty tokens (trailing too).

    No quoting, escaping or trimming: a delimiter inside quotes still splits. A blank line yields
    one empty token; NULL text yields NULL. With ``upto``, splitting stops after field ``upto``:
    fields 1..upto are exact and the rest of the line stays in one last token.
    """
    return F.split(_col(text), pattern, -1 if upto is None else upto + 1)


def field_at(tokens: Column | str, position: int) -> Column:
    """Token at a 1-based position; NULL when the line has fewer tokens (never an error)."""
    return F.get(_col(tokens), position - 1)


def field_count(tokens: Column | str) -> Column:
    """Number of tokens; NULL for NULL text."""
    return F.size(_col(tokens))


# Predicates read fields straight from the text with a split that stops after the last field
# they need. Catalyst pushes filters below projections and re-evaluates the expressions they
# use, so a predicate on a shared token array would split the whole line again for every field
# it reads; a bounded split only scans the line up to that field.


def field_of(text: Column | str, position: int) -> Column:
    """The field at a 1-based position of the text, scanning no further than that field."""
    return F.get(F.split(_col(text), DELIMITER_PATTERN, position + 1), position - 1)


def first_fields(text: Column | str, n: int) -> Column:
    """The first ``n`` fields of a text that has more, each with its delimiter. Such texts sort by it as
    they do by their whole, except for those that it makes equal."""
    return F.concat(F.substring_index(_col(text), DELIMITER, n), F.lit(DELIMITER))


def has_fields(text: Column | str, n: int) -> Column:
    """Whether the text has at least ``n`` fields (NULL text: NULL)."""
    return F.size(F.split(_col(text), DELIMITER_PATTERN, n)) >= n


def char_slice(text: Column | str, begin: int, end: int) -> Column:
    """Characters [begin, end) counted in code points from 0; a shorter value keeps what it has."""
    return F.substring(_col(text), begin + 1, end - begin)


def day_prefix(text: Column | str) -> Column:
    """The first ten characters (the day of a yyyy-MM-dd... time); shorter text passes whole."""
    return char_slice(text, 0, DAY_LENGTH)


def spec_column(tokens: Column | str, spec: FieldSpec) -> Column:
    """One layout column: the field at its position, cut to its slice where one is declared."""
    value = field_at(tokens, spec.position)
    if spec.sliced:
        value = char_slice(value, spec.slice_begin, spec.slice_end)
    return value.alias(spec.name)


def payload_text(payload: Column | str) -> Column:
    """Message bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def is_valid_utf8(payload: Column | str) -> Column:
    """Whether message bytes are valid UTF-8; NULL for a NULL payload."""
    return F.is_valid_utf8(_col(payload).cast("string"))
