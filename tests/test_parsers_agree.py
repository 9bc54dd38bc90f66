"""Property: on well-formed lines the batch parser, the stream parser and the named-field parser
give the same report row. Lines are generated here from made-up field values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglake.operators.parse import batch_report_rows, parse_records, speed_report_rows
from loglake.sources.topic import MESSAGE_SCHEMA
from loglake.spec import REPORT

# Field text: anything but the delimiter and line breaks, including non-ASCII and spaces.
FIELD = st.text(st.characters(blacklist_characters="|\n\r", blacklist_categories=("Cs",)), max_size=8)
STAMP = st.text(st.characters(blacklist_characters="|\n\r", blacklist_categories=("Cs",)),
                min_size=10, max_size=25)


@st.composite
def well_formed_line(draw):
    n = draw(st.integers(min_value=50, max_value=64))
    fields = [draw(FIELD) for _ in range(n)]
    fields[1] = draw(STAMP)
    return "|".join(fields)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(well_formed_line(), min_size=1, max_size=30))
def test_batch_and_stream_parsers_agree(spark, values):
    lines = spark.createDataFrame([(v, "f", dt.datetime(2024, 1, 1)) for v in values],
                                  "value string, file_path string, file_mtime timestamp")
    records = spark.createDataFrame(
        [(None, v.encode("utf-8"), "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate(values)],
        MESSAGE_SCHEMA,
    )
    batch = [tuple(r) for r in batch_report_rows(lines, strict=True).collect()]
    stream = [tuple(r) for r in speed_report_rows(records).collect()]
    named = parse_records(records).selectExpr(
        "substring(time_stamp, 1, 10)", *REPORT.names[1:]
    ).collect()
    expected = []
    for v in values:
        f = v.split("|")
        expected.append((f[1][:10], f[2], f[16], f[31], f[34], f[49]))
    assert sorted(batch) == sorted(expected)
    assert sorted(stream) == sorted(expected)
    assert sorted(tuple(r) for r in named) == sorted(expected)
