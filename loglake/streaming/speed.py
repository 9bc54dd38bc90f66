"""The speed layer: topic records or spooled files to the append-only speed view.

A file sink with a checkpoint gives exactly-once output: the checkpoint holds the source offsets
(or the list of files taken) and the sink's commit log lists the files of committed
micro-batches, so a restarted query neither rewrites committed rows nor loses any. Readers must
read the view by its root folder so they only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loglake.operators.parse import select_layout, speed_report_rows, with_tokens
from loglake.spec import REPORT, Layout


def _start(
    rows: DataFrame, view_path: str, checkpoint: str, trigger: dict | None, name: str | None
) -> StreamingQuery:
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start(view_path)


def start_speed_view(
    records: DataFrame,
    view_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    layout: Layout = REPORT,
    name: str | None = None,
) -> StreamingQuery:
    """Append the report rows of a stream of topic records to the speed view.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``; by default Spark starts
    the next micro-batch as soon as the last one is done, and the query runs until stopped.
    """
    return _start(speed_report_rows(records, layout), view_path, checkpoint, trigger, name)


def spool_rows(lines: DataFrame, layout: Layout = REPORT) -> DataFrame:
    """Report rows of spooled lines, lenient like the topic path, plus the source file."""
    return select_layout(with_tokens(lines, upto=layout.max_position), layout, keep=("file_path",))


def start_spool_view(
    lines: DataFrame,
    view_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    layout: Layout = REPORT,
    name: str | None = None,
) -> StreamingQuery:
    """Append the report rows of lines of files dropped into a spool folder to the speed view."""
    return _start(spool_rows(lines, layout), view_path, checkpoint, trigger, name)

