"""Readers: landed log files, topic records, the stored views and catalog tables."""

from loglake.sources.files import read_landed_lines, read_log_lines_table, stream_landed_lines
from loglake.sources.tables import table_path, table_stream_path
from loglake.sources.topic import (
    MESSAGE_SCHEMA,
    read_messages,
    stream_message_archive,
    subscribe_topic,
)
from loglake.sources.views import read_view

__all__ = [
    "MESSAGE_SCHEMA",
    "read_landed_lines",
    "read_log_lines_table",
    "read_messages",
    "read_view",
    "stream_landed_lines",
    "stream_message_archive",
    "subscribe_topic",
    "table_path",
    "table_stream_path",
]
