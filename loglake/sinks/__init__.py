"""Writers: Parquet views, catalog tables, a JDBC table, the console and the topic."""

from loglake.sinks.files import publish_version, publish_from_staging
from loglake.sinks.tables import (
    create_table_if_absent,
    overwrite_table,
    overwrite_table_partitions,
    write_jdbc_overwrite,
)
from loglake.sinks.topic import publish_stream_to_topic

__all__ = [
    "create_table_if_absent",
    "publish_version",
    "overwrite_table",
    "overwrite_table_partitions",
    "publish_from_staging",
    "publish_stream_to_topic",
    "write_jdbc_overwrite",
]
