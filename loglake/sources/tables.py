"""The lake's stored tables: one Parquet file or folder per table name under a root folder."""

from __future__ import annotations


def table_path(root: str, name: str) -> str:
    """The Parquet entry of a table under the root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_stream_path(root: str, name: str) -> str:
    """A path that the streaming file source accepts for a table stored as one file or a folder.

    The file source refuses a plain file as its base path; a one-character glob matches the same
    single entry and is accepted for both layouts.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"
