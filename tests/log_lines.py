"""Made-up log lines and topic records for tests."""

from __future__ import annotations

from loglake.spec import LOG_FIELD_NAMES


def line(**fields: str) -> str:
    """A log line with the given fields; all others are empty."""
    return "|".join(fields.get(name, "") for name in LOG_FIELD_NAMES)
