"""Words of whole texts: what lies between ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
WHITE = b" \t\n\x0b\x0c\r"


def word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, a bounded part of it at a time."""
    start = 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and data[end] not in WHITE:
            end += 1
        yield data[start:end].split()
        start = end
