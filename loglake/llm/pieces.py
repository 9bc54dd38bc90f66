"""Token ids of whole texts from a tokenizer file, through a bounded memory of frequent pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: A space before a word, where pre-tokenizers that attach one space to the next word always cut.
BEFORE_WORD = re.compile(r" (?=\S)")
DOUBLE_SPACE = re.compile(r" \s")
MAX_PIECES = 1_000_000
MAX_PIECE_CHARS = 64


def read_local(path: str) -> str:
    """A tokenizer file's text, read on the driver and sent to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Memory(dict):
    """Results of ``encode`` by piece, filled on first use and emptied when full."""

    def __init__(self, encode: Callable[[str], bytes], most: int = MAX_PIECES):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        found = self.encode(piece)
        if len(piece) <= MAX_PIECE_CHARS:
            if len(self) >= self.most:
                self.clear()
            self[piece] = found
        return found


@lru_cache(maxsize=2)
def tokenizer_of(definition: str):
    """The tokenizers library's tokenizer, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> Callable[[str | None], bytes]:
    """A function from a text to its ids as bytes, for byte-level tokenizers whose words take the
    space before them. The text is cut before such spaces, which leaves the ids as they are."""
    tokenizer = tokenizer_of(definition)
    words = Memory(lambda piece: as_bytes(tokenizer.encode(" " + piece, add_special_tokens=False).ids))

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        pieces = (BEFORE_WORD.split(text) if DOUBLE_SPACE.search(text) else text.split(" "))
        first = as_bytes(tokenizer.encode(pieces[0], add_special_tokens=False).ids)
        return first + b"".join(map(words.__getitem__, pieces[1:]))

    return encode


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
