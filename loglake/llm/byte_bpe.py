"""Byte-level BPE encoding and decoding of whole texts by a rank file, as a monoid over text parts.

The split pattern cuts a text into pieces that never share a token, so their tokens are simply
concatenated. A long piece is encoded in halves, and so on down to short leaves. Two neighbours are
joined by encoding a window around their border again. The window grows until its first and last
token are settled with the tokens outside. Two tokens are settled when their joint bytes encode to
just these two: merges go by rank, so in a row of tokens that are pairwise settled no merge ever
crosses from one to the next, and the row is the encoding of the whole. Decoding concatenates the
tokens' bytes in halves likewise.

A null text is empty and has no tokens. Repeated rows each get their own result, and an empty table
gives an empty one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.pieces import BEFORE_WORD, DOUBLE_SPACE, Memory, as_bytes, default_tokenizer, read_local
from loglake.plans.inputs import table_of

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are split at once, and the most that the pattern looks ahead.
BLOCK_CHARS, LOOK_AHEAD = 1 << 18, 3
#: Bytes of a piece that are encoded at once, and tokens on each side of a border in its first window.
LEAF_BYTES, FIRST_WINDOW = 512, 4
LEAF_TOKENS = 1 << 16
#: Documents whose results leave a task together, and words it remembers; both bound its memory.
SLICE_ROWS, WORDS = 512, 300_000


def split_pieces(text: str, block: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The pattern's matches in a text, a bounded part of it at a time. Matches that text after the
    part could change are found again with the next part."""
    pattern, start, size = regex.compile(PATTERN), 0, block
    while start < len(text):
        pieces = pattern.findall(text, start, start + size)
        end = min(start + size, len(text))
        if end < len(text):
            settled = end
            while pieces and settled + LOOK_AHEAD > end:
                settled -= len(pieces.pop())
            end, size = settled, block if pieces else 2 * size
        yield pieces
        start = end


class ByteBpe:
    """Encodes and decodes by a tiktoken rank file, given as text."""

    def __init__(self, ranks: str):
        from tiktoken import Encoding

        pairs = [line.split() for line in ranks.splitlines() if line]
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        library = Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.short, self.leaf = library.encode_ordinary, library._encode_single_piece
        self.tokens = {rank: token for token, rank in table.items()}
        self.words = Memory(lambda word: self.encode_part(" " + word), WORDS)
        self.settled = lru_cache(maxsize=1 << 16)(
            lambda left, right: self.leaf(self.tokens[left] + self.tokens[right]) == [left, right])

    def encode_piece(self, piece: bytes, leaf_bytes: int = LEAF_BYTES) -> list[int]:
        """Ids of one match of the pattern."""
        if len(piece) <= leaf_bytes:
            return self.leaf(piece)
        half = len(piece) // 2
        return self.join(self.encode_piece(piece[:half], leaf_bytes), self.encode_piece(piece[half:], leaf_bytes))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of two neighbouring parts of a piece as one."""
        size = FIRST_WINDOW
        while True:
            begin, end = max(len(left) - size, 0), min(size, len(right))
            new = self.leaf(b"".join(map(self.tokens.__getitem__, left[begin:] + right[:end])))
            if (not begin or self.settled(left[begin - 1], new[0])) and (end == len(right) or self.settled(new[-1], right[end])):
                return left[:begin] + new + right[end:]
            size *= 2

    def encode_part(self, text: str) -> bytes:
        if len(text) <= LEAF_BYTES:
            return as_bytes(self.short(text))
        return b"".join(as_bytes(self.encode_piece(piece.encode("utf-8"))) for pieces in split_pieces(text) for piece in pieces)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. The pattern always cuts before a word's space, so words are looked up."""
        first, *words = BEFORE_WORD.split(text) if DOUBLE_SPACE.search(text) else text.split(" ")
        return np.frombuffer(self.encode_part(first) + b"".join(map(self.words.__getitem__, words)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=1)
def byte_bpe_of(ranks: str) -> ByteBpe:
    return ByteBpe(ranks)


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id, ``ids`` (an array) and ``decoded`` (the bytes the ids stand for) of ``docs`` (doc_id,
    text). Other columns of ``docs`` are not looked at."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe_of(ranks)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                ids = [bpe.encode(text or "") for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(map(bpe.decode, ids), pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>, decoded binary")


def run_byte_bpe(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the bytes decoded from them."""
    ranks = read_local(ranks_path or default_tokenizer("byte_bpe_multi_50k.tiktoken"))
    return encode_and_decode(table_of(spark, root, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join(F.col("ids").cast("array<string>"), ","), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
