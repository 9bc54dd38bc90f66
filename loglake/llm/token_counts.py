"""Token counts of whole texts with a SentencePiece model.

Texts are encoded in batches of about equal size and only their lengths leave Python. Long texts
are first cut into segments that spread over all tasks. A cut replaces a single space between two
words: no piece of the vocabulary spans it, and the encoder puts back the space before a segment,
so the segments' counts add up to the text's. Models for which that does not hold are not cut for.

A null text counts as empty, with no tokens. Repeated rows each get their own count.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.pieces import default_tokenizer
from loglake.plans.inputs import table_of

MARK = "▁"
#: A space between a character that is neither space nor mark and anything but the text's end.
SAFE_SPACE = re.compile(rf"(?<=[^ {MARK}]) (?=[\s\S])")
BATCH_CHARS = 1 << 20
SEGMENT_CHARS = 1 << 15


@lru_cache(maxsize=1)
def processor_of(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def splits_at_spaces(model: bytes) -> bool:
    """Whether texts may be cut at single spaces without a change in their tokens."""
    encoder = processor_of(model)
    pieces = (encoder.id_to_piece(i) for i in range(encoder.vocab_size()))
    probe = encoder.encode("ab cd") == encoder.encode("ab") + encoder.encode("cd")
    return probe and not any(MARK in piece.lstrip(MARK) for piece in pieces)


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """The text cut at the first safe space after every ``size`` characters."""
    out, start = [], 0
    while cut := SAFE_SPACE.search(text, start + size):
        out.append(text[start:cut.start()])
        start = cut.end()
    return [*out, text[start:]]


def count_tokens(docs: DataFrame, model: bytes, segment_chars: int = SEGMENT_CHARS) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens for each of ``docs`` (doc_id, text)."""

    @F.pandas_udf("long")
    def lengths(texts: pd.Series) -> pd.Series:
        encoder, counts, batch, chars = processor_of(model), [], [], 0
        for text in texts:
            batch.append(text)
            chars += len(text)
            if chars >= BATCH_CHARS:
                counts += map(len, encoder.encode(batch, num_threads=1))
                batch, chars = [], 0
        return pd.Series(counts + [len(ids) for ids in encoder.encode(batch, num_threads=1)], dtype="int64")

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: segments(text, segment_chars))

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("n_bytes", F.octet_length("text").cast("long"))
    if not splits_at_spaces(model):
        return rows.select("doc_id", "n_bytes", lengths("text").alias("n_tokens"))
    long = F.length("text") > 2 * segment_chars
    short = rows.where(~long).select("doc_id", "n_bytes", lengths("text").alias("n_tokens"))
    parts = rows.where(long).withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "n_bytes", F.posexplode(cut("text")).alias("place", "text"))
    summed = parts.repartition("row", "place").select("row", "doc_id", "n_bytes", lengths("text").alias("n")) \
        .groupBy("row", "doc_id", "n_bytes").agg(F.sum("n").alias("n_tokens"))
    return short.unionByName(summed.drop("row"))


def run_token_counts(spark: SparkSession, root: str, model_path: str | None = None,
                     limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    with open(model_path or default_tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    counted = count_tokens(table_of(spark, root, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
