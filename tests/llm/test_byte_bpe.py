"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from loglake.llm import byte_bpe
from loglake.llm.pieces import default_tokenizer, read_local


@pytest.fixture(scope="module")
def ranks() -> str:
    return read_local(default_tokenizer("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    from tiktoken import Encoding

    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})


def test_halves_of_a_piece_join_exactly(ranks, library):
    bpe, pick = byte_bpe.byte_bpe_of(ranks), random.Random(1)
    for letters in ("ab", "aeinrst", "the nation", "ас тно", "中文字的", "-=_", "a1'sl!é"):
        for leaf_bytes in (1, 3, 20):
            for _ in range(60):
                piece = "".join(pick.choice(letters) for _ in range(pick.randint(1, 250))).encode()
                assert bpe.encode_piece(piece, leaf_bytes) == library._encode_single_piece(piece)


def test_pieces_do_not_depend_on_blocks():
    pick, bits = random.Random(2), ["a", "b", " ", "  ", "\n", "'", "s", "ll", "1", "!", "é", "中", " x"]
    for _ in range(2000):
        text = "".join(pick.choice(bits) for _ in range(pick.randint(0, 40)))
        found = [piece for pieces in byte_bpe.split_pieces(text, pick.choice([1, 2, 5, 9])) for piece in pieces]
        assert found == regex.findall(byte_bpe.PATTERN, text)


def test_digests_of_odd_texts(spark, ranks, library, tmp_path):
    pick = random.Random(4)
    texts = [None, "", " ", "\n \n  x", "it's  fine <|endoftext|> ok  'll", "ab" * 60000, "word, " * 40000,
             "".join(pick.choice("thenationg") for _ in range(9000)), "é中😀 " * 700 + "中" * 900]
    rows = [(i // 2, text) for i, text in enumerate(texts)] + [(None, "no id"), (1, "x"), (1, "x")]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash")).coalesce(2) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        want.append((doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in (
            ",".join(map(str, ids)).encode(), (text or "").encode()))))
    assert sorted(map(tuple, byte_bpe.run_byte_bpe(spark, str(tmp_path)).collect()), key=repr) == sorted(want, key=repr)
    assert byte_bpe.encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string").where("false"), ranks).count() == 0


def test_long_texts_decode_in_halves(ranks, monkeypatch):
    bpe = byte_bpe.byte_bpe_of(ranks)
    ids = bpe.encode("some words of a text " * 50)
    monkeypatch.setattr(byte_bpe, "LEAF_TOKENS", 7)
    assert bpe.decode(ids) == b"some words of a text " * 50 and ids.dtype == np.uint32
