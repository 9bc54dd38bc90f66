"""Whole results of the corpus jobs over the test tables, against plain Python that shares no code
with the library."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from loglake.llm import (bpe, chat, decontamination, language, lines, personal_data, simhash, token_counts, token_files,
                         topk)
from tests.conftest import tables_dir

WHITE = " \t\n\x0b\x0c\r"
UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

pytestmark = pytest.mark.parametrize("name", ["sf0.001", "odd"])


def table(name: str, which: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir(name), f"{which}.parquet")).to_pylist()


def texts_of(name: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table(name, "documents")}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def tokenizer(file: str) -> Tokenizer:
    loaded = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def little_endian(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


def assert_rows(result, columns: list[str], want: list[tuple]) -> None:
    assert result.columns[:len(columns)] == columns
    got = sorted((tuple(row) for row in result.select(*columns).collect()), key=repr)
    assert got == sorted(want, key=repr)


def lines_left(texts: dict[int, str]) -> dict[int, tuple[int, int, str]]:
    """Per document: lines, lines dropped as shared, and the text left."""
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[line.strip(WHITE).translate(UPPER_TO_LOWER)].add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        all_lines = text.split("\n")
        kept = []
        for line in all_lines:
            key = line.strip(WHITE).translate(UPPER_TO_LOWER)
            if len(key) < 20 or len(holders[key]) < 3 or doc_id == max(holders[key]):
                kept.append(line)
        out[doc_id] = len(all_lines), len(all_lines) - len(kept), "\n".join(kept)
    return out


def fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(UPPER_TO_LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))


def smallest_reachable(prints: dict[int, int]) -> dict[int, int]:
    """Per document the smallest id reachable over fingerprints at three or fewer differing bits."""
    ids, values = np.array(list(prints)), np.array(list(prints.values()), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    least = ids.copy()
    while True:
        lower = np.where(near, least[None, :], ids.max()).min(axis=1)
        if (lower == least).all():
            return dict(zip(ids.tolist(), least.tolist(), strict=True))
        least = lower


def test_token_files(spark, name):
    encode, start, want = tokenizer("byte_bpe_50k.json"), 0, []
    for doc_id, text in sorted(texts_of(name).items()):
        ids = [*encode.encode(text, add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(little_endian(ids))))
        start += len(ids)
    assert_rows(token_files.run_token_files(spark, tables_dir(name)), ["doc_id", "start", "n_tokens", "ids_crc32"], want)


def test_shared_lines(spark, name):
    want = [(doc_id, n, dropped, sha256(kept)) for doc_id, (n, dropped, kept) in lines_left(texts_of(name)).items()]
    assert any(row[2] for row in want)
    assert_rows(lines.run_shared_lines(spark, tables_dir(name)), ["doc_id", "n_lines", "n_dropped", "kept_sha256"], want)


def test_near_duplicates(spark, name):
    prints = {doc_id: fingerprint(text) for doc_id, text in texts_of(name).items()}
    roots = smallest_reachable(prints)
    want = [(doc_id, f"{value:016x}", roots[doc_id]) for doc_id, value in prints.items()]
    assert_rows(simhash.run_near_duplicates(spark, tables_dir(name)), ["doc_id", "fingerprint", "component_id"], want)


def test_token_counts(spark, name):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counts = {doc_id: len(model.encode(text)) for doc_id, text in texts_of(name).items()}
    want = [(doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 4096) for doc_id, text in texts_of(name).items()]
    assert_rows(token_counts.run_token_counts(spark, tables_dir(name)), ["doc_id", "n_bytes", "n_tokens", "over_limit"], want)


def test_chat_digests(spark, name):
    conversations = defaultdict(list)
    for row in table(name, "conversations"):
        place = (row["turn"] is not None, row["turn"])
        conversations[row["conv_id"]].append((place, row["role"] or "", row["text"] or ""))
    want = []
    for conv_id, turns in conversations.items():
        turns.sort()
        loss = "".join(text for _, role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        want.append((conv_id, len(turns), sha256(said), len(loss), sha256(loss)))
    result = chat.conversation_digests(spark.read.parquet(os.path.join(tables_dir(name), "conversations.parquet")))
    assert_rows(result, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"], want)


def compared(text: str) -> str:
    """Lower-case letters and digits, with one space for anything else between them."""
    lower = (c.lower() if len(c.lower()) == 1 else c for c in text)
    return re.sub(" +", " ", "".join(c if c.isalnum() else " " for c in lower))


def documents_with_items(texts: dict[int, str], items: list[dict]) -> set[tuple[int, int]]:
    """(doc_id, item_id) where a part of the text is within a tenth of the item's length in edits, by
    the full table of edit distances over all texts set one after another."""
    gap = "\0" * 200
    joined, owner = [], []
    for doc_id, text in texts.items():
        part = compared(text) + gap
        joined.append(part)
        owner.append(np.full(len(part), doc_id))
    codes, owners = np.frombuffer("".join(joined).encode("utf-32-le"), np.uint32), np.concatenate(owner)
    at, found = np.arange(len(codes) + 1, dtype=np.int32), set()
    for item in items:
        plain = compared(item["text"] or "").strip()
        if len(plain) < 8:
            continue
        # The lemma needs one shared run of eight characters, which short items keep for fewer edits.
        edits, row = min(len(plain) // 10, (len(plain) - 8) // 8), np.zeros(len(codes) + 1, np.int32)
        for number, char in enumerate(np.frombuffer(plain.encode("utf-32-le"), np.uint32), 1):
            step = row + 1
            np.minimum(step[1:], row[:-1] + (codes != char), out=step[1:])
            step[0] = number
            row = np.minimum.accumulate(step - at) + at
        found |= {(doc_id, item["item_id"]) for doc_id in np.unique(owners[np.flatnonzero(row[1:] <= edits)]).tolist()}
    return found


def test_benchmark_passages(spark, name):
    texts, items = texts_of(name), table(name, "benchmark")
    if name == "odd":  # the table of all distances takes a while
        texts = dict(list(texts.items())[:200])
    want = documents_with_items(texts, items)
    found = decontamination.run_benchmark_passages(spark, tables_dir(name)).select("doc_id", "item_id").collect()
    assert {tuple(row) for row in found if row["doc_id"] in texts} == want
    assert len(found) == len(set(found))


def test_largest_products(spark, name):
    usable = [(row["vec_id"], row["embedding"]) for row in table(name, "embeddings")
              if row["embedding"] is not None and all(x is not None and np.isfinite(x) for x in row["embedding"])]
    ids = np.array([vec_id for vec_id, _ in usable])
    vectors = np.floor(np.array([v for _, v in usable], np.float64) * 1024).astype(np.int64)
    want = []
    for at in np.flatnonzero(ids % 100 == 0):
        scores = vectors @ vectors[at]
        best = sorted((-score, vec_id) for score, vec_id in zip(scores.tolist(), ids.tolist(), strict=True) if vec_id != ids[at])
        want += [(int(ids[at]), rank, vec_id, -score) for rank, (score, vec_id) in enumerate(best[:10], 1)]
    assert want
    assert_rows(topk.run_largest_products(spark, tables_dir(name)), ["query_id", "rank", "vec_id", "score"], want)


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def usual_forms(text: str) -> list[tuple[str, int, int]]:
    def digits(found: str) -> str:
        return "".join(c for c in found if c in "0123456789")

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(part) <= 255 for part in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, right) in kinds.items() for m in re.finditer(pattern, text) if right(m[0])]


def test_personal_data(spark, name):
    want, spans = [], {}
    for doc_id, text in texts_of(name).items():
        found = usual_forms(text)
        spans[doc_id] = [":".join(map(str, span)) for span in found]
        want.append((doc_id, *(sum(s[0] == kind for s in found) for kind in ("email", "ip", "card", "phone")),
                     sha256(",".join(spans[doc_id]))))
    result = personal_data.run_personal_data(spark, tables_dir(name)).cache()
    assert any(spans.values())
    assert_rows(result, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"], want)
    for row in result.collect():
        assert set(spans[row["doc_id"]]) <= set(row["spans"].split(","))


def test_bpe(spark, name):
    encode, want = tokenizer("word_bpe_49k.json"), []
    for doc_id, text in texts_of(name).items():
        ids = encode.encode(text, add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha256(little_endian(ids)), sha256(encode.decode(ids, skip_special_tokens=False))))
    assert_rows(bpe.run_bpe(spark, tables_dir(name)), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], want)


def test_pipeline(spark, name):
    """What the pipeline keeps of the documents whose language it knows, step by step."""
    root = tables_dir(name)
    documents = spark.read.parquet(os.path.join(root, "documents.parquet"))
    known = {row["doc_id"]: row["text"] or "" for row in language.keep_identified(spark, documents, root).collect()}
    left = {doc_id: kept for doc_id, (_, _, kept) in lines_left(known).items()}
    roots = smallest_reachable({doc_id: fingerprint(text) for doc_id, text in left.items()})
    unique = {doc_id: text for doc_id, text in left.items() if roots[doc_id] == doc_id}
    passages = decontamination.find_passages(spark.createDataFrame(list(unique.items()), "doc_id long, text string"),
                                             spark.read.parquet(os.path.join(root, "benchmark.parquet")))
    clean = set(unique) - {row["doc_id"] for row in passages.collect()}
    encode, want = tokenizer("word_bpe_49k.json"), []
    for doc_id in clean:
        ids = encode.encode(unique[doc_id], add_special_tokens=False).ids
        want.append((doc_id, unique[doc_id], sha256(little_endian(ids)), encode.decode(ids, skip_special_tokens=False)))
    got = [(r["doc_id"], r["text"] or "", sha256(bytes(r["token_ids"])), r["decoded"]) for r in corpus_pipeline.run(spark, root).collect()]
    assert 0 < len(clean) < len(known) and sorted(got) == sorted(want)
