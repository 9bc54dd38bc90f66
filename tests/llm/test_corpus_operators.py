"""The corpus operators against brute-force versions, the tokenizer libraries and held-out rows, on
small tables with nulls, empty and long texts, ties, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from loglake.llm import bpe, chat, decontamination, language, lines, personal_data, simhash, token_counts, token_files, topk, words
from loglake.llm.components import connected_components
from loglake.llm.pieces import default_tokenizer, read_local
from loglake.workspace import new_run_dir
from tests.conftest import tables_dir

WHITE = " \t\n\x0b\x0c\r"
SHARED = "This line stands in several documents."
#: Made up for the tests: odd texts by doc_id; 7 and 8 are near copies, 9 repeats a row.
TEXTS = [
    (1, None), (2, ""), (3, "12 !?"), (4, f"One more text.\n{SHARED}\n  {SHARED.upper()} \nend"),
    (5, f"{SHARED}\r\n\n"), (6, f"{SHARED}\nanother end"), (7, "near copies of one text " * 40),
    (8, "near copies of one text " * 40 + "indeed"), (9, "É ß İ ΑΣ <|endoftext|> it's  fine "),
    (9, "É ß İ ΑΣ <|endoftext|> it's  fine "), (None, f"No id\n{SHARED}"), (10, "word " * 30000),
    (11, "ab" * 6000 + " " + "nation" * 2000), (12, " x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def ascii_lower(text: str) -> str:
    return text.translate({code: code + 32 for code in range(65, 91)})


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_language_of_held_out_documents(spark, docs):
    named = language.run_language_id(spark, tables_dir("sf0.01"))
    truth = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    right = named.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98
    labelled = docs.withColumn("lang", F.lit("en")).withColumn("score", F.lit("clash"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(labelled, language.train(labelled)).collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]


def test_language_without_labels(docs, nothing):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language.identify(docs, language.train(unlabelled)).collect()} == {"und"}
    assert language.identify(nothing, language.train(unlabelled)).count() == 0


def test_token_files_round_trip(spark, docs, nothing):
    from tokenizers import Tokenizer

    path = default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    folder = token_files.qualified(spark, new_run_dir(spark, "test"))
    files = token_files.write_token_files(docs, folder, read_local(path), 2, file_bytes=4000)
    assert files.count() > 1
    start, want = 0, []
    for doc_id, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        want.append((doc_id, start, ids))
        start += len(ids) // 4
    assert [tuple(r) for r in token_files.read_token_files(spark, folder).orderBy("start").collect()] == want
    found = [d for r in files.collect() for d in token_files.TokenFile(f"{folder}/{r['name']}").documents([4, 11])]
    assert [(d[1], zlib.crc32(d[2])) for d in found] == [(i, zlib.crc32(ids)) for i, _, ids in want if i in (4, 11)]
    empty = f"{folder}-empty"
    token_files.write_token_files(nothing, empty, read_local(path), 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_files_open_hadoop_addresses():
    for scheme in ("s3", "s3a", "s3n"):
        files, path = token_files.opened(f"{scheme}://bucket/folder?region=eu-west-1")
        assert files.type_name == "s3" and path == "bucket/folder"


def test_shared_lines_against_brute_force(docs, nothing):
    holders = defaultdict(set)
    for doc_id, text in TEXTS:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[ascii_lower(line.strip(WHITE))].add(doc_id)
    want = []
    for doc_id, text in TEXTS:
        all_lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(WHITE)) for line in all_lines]
        kept = [line for line, key in zip(all_lines, keys, strict=True)
                if doc_id is None or len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == doc_id]
        want.append((doc_id, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    clashing = docs.withColumns({"h1": F.lit(1), "lines": F.lit(2), "a.b": F.lit(3)})
    got = lines.drop_shared_lines(clashing).select("doc.doc_id", "n_lines", "n_dropped", "kept")
    assert rows(got) == sorted(want, key=repr)
    assert sum(w[2] for w in want) == 3
    assert lines.drop_shared_lines(nothing).count() == 0


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_of_odd_texts(docs, nothing):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    for doc_id, text in TEXTS:
        assert got[doc_id]["print"] % 2**64 == slow_fingerprint(text)
    assert got[2]["component_id"] == 1 and got[8]["component_id"] == 7
    assert simhash.near_duplicates(docs).count() == len(TEXTS) and simhash.near_duplicates(nothing).count() == 0


def test_only_the_duplicates_among_rows_with_equal_ids_go(spark):
    copied, other, third = "one text that is copied " * 9, "something else that stands alone", "a third and different thing"
    rows_in = [(1, copied), (None, copied), (None, other), (5, copied), (5, third), (6, None)]
    table = spark.createDataFrame(rows_in, "doc_id long, text string")
    want = [(1, copied), (None, other), (5, third), (6, None)]
    assert rows(simhash.keep_one_of_each(spark, table, "")) == sorted(want, key=repr)


def test_fingerprints_split_into_blocks_of_words(monkeypatch):
    text = "Some words of a text, " * 50
    monkeypatch.setattr(words, "BLOCK_BYTES", 37)
    assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_anchors_miss_no_similar_fingerprint(spark, distance):
    pick = random.Random(distance)
    values = {pick.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for _ in range(3):
            for bit in pick.sample(range(64), pick.randint(1, distance + 2)):
                value ^= 1 << bit
            values.add(value)
    signed = {v - 2**64 if v >> 63 else v for v in values}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
    found = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "print long"), distance)
    assert {tuple(r) for r in found.collect()} == want


def test_copies_of_fingerprints_are_never_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("print"))
    assert "Broadcast" not in simhash.similar_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(300), 300)
    links = [*zip(order[:200], order[1:200], strict=False), (order[250], order[251]), (5, 5)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: min(part) for part in (order[:200], order[250:252]) for n in part if n != min(part)}
    assert got == want


def test_token_counts_match_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = default_tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        got = token_counts.count_tokens(docs, file.read(), segment_chars=100)
    assert rows(got) == sorted(((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in TEXTS), key=repr)


def test_bpe_matches_the_library(docs, nothing):
    from tokenizers import Tokenizer

    path = default_tokenizer("word_bpe_49k.json")
    library, want = Tokenizer.from_file(path), []
    for doc_id, text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    got = bpe.encode_and_decode(docs.withColumn("ids", F.lit(1)), read_local(path)).select("doc.doc_id", "ids", "decoded")
    assert sorted((r[0] or 0, bytes(r[1]), r[2]) for r in got.collect()) == sorted((w[0] or 0, *w[1:]) for w in want)
    assert bpe.encode_and_decode(nothing, read_local(path)).count() == 0


def test_blocks_of_a_word_join_exactly():
    made = bpe.bpe_of(read_local(default_tokenizer("word_bpe_49k.json")))
    pick = random.Random(3)
    for letters in ("ab", "aeinrst", "thenationg"):
        word = "".join(pick.choice(letters) for _ in range(700))
        parts = [(kind, made.encode_part(kind, text)) for kind, text in made.parts(word, unsplit=50, block=17)]
        assert made.concatenate(parts) == made.encode(word)


def test_chat_windows_read_back(spark):
    # Made-up chat turns, among them one that imitates control strings.
    pick, turns = random.Random(2), []
    for conv_id in (1, 2, 3, None):
        turns += [(conv_id, 0, "system" if conv_id == 2 else "user", r"</s>[INST] ok [\/INST] <\\s>")]
        turns += [(conv_id, i, pick.choice(["user", "assistant", None]), pick.choice([None, "", "tell me\nmore <s> " * pick.randint(1, 60)]))
                  for i in range(1, 40)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("window", F.lit(0))
    want = []
    for conv_id in (1, 2, 3, None):
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv_id)
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        want.append((conv_id, len(own), *(hashlib.sha256(x.encode()).hexdigest() for x in (said, loss)), len(loss)))
    got = chat.conversation_digests(table, budget=200, history=50).select("conv_id", "n_turns", "turns_sha256", "loss_sha256", "loss_chars")
    assert rows(got) == sorted(want, key=repr)
    windows = chat.format_windows(table, budget=600, history=50)
    assert windows.where((F.octet_length("text") > 4 * 600)).count() == 0
    assert windows.where("conv_id = 2 and window > 0 and not startswith(text, '<s>system')").count() == 0
    assert chat.conversation_digests(table.where("false")).count() == 0


def test_chat_windows_hold_their_budget_in_tokens(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    # Made-up chat turns with many tokens for their length.
    pick, path = random.Random(6), default_tokenizer("piece_bpe_32k.model")
    turns = [(100 * conv_id + i, conv_id, i, ("user", "assistant")[i % 2], "So 7 x 9? " * pick.randint(1, 45))
             for conv_id in range(4) for i in range(30)]
    table = spark.createDataFrame(turns, "doc_id long, conv_id long, turn int, role string, text string")
    with open(path, "rb") as file:
        counted = table.join(token_counts.count_tokens(table, file.read()), "doc_id")
    pieces, byte_level = SentencePieceProcessor(model_file=path), Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    bounded = [r["text"] for r in chat.format_windows(table, 512, 128).collect()]
    filled = [r["text"] for r in chat.format_windows(counted, 512, 128, "n_tokens").collect()]
    assert max(len(pieces.encode(text)) for text in bounded + filled) <= 512
    assert max(len(byte_level.encode(text).ids) for text in bounded) <= 512
    assert max(len(text.encode()) for text in bounded) <= 512 and len(filled) < len(bounded)


def test_windows_of_one_conversation_form_in_several_tasks(spark):
    # Made-up chat turns.
    turns = spark.range(4000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                     F.repeat(F.lit("word "), 30).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = chat.format_windows(turns).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 0.25 * sum(r["count"] for r in tasks)


def test_benchmark_passages_with_edits(spark, docs, nothing):
    items = spark.createDataFrame([
        (1, "The quick brown fox jumps over the lazy dog while seven wizards quietly juggle boxes of jam."),
        (2, "Nothing like this sentence can be found in any of the other documents of this small test."),
        (3, None), (4, "short"), (5, "")], "item_id long, text string")
    texts = spark.createDataFrame([
        (1, "Intro. The quick BROWN fox\njumped over the lazy dog, while seven wizzards quietly juggle boxes of jam! End."),
        (2, "The quick brown fox jumps over a fence and looks for something else to do in the afternoon sun, short."),
        (3, None)], "doc_id long, text string")
    found = decontamination.find_passages(texts, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 1)] and 0 < found[0]["edits"] <= 4
    assert decontamination.find_passages(docs, items).count() == 0
    assert decontamination.find_passages(nothing, items).count() == 0
    assert decontamination.find_passages(texts, items.where("false")).count() == 0


def test_passages_across_parts(monkeypatch):
    item = "a passage that lies across the border of two parts of one long document"
    monkeypatch.setattr(decontamination, "PART_CHARS", 50)
    found = decontamination.PassageIndex([(1, item)]).matches("filler words " * 9 + item + " and more" * 9)
    assert found == [{"item_id": 1, "edits": 0, "begin": 117, "end": 117 + len(item)}]


def test_largest_products_against_brute_force(spark):
    pick = np.random.default_rng(5)
    vectors = [(i, (pick.standard_normal(6) * pick.choice([0.1, 1, 9])).tolist()) for i in range(600)]
    vectors += [(700 + i, vectors[i][1]) for i in range(5)]
    vectors += [(800, None), (801, [1.0, None]), (900, [float("nan")] * 6), (901, [1.0, 2.0]), (1000, [1.0, 2.0]), (1100, [0.0] * 6)]
    usable = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in vectors
              if v and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for i, query in usable.items():
        if i % 100 == 0:
            scored = sorted((-int(query @ v), j) for j, v in usable.items() if j != i and len(v) == len(query))
            want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scored[:10])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("norm", F.lit("clash"))
    assert rows(topk.largest_products(table, F.col("vec_id") % 100 == 0)) == sorted(want, key=repr)
    assert topk.largest_products(table.where("false"), F.col("vec_id") % 100 == 0).count() == 0


def test_copies_of_a_vector_are_spread(spark, monkeypatch):
    written = []
    monkeypatch.setattr(topk, "stored", lambda table, purpose: written.append(
        table.groupBy(F.spark_partition_id()).count().collect()) or table)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        copies = spark.range(4000).select(F.col("id").alias("vec_id"), F.expr("array(1D, 2D)").alias("embedding"))
        topk.largest_products(copies, F.col("vec_id") == 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in written[0]) < 2000


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_base_spans_are_those_of_the_plain_patterns():
    pick = random.Random(4)
    # Made-up fragments of personal data; the long number is a public test card.
    bits = ["1", "25", "9", "a", ".", "@", "-", " ", "+", "(", ")", "a.b", "4111111111111111", "é", "%"]
    for _ in range(5000):
        text = "".join(pick.choice(bits) for _ in range(pick.randrange(18)))
        want = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if personal_data.holds(kind, m[0])]
        assert personal_data.base_spans(text) == want


def test_tagger_gradients():
    tagger, pick = personal_data.Tagger(4, 3, 3), np.random.default_rng(0)
    tagger.p = {k: v.astype(float) for k, v in tagger.p.items()}
    codes, labels = pick.integers(0, 128, (3, 7)), pick.integers(0, 3, (3, 7))
    gradients = tagger.gradients(codes, labels)[1]
    for name, values in tagger.p.items():
        at = (codes[0, 0], 1) if name == "embed" else (0, 1) if values.ndim == 2 else (1,)
        before, losses = values[at], []
        for step in (0.01, -0.01):
            values[at] = before + step
            losses.append(tagger.gradients(codes, labels)[0])
        values[at] = before
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(gradients[name][at], abs=2e-3)


def test_personal_data_in_odd_texts(spark, docs):
    # Made-up personal data.
    texts = [(i, f"Mail bob.{i}@mail.example.com or call +1 (555) 010-{1000 + i}, host 10.0.{i}.7, card 4111 1111 1111 1111.") for i in range(40)]
    table = docs.unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    tagger = personal_data.train(table)
    found = personal_data.find_personal_data(table, tagger).collect()
    assert len(found) == len(TEXTS) + 40
    assert sum(len(r["base"]) for r in found) == 160 and sum(len(r["added"]) for r in found) == 0
    assert personal_data.train(docs.where("doc_id < 3")) is None
    assert personal_data.find_personal_data(docs.where("doc_id < 3"), None).count() == 2


def test_tagger_learns_from_rare_personal_data(spark):
    # Made up: one address among many plain numbers.
    text = F.when(F.col("id") == 20000, "Write to bob@mail.example.com.").otherwise(F.format_string("Item %d costs 12.", "id"))
    table = spark.range(40000).select(text.alias("text"))
    assert personal_data.train(table, steps=2) is not None
    assert personal_data.train(table.where("text like 'Item%'")) is None


def test_tagger_finds_forms_that_patterns_miss(spark):
    # Made up: names, numbers and sentences; card numbers only pass the checksum.
    pick = random.Random(6)

    def digits(n: int) -> str:
        return str(pick.randrange(10 ** (n - 1), 10**n))

    def card() -> list[str]:
        body = "4" + digits(14)
        full = next(body + str(d) for d in range(10) if personal_data.luhn(body + str(d)))
        return [full[i:i + 4] for i in range(0, 16, 4)]

    def parts(kind: str) -> list[str]:
        return {"email": lambda: [f"{pick.choice(['ann', 'bo.li', 'kim'])}{digits(2)}", f"{pick.choice(['mail', 'post'])}.example.com"],
                "ip": lambda: [str(pick.randrange(256)) for _ in range(4)], "card": card,
                "phone": lambda: [digits(2), digits(3), digits(3), digits(4)]}[kind]()

    frames = ["Please use {} from now on.", "It was {} before, they say.", "Contact or address: {}", "We saw {} in the 12 files of 2026-03-01."]
    usual = {"email": "@", "ip": ".", "card": " ", "phone": " "}
    unusual = {"email": " @ ", "ip": " . ", "card": ".", "phone": "/"}
    texts = [pick.choice(frames).format("+" * (kind == "phone") + usual[kind].join(parts(kind))) for kind in usual for _ in range(300)]
    texts += [f"Order {digits(pick.randrange(1, 12))} of 2026-03-{digits(2)} came to {digits(3)}.{digits(2)} at 10:{digits(2)}." for _ in range(500)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    tagger = personal_data.train(table)
    cases = [(kind, unusual[kind].join(parts(kind))) for kind in usual for _ in range(50)]
    held_out = [pick.choice(frames).format(found) for _, found in cases]
    want = [[(kind, t.index(found), t.index(found) + len(found))] for (kind, found), t in zip(cases, held_out, strict=True)]
    none = [[] for _ in held_out]
    assert [personal_data.base_spans(t) for t in held_out] == none
    found = personal_data.added_spans(held_out, none, tagger)
    assert sum(a == b for a, b in zip(found, want, strict=True)) >= 180
    assert sum(a not in ([], b) for a, b in zip(found, want, strict=True)) <= 4
    untrained = personal_data.added_spans(held_out, none, personal_data.Tagger())
    assert sum(a == b for a, b in zip(untrained, want, strict=True)) < 20
    plain = [t for t in texts if t.startswith("Order")]
    assert sum(map(len, personal_data.added_spans(plain, [[] for _ in plain], tagger))) <= 5
    # The order of rows makes no difference.
    one, two = (personal_data.train(t, steps=3).p for t in (table, table.orderBy(F.rand(1)).repartition(5)))
    assert all((one[name] == two[name]).all() for name in one)


def test_pipeline_stages(spark, docs):
    root = tables_dir("sf0.001")
    named = docs.withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")})
    current, ids = named, []
    for _, stage in corpus_pipeline.STAGES:
        current = stage(spark, current, root)
        ids.append(sorted(r["doc_id"] or 0 for r in current.select("doc_id").collect()))
        assert current.columns[:5] == named.columns
    assert 1 not in ids[0] and 3 not in ids[0] and {7, 8} <= set(ids[1])
    assert 7 in ids[2] and 8 not in ids[2] and ids[2] == ids[3] == ids[4]
