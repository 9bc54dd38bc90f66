"""Near-duplicate documents by 64-bit SimHash fingerprints and anchor-point covering.

The fingerprint is cut into blocks so that two fingerprints within the allowed distance differ by
at most one bit in some block. In each block the words of a Hamming code are the anchors: every
value lies within one bit of an anchor, its home. A fingerprint is copied to all anchors within
that radius plus the allowed bit, where it meets the fingerprints at home there; the whole
distance is then compared. Equal fingerprints are one before this, so copies cost nothing, and no
pair within the distance is missed.

Documents without a word have fingerprint zero and are linked like any other. Rows that share a
doc_id are one document in the result's component ids but keep a row each; rows without a doc_id
never name a component, which is null if it has no other row. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.components import connected_components
from loglake.llm.storage import sent_whole_if_small, stored_small
from loglake.llm.words import word_blocks
from loglake.plans.inputs import table_of

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as an unsigned integer: a bit is set when more than
    half of the shingles' XXH64 values have it. ASCII letters are lower-cased; a text with fewer
    words than a shingle counts as one shingle."""
    set_bits, shingles, tail = np.zeros(BITS, np.int64), 0, []
    for words in word_blocks((text or "").encode("utf-8", "surrogatepass").lower()):
        words = tail + words
        runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        for part in range(0, len(hashes), 1 << 16):
            some = hashes[part:part + (1 << 16)]
            set_bits += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1,
                                      bitorder="little").sum(axis=0, dtype=np.uint32)
        shingles += len(hashes)
        tail = words[len(words) - shingle_words + 1:] if len(words) >= shingle_words else words
    if not shingles:
        return xxhash.xxh64_intdigest(b" ".join(tail), 42) if tail else 0
    return int(np.packbits(set_bits * 2 > shingles, bitorder="little").view("<u8")[0])


def blocks_of(max_distance: int) -> list[tuple[int, int]]:
    """Start and width of the blocks: so many that one differs by at most one bit."""
    edges = np.linspace(0, BITS, max_distance // 2 + 2).round().astype(int).tolist()
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def anchor_flips(width: int, allowed: int) -> tuple[int, list[list[int]]]:
    """The length of the Hamming code in a block, and for each syndrome the bit flips that lead
    from a value to the anchors within the covering radius plus ``allowed`` bits. Bits past the
    code's length are anchors' bits as they are, so they may differ by ``allowed`` bits only."""
    checks = (width + 1).bit_length() - 1
    length = (1 << checks) - 1
    flips: list[list[int]] = [[] for _ in range(length + 1)]
    for beyond in range(allowed + 1):
        for outside in combinations(range(length, width), beyond):
            for inside in range(allowed - beyond + 2):
                for places in combinations(range(length), inside):
                    syndrome = 0
                    for place in places:
                        syndrome ^= place + 1
                    flips[syndrome].append(sum(1 << p for p in (*places, *outside)))
    return length, flips


def similar_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values ``print`` that differ in at most
    ``max_distance`` bits."""
    homes = copies = None
    for number, (start, width) in enumerate(blocks_of(max_distance)):
        allowed = max_distance // len(blocks_of(max_distance))
        length, flips = anchor_flips(width, allowed)
        value = F.shiftrightunsigned("print", start).bitwiseAND((1 << width) - 1 if width < BITS else -1)
        syndrome = F.lit(0).cast("long")
        for check in range(length.bit_length()):
            checked = sum(1 << p for p in range(length) if (p + 1) >> check & 1)
            syndrome = syndrome + (F.bit_count(F.col("value").bitwiseAND(checked)) % 2) * (1 << check)
        signed = [[f - (1 << BITS) if f >> (BITS - 1) else f for f in row] for row in flips]
        table = F.array(*[F.array(*[F.lit(f).cast("long") for f in row]) for row in signed])
        here = prints.select("print", value.alias("value")).withColumn("syndrome", syndrome)
        nearest = F.when(F.col("syndrome") == 0, F.col("value")).otherwise(
            F.col("value").bitwiseXOR(F.expr("shiftleft(1L, cast(syndrome - 1 as int))")))
        home = here.select(F.lit(number).alias("block"), nearest.alias("anchor"), F.col("print").alias("a"))
        copy = here.select("value", "print", F.explode(F.get(table, F.col("syndrome").cast("int"))).alias("flip")) \
            .select(F.lit(number).alias("block"), F.col("value").bitwiseXOR(F.col("flip")).alias("anchor"),
                    F.col("print").alias("b"))
        homes, copies = (home, copy) if homes is None else (homes.unionByName(home), copies.unionByName(copy))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    # Spark's size estimate leaves out that each fingerprint has many copies, so it would broadcast them.
    return homes.join(copies.hint("merge"), ["block", "anchor"]).where((F.col("a") < F.col("b")) & close) \
        .select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE, also: tuple[F.Column, ...] = ()) -> DataFrame:
    """doc_id, print (the fingerprint as a signed long), component_id (the smallest doc_id that chains
    of fingerprints within ``max_distance`` bits reach, the document's own included) and the columns
    ``also`` of every document."""

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    printed = stored_small(docs.select("doc_id", prints_of("text").alias("print"), *also), "fingerprints")
    distinct = stored_small(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(similar_fingerprints(distinct.select("print"), max_distance))
    # Tables joined by a key that many rows may share are stored first, so that its rows can be split.
    rooted = stored_small(distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")), "fingerprints")
    ids = stored_small(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "fingerprints")
    found = stored_small(rooted.join(ids, "root").select("print", "component_id"), "fingerprints")
    return printed.join(found, "print").select("doc_id", "print", "component_id", *printed.columns[2:])


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(table_of(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without near duplicates, and of each group of them the one with the smallest
    doc_id. Rows without a doc_id go if their group has one with an id, else they stay. Rows are told
    apart by doc_id and text, so one that shares its doc_id, or has none, goes for its own text only."""
    digest = F.md5(F.coalesce(F.col("text"), F.lit("")))
    found = near_duplicates(docs, also=(digest.alias("digest"),))
    gone = stored_small(found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_gone"), F.col("digest").alias("_digest")).distinct(), "duplicates")
    gone = sent_whole_if_small(gone, F.lit(1))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_gone"]) & (digest == gone["_digest"]), "left_anti")
