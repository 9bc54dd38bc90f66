"""Benchmark passages in documents, found by q-gram counts in diagonal bands.

Texts are compared as lower-case letters and digits with single spaces between words. An item of
length m may differ by a tenth of its length in edits e. By the q-gram lemma such a place shares at
least m - q + 1 - q * e of the item's q-grams with the document, all on neighbouring diagonals
(place in the document minus place in the item). Shared q-grams are counted in overlapping bands of
diagonals; bands that reach the bound are verified by an alignment inside the band.

Null and empty texts have no passages, and items with fewer than eight characters are in none.
Repeated documents or items each get their own matches. The benchmark is sent to the tasks in blocks
of bounded size, each with a pass over all documents, so it may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import sent_whole_if_small
from loglake.plans.inputs import table_of
from loglake.workspace import new_run_dir

Q = 8
EDIT_SHARE = 0.1
BLOCK_ITEM_CHARS = 1 << 20
#: Characters of a document looked at together; parts overlap by the longest item and its edits.
PART_CHARS = 1 << 20
FILTER_BITS = 22
MATCHES = "array<struct<item_id: bigint, edits: int, begin: int, end: int>>"


@lru_cache(maxsize=1)
def _plain() -> np.ndarray:
    """Per code point: the lower-case letter or the digit, or a space for anything else."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalnum():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def plain_codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The compared characters of a text and their places in it."""
    codes = _plain()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    kept = codes != 32
    kept[1:] |= kept[:-1]
    places = np.flatnonzero(kept)
    return codes[places], places


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """64-bit hashes of all runs of Q characters, by doubling their length."""
    out, length, factor = codes.astype(np.uint64), 1, 0x9E3779B97F4A7C15
    while length < Q and len(out) > length:
        out = out[:-length] * np.uint64(factor) + out[length:]
        length, factor = 2 * length, factor * factor % (1 << 64)
    return out if length == Q else out[:0]


def banded_edits(item: np.ndarray, codes: np.ndarray, begin: int, width: int) -> tuple[int, int]:
    """The fewest edits between ``item`` and a part of ``codes`` on the ``width`` diagonals from
    ``begin`` on, and where that part ends. Places outside ``codes`` match nothing."""
    stop = begin + len(item) + width
    region = np.pad(codes[max(begin, 0):max(stop, 0)], (max(-begin, 0), max(stop - len(codes), 0)),
                    constant_values=0xFFFFFFFF)
    at, row = np.arange(width), np.zeros(width, np.int64)
    for i, char in enumerate(item):
        step = row + (region[i:i + width] != char)
        step[:-1] = np.minimum(step[:-1], row[1:] + 1)
        row = np.minimum.accumulate(step - at) + at
    best = int(row.argmin())
    return int(row[best]), min(begin + best + len(item), len(codes))


class PassageIndex:
    """The q-grams of a block of items (id, text), to look documents up in."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        plain = [(item_id, plain_codes(text.strip())[0]) for item_id, text in items]
        plain = [(item_id, codes[:-1] if len(codes) and codes[-1] == 32 else codes) for item_id, codes in plain]
        self.items = [(item_id, codes) for item_id, codes in plain if len(codes) >= Q]
        length = np.array([len(codes) for _, codes in self.items], np.int64)
        self.edits = np.minimum((length * edit_share).astype(np.int64), (length - Q) // Q)
        self.least = length - Q + 1 - Q * self.edits
        self.reach = int((length + 4 * self.edits).max(initial=0)) + 2
        hashes = [gram_hashes(codes) for _, codes in self.items]
        grams = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, np.int64)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.owner, self.place = owner[order].astype(np.int64), place[order].astype(np.int64)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def _candidates(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items and first diagonals of the bands that reach the item's bound."""
        hashes = gram_hashes(codes)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        known = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        same = self.grams[known] == hashes[at] if len(at) else np.zeros(0, bool)
        at, first, count = at[same], self.first[known[same]], self.count[known[same]]
        if len(at) < self.least.min(initial=1):
            return
        hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        owner, diagonal = self.owner[hit], np.repeat(at, count) - self.place[hit]
        step = self.edits[owner] + 1
        band = diagonal // step + (1 << 24)
        keys, counts = np.unique(np.concatenate([owner << 32 | band, owner << 32 | band - 1]), return_counts=True)
        for key in keys[counts >= self.least[keys >> 32]].tolist():
            number, lowest = key >> 32, key & 0xFFFFFFFF
            inside = np.sort(diagonal[(owner == number) & (band >= lowest) & (band <= lowest + 1)])
            # An alignment's diagonals lie within its edits of each other.
            near = np.searchsorted(inside, inside + self.edits[number], "right") - np.arange(len(inside))
            if near.max() >= self.least[number]:
                yield number, (lowest - (1 << 24)) * int(self.edits[number] + 1)

    def matches(self, text: str | None) -> list[dict]:
        """The items in a text: item_id, edits, and the place of the closest match."""
        codes, places = plain_codes(text or "")
        found: dict[int, tuple[int, int, int]] = {}
        for start in range(0, len(codes), PART_CHARS):
            part = codes[start:start + PART_CHARS + self.reach]
            for number, diagonal in self._candidates(part):
                item, edits = self.items[number][1], int(self.edits[number])
                if number in found and found[number][0] == 0:
                    continue
                distance, end = banded_edits(item, part, diagonal - edits, 4 * edits + 2)
                if distance <= edits and (number not in found or distance < found[number][0]):
                    found[number] = distance, start + max(0, end - len(item)), start + end
        return [{"item_id": self.items[n][0], "edits": d, "begin": int(places[b]), "end": int(places[e - 1]) + 1}
                for n, (d, b, e) in sorted(found.items())]


def indexes(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """``benchmark`` (item_id, text) as indexes of bounded size."""
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        chars += len(row["text"])
        if chars >= BLOCK_ITEM_CHARS:
            yield PassageIndex(block)
            block, chars = [], 0
    if block:
        yield PassageIndex(block)


def matches_in(index: PassageIndex):
    """A column function from a text to its matches with the items of an index."""

    @F.pandas_udf(MATCHES)
    def matches(texts: pd.Series) -> pd.Series:
        return texts.map(index.matches)

    return matches


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each item found in one of ``docs`` (doc_id, text): doc_id, item_id, edits, begin
    and end (the matching characters of the text)."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "passages")
    schema = "doc_id long, item_id long, edits int, begin int, end int"
    spark.createDataFrame([], schema).write.parquet(folder)
    for index in indexes(benchmark):
        docs.select("doc_id", F.explode(matches_in(index)("text")).alias("m")).select("doc_id", "m.*") \
            .write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def run_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items in every document."""
    return find_passages(table_of(spark, root, "documents"), table_of(spark, root, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no benchmark item. Only keys of documents that hold one are stored, by
    doc_id and text, so each block of the benchmark is in memory alone."""
    key = [F.col("doc_id").alias("_held_id"), F.md5(F.coalesce("text", F.lit(""))).alias("_held_text")]
    folder = new_run_dir(spark, "passages")
    docs.where("false").select(key).write.parquet(folder)
    for index in indexes(table_of(spark, root, "benchmark")):
        docs.where(F.size(matches_in(index)("text")) > 0).select(key).write.mode("append").parquet(folder)
    held = sent_whole_if_small(spark.read.parquet(folder).distinct(), F.lit(1))
    return docs.join(held, docs["doc_id"].eqNullSafe(held["_held_id"])
                     & (F.md5(F.coalesce(docs["text"], F.lit(""))) == held["_held_text"]), "left_anti")
