"""Periodic runs of words in documents, such as a passage that a crawler or a model repeated.

A run is a stretch of words that repeats with some smallest period at least three times over, is at
least 24 words long, and ends where its neighbours break the period. Words are appended in order.
Each completed block of a power-of-two length is a catcher: while it lies between one and two lengths
back, the latest words are compared with it by hash. When they agree, the distance is the period of a
repeated stretch; it is verified word by word, widened to both sides, and advanced further as words
are appended. A stretch that has become long enough is a run. How the words are divided over appends
does not change the runs.

Null and empty texts have no words and no runs. Repeated rows each get their own result, and an empty
table gives an empty one.
"""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.words import word_blocks

MIN_REPEATS, MIN_WORDS = 3, 24
#: Length of the smallest blocks. A run shorter than three of them still holds one and its repetition.
SMALLEST_BLOCK = 8
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
RUN = "struct<start: bigint, length: bigint, period: bigint>"

Run = tuple[int, int, int]


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    """Powers of the hash's base from 0 on, modulo 2**64."""
    return np.cumprod(np.array([1] + [BASE] * (size - 1), np.uint64))


class RunFinder:
    """Finds the runs of a sequence of numbers that is appended to bit by bit."""

    def __init__(self) -> None:
        self.length = 0
        self.items = np.zeros(64, np.int64)
        self.sums = np.zeros(65, np.uint64)  # hashes of the first 0, 1, ... items
        self.going: list[tuple[int, int]] = []  # start and period of stretches that reach the end
        self.known: dict[int, int] = {}  # by period, up to where stretches have been followed
        self.ended: list[Run] = []

    def append(self, items: np.ndarray) -> None:
        old, powers = self.length, self._store(items)
        going, self.going = self.going, []
        stretches = [self._follow(start, period, old) for start, period in going]
        sums, block, nearest = self.sums, SMALLEST_BLOCK, 0
        while block + nearest < self.length:
            # Each end of the words so far meets the block that was completed between nearest and
            # nearest + block words before it.
            ends = np.arange(max(old, block + nearest) + 1, self.length + 1)
            caught = (ends - 1 - nearest) // block * block
            periods = ends - caught
            same = sums[ends] - sums[ends - block] == (sums[caught] - sums[caught - block]) * powers[periods]
            ends, periods = ends[same], periods[same]
            if nearest and len(ends) and stretches:
                # Inside a stretch of a period up to the block's length, longer periods are its multiples.
                fresh = self._since(stretches, block, old)[ends - old - 1] > ends - periods - block
                ends, periods = ends[fresh], periods[fresh]
            for end, period in zip(ends.tolist(), periods.tolist(), strict=True):
                if end > self.known.get(period, 0) and self._until(end - block, period) >= end:
                    stretches.append(self._follow(self._from(end - block, period) - period, period, end))
            block = nearest = 2 * block if nearest else block

    def runs(self) -> list[Run]:
        """The runs of all that was appended: start, length and period, by start, then period."""
        going = [(start, self.length - start, period) for start, period in self.going]
        return sorted([*self.ended, *filter(self._is_run, going)], key=lambda run: (run[0], run[2]))

    def _store(self, items: np.ndarray) -> np.ndarray:
        """Add the items and their hashes; returns the powers of the base for all lengths."""
        old, self.length = self.length, self.length + len(items)
        if self.length > len(self.items):
            room = 1 << self.length.bit_length()
            self.items, self.sums = np.resize(self.items, room), np.resize(self.sums, room + 1)
        powers = _powers(max(1 << 16, 1 << self.length.bit_length()))
        self.items[old:self.length] = items
        mixed = (items.astype(np.uint64) + np.uint64(1)) * np.uint64(MIX)
        mixed = (mixed ^ mixed >> np.uint64(29)) * powers[old:self.length]
        self.sums[old + 1:self.length + 1] = self.sums[old] + np.cumsum(mixed)
        return powers

    def _follow(self, start: int, period: int, end: int) -> Run:
        """Continue a stretch that repeats up to ``end`` as far as it goes."""
        end = self._until(end, period)
        self.known[period] = end
        run = start, end - start, period
        if end == self.length:
            self.going.append((start, period))
        elif self._is_run(run):
            self.ended.append(run)
        return run

    def _is_run(self, run: Run) -> bool:
        """Whether a stretch is long enough, and its period the smallest."""
        start, length, period = run
        if length < max(MIN_WORDS, MIN_REPEATS * period):
            return False
        once, rest, factor = self.items[start:start + period], period, 2
        while rest > 1:
            factor = factor if factor * factor <= rest else rest
            if rest % factor == 0:
                shorter = period // factor
                if np.array_equal(once[shorter:], once[:-shorter]):
                    return False
                while rest % factor == 0:
                    rest //= factor
            factor += 1
        return True

    def _until(self, place: int, period: int) -> int:
        """The first place from ``place`` on that differs from the item a period before, or the end."""
        size = 64
        while place < self.length:
            now = self.items[place:min(place + size, self.length)]
            differs = now != self.items[place - period:place - period + len(now)]
            first = int(differs.argmax())
            if differs[first]:
                return place + first
            place, size = place + len(now), 2 * size
        return place

    def _from(self, place: int, period: int) -> int:
        """The first place of those up to ``place`` from which all equal the item a period before."""
        size = 64
        while place > period:
            now = self.items[max(place - size, period):place]
            differs = (now != self.items[place - period - len(now):place - period])[::-1]
            first = int(differs.argmax())
            if differs[first]:
                return place - first
            place, size = place - len(now), 2 * size
        return place

    def _since(self, stretches: list[Run], longest: int, old: int) -> np.ndarray:
        """For each item from ``old`` on, where the first stretch around it starts that has a period of
        at most ``longest``."""
        since = np.full(self.length - old, self.length)
        for start, length, period in stretches:
            if period <= longest:
                part = since[max(start - old, 0):max(start + length - old, 0)]
                np.minimum(part, start, out=part)
        return since


def runs_of(text: bytes) -> tuple[list[Run], np.ndarray]:
    """The runs of a text's words, and for each word whether it is kept when every run is reduced to
    its first period."""
    finder, numbers = RunFinder(), {}
    for words in word_blocks(text):
        finder.append(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
    runs, kept = finder.runs(), np.ones(finder.length, bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return runs, kept


def reduced(text: bytes, kept: np.ndarray) -> str:
    """The kept words of a text, with one space between them."""
    parts, place = [], 0
    for words in word_blocks(text):
        parts += compress(words, kept[place:place + len(words)].tolist())
        place += len(words)
    return b" ".join(parts).decode("utf-8")


def find_repetition(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length and period in words, by start, then period), the ``strongest`` run
    (most repeats; null if there is none) and the text ``reduced`` to one period of each run, of
    ``docs`` (doc_id, text). Other columns of ``docs`` are not looked at."""

    @F.pandas_udf(f"runs array<{RUN}>, strongest {RUN}, reduced string")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            runs, kept = runs_of(data)
            strongest = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)
            out.append(([_named(run) for run in runs], strongest and _named(strongest), reduced(data, kept)))
        return pd.DataFrame(out, columns=["runs", "strongest", "reduced"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def _named(run: Run) -> dict[str, int]:
    return dict(zip(("start", "length", "period"), run, strict=True))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest run, and digests of all runs and of the reduced text, of every document."""
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return find_repetition(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.encode(lines, "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("reduced", "UTF-8"), 256).alias("collapsed_sha256"))
