"""Periodic runs against a brute-force search."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglake.llm import repetition, words


def slow_runs(items: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(items) // 3 + 1):
        place = period
        while place < len(items):
            end = place
            while end < len(items) and items[end] == items[end - period]:
                end += 1
            start, length = place - period, end - place + period
            once = items[start:start + period]
            powers = any(period % d == 0 and once == once[:d] * (period // d) for d in range(1, period))
            if length >= max(24, 3 * period) and not powers:
                found.append((start, length, period))
            place = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(pick: random.Random, size: int) -> list[int]:
    out: list[int] = []
    while len(out) < size:
        once = [pick.randrange(pick.choice([2, 3, 50])) for _ in range(pick.randint(1, 40))]
        out += once * pick.choice([1, 1, 2, 3, 4, 9]) + once[:pick.randint(0, len(once))]
    return out


@pytest.mark.parametrize("steps", [[1], [10000], [3, 1, 70]])
def test_runs_do_not_depend_on_how_words_arrive(steps):
    pick = random.Random(7)
    for _ in range(40):
        items, finder, place = repetitive(pick, pick.randint(0, 300)), repetition.RunFinder(), 0
        while place < len(items):
            step = pick.choice(steps)
            finder.append(np.array(items[place:place + step], np.int64))
            place += step
        assert finder.runs() == slow_runs(items)


def test_report_of_odd_texts(spark, monkeypatch):
    # Made-up texts: odd white space, letters beyond ASCII, a cut repetition, copies and very long ones.
    texts = [(1, None), (2, ""), (3, " \t\r\n"), (4, "a b é " * 30), (5, "one two three " * 8 + "four"), (6, "x " * 23),
             (6, "x " * 24), (None, "x " * 24), (7, "so it goes on and on " * 20000), (8, "a b " * 9 + "c " + "a b " * 20)]
    table = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"runs": F.lit(1), "start": F.lit(2)})
    want = []
    for doc_id, text in texts:
        items = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, len(items), 6)] if doc_id == 7 else slow_runs(items)
        gone = {place for start, length, period in runs for place in range(start + period, start + length)}
        top = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None,) * 3)
        digests = ("".join("%d,%d,%d\n" % run for run in runs), " ".join(w for i, w in enumerate(items) if i not in gone))
        want.append((doc_id, len(runs), *top, top[0] if top[0] is None else 1000 * top[1] // top[2],
                     *(hashlib.sha256(d.encode()).hexdigest() for d in digests)))
    assert sorted(map(tuple, repetition.repetition_report(table).collect()), key=repr) == sorted(want, key=repr)
    assert repetition.repetition_report(table.where("false")).count() == 0
    monkeypatch.setattr(words, "BLOCK_BYTES", 11)
    data = ("one two three " * 9).encode()
    runs, kept = repetition.runs_of(data)
    assert runs == [(0, 27, 3)] and repetition.reduced(data, kept) == "one two three"
