"""How quality filters of a corpus interact: what each one removes in every order of applying them.

Each document fails some of five filters, which makes a mask of five bits. What happens to a document
at every step of all 120 orders follows from its mask and labels alone. That is kept as one big integer
per mask and pair of labels, with a 64-bit field for every step and figure. Adding up the integers of
the documents of a part counts everything at once; no table holds 2**64 rows, so no field runs over
into the next. Tasks add up their documents, and their sums are added up in two turns, so a part may
hold any share of all rows.

A null text is empty, a null part is the empty string, and documents without labels, or with null
ones, count as neither good nor toxic. Repeated rows are counted each. Among equal texts, all fail the
filter for copies but those with the smallest doc_id; rows without a doc_id always pass it. Labels that
repeat a doc_id are combined. An empty table has no parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import sent_whole_if_small, stored_small
from loglake.plans.inputs import table_of

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = len(ORDERS) * len(FILTERS)
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
FIELD_BYTES = 8
SUM_BYTES = STEPS * len(FIGURES) * FIELD_BYTES
#: Parts whose sums a task holds at once, and tasks' sums of a part that are added up in the first turn.
PARTS_HELD, FIRST_TURN = 500, 256
SUMS = "part string, turn int, total binary"


def failures(text: F.Column) -> F.Column:
    """The mask of the filters A to D that a text fails: A, under 200 words; B, under half of its words
    differ; C, over a fiftieth of its characters are capital letters; D, it holds one of ``#$%&*|``."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, ascii_uppercase, ""))
    failed = (F.size(words) < 200, 2 * F.size(F.array_distinct(words)) < F.size(words),
              50 * capitals > F.length(text), text.rlike("[#$%&*|]"))
    return sum((F.when(fails, 1 << place).otherwise(0) for place, fails in enumerate(failed)), F.lit(0))


@lru_cache(maxsize=1)
def packed_outcomes() -> list[int]:
    """For each mask, plus 32 if the document is good and 64 if it is toxic: its figures at every step."""
    out = []
    for key in range(4 << len(FILTERS)):
        mask, good, toxic = key % 32, key >> 5 & 1, key >> 6
        figures = []
        for order in ORDERS:
            passed = True
            for name in order:
                fails = mask >> FILTERS.index(name) & 1
                removed = passed and fails
                figures.append((passed and not fails, removed, fails and not passed, mask == 1 << FILTERS.index(name),
                                removed and good, removed and toxic))
                passed = passed and not fails
        out.append(int.from_bytes(np.array(figures, f"<u{FIELD_BYTES}").tobytes(), "little"))
    return out


def _as_row(part: str, turn: int, total: int) -> tuple[str, int, bytes]:
    return part, turn, total.to_bytes(SUM_BYTES, "little")


def _task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of a task's documents (part, key, task) by part."""
    outcomes, sums, turn = packed_outcomes(), {}, 0

    def finished() -> pa.RecordBatch:
        rows = [_as_row(part, turn, total) for part, total in sums.items()]
        return pa.RecordBatch.from_pylist([dict(zip(("part", "turn", "total"), row, strict=True)) for row in rows],
                                          pa.schema([("part", pa.string()), ("turn", pa.int32()), ("total", pa.binary())]))

    for batch in batches:
        parts, keys, tasks = (column.to_pylist() for column in batch.columns)
        for part, key, task in zip(parts, keys, tasks, strict=True):
            if part not in sums and len(sums) == PARTS_HELD:
                yield finished()
                sums.clear()
            sums[part] = sums.get(part, 0) + outcomes[key]
            turn = task % FIRST_TURN
    if sums:
        yield finished()


def _added(rows: pd.DataFrame) -> int:
    return sum(int.from_bytes(total, "little") for total in rows["total"])


def _combined(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([_as_row(rows["part"].iloc[0], 0, _added(rows))], columns=["part", "turn", "total"])


def _unpacked(rows: pd.DataFrame) -> pd.DataFrame:
    """A part's figures for every order and step, from its sums."""
    figures = np.frombuffer(_added(rows).to_bytes(SUM_BYTES, "little"), f"<u{FIELD_BYTES}").reshape(STEPS, len(FIGURES))
    out = pd.DataFrame(figures.astype(np.int64), columns=FIGURES)
    out.insert(0, "part", rows["part"].iloc[0])
    out.insert(1, "filter_order", np.repeat(ORDERS, len(FILTERS)))
    out.insert(2, "step", np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)))
    names = np.array([name for order in ORDERS for name in order])
    out["shapley"] = out.groupby(names)["removed"].transform("sum")
    return out


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part (``source``), order of the filters and step in it, of ``docs`` (doc_id, text, source)
    and ``labels`` (doc_id, quality, toxic): how many documents are ``kept`` after the step, ``removed`` by it,
    ``redundant`` (they fail its filter but are gone already), ``unique_fails`` (they fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed by it, by their labels), and ``shapley``: what the step's
    filter removes over all orders together."""
    text = F.coalesce("text", F.lit(""))
    seen = stored_small(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failures(text).alias("mask"),
                                    F.unhex(F.sha2(F.encode(text, "UTF-8"), 256)).alias("digest")), "filters")
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")) \
        .where("first_id < last_id").select("digest", "first_id")
    first = sent_whole_if_small(stored_small(first, "filters"), F.lit(1))
    labelled = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 32).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 64).otherwise(0)).alias("toxic"))
    copy = F.when(F.col("doc_id") > F.col("first_id"), 16).otherwise(0)
    keyed = seen.join(first, "digest", "left").select("doc_id", "part", (F.col("mask") + copy).alias("key")) \
        .join(labelled, "doc_id", "left") \
        .select("part", (F.col("key") + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))).alias("key"),
                F.spark_partition_id().alias("task"))
    return keyed.mapInArrow(_task_sums, SUMS).groupBy("part", "turn").applyInPandas(_combined, SUMS) \
        .groupBy("part").applyInPandas(_unpacked, "part string, filter_order string, step int, "
                                       + ", ".join(f"{name} long" for name in (*FIGURES, "shapley")))


def run_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What the filters remove from every source of the documents, in each order."""
    return audit_filters(table_of(spark, root, "documents"), table_of(spark, root, "labels"))
