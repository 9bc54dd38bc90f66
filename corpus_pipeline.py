"""Preparation of a document corpus for training: the stages, in order, and their run.

Each stage takes (spark, docs, folder of the tables) and returns the documents it keeps, with their
columns; the last one adds token ids and the text decoded from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake.llm import bpe, decontamination, language, lines, simhash
from loglake.llm.storage import stored
from loglake.plans.inputs import table_of

STAGES = [
    ("language identification", language.keep_identified),
    ("shared lines", lines.without_shared_lines),
    ("near duplicates", simhash.keep_one_of_each),
    ("benchmark decontamination", decontamination.without_benchmark),
    ("tokenization", bpe.tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``, each stored before the next reads it."""
    docs = table_of(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus")
    return docs
