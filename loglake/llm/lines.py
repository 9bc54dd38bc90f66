"""Removal of lines that many documents share, by DataFrame operations alone.

A line's key is the line without white space at its ends and with ASCII letters in lower case. Keys
of some length that occur in several documents are boilerplate: they stay in the document with the
largest doc_id and go from all others. Keys travel as two independent 64-bit hashes, and a document
gets back the positions of its dropped lines, so no line's text is shuffled by key.

A null text is one empty line. Rows that share a doc_id count as one document; rows without a
doc_id are not counted and lose nothing. Repeated rows each keep the same lines.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import sent_whole_if_small, stored_small
from loglake.plans.inputs import table_of

WHITE = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _lines(text: F.Column) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """A row for each of ``docs``: ``doc`` (the row as a struct, so any column names are fine),
    ``n_lines``, ``n_dropped`` and ``kept`` (the text that is left)."""
    exploded = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                           F.posexplode(_lines(F.col("text"))).alias("place", "line"))
    keyed = exploded.select("doc_id", "text_hash", "place", F.btrim("line", F.lit(WHITE)).alias("key")) \
        .where((F.length("key") >= min_chars) & F.col("doc_id").isNotNull()) \
        .withColumn("key", F.translate("key", ascii_uppercase, ascii_lowercase))
    lines = stored_small(keyed.select("doc_id", "text_hash", "place", F.xxhash64("key").alias("h1"),
                                F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    shared = lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper")) \
        .where(F.col("n") >= min_documents)
    # Stored, so that a very common line's rows can be split in the join below.
    shared = sent_whole_if_small(stored_small(shared, "lines"), F.lit(4))
    dropped = lines.join(shared, ["h1", "h2"]).where("doc_id <> keeper") \
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("place")).alias("dropped")) \
        .withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_text"})
    dropped = sent_whole_if_small(stored_small(dropped, "lines"), F.size("dropped") + 2)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(
        dropped, (F.col("doc.doc_id") == F.col("of_id")) & (F.xxhash64("doc.text") == F.col("of_text")), "left")
    split = rows.select("doc", "dropped", _lines(F.col("doc.text")).alias("lines"))
    # The kept lines are the runs between one dropped place and the next.
    runs = F.zip_with(F.concat(F.array(F.lit(-1)), F.col("dropped")),
                      F.concat(F.col("dropped"), F.array(F.size("lines"))),
                      lambda before, after: F.slice("lines", before + 2, after - before - 1))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit(""))) \
        .otherwise(F.array_join(F.flatten(runs), "\n"))
    return split.select("doc", F.size("lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept"))


def run_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines and dropped lines of every document, and the digest of what is left."""
    docs = table_of(spark, root, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc.doc_id", "n_lines", "n_dropped",
                                          F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their shared lines removed, and ``n_chars`` brought up to date."""
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("doc.text")),
               "n_chars": F.when(F.col("n_dropped") > 0, F.length("kept")).otherwise(F.col("doc.n_chars"))}
    return drop_shared_lines(docs).select(
        *[changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(f"doc.`{c}`") for c in docs.columns])
