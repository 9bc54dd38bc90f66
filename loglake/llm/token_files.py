"""Token files: one zstandard frame for each document, and a seek table at the end.

A file holds the token ids of its documents (little-endian unsigned 32-bit integers) as
independent zstandard frames, then a frame with the documents' ids (64-bit integers, the least one
for null), then the seek table of the zstandard seekable format: a skippable frame with every
frame's compressed size, plain size and XXH64 checksum. Plain zstandard tools can read the files,
and a reader that wants some documents fetches and decompresses only those.

Documents are written in ascending order of id (nulls first, ties by text), repeated rows each for
themselves; a null text is an empty one. Files go to a folder that all executors share, under a
name that depends on the partition alone, and take that name once complete, so a repeated task
replaces its files by equal ones.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.pieces import as_bytes, default_tokenizer, read_local, text_encoder
from loglake.plans.inputs import table_of
from loglake.workspace import new_run_dir

SKIPPABLE_MAGIC, TABLE_MAGIC, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
FILE_BYTES = 64 << 20
NULL_ID = np.iinfo(np.int64).min


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it. Hadoop's names for S3 stand for the usual one."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class TokenFileWriter:
    """Writes one file; ``add`` takes a document, ``close`` ends the file and names it."""

    def __init__(self, folder: str, name: str):
        self.files, base = opened(folder)
        self.path = f"{base}/{name}"
        self.partial = f"{base}/.{name}.{uuid.uuid4().hex}"
        self.files.create_dir(base, recursive=True)
        self.out = self.files.open_output_stream(self.partial)
        self.zstd = zstandard.ZstdCompressor(level=1)
        self.ids: list[int] = []
        self.table: list[tuple[int, int, int]] = []
        self.n_tokens = self.plain = 0

    def _frame(self, data: bytes) -> None:
        frame = self.zstd.compress(data)
        self.out.write(frame)
        self.table.append((len(frame), len(data), checksum(data)))
        self.plain += len(data)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.ids.append(NULL_ID if doc_id is None else doc_id)
        self.n_tokens += len(ids) // 4

    def close(self) -> None:
        self._frame(np.array(self.ids, "<i8").tobytes())
        table = np.array(self.table, "<u4").tobytes()
        footer = np.array([len(self.table)], "<u4").tobytes() + bytes([HAS_CHECKSUMS]) + \
            np.array([TABLE_MAGIC], "<u4").tobytes()
        self.out.write(np.array([SKIPPABLE_MAGIC, len(table) + len(footer)], "<u4").tobytes() + table + footer)
        self.out.close()
        self.files.move(self.partial, self.path)


class TokenFile:
    """Reads documents of one file, each from its own frame."""

    def __init__(self, path: str):
        files, inner = opened(path)
        self.file = files.open_input_file(inner)
        size = self.file.size()
        footer = self._at(size - 9, 9)
        if int.from_bytes(footer[5:], "little") != TABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        count = int.from_bytes(footer[:4], "little")
        self.table = np.frombuffer(self._at(size - 9 - 12 * count, 12 * count), "<u4").reshape(-1, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        self.doc_ids = np.frombuffer(self.frame(count - 1), "<i8")

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def frame(self, number: int) -> bytes:
        """The plain content of a frame, held against its checksum."""
        packed, size, expected = self.table[number].tolist()
        data = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[number]), packed), size)
        if checksum(data) != expected:
            raise ValueError(f"frame {number} is damaged")
        return data

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
        """Position in the file (in tokens), document id and ids of all or the wanted documents."""
        before = np.concatenate([[0], np.cumsum(self.table[:-1, 1], dtype=np.int64)]) // 4
        chosen = np.arange(len(self.doc_ids)) if wanted is None else \
            np.flatnonzero(np.isin(self.doc_ids, list(wanted)))
        for i in chosen.tolist():
            yield int(before[i]), int(self.doc_ids[i]), self.frame(i)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode ``docs`` (doc_id, text) with a byte-level tokenizer, append ``end_id`` to each
    document, and write token files of about ``file_bytes`` of ids into ``folder``. Returns the
    list of files, itself stored in the folder: name, part, number, documents, tokens."""
    spark = docs.sparkSession
    end = as_bytes([end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number, writer = text_encoder(definition), TaskContext.get().partitionId(), 0, None

        def closed() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pylist([{
                "name": f"{part:07d}-{number:05d}.zst", "part": part, "number": number,
                "n_docs": len(writer.ids), "n_tokens": writer.n_tokens}], schema=listing)

        listing = pa.schema([("name", pa.string()), ("part", pa.int32()), ("number", pa.int32()),
                             ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                writer = writer or TokenFileWriter(folder, f"{part:07d}-{number:05d}.zst")
                writer.add(doc_id.as_py(), encode(text.as_py()) + end)
                if writer.plain >= file_bytes:
                    yield closed()
                    writer, number = None, number + 1
        if writer:
            yield closed()

    order = ["doc_id", "_text_hash"]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                          F.xxhash64("text").alias("_text_hash")).repartitionByRange(*order)
    files = ordered.sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        write, "name string, part int, number int, n_docs long, n_tokens long")
    files.write.mode("overwrite").parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files in ``folder``: doc_id, start (ids of all documents before
    it) and ids as bytes. One row describes each file, and a task reads one file at a time."""
    files = spark.read.parquet(f"{folder}/files")
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("name", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows, held = [], 0
                for start, doc_id, ids in TokenFile(f"{folder}/{file['name']}").documents():
                    rows.append((None if doc_id == NULL_ID else doc_id, file["before"] + start, ids))
                    held += len(ids)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as a URI that names its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def run_token_files(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's tokens to token files in the shared folder, read them back, and
    list each document's place, length and checksum."""
    definition = read_local(tokenizer_path or default_tokenizer("byte_bpe_50k.json"))
    folder = qualified(spark, new_run_dir(spark, "tokens"))
    write_token_files(table_of(spark, root, "documents"), folder, definition, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
