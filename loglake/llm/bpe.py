"""BPE encoding and decoding of whole texts, with tree concatenation for long unsplit text.

Ordinary texts are encoded word by word. A run of characters without a space can be one word of
any length, whose merges cannot be cut anywhere; its blocks are encoded in parallel and joined
pairwise: a window around each join is encoded again, and grows until the tokens at both of its
ends are the ones that were there before, from where on the two sides hold as they are.

A null text is empty and gives no tokens. Repeated rows each get their own result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.pieces import Memory, as_bytes, default_tokenizer, read_local, tokenizer_of
from loglake.plans.inputs import table_of

UNSPLIT_CHARS = 8192
BLOCK_CHARS = 4096
#: Tokens that must agree at each end of a window.
AGREE = 4
STRETCH, INSIDE, END = 0, 1, 2
#: Documents whose results leave a task together, and words it remembers; both bound its memory.
SLICE_ROWS, WORDS = 512, 200_000


class Bpe:
    """A word tokenizer of the tokenizers library: encodes texts, words' blocks and joins."""

    def __init__(self, definition: str, words: int = WORDS):
        self.definition, self.tokenizer = definition, tokenizer_of(definition)
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.words = Memory(lambda piece: as_bytes(self.tokenizer.encode(piece, add_special_tokens=False).ids), words)
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None

    @cached_property
    def suffix(self) -> str:
        return json.loads(self.definition)["model"]["end_of_word_suffix"] or ""

    @cached_property
    def models(self) -> tuple:
        """The models for blocks inside a word and at its end, made once a long unsplit run comes."""
        from tokenizers import models

        model = json.loads(self.definition)["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        inside = models.BPE(vocab=model["vocab"], merges=merges, cache_capacity=0)
        return inside, models.BPE(vocab=model["vocab"], merges=merges, cache_capacity=0,
                                  end_of_word_suffix=self.suffix) if self.suffix else inside

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.split(" ")))

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, special ones included, with a space between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def parts(self, text: str, unsplit: int = UNSPLIT_CHARS, block: int = BLOCK_CHARS) -> list[tuple[int, str]]:
        """The text as stretches of ordinary words, and the words of long unsplit runs in blocks."""
        out: list[tuple[int, str]] = []
        stretch: list[str] = []
        for run in text.split(" "):
            if len(run) < unsplit:
                stretch.append(run)
                continue
            out.append((STRETCH, " ".join(stretch)))
            stretch = []
            for i, piece in enumerate(self.special.split(run) if self.special else [run]):
                if i % 2:
                    out.append((STRETCH, piece))
                    continue
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(piece)):
                    cuts = range(0, len(word), block)
                    out += [(END if at == cuts[-1] else INSIDE, word[at:at + block]) for at in cuts]
        return [*out, (STRETCH, " ".join(stretch))]

    def encode_part(self, kind: int, text: str) -> bytes:
        if kind == STRETCH:
            return self.encode(text)
        return as_bytes([t.id for t in self.models[kind == END].tokenize(text)])

    def _window(self, ids: list[int], ends: bool) -> list[int]:
        text = "".join(self.tokens[i] for i in ids)
        if ends:
            text = text.removesuffix(self.suffix)
        return [t.id for t in self.models[ends].tokenize(text)]

    def join(self, left: list[int], right: list[int], ends: bool) -> list[int]:
        """Ids of two neighbouring parts of a word as one; ``ends``: the word ends with them."""
        size = 4 * AGREE
        while True:
            old_left, old_right = left[-size:], right[:size]
            all_left, all_right = size >= len(left), size >= len(right)
            new = self._window(old_left + old_right, ends and all_right)
            if (all_left or new[:AGREE] == old_left[:AGREE]) and (all_right or new[-AGREE:] == old_right[-AGREE:]):
                return left[:-size] + new + right[size:]
            size *= 2

    def concatenate(self, parts: list[tuple[int, bytes]]) -> bytes:
        """Ids of a text from those of its parts, blocks of a word joined in a tree."""
        out, blocks = [], []
        for kind, ids in parts:
            if kind == STRETCH:
                out.append(ids)
                continue
            blocks.append(np.frombuffer(ids, "<u4").tolist())
            if kind == END:
                while len(blocks) > 1:
                    last = len(blocks) - 2
                    blocks = [self.join(*blocks[i:i + 2], ends=i >= last) if i + 1 < len(blocks) else blocks[i]
                              for i in range(0, len(blocks), 2)]
                out.append(as_bytes(blocks.pop()))
        return b"".join(out)


@lru_cache(maxsize=1)
def bpe_of(definition: str, words: int = WORDS) -> Bpe:
    return Bpe(definition, words)


def encode_and_decode(docs: DataFrame, definition: str, unsplit: int = UNSPLIT_CHARS, words: int = WORDS) -> DataFrame:
    """``doc`` (each row of ``docs`` as a struct, so any column names are fine), the ``ids`` of its
    ``text`` as bytes, and the text ``decoded`` from them. A task remembers the ids of up to ``words``
    words: more save time and take memory, about 200 bytes each."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_of(definition, words)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.column(0).slice(start, SLICE_ROWS)
                ids = [bpe.encode(text or "") for text in part.field(place).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part, pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())], ["doc", "ids", "decoded"])

    @F.pandas_udf("array<struct<kind: int, text: string>>")
    def cut(texts: pd.Series) -> pd.Series:
        bpe = bpe_of(definition, words)
        return texts.map(lambda text: [{"kind": k, "text": t} for k, t in bpe.parts(text, unsplit)])

    @F.pandas_udf("binary")
    def encoded(kinds: pd.Series, texts: pd.Series) -> pd.Series:
        bpe = bpe_of(definition, words)
        return pd.Series([bpe.encode_part(k, t) for k, t in zip(kinds, texts, strict=True)], dtype=object)

    @F.pandas_udf("ids binary, decoded string")
    def joined(parts: pd.Series) -> pd.DataFrame:
        bpe = bpe_of(definition, words)
        ids = [bpe.concatenate([(p["kind"], p["ids"]) for p in row]) for row in parts]
        return pd.DataFrame({"ids": ids, "decoded": map(bpe.decode, ids)})

    text = F.coalesce("doc.text", F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).withColumn(
        "unsplit", (F.length(text) >= unsplit) & text.rlike(f"[^ ]{{{unsplit}}}"))
    schema = T.StructType([rows.schema["doc"], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    place = docs.columns.index("text")
    usual = rows.where(~F.col("unsplit")).select("doc").mapInArrow(whole, schema)
    blocks = rows.where("unsplit").select("doc", F.monotonically_increasing_id().alias("row"), text.alias("text"))
    parts = blocks.select("row", F.posexplode(cut("text")).alias("place", "part")).repartition("row", "place") \
        .select("row", "place", "part.kind", encoded("part.kind", "part.text").alias("ids"))
    gathered = parts.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "kind", "ids"))).alias("parts"))
    long = blocks.select("row", "doc").join(gathered.select("row", joined("parts").alias("r")), "row")
    return usual.unionByName(long.select("doc", "r.ids", "r.decoded"))


def run_bpe(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    definition = read_local(tokenizer_path or default_tokenizer("word_bpe_49k.json"))
    done = encode_and_decode(table_of(spark, root, "documents").select("doc_id", "text"), definition, words=500_000)
    return done.select("doc.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their ``token_ids`` (little-endian unsigned 32-bit integers, as bytes) and
    the text ``decoded`` from them. Columns of these names that the documents have are replaced."""
    done = encode_and_decode(docs, read_local(default_tokenizer("word_bpe_49k.json")))
    kept = [c for c in docs.columns if c.lower() not in ("token_ids", "decoded")]
    return done.select(*[F.col(f"doc.`{c}`") for c in kept], F.col("ids").alias("token_ids"), "decoded")
