"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are fitted by follow-the-regularised-leader with elastic-net penalties on a bounded
sample of labelled rows; the probabilities are then calibrated with one temperature. Document
frequencies are counted over every learnable row, and whole texts are read everywhere.

Texts that are null or hold no letter get the language ``und`` and score 0. Rows are never merged
or dropped, so repeated rows get equal results. An empty table gives an empty result, and a table
without labels a model that answers ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.plans.inputs import table_of

FEATURES_LOG2 = 14
FEATURES = 1 << FEATURES_LOG2
MAX_GRAM = 3
BLOCK_CHARS = 1 << 20
UNDETERMINED = "und"
#: Expected number of labelled rows per language that the weights are fitted on.
SAMPLE_PER_LANGUAGE = 500


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: the lower-case letter, or a space for anything that is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def gram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the 1- to 3-grams of letters, runs of other characters counting as one
    space; None without a letter. Works in blocks, so memory does not follow the text."""
    total = None
    for start in range(0, len(text or ""), BLOCK_CHARS):
        raw = text[start:start + BLOCK_CHARS].encode("utf-32-le", "surrogatepass")
        codes = _letters()[np.frombuffer(raw, np.uint32)]
        letter = codes != 32
        if not letter.any():
            continue
        letter[1:] |= letter[:-1]  # the first space after a letter stays
        codes = codes[letter]
        rolling, slots = codes, []
        for n in range(1, min(MAX_GRAM, len(codes)) + 1):
            if n > 1:
                rolling = rolling[:-1] * np.uint32(0x01000193) + codes[n - 1:]
            slots.append((rolling * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - FEATURES_LOG2))
        counts = np.bincount(np.concatenate(slots), minlength=FEATURES)
        total = counts if total is None else total + counts
    return total


def unit(vector: np.ndarray) -> np.ndarray:
    return vector / np.sqrt(vector @ vector)


@dataclass
class LanguageModel:
    """Fitted weights; ``predict`` gives the language and its calibrated probability."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = gram_counts(text) if self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0
        at = np.flatnonzero(counts)
        odds = softmax(unit(counts[at] * self.idf[at]) @ self.weights[at] / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, *, epochs: int = 3,
             alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (features x classes) of a softmax regression over sparse rows (feature, value,
    class), by follow-the-regularised-leader with a learning rate for each weight."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at) -> np.ndarray:
        pull = z[at]
        return np.where(np.abs(pull) <= l1, 0.0,
                        (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for at, value, label in rows:
            w = weights(at)
            error = softmax(value @ w)
            error[label] -= 1.0
            gradient = value[:, None] * error
            squared = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / alpha * w
            n[at] = squared
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on rows the weights were not fitted on."""
    if not len(labels):
        return 1.0
    losses = {t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
              for t in np.geomspace(0.05, 20, 60)}
    return float(min(losses, key=losses.get))


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of the one text column each feature occurs, and the number of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                counts = gram_counts(text.as_py())
                if counts is not None:
                    rows += 1
                    seen[np.flatnonzero(counts)] += 1
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(np.append(some, -1), pa.int32()),
            "n": pa.array(np.append(seen[some], rows), pa.int64())})

    found = texts.mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n")).toArrow()
    out = np.zeros(FEATURES + 1, np.int64)
    out[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return out[:-1], int(out[-1])


def train(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on the ``text`` and non-null ``lang`` of ``docs``.

    The weights see about ``sample_per_language`` rows of each language, sent to the driver as
    hashed counts, whose size does not follow the texts'; document frequencies see all rows.
    """
    known = docs.select("text", "lang").where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES, 0)), 1.0)
    seen, rows = document_frequencies(known.select("text"))
    idf = np.log((1 + rows) / (1 + seen)) + 1

    @F.pandas_udf("feature array<int>, n array<int>")
    def sparse(texts: pd.Series) -> pd.DataFrame:
        found = [gram_counts(t) for t in texts]
        at = [np.flatnonzero(c) if c is not None else np.zeros(0, int) for c in found]
        return pd.DataFrame({"feature": [a.astype(np.int32) for a in at],
                             "n": [c[a].astype(np.int32) if len(a) else a.astype(np.int32)
                                   for c, a in zip(found, at, strict=True)]})

    fractions = {lang: min(1.0, sample_per_language / n) for lang, n in sizes.items()}
    sample = known.sampleBy("lang", fractions, seed=7).select("lang", sparse("text").alias("s"))
    data = []
    for row in sample.select("lang", "s.feature", "s.n").toArrow().to_batches():
        for lang, at, n in zip(row.column(0).to_pylist(), row.column(1), row.column(2), strict=True):
            at, n = (np.asarray(x.values) for x in (at, n))
            if len(at):
                data.append((at, unit(n * idf[at]), languages.index(lang)))
    order = np.random.default_rng(7).permutation(len(data))
    cut = len(data) // 5
    kept_out, fitted = [data[i] for i in order[:cut]], [data[i] for i in order[cut:]]
    weights = fit_ftrl(fitted, len(languages))
    scores = np.array([value @ weights[at] for at, value, _ in kept_out]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, np.array([label for *_, label in kept_out], int))
    return LanguageModel(languages, idf, weights, temperature)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), read from ``text`` alone. Columns of
    these names that ``docs`` already has are replaced."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "_language")]
    named = docs.select(*[F.col(f"`{c}`") for c in kept], predict("text").alias("_language"))
    return named.select(*[F.col(f"`{c}`") for c in kept], "_language.lang_pred", "_language.score")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents not held out."""
    docs = table_of(spark, root, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, root: str, min_score: float = 0.4) -> DataFrame:
    """The documents whose language is recognised with a probability of ``min_score`` or more;
    texts without letters, or in none of the learnt languages, go."""
    named = identify(docs, train(docs))
    return named.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select(
        *[F.col(f"`{c}`") for c in docs.columns])
