"""Language of texts: multinomial naive Bayes over hashed character n-grams.

Texts are read as UTF-8 bytes with ASCII letters lower-cased and everything
that is no letter turned into one space.  All n-grams of a block of texts are
hashed at once and counted per language; the counts of all learning documents
are added up by Spark.  The log-probability matrix has a fixed number of rows,
one per hash value, and a column for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_lakehouse.llm.columns import fold, table

SIZES = (2, 3)
SLOTS = 1 << 15
SMOOTHING = 0.5
UNKNOWN = "und"
BYTES_AT_ONCE = 1 << 21
#: Each byte as it counts: ASCII letters in lower case, bytes of other scripts as they are, all else a space.
PLAIN = np.array([i if i > 127 else ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(256)], np.uint8)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _slots(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of all n-grams of the texts in a row, and the number of those of each text."""
    sizes = np.array([len(t) + 2 for t in block])
    data = PLAIN[np.frombuffer(b"".join(b" " + t + b" " for t in block), np.uint8)].astype(np.uint32)
    ends = np.repeat(np.cumsum(sizes), sizes)
    text = np.repeat(np.arange(len(block)), sizes)
    places = np.arange(len(data))
    found, owners = [], []
    for n in SIZES:
        gram = np.full(len(data) - n + 1, n, np.uint32)
        blank = np.ones(len(gram), bool)
        for i in range(n):
            part = data[i: i + len(gram)]
            gram = gram * np.uint32(0x9E3779B1) + part
            blank &= part == 32
        gram ^= gram >> np.uint32(15)
        inside = ~blank & (places[: len(gram)] + n <= ends[: len(gram)])
        found.append(gram[inside] * np.uint32(0x85EBCA6B) >> np.uint32(32 - SLOTS.bit_length() + 1))
        owners.append(text[: len(gram)][inside])
    return np.concatenate(found), np.concatenate(owners)


def _blocks(texts: Iterator[bytes | None]) -> Iterator[list[bytes]]:
    """Texts in blocks of bounded size; a null text is empty, and a very long one is a block of its own."""
    block, size = [], 0
    for text in texts:
        block.append(text or b"")
        size += len(block[-1])
        if size >= BYTES_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block


@dataclass(frozen=True)
class Model:
    """Languages in order, their log shares, and log probabilities by slot (rows) and language (columns)."""

    languages: tuple[str, ...]
    shares: np.ndarray
    grams: np.ndarray

    def posteriors(self, block: list[bytes]) -> np.ndarray:
        """Probability of each language for each text."""
        slots, text = _slots(block)
        sums = np.stack([np.bincount(text, self.grams[slots, k], len(block)) for k in range(len(self.languages))], 1) + self.shares
        odds = np.exp(sums - sums.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def _counts(languages: list[str]):
    """Counts of n-gram slots of each language over the texts of a task, and how many texts there are (slot -1)."""
    column = {lang: k for k, lang in enumerate(languages)}

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), SLOTS), np.int64)
        texts = np.zeros(len(languages), np.int64)
        for batch in rows:
            known, at = np.array([column[x] for x in batch.column(1).to_pylist()], np.int64), 0
            texts += np.bincount(known, minlength=len(languages))
            for block in _blocks(t.as_py() for t in batch.column(0)):
                slots, text = _slots(block)
                total += np.bincount(known[at + text] * SLOTS + slots, minlength=total.size).reshape(total.shape)
                at += len(block)
        of, slots = np.nonzero(total)
        yield pa.record_batch([pa.array(np.r_[of, np.arange(len(texts))].astype(np.int32)), pa.array(np.r_[slots, np.full(len(texts), -1)].astype(np.int32)), pa.array(np.r_[total[of, slots], texts])], ["lang", "slot", "n"])

    return count


def learn(docs: DataFrame) -> Model | None:
    """Learn from all rows of ``docs`` whose ``lang`` is not null; None if there is none.

    What comes to the driver is one number per slot and language.
    """
    known = docs.where("lang is not null").select(F.col("text").cast("binary").alias("text"), "lang")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not languages:
        return None
    counts = known.mapInArrow(_counts(languages), "lang int, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    lang, slot, n = (counts.column(i).to_numpy() for i in range(3))
    grams, texts = np.full((SLOTS, len(languages)), SMOOTHING), np.zeros(len(languages))
    texts[lang[slot < 0]] = n[slot < 0]
    grams[slot[slot >= 0], lang[slot >= 0]] += n[slot >= 0]
    return Model(tuple(languages), np.log(texts / texts.sum()), np.log(grams / grams.sum(0)).astype(np.float32))


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability, 0 to 1) of every document.

    A text that is null or has no letter, and every text if nothing was learned, gets ``und`` with score 0.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def label(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in rows:
            names, scores = [], []
            for block in _blocks(t.as_py() for t in batch.column(1)):
                found = model.posteriors(block) if model else np.zeros((len(block), 1))
                for text, best, score in zip(block, found.argmax(1).tolist(), found.max(1).tolist()):
                    some = model is not None and has_letter(text.decode("utf-8", "replace"))
                    names.append(model.languages[best] if some else UNKNOWN)
                    scores.append(min(score, 1.0) if some else 0.0)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(label, "doc_id long, lang_pred string, score double")


def language_query(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of ``documents``, learned from the two thirds that are not held out."""
    docs = table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = predict(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "lang_pred", "score")
