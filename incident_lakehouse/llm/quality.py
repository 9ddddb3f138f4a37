"""Quality of texts by a factorisation machine over words, structure and metadata.

A document's features are its distinct words, and its measures of structure and
size in steps: letter case, digits, marks, repeated words and lines, lengths.
Each feature is hashed to a slot with a weight of its own and a short vector.
The score adds up the weights of a document's features and the products of the
vectors of all its pairs.  The sum over pairs is half the difference between the
square of the vectors' sum and the sum of their squares, so it takes one pass.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_lakehouse.llm.columns import fold, table
from incident_lakehouse.session import materialize

#: Slots for words; those for structure and metadata come after them.
WORD_SLOTS = 1 << 15
SLOTS = WORD_SLOTS + (1 << 10)
#: Length of a feature's vector.
FACTORS = 8
#: Words weigh together as much as this many measures of structure.
WORDS_WEIGHT = 1.0
ROUNDS, DOCUMENTS_AT_ONCE, RATE = 12, 64, 0.05
WORDS_KEPT = 1 << 18


def _step(share: float) -> int:
    """A share from 0 to 1 in twelve steps, finer near 0."""
    return int(12 * math.sqrt(share))


def structure(text: bytes, found: list[bytes], distinct: int) -> list[str]:
    """Measures of a text's form, each as a name and a step."""
    size, count = max(1, len(text)), max(1, len(found))
    inner = text.translate(None, b" \t\n\v\f\r")
    letters = max(1, len(inner.translate(None, MARKS_AND_DIGITS)))
    lines = text.split(b"\n")
    return [
        f"upper {_step(len(inner.translate(None, NOT_UPPER)) / letters)}",
        f"digits {_step(len(inner.translate(None, NOT_DIGIT)) / size)}",
        f"marks {_step(len(inner.translate(None, NOT_MARK)) / size)}",
        f"odd marks {_step(len(inner.translate(None, NOT_ODD)) / size)}",
        f"distinct {int(24 * distinct / count ** 0.9)}",
        f"same as next {_step(sum(map(bytes.__eq__, found, found[1:])) / count)}",
        f"lines {_step(1 - len(set(lines)) / len(lines))}",
        f"word length {min(24, 2 * len(inner) // count)}",
        f"line length {len(text) // len(lines) // 16 if len(text) < 1024 * len(lines) else 64}",
        f"words {count.bit_length()}",
        f"ends {text.rstrip()[-1:].decode('latin-1') in '.!?' if text.strip() else None}",
    ]


_ALL = bytes(range(256))
_DIGITS, _UPPER = b"0123456789", bytes(range(65, 91))
_MARKS = bytes(i for i in range(33, 127) if not chr(i).isalnum())
MARKS_AND_DIGITS = _MARKS + _DIGITS
NOT_UPPER, NOT_DIGIT, NOT_MARK = (_ALL.translate(None, some) for some in (_UPPER, _DIGITS, _MARKS))
NOT_ODD = _ALL.translate(None, bytes(set(_MARKS) - set(b".,;:!?'\"()-")))


class Slots(dict):
    """The slot of each word; new words are hashed and kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        slot = self[word] = zlib.crc32(word) % WORD_SLOTS
        return slot


def features(text: bytes | None, metadata: list, slots: Slots) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of a document's features.

    ``metadata`` has further numbers of the document, such as a stated size;
    numbers count by their magnitude, and missing ones have a feature of their own.
    """
    text = text or b""
    found = text.lower().split()
    words = np.fromiter({slots[word] for word in set(found)}, np.int64)
    known = [f"metadata {k} {None if x is None or x != x else int(math.copysign(2 * math.log2(1 + min(abs(x), 1e300)), x))}" for k, x in enumerate(metadata)]
    form = structure(text, found, len(set(found))) + known
    own = np.array([WORD_SLOTS + zlib.crc32(f.encode()) % (SLOTS - WORD_SLOTS) for f in form])
    return np.r_[words, own], np.r_[np.full(len(words), WORDS_WEIGHT / math.sqrt(max(1, len(words)))), np.ones(len(own))]


@dataclass(frozen=True)
class Machine:
    """The weights: one for all documents, one a slot, and a vector a slot."""

    bias: float
    single: np.ndarray
    vectors: np.ndarray

    def sums(self, slots: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For documents whose features lie one after the other: their scores before squashing, and their vectors' sums."""
        parts = self.vectors[slots] * weights[:, None]
        total = np.add.reduceat(parts, starts)
        pairs = (total ** 2 - np.add.reduceat(parts ** 2, starts)).sum(1) / 2
        return self.bias + np.add.reduceat(self.single[slots] * weights, starts) + pairs, total

    def score(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Scores from 0 to 1."""
        if not documents:
            return np.zeros(0)
        slots, weights, starts = joined(documents)
        return 1 / (1 + np.exp(-np.clip(self.sums(slots, weights, starts)[0], -500, 500)))


def joined(documents: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of documents one after the other, and where each document's start; none is without features."""
    slots, weights = (np.concatenate(part) for part in zip(*documents))
    return slots, weights, np.r_[0, np.cumsum([len(s) for s, _ in documents])[:-1]]


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, importance: np.ndarray) -> Machine:
    """Fit by steps over a few documents at once, each weight at a pace that slows as it is corrected."""
    rng = np.random.default_rng(0)
    share = np.clip(np.average(labels, weights=importance), 0.01, 0.99) if len(labels) else 0.5
    machine = Machine(math.log(share / (1 - share)), np.zeros(SLOTS), rng.normal(scale=0.01, size=(SLOTS, FACTORS)))
    slowed = [np.full(SLOTS, 1e-3), np.full((SLOTS, FACTORS), 1e-3)]
    for _ in range(ROUNDS if 0 < labels.sum() < len(labels) else 0):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), DOCUMENTS_AT_ONCE):
            some = order[at: at + DOCUMENTS_AT_ONCE]
            slots, weights, starts = joined([documents[i] for i in some.tolist()])
            scores, total = machine.sums(slots, weights, starts)
            off = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels[some]) * importance[some]
            own = np.repeat(np.arange(len(some)), np.diff(np.r_[starts, len(slots)]))
            pull = off[own] * weights
            slopes = pull, pull[:, None] * (total[own] - machine.vectors[slots] * weights[:, None])
            used, place = np.unique(slots, return_inverse=True)
            for values, slope, pace in zip((machine.single, machine.vectors), slopes, slowed):
                by_slot = np.zeros((len(used), *values.shape[1:]))
                np.add.at(by_slot, place, slope)
                by_slot += 1e-3 * values[used]
                pace[used] += by_slot ** 2
                values[used] -= RATE * by_slot / np.sqrt(pace[used])
    return machine


def _inputs(docs: DataFrame, metadata: list[str]) -> list[Column]:
    """The text and the numbers of ``metadata`` that a score reads."""
    return [F.col("text").cast("binary").alias("text"), F.array(*[F.col(c).try_cast("double") for c in metadata]).cast("array<double>").alias("metadata")]


def learn(docs: DataFrame, labels: DataFrame, metadata: list[str], most: int = 6_000) -> Machine:
    """Learn from labelled documents: ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    At most ``most`` documents of each label are used, chosen by a hash of their
    id, and weigh as all of that label do.  Null labels count as none, and of
    repeated ones the highest holds.  Without labels every score is one half.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max(F.col("quality").cast("int")).alias("quality"))
    sizes = dict(known.groupBy("quality").count().collect())
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for q in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # twice `most` rows of two numbers
    sample = docs.select(F.col("doc_id").cast("long"), *_inputs(docs, metadata)).join(chosen, "doc_id")

    def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots()
        for batch in rows:
            found = [features(text.as_py(), numbers, slots) for text, numbers in zip(batch.column(0), batch.column(1).to_pylist())]
            yield pa.record_batch([batch.column(2), pa.array([s for s, _ in found], pa.list_(pa.int64())), pa.array([w for _, w in found], pa.list_(pa.float64()))], ["quality", "slots", "weights"])

    rows = materialize(sample.select("text", "metadata", "quality").mapInArrow(counted, "quality int, slots array<long>, weights array<double>"), "quality_features").toArrow()
    labels_ = rows.column("quality").to_numpy().astype(float)
    documents = [(s.values.to_numpy(), w.values.to_numpy()) for s, w in zip(*(rows.column(c) for c in ("slots", "weights")))]
    stands_for = np.array([max(1.0, sizes[int(q)] / most) for q in labels_])
    return fit(documents, labels_, stands_for / stands_for.mean() if len(stands_for) else stands_for)


def score(docs: DataFrame, machine: Machine, metadata: list[str]) -> Column:
    """Quality from 0 to 1 of the column ``text`` and the columns ``metadata``; a null text is an empty one."""
    known = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf(T.DoubleType())
    def scored(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        slots = Slots()
        for texts, numbers in parts:
            yield pd.Series(known.value.score([features(t, list(n), slots) for t, n in zip(texts, numbers)]))

    return scored(*_inputs(docs, metadata))


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of ``documents``, learned from four fifths of the labelled ones."""
    docs, labels, metadata = table(spark, root, "documents"), table(spark, root, "labels"), ["n_chars"]
    part = fold(F.col("doc_id"), 5)
    machine = learn(docs, labels.where(part != 0), metadata)
    scored = docs.select("doc_id", F.coalesce(part == 0, F.lit(True)).alias("held_out"), score(docs, machine, metadata).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
