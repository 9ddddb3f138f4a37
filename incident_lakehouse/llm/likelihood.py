"""Log-likelihood of whole documents under a word model learned from a corpus.

Words of all learning documents are counted.  A recurrent network (see
``recurrent``) gives the probability of each next word: of frequent words by
itself, of all others the probability of their spelling class, and the counts
over the whole corpus divide that among the words of the class.  A word never
seen has a share in its class too, so every text has a probability.

Words that make up more than a millionth of the corpus, of which there can't be
more than a million, are known to every task.  The other words of a document are
looked up in the stored counts by a join; being rare, none is a hot key.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_lakehouse.llm.columns import fold, some_of, table, words
from incident_lakehouse.llm.recurrent import Network
from incident_lakehouse.session import materialize

END = b"\n"  # no word can hold it
SMOOTHING = 0.1
KNOWN_SHARE = 1e-6
HEAD_WORDS = 2048
HEAD_CLASSES = 48
SPELLINGS = 64
STARTING_DOCUMENTS = 4000
TOKENS_A_FIT = 1 << 21
TOKENS_AT_ONCE = 1 << 21
BYTES_A_TOKEN = 4


def spelling(word: bytes) -> int:
    """Class of a word by its last two bytes."""
    return zlib.crc32(word[-2:]) % SPELLINGS


@dataclass
class Vocabulary:
    """Frequent words with their counts (most frequent first), and totals of the corpus.

    ``rest`` has, for each spelling class, the tokens and distinct words that are
    not among the first HEAD_WORDS.
    """

    known: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    rest: np.ndarray

    @cached_property
    def place(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.known)}

    @cached_property
    def numbers(self) -> np.ndarray:
        """The network's number for each known word."""
        tail = [len(self.known[:HEAD_WORDS]) + spelling(w) for w in self.known[HEAD_WORDS:]]
        return np.r_[np.arange(len(self.known[:HEAD_WORDS])), tail].astype(np.int32)

    @cached_property
    def base(self) -> np.ndarray:
        """log10 of each known word's smoothed share of the corpus."""
        return np.log10((self.counts + SMOOTHING) / self.base_total)

    @property
    def base_total(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct + 1)

    @cached_property
    def rest_totals(self) -> np.ndarray:
        """Smoothed size of each spelling class, with a place for words never seen."""
        return self.rest[:, 0] + SMOOTHING * (self.rest[:, 1] + 1)

    @cached_property
    def within(self) -> np.ndarray:
        """log10 of each known word's share of its spelling class (0 for those that the network tells apart)."""
        tail = self.numbers[HEAD_WORDS:] - HEAD_WORDS
        return np.r_[np.zeros(len(self.known[:HEAD_WORDS])), np.log10((self.counts[HEAD_WORDS:] + SMOOTHING) / self.rest_totals[tail])]

    def read(self, text: bytes | None) -> tuple[np.ndarray, list[bytes]]:
        """Places of a text's words, with its end, among the known ones (-1: unknown), and the words themselves."""
        found = [*words(text), END]
        return self.places(found), found

    def places(self, found: list[bytes]) -> np.ndarray:
        """Places of words among the known ones (-1: unknown)."""
        return np.fromiter(map(self.place.get, found, [-1] * len(found)), np.int32, len(found))

    def numbered(self, places: np.ndarray, found: list[bytes]) -> np.ndarray:
        """The network's numbers of words."""
        unknown = np.flatnonzero(places < 0)
        numbers = self.numbers[places] if len(self.known) else np.zeros(len(places), np.int32)
        numbers[unknown] = [min(len(self.known), HEAD_WORDS) + spelling(found[i]) for i in unknown.tolist()]
        return numbers


def taken_apart(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Some texts at a time: how many tokens each has, the tokens as places in a list of distinct words, and that list.

    The words are those of ``words``; each text, also a null one, has END after them.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        # At least one text, and further ones up to a size.
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BYTES_A_TOKEN * TOKENS_AT_ONCE, "right")))
        some = pc.fill_null(texts.slice(start, end - start), b"")
        # These two know ASCII only and look at single bytes, so the text needn't be valid UTF-8.
        parts = pc.ascii_split_whitespace(pc.ascii_lower(some.view(pa.string())))
        found, ends = parts.flatten().view(pa.binary()), np.cumsum(pc.list_value_length(parts).to_numpy())
        coded = found.dictionary_encode()
        distinct, places = coded.dictionary, coded.indices.to_numpy()
        real = np.append(pc.binary_length(distinct).to_numpy() > 0, True)  # white space at either end of a text leaves an empty word
        places = np.insert(places, ends, len(distinct))
        of = np.repeat(np.arange(len(some)), np.diff(ends, prepend=0) + 1)
        there = real[places]
        yield np.bincount(of[there], minlength=len(some)), (np.cumsum(real) - 1)[places[there]], pa.concat_arrays([distinct.filter(pa.array(real[:-1])), pa.array([END], pa.binary())])
        start = end


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts; each text adds one END.  Tasks add up their own words first."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = [], 0
        for batch in rows:
            for _, places, distinct in taken_apart(batch.column(0)):
                own.append(pa.record_batch([distinct, pa.array(np.bincount(places, minlength=len(distinct)), pa.int64())], ["word", "count"]))
                held += len(distinct)
                if held > TOKENS_AT_ONCE:
                    own = _added(own)
                    held = sum(map(len, own))
                    if held > TOKENS_AT_ONCE // 2:
                        yield from own
                        own, held = [], 0
        yield from _added(own)

    partial = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, count long")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


def _added(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """One count for each word."""
    if len(counts) < 2:
        return counts
    return pa.Table.from_batches(counts).group_by("word").aggregate([("count", "sum")]).rename_columns(["word", "count"]).to_batches()


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Read the frequent words and the totals of a stored word count."""
    by_class = (F.crc32(F.substring("word", -2, 2)) % SPELLINGS).cast("int")
    sums = counts.groupBy(by_class.alias("class")).agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct")).collect()
    rest = np.zeros((SPELLINGS, 2))
    for row in sums:
        rest[row["class"]] = row.tokens, row.distinct
    tokens, distinct = map(int, rest.sum(0))
    frequent = counts.where(F.col("count") >= max(1.0, tokens * KNOWN_SHARE)).toArrow()
    found = sorted(zip(frequent.column("count").to_pylist(), frequent.column("word").to_pylist()), key=lambda x: (-x[0], x[1]))
    for n, word in found[:HEAD_WORDS]:
        rest[spelling(word)] -= n, 1
    return Vocabulary([w for _, w in found], np.array([n for n, _ in found], float), tokens, distinct, rest)


def train(docs: DataFrame, vocab: Vocabulary, most: int = STARTING_DOCUMENTS) -> Network:
    """Fit a network to all texts of ``docs``."""
    return fit(read(docs, vocab), vocab, most)


def fit(texts: DataFrame, vocab: Vocabulary, most: int = STARTING_DOCUMENTS) -> Network:
    """Fit a network to all of the texts that ``read`` returned.

    A fit to about ``most`` of them, chosen by a hash of their id and text, is the
    start.  From there tasks go on, each with an even share of all texts, and the
    weights that they reach are averaged by their tokens.  Weights that start far
    from a fit would not average well.
    """
    head = vocab.counts[:HEAD_WORDS] if len(vocab.counts) else np.ones(1)
    shares = np.cumsum(head) / head.sum()
    ends = np.unique(np.searchsorted(shares, np.linspace(0, 1, HEAD_CLASSES + 1)[1:-1]) + 1)
    network = Network.new(np.r_[head, vocab.rest[:, 0]], np.unique(np.r_[ends[ends < len(head)], len(head)]))
    total = vocab.counts[vocab.place[END]] if END in vocab.place else 0
    sample = texts.where(some_of(F.col("key"), most, total)).select("numbers").toArrow()
    if len(sample):
        network.train([_unpacked(numbers) for numbers in sample.column(0)])
    sent = texts.sparkSession.sparkContext.broadcast(network)
    dealt = texts.select("numbers").repartition(-(-vocab.tokens // TOKENS_A_FIT) or 1)
    # Fits are stored, so that none is made twice.
    fitted = materialize(dealt.mapInArrow(_fitted(sent), "tokens long, weights array<float>"), "fitted_weights")
    each = fitted.select("tokens", F.posexplode("weights").alias("at", "weight"))
    mean = each.groupBy("at").agg((F.sum(F.col("tokens") * F.col("weight").cast("double")) / F.sum("tokens")).alias("weight")).toArrow()
    return network.filled(mean.column("weight").to_numpy()[np.argsort(mean.column("at").to_numpy())]) if len(mean) else network


def _unpacked(numbers: pa.Scalar) -> np.ndarray:
    """The network's numbers of a text's words, which are stored in two bytes each."""
    return np.frombuffer(numbers.as_py(), np.uint16).astype(np.int32)


def _fitted(sent):
    """The weights after a task's texts, and the number of their tokens."""

    def fit(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = sent.value
        network, texts, held, tokens = start.filled(start.flat()), [], 0, 0
        for batch in rows:
            for numbers in batch.column(0):
                texts.append(_unpacked(numbers))
                held += len(texts[-1])
                if held >= 2 * TOKENS_A_FIT:  # more than an even share: long texts
                    network.train(texts)
                    texts, held, tokens = [], 0, tokens + held
        if texts:
            network.train(texts)
        if tokens + held:
            yield pa.record_batch([pa.array([tokens + held]), pa.array([network.flat()], pa.list_(pa.float32()))], ["tokens", "weights"])

    return fit


RARE = T.ArrayType(T.StructType().add("word", "binary").add("n", "long"))
SCORED = T.StructType().add("row", "long").add("doc_id", "long").add("n_tokens", "long").add("known", "long").add("base", "double").add("model", "double")
READ = T.StructType([*SCORED, *T.StructType().add("rare", RARE).add("numbers", "binary").add("key", "long").add("learning", "boolean")])


def read(docs: DataFrame, vocab: Vocabulary, learn_from: Column | None = None) -> DataFrame:
    """What counts alone tell of each text, and the network's numbers of its words.

    ``known``, ``base`` and ``model`` are sums over its known words, ``rare`` has
    its other words.  ``key`` is a hash of id and text, ``learning`` tells where
    ``learn_from`` holds.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocab)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = sent.value
        for batch in rows:
            start = 0
            for sizes, tokens, distinct in taken_apart(batch.column(4)):
                found = distinct.to_pylist()
                places = vocab.places(found)
                known, numbers = places >= 0, vocab.numbered(places, found).astype(np.uint16)[tokens]
                base, within = (np.where(known, x[places], 0) if len(x) else np.zeros(len(places)) for x in (vocab.base, vocab.within))
                of, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
                sums = [np.bincount(of, x[tokens], len(sizes)) for x in (known, base, within)]
                row, doc_id, key, learning = batch.slice(start, len(sizes)).columns[:4]
                unknown = ~known[tokens]
                yield pa.record_batch([
                    row, doc_id, pa.array(sizes, pa.int64()), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:]),
                    _lists(of[unknown], tokens[unknown], distinct, len(sizes)), _binary(numbers, ends), key, learning], READ.names)
                start += len(sizes)

    learning = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"),
        learning.alias("learning"), F.col("text").cast("binary")).mapInArrow(batches, READ)


def _lists(of: np.ndarray, tokens: np.ndarray, distinct: pa.Array, count: int) -> pa.Array:
    """Words and how often they occur, a list for each of ``count`` texts."""
    pairs, times = np.unique(of * len(distinct) + tokens, return_counts=True)
    texts, places = np.divmod(pairs, len(distinct))
    found = pa.StructArray.from_arrays([distinct.take(pa.array(places)), pa.array(times, pa.int64())], ["word", "n"])
    return pa.ListArray.from_arrays(np.searchsorted(texts, np.arange(count + 1)).astype(np.int32), found)


def _binary(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of the numbers of each text."""
    bounds = np.r_[0, ends * numbers.itemsize].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(numbers)])


def _scored(sent):
    """``model`` becomes the log10 probability of a text up to the words of its spelling classes; the last column has its numbers."""

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in rows:
            start, held, texts = 0, 0, []
            for end, numbers in enumerate(whole.column(len(SCORED)), 1):
                texts.append(_unpacked(numbers))
                held += len(texts[-1])
                if held >= TOKENS_AT_ONCE or end == len(whole):
                    some = whole.slice(start, len(texts)).columns[:len(SCORED)]
                    some[-1] = pa.array(some[-1].to_numpy() + sent.value.score(texts) / np.log(10))
                    yield pa.record_batch(some, SCORED.names)
                    start, held, texts = end, 0, []

    return score


def likelihood(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every text of ``docs`` under a model of those rows where ``learn_from`` holds.

    Returns one row for each: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in the learning texts), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed counts alone) and ``score``
    (by the model).  A null text is an empty one.
    """
    counts = materialize(count_words(docs.where(learn_from)), "word_counts")
    vocab = vocabulary(counts)
    # Texts are taken apart once, for learning and for scoring. Row numbers are fixed by writing them.
    texts = materialize(read(docs, vocab, learn_from), "read_texts")
    sent = docs.sparkSession.sparkContext.broadcast(fit(texts.where("learning"), vocab))
    scored = materialize(texts.select(*SCORED.names, "numbers").mapInArrow(_scored(sent), SCORED), "scored_texts")

    rare = texts.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", "rare.n")
    share = F.coalesce(F.col("count"), F.lit(0)) + F.lit(SMOOTHING)
    sizes = F.array(*[F.lit(float(x)) for x in vocab.rest_totals])
    in_class = F.element_at(sizes, (F.crc32(F.substring("word", -2, 2)) % SPELLINGS + 1).cast("int"))
    of_rare = rare.join(counts.where(F.col("count") < max(1.0, vocab.tokens * KNOWN_SHARE)), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10(share / F.lit(vocab.base_total))).alias("more_base"),
        F.sum(F.col("n") * F.log10(share / in_class)).alias("more_model"))
    total = {name: F.col(own) + F.coalesce(f"more_{own}", F.lit(0)) for name, own in (("n_known", "known"), ("base_score", "base"), ("score", "model"))}
    return scored.join(of_rare, "row", "left").select(
        "doc_id", "n_tokens", total["n_known"].alias("n_known"), F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        total["base_score"].alias("base_score"), total["score"].alias("score"))


def likelihood_query(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document of ``documents``, learned from the nine tenths that are not held out."""
    held_out = F.coalesce(fold(F.col("doc_id"), 10) == 0, F.lit(True))
    found = likelihood(table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
