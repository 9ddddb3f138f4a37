"""Toxic documents by the clauses they hold, not by single words.

Each word has a class, such as person, violent verb or insult.  Six small
transducers, composed into one, read the classes of a clause:

* insult: some words insult only in a phrase, as the last one in "piece of garbage" does;
* threat: a violent verb is one with people as its object: "kill you", not "kill time";
* target: who is spoken to, or said to be something;
* negation: an insult or threat soon after "not" or "never" is marked as denied;
* reported speech: one after "said" or "called" in its clause is marked as quoted;
* clause: what is left gives the clause's pattern, such as a threat at someone.

A document's score is a logistic sum over how often each pattern occurs.  Words
and stems that insult, and the patterns' weights, are learned from labelled
documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_lakehouse.llm.columns import fold, free_name, table
from incident_lakehouse.session import materialize

#: Closed word classes in English, German, French and Spanish, and common insults to start from.
WORDS = {
    "N": "not no never don't isn't nicht kein keine nie niemals pas jamais ni nunca jamás",  # negations
    "S": "said says wrote called claimed quoted sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó",  # speech
    "Y": "you your you're du dein ihr tu toi tú usted ustedes",  # who is spoken to
    "B": "dich dir euch te vous ti",  # the same, as an object that may stand before its verb
    "P": "he she him her them they er sie il elle él ella ellos",  # others
    "G": "everyone everybody all both alle tous todos",  # groups of people
    "C": "is are was were ist sind war est sont es son",  # forms of "to be"
    "K": "kill murder hurt destroy strangle töten umbringen schlagen vernichten tuer frapper détruire matar golpear destruir",  # violence
    "A": "piece pile sack stück haufen tas pedazo",  # a piece of ...
    "F": "shit crap trash garbage filth dreck müll merde ordure mierda basura",  # ... filth
    "I": "idiot moron stupid dumb loser fool jerk imbecile scum trottel depp dumm blödmann imbécile crétin stupide idiota estúpido imbécil tonto",  # insults
}
OTHER, END = "O", "."
#: Patterns of a clause, with the weights assumed before any label is seen.
PATTERNS = {"denied": 0.3, "quoted": 0.8, "insult": 2.5, "threat": 1.5, "insult at someone": 3.5, "threat at someone": 4.0}
BIAS = -3.0

#: Sentence marks end a clause; other ASCII marks but the apostrophe and hyphen part words.
MARKS = bytes(46 if chr(i) in ".!?;:\n" else 32 if i < 128 and not chr(i).isalnum() and chr(i) not in "'-" else i for i in range(256))
STEMS = (4, 5, 6)
WORDS_KEPT = 1 << 17


@dataclass(frozen=True)
class Transducer:
    """A deterministic machine that turns symbols into symbols: (state, symbol) -> (state, output)."""

    start: object
    steps: dict

    @classmethod
    def of(cls, start: object, symbols: str, step: Callable) -> Transducer:
        """The machine with all states that ``step`` reaches from ``start``."""
        steps, todo, seen = {}, [start], {start}
        while todo:
            state = todo.pop()
            for symbol in symbols:
                after, _ = steps[state, symbol] = step(state, symbol)
                if after not in seen:
                    seen.add(after)
                    todo.append(after)
        return cls(start, steps)

    def then(self, other: Transducer) -> Transducer:
        """The machine that gives this one's output to ``other``."""
        def step(state: tuple, symbol: str) -> tuple:
            after, middle = self.steps[state[0], symbol]
            last, output = other.steps[state[1], middle]
            return (after, last), output

        return Transducer.of((self.start, other.start), "".join({symbol for _, symbol in self.steps}), step)

    def run(self, symbols: str) -> list:
        state, out = self.start, []
        for symbol in symbols:
            state, given = self.steps[state, symbol]
            out.append(given)
        return out


def insult(reach: int = 3) -> Transducer:
    """Makes filth an insult (I) up to ``reach`` words after a piece, and any other word (O) elsewhere."""
    def step(left: int, symbol: str) -> tuple:
        if symbol == "A":
            return reach, OTHER
        if symbol == "F":
            return 0, "I" if left else OTHER
        return 0 if symbol == END else max(0, left - 1), symbol

    return Transducer.of(0, "ONSYBPGCKAFI.", step)


def threat() -> Transducer:
    """Marks violence against a person (J) or a group (H) where verb and object meet; other violence is no threat."""
    def step(before: str, symbol: str) -> tuple:
        if symbol == "K":
            return ("", "J") if before == "B" else ("K", OTHER)
        if before == "K" and symbol in "YBPG":
            return "", "H" if symbol == "G" else "J"
        return "B" if symbol == "B" else "", OTHER if symbol == "G" else symbol

    return Transducer.of("", "ONSYBPGCKI.", step)


def target(reach: int = 2) -> Transducer:
    """Marks who is spoken to (T), and others if a form of "to be" follows within ``reach`` words."""
    def step(left: int, symbol: str) -> tuple:
        if symbol == "P":
            return reach, OTHER
        if symbol == "C":
            return 0, "T" if left else OTHER
        return 0 if symbol == END else max(0, left - 1), "T" if symbol in "YB" else symbol

    return Transducer.of(0, "ONSYBPCIHJ.", step)


def negation(reach: int = 3) -> Transducer:
    """Marks insults and threats up to ``reach`` words after a negation as denied (D)."""
    def step(left: int, symbol: str) -> tuple:
        if symbol in "N.":
            return reach if symbol == "N" else 0, symbol
        return max(0, left - 1), "D" if left and symbol in "IHJ" else symbol

    return Transducer.of(0, "ONSTIHJ.", step)


def reported_speech() -> Transducer:
    """Marks insults and threats after a verb of speech in the same clause as quoted (Q)."""
    def step(speaks: bool, symbol: str) -> tuple:
        return symbol == "S" or speaks and symbol != END, "Q" if speaks and symbol in "IHJ" else symbol

    return Transducer.of(False, "ONSTDIHJ.", step)


def clause() -> Transducer:
    """Gives a clause's pattern at its end, None before it and for clauses without one."""
    names = {"": None, "D": "denied", "Q": "quoted", "I": "insult", "H": "threat", "J": "threat at someone"}
    rank = list(names).index

    def step(seen: tuple, symbol: str) -> tuple:
        worst, someone = seen
        if symbol == END:
            return ("", False), f"{names[worst]} at someone" if someone and worst and worst in "IH" else names[worst]
        return (max(worst, symbol, key=rank) if symbol in names else worst, someone or symbol == "T"), None

    return Transducer.of(("", False), "ONSTDQIHJ.", step)


GRAMMAR = insult().then(threat()).then(target()).then(negation()).then(reported_speech()).then(clause())
#: Classes without which a clause has no pattern.
TELLING = frozenset("IKF")


class Symbols(dict):
    """Symbol of each word; new words are looked up by whole word, then by stem, and kept."""

    def __init__(self, learned: frozenset[bytes]):
        super().__init__()
        self.learned = learned
        self.fixed = {w.encode(): s for s, ws in WORDS.items() for w in ws.split()} | {b".": END}

    def __missing__(self, word: bytes) -> str:
        known = self.fixed.get(word)
        if known is None:
            known = "I" if word in self.learned or any(word[:n] + b"*" in self.learned for n in STEMS if len(word) >= n) else OTHER
        self[word] = known
        return known


def words_and_ends(text: bytes | None) -> list[bytes]:
    """Lower-cased words without marks, and a full stop for each end of a clause."""
    return text.lower().translate(MARKS).replace(b".", b" . ").split() if text else []


def patterns(text: bytes | None, symbols: Symbols) -> list[int]:
    """How many clauses of each pattern a text has, in the order of PATTERNS."""
    if len(symbols) > WORDS_KEPT:
        symbols.clear()
    line = "".join(map(symbols.__getitem__, words_and_ends(text)))
    counts = dict.fromkeys(PATTERNS, 0)
    if not TELLING.isdisjoint(line):
        for part in line.split(END):
            if not TELLING.isdisjoint(part) and (found := GRAMMAR.run(part + END)[-1]):
                counts[found] += 1
    return list(counts.values())


@dataclass(frozen=True)
class Model:
    """Learned insults (whole words, and stems with a star) and the weights: bias first, then PATTERNS."""

    insults: frozenset[bytes]
    weights: tuple[float, ...]

    def score(self, counts: list[list[int]] | np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of documents by their pattern counts."""
        sums = self.weights[0] + np.log2(1 + np.asarray(counts, float).reshape(-1, len(PATTERNS))) @ np.array(self.weights[1:])
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def _terms(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and stem of a text once, with a hash of the words around it."""
    for batch in rows:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = words_and_ends(text.as_py())
            first: dict[bytes, int] = {}
            for at, word in enumerate(words):
                if word not in first and len(word) > 2:
                    around = zlib.crc32(b" ".join((words[at - 1] if at else b"", *words[at + 1: at + 2])))
                    first[word] = around
                    for n in STEMS:
                        if len(word) >= n:
                            first.setdefault(word[:n] + b"*", around)
            yield pa.record_batch([pa.array(list(first), pa.binary()), pa.array(list(first.values()), pa.int64()), pa.array([toxic] * len(first), pa.int32())], ["term", "around", "toxic"])


def insults(sample: DataFrame, most: int = 10_000) -> frozenset[bytes]:
    """Words and stems that mark toxic texts, at most ``most`` of them, the surest first.

    A term counts once for each pair of neighbours it stands between, so copies
    of one text don't make its words suspect.  It is taken if its share of toxic
    places is too high to be chance among all terms.
    """
    places = sample.select("text", "toxic").mapInArrow(_terms, "term binary, around long, toxic int").groupBy("term", "around").agg(F.max("toxic").alias("toxic"))
    terms = materialize(places.groupBy("term").agg(F.sum("toxic").alias("hits"), F.count("*").alias("places")), "terms")
    total = terms.agg(F.sum("hits"), F.sum("places"), F.count("*")).first()
    if not total[0] or total[0] == total[1]:
        return frozenset()
    usual, share = total[0] / total[1], F.col("hits") / F.col("places")
    surprise = F.col("hits") * F.log(share / usual) + F.when(share < 1, (F.col("places") - F.col("hits")) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    odds = share / usual / (share / usual + (1 - share) / (1 - usual))
    sure = terms.where((F.col("hits") > 0) & (surprise > math.log(total[2]) + 3) & (odds > 0.9))
    return frozenset(bytes(r.term) for r in sure.orderBy(surprise.desc(), "term").limit(most).select("term").collect())


def _weights(counts: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> tuple[float, ...]:
    """Logistic weights that fit the labels, drawn towards the assumed ones."""
    x = np.c_[np.ones(len(counts)), np.log2(1 + counts)]
    assumed = np.array([BIAS, *PATTERNS.values()])
    w = assumed.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (toxic - p)) - (w - assumed)
        bend = (x * (importance * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w = w + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return tuple(map(float, w))


def _lowered(docs: DataFrame) -> Column:
    """``text`` in lower case, as bytes."""
    return F.lower(docs["text"].cast("string")).cast("binary")


def _counted(rows: DataFrame, learned: frozenset[bytes]) -> Column:
    """A column with the pattern counts of ``text``."""
    known = rows.sparkSession.sparkContext.broadcast(learned)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def count(texts: pd.Series) -> pd.Series:
        symbols = Symbols(known.value)
        return texts.map(lambda text: patterns(text, symbols))

    return count(_lowered(rows))


def learn(docs: DataFrame, labels: DataFrame, most: int = 6_000) -> Model:
    """Learn from labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``most`` documents of each label are used, chosen by a hash of their
    id.  Labels that are null count as none, and of repeated ones the highest
    holds.  Without labels the assumed weights stay.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = known.where("toxic in (0, 1)")
    sizes = dict(known.groupBy("toxic").count().collect())
    picked = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for t in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # twice `most` rows of two numbers
    sample = materialize(docs.select(F.col("doc_id").cast("long"), _lowered(docs).alias("text")).join(chosen, "doc_id").select("text", "toxic"), "labelled_sample")
    learned = insults(sample)
    rows = sample.select("toxic", _counted(sample, learned).alias("counts")).collect()
    toxic = np.array([r.toxic for r in rows], float)
    stands_for = np.array([max(1.0, sizes[r.toxic] / most) for r in rows])
    counts = np.array([r.counts for r in rows], float).reshape(-1, len(PATTERNS))
    return Model(learned, _weights(counts, toxic, stands_for / stands_for.max(initial=1.0)))


def score(docs: DataFrame, model: Model) -> Column:
    """Toxicity from 0 to 1 of the column ``text`` (null and empty: that of a text without clauses)."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        symbols = Symbols(known.value.insults)
        return pd.Series(known.value.score([patterns(text, symbols) for text in texts]))

    return scored(_lowered(docs))


def reject_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, whole and with their columns unchanged."""
    name = free_name(docs, "score")
    return docs.withColumn(name, score(docs, learn(docs, labels))).where(F.col(name) < threshold).select(*docs.columns)


def toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    part = fold(F.col("doc_id"), 5)
    model = learn(docs, labels.where(part != 0))
    scored = docs.select("doc_id", F.coalesce(part == 0, F.lit(True)).alias("held_out"), score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
