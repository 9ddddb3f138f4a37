"""Subword encoding and decoding with the pieces of a SentencePiece model file.

No piece crosses the start of a marked word (a word with the spaces before it),
so each distinct marked word is encoded once.  A task sorts the new words of a
block of texts and walks them depth-first as a trie: a word reuses the forward
states of the prefix that it shares with the word before it.

The forward state of a prefix holds its best segmentation.  For a unigram model
that is the one with the highest sum of scores.  For a byte-pair model it is the
one that merging gives; a last piece belongs to it exactly if merging leaves
that piece and the one before it apart, which is looked up for pairs of pieces.
Ids are those that the library of the model file returns.

Texts need no shuffle: every task encodes the texts it reads.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_lakehouse.llm.columns import table

#: Types of pieces in a model file.
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
#: In place of a piece's id: a character spelled in bytes; a prefix that pairs of pieces don't settle.
BYTES, DEAD = -1, -2
UNKNOWN_PENALTY = 10.0
MARKED_WORD = re.compile(" *[^ ]+| +")
#: Where no piece goes on from a Latin letter to an ASCII mark, words of such letters end there too.
MARKS = r"!-/:-@\[-`{-~"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
PLAIN_WORD = re.compile(rf" *[{LETTERS}]++(?=[ {MARKS}])| *[^ ]+| +")
CHARS_AT_ONCE = 1 << 20
WORDS_KEPT = 1 << 18
PAIRS_KEPT = 1 << 18
PIECES, TEXT = T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("text", T.StringType())


class Pieces:
    """Pieces of a model file, and the segmentation of single words by them."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces or not proto.normalizer_spec.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are, with a space put before them, can be decoded exactly")
        self.merges = proto.trainer_spec.model_type == 2
        # Spaces stay spaces here, so a text may hold the mark itself: it is then spelled in bytes.
        self.text = [p.piece.replace("▁", " ") for p in proto.pieces]
        self.score = [p.score for p in proto.pieces]
        self.ids = {t: i for i, (t, p) in enumerate(zip(self.text, proto.pieces)) if p.type in (NORMAL, USER_DEFINED)}
        self.ends = Automaton()  # finds all pieces that end at a character, the longest first
        for text, i in self.ids.items():
            self.ends.add_word(text, (i, len(text)))
        self.ends.make_automaton()
        of_byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        if len(of_byte) != 256:
            raise ValueError("the model has no pieces for single bytes, so unknown characters would be lost")
        self.of_byte = [of_byte[b] for b in range(256)]
        self.unknown_score = min(self.score[i] for i in self.ids.values()) - UNKNOWN_PENALTY
        raw = {i: bytes([b]) for b, i in of_byte.items()}
        self.raw = [raw.get(i, t.encode() if t in self.ids else b"") for i, t in enumerate(self.text)]
        self.apart: dict[int, bool] = {}
        self.grown: dict[int, tuple | None] = {}
        self.words = MARKED_WORD if any(re.search(f"[{LETTERS}][{MARKS}]", t) for t in self.ids) else PLAIN_WORD

    def merged(self, word: str) -> list[str]:
        """Parts of a word after merging: always the best-scored neighbours first, the leftmost of equals."""
        parts, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue = [(-self.score[i], at, word[at: at + 2]) for at in range(len(word) - 1) if (i := self.ids.get(word[at: at + 2])) is not None]
        heapify(queue)
        while queue:
            _, left, both = heappop(queue)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != both:
                continue
            parts[left], parts[right], after[left] = both, "", after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < len(parts) and (i := self.ids.get(parts[a] + parts[b])) is not None:
                    heappush(queue, (-self.score[i], a, parts[a] + parts[b]))
        return [p for p in parts if p]

    def growth(self, piece: int) -> tuple | None:
        """How merging makes a piece from its characters: the scores of the steps, with its first and last part after each.

        None if merging its text ends in something else.
        """
        known = self.grown.get(piece, self)
        if known is self:
            parts, steps = list(self.text[piece]), []
            steps.append((0.0, parts[0], parts[-1]))
            while joined := [(self.score[i], -at) for at in range(len(parts) - 1) if (i := self.ids.get(parts[at] + parts[at + 1])) is not None]:
                score, at = max(joined)
                parts[-at: 2 - at] = [parts[-at] + parts[1 - at]]
                steps.append((score, parts[0], parts[-1]))
            known = self.grown[piece] = (*steps, (float("-inf"), "", "")) if len(parts) == 1 else None
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        """True if merging the text of two pieces gives these pieces; ``left`` -1: the right one alone.

        Both pieces grow side by side, the better-scored step first.  They don't stay
        apart if the parts at their border ever make a piece that scores better.
        """
        key = (left + 1) << 32 | right
        known = self.apart.get(key)
        if known is None:
            if len(self.apart) >= PAIRS_KEPT:
                self.apart.clear()
            known = self.apart[key] = self.grow_apart(self.growth(left) if left >= 0 else (), self.growth(right))
        return known

    def grow_apart(self, left: tuple | None, right: tuple | None) -> bool:
        if left is None or right is None or not left:
            return left is not None and right is not None
        i = j = 0
        while True:
            before, after = left[i + 1][0], right[j + 1][0]
            across = self.ids.get(left[i][2] + right[j][1])
            if across is not None and before < self.score[across] >= after:
                return False
            if i + 2 == len(left) and j + 2 == len(right):
                return True
            if before >= after:
                i += 1
            else:
                j += 1

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each of the sorted words.

        For each prefix of the current word three things are kept: its score, and
        the start and the id of its last piece.
        """
        best, start, last = [0.0], [0], [BYTES]
        previous = ""
        for word in words:
            if self.merges and word.startswith("  "):  # pieces of spaces have equal scores, so pairs don't settle them
                yield self.spelled([(p, self.ids.get(p, BYTES)) for p in self.merged(word)])
                continue
            shared = len(os.path.commonprefix((previous, word)))
            del best[shared + 1:], start[shared + 1:], last[shared + 1:]
            self.extend(word, shared, best, start, last)
            parts, end = [], len(word)
            if last[-1] == DEAD:
                parts, end = [(p, self.ids.get(p, BYTES)) for p in self.merged(word)][::-1], 0
            while end:
                parts.append((word[start[end]:end], last[end]))
                end = start[end]
            yield self.spelled(parts[::-1])
            previous = word

    def extend(self, word: str, shared: int, best: list, start: list, last: list) -> None:
        """Add the forward states of all prefixes longer than ``shared``."""
        apart, merges = self.apart, self.merges
        for at in range(shared, len(word)):
            best.append(float("-inf"))
            start.append(at)
            last.append(DEAD)
        at = shared
        for end, (piece, size) in self.ends.iter(word):
            if end < shared:
                continue
            while at < end:
                self.spell(word, at, best, last)
                at += 1
            first = end + 1 - size
            before = last[first]
            if before == DEAD:
                continue
            if not merges:
                if best[first] + self.score[piece] > best[end + 1]:
                    best[end + 1], start[end + 1], last[end + 1] = best[first] + self.score[piece], first, piece
            elif last[end + 1] == DEAD:
                alone = apart.get((before + 1) << 32 | piece)
                if self.stay_apart(before, piece) if alone is None else alone:
                    best[end + 1], start[end + 1], last[end + 1] = 0.0, first, piece
        for rest in range(at, len(word)):
            self.spell(word, rest, best, last)

    def spell(self, word: str, at: int, best: list, last: list) -> None:
        """Spell a character in bytes if it has no piece of its own and nothing better ends there."""
        if last[at + 1] == DEAD and last[at] != DEAD and word[at] not in self.ids:
            best[at + 1], last[at + 1] = best[at] + self.unknown_score, BYTES

    def spelled(self, parts: list[tuple[str, int]]) -> list[int]:
        """Ids of the parts; characters without a piece give one id a byte."""
        ids: list[int] = []
        for text, piece in parts:
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.of_byte[b] for b in text.encode("utf-8", "surrogatepass")]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space put before it; ids that don't exist stand for nothing."""
        raw, known = self.raw, len(self.raw)
        try:
            text = b"".join(map(raw.__getitem__, ids))
        except (IndexError, TypeError):
            text = b"".join(raw[i] for i in ids if i is not None and 0 <= i < known)
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    """Pieces of a model, kept by a Python worker from task to task."""
    return Pieces(model)


class _Words:
    """Encoded words: the ids of all words in a row, where each word's ids are, and how often each word came."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.place, self.ids, self.ends, self.uses = pieces, {}, array("i"), array("q", [0]), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        found = [self.pieces.words.findall(f" {t}") if t else [] for t in texts]
        if len(self.place) > WORDS_KEPT:
            self.forget()
        new = sorted(set(chain.from_iterable(found)).difference(self.place))
        for word, ids in zip(new, self.pieces.encode(new)):
            self.place[word] = len(self.place)
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
        counts = np.fromiter(map(len, found), np.int64, len(found))
        places = np.fromiter(map(self.place.__getitem__, chain.from_iterable(found)), np.int64, counts.sum())
        self.uses = np.r_[self.uses, np.zeros(len(new), np.int64)] + np.bincount(places, minlength=len(self.place))
        at, total = self.spans(places)
        return np.array(self.ids)[at], np.diff(total[np.r_[0, np.cumsum(counts)]])

    def spans(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of some words are, one word after the other, and where each word's end among these."""
        ends = np.array(self.ends)
        sizes = ends[places + 1] - ends[places]
        total = np.r_[0, np.cumsum(sizes)]
        return np.repeat(ends[places] - total[:-1], sizes) + np.arange(total[-1]), total

    def forget(self) -> None:
        """Keep the half of the words that came most often; their counts fade, so that new words can take over."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: WORDS_KEPT // 2])
        at, total = self.spans(kept)
        words = list(self.place)
        self.place = {words[i]: k for k, i in enumerate(kept.tolist())}
        self.ids, self.ends, self.uses = array("i", np.array(self.ids)[at].tobytes()), array("q", total.tobytes()), self.uses[kept] // 2


@lru_cache(maxsize=2)
def _words(model: bytes) -> _Words:
    """Encoded words of a model, kept by a Python worker from task to task."""
    return _Words(_pieces(model))


def _blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in blocks of about CHARS_AT_ONCE characters."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= CHARS_AT_ONCE:
            yield block
            block, size = [], 0
    yield block


def _sent(df: DataFrame, model_file: str) -> Broadcast[bytes]:
    """A model file for all tasks.  It is read on the driver; its size is that of a vocabulary, whatever the data."""
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _encoded(rows: Iterator[pa.RecordBatch], model: Broadcast[bytes]) -> Iterator[pa.RecordBatch]:
    """Batches with ``pieces`` in the place of their last column, the texts."""
    known = _words(model.value)
    for batch in rows:
        at = 0
        for block in _blocks(batch.column(batch.num_columns - 1)):
            ids, counts = known.encode(block)
            ends = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32), mask=np.array([t is None for t in block] + [False]))
            part = batch.slice(at, len(block))
            at += len(block)
            yield pa.record_batch([*part.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()))], [*batch.schema.names[:-1], "pieces"])


def _decoded(rows: Iterator[pa.RecordBatch], model: Broadcast[bytes], of: int) -> Iterator[pa.RecordBatch]:
    """Batches with ``text`` put after their columns, decoded from column ``of``."""
    known = _pieces(model.value)
    for batch in rows:
        texts = [None if ids is None else known.decode(ids) for ids in (x.values.tolist() if x.is_valid else None for x in batch.column(of))]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def encode(texts: DataFrame, model_file: str) -> DataFrame:
    """Put ``pieces`` (array of ids) in the place of a table's column ``text``.

    A null text gives null, an empty one an empty array.
    """
    model = _sent(texts, model_file)
    others = [c for c in texts.columns if c not in ("text", "pieces")]
    schema = T.StructType([*texts.select(*others).schema, PIECES])
    return texts.select(*others, F.col("text").cast("string")).mapInArrow(lambda rows: _encoded(rows, model), schema)


def decode(pieces: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``pieces`` (null: null), to a table."""
    model = _sent(pieces, model_file)
    others = [c for c in pieces.columns if c != "text"]
    of = others.index("pieces")
    schema = T.StructType([*pieces.select(*others).schema, TEXT])
    return pieces.select(*others).mapInArrow(lambda rows: _decoded(rows, model, of), schema)


def round_trip(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Ids and decoded text of every document: ``doc_id``, ``n_pieces``, ``pieces``, ``text``.

    Each task encodes and decodes in one Python worker.  Two steps would take two
    workers a task, and each would keep a vocabulary and its encoded words.
    ``model_file`` defaults to the byte-pair model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model = _sent(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = docs.select("doc_id", F.col("text").cast("string"))
    schema = T.StructType([texts.schema["doc_id"], PIECES, TEXT])
    both = texts.mapInArrow(lambda rows: _decoded(_encoded(rows, model), model, 1), schema)
    return both.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "text")


def pieces_query(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of the whole ``documents`` table."""
    return round_trip(table(spark, root, "documents"))
