"""Spelling variants: words one edit apart, each led to the common spelling near it.

Words are counted over all texts.  Two words with one edit between them share
the first or the last half of their letters, so each word goes to the groups of
its halves, and every pair of near words meets in one of them.

A task arranges the words of its groups in a trie: first the group, then the
length, then how often each letter group occurs, one level each.  The trie is
searched against itself.  Going down, a word may have one letter more and one
fewer than its partner, no more, so most branches end early.  Words that reach
the same leaf, or leaves within this budget, are compared letter by letter.

A group with too many words is cut into blocks, and each pair of blocks becomes
a group of its own, so that no task holds a large group whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_lakehouse.session import materialize

#: Latin letters with the signs among them, from U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: Levels of the trie: frequent letters alone, rarer ones together, all others last.
LETTER_GROUPS = ("n", "e", "t", "i", "a", "o", "r", "h", "s", "l", "d", "u", "c", "m", "p", "gbwx", "fvkjqzy")
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 1 << 20
#: Words of a group that one task holds at most, twice over.
BLOCK = 1 << 15
LETTERS_AT_ONCE = 1 << 19
PAIRS_AT_ONCE = 1 << 18

FOUND = "word string, n_near long, form_n long, form string"


def count_words(docs: DataFrame, least: int) -> DataFrame:
    """``word`` and ``n``: maximal runs of Latin letters with at least ``least`` of them, A-Z in lower case."""
    run = re.compile(f"[{LETTERS}]{{{least},}}")

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Counter[str] = Counter()
        for batch in rows:
            for text in batch.column(0):
                if text.is_valid:
                    # bytes.lower changes A-Z only.
                    own.update(run.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(own) > COUNTED_AT_ONCE:
                    yield pa.record_batch([pa.array(own.keys(), pa.string()), pa.array(own.values(), pa.int64())], ["word", "n"])
                    own.clear()
        yield pa.record_batch([pa.array(own.keys(), pa.string()), pa.array(own.values(), pa.int64())], ["word", "n"])

    partial = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _grouped(words: DataFrame) -> DataFrame:
    """Words with the groups where they meet near ones: ``size`` of the shorter of a pair, ``half`` and ``cell``.

    ``role`` says whether a word looks for near ones there (1), is looked for (2) or both (3).
    """
    size, half = F.col("size"), F.floor(F.col("size") / 2).cast("int")
    ends = F.array(F.xxhash64(size, F.lit(0), F.substring("word", F.lit(1), half)),
                   F.xxhash64(size, F.lit(1), F.expr("right(word, size - floor(size / 2))")))
    met = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
           .select("word", "n", "size", F.posexplode(ends).alias("side", "half")))
    large = met.groupBy("half").count().where(F.col("count") > BLOCK).select(
        "half", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = met.join(large, "half", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.when(
        own == other, F.array(F.struct((own * F.col("blocks") + own).alias("cell"), F.lit(3).alias("role")))).otherwise(
        F.array(F.struct((own * F.col("blocks") + other).alias("cell"), F.lit(1).alias("role")),
                F.struct((other * F.col("blocks") + own).alias("cell"), F.lit(2).alias("role")))))
    return dealt.select("size", "side", "half", "word", "n", F.inline(F.flatten(cells)))


def _nodes(group: np.ndarray, levels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Level by level, the trie node of each row and each node's first row; rows are sorted by group and levels."""
    new = np.r_[True, np.diff(group) != 0]
    for level in levels.T:
        new = new | np.r_[True, level[1:] != level[:-1]]
        yield np.cumsum(new) - 1, np.flatnonzero(new)


def _leaves(group: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of leaves whose letters differ by at most one more and one fewer, and the first row of each leaf.

    The first level says whether a word is the longer one of its pairs; only shorter ones start a pair.
    """
    steps = _nodes(group, levels)
    node, first = next(steps)
    longer = levels[first, 0] == 1
    short = np.flatnonzero(~longer)
    beside = short[(short + 1 < len(first))]
    beside = beside[longer[beside + 1] & (group[first[beside + 1]] == group[first[beside]])]
    a, b = np.r_[short, beside], np.r_[short, beside + 1]
    more = np.ones(len(a), np.int8)
    fewer = np.r_[np.ones(len(short), np.int8), np.zeros(len(beside), np.int8)]
    for level, (child, start) in zip(levels.T[1:], steps):
        parent, count = node[start], level[start].astype(np.int64)
        width = int(count.max()) + 3
        at = np.full((int(node[-1]) + 1) * width, -1, np.int64)  # child of a node by its count, with room on both sides
        at[parent * width + count + 1] = np.arange(len(start))
        bounds = np.searchsorted(parent, np.arange(int(node[-1]) + 2))
        pair, own = _spread(np.diff(bounds)[a])
        own += bounds[a[pair]]
        kept = []
        for change, budget in ((0, None), (1, more), (-1, fewer)):
            other = at[b[pair] * width + count[own] + 1 + change]
            some = np.flatnonzero(other >= 0 if budget is None else (other >= 0) & (budget[pair] > 0))
            kept.append((own[some], other[some], more[pair[some]] - (change > 0), fewer[pair[some]] - (change < 0)))
        a, b, more, fewer = (np.concatenate(part) for part in zip(*kept))
        node, first = child, start
    return a, b, first


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each number as often as its count says, and the place among its own repeats."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)


def _one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray, size: int, side: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one edit; ``b`` has a letter more where ``longer``.

    Pairs that share both halves count on the first side only.
    """
    same = a == b
    shared = np.where(same.all(1), a.shape[1], same.argmin(1))  # letters before the first difference
    replaced = (~same).sum(1) == 1
    put_in = ((a[:, :-1] == b[:, 1:]) | (np.arange(a.shape[1] - 1) < shared[:, None])).all(1)
    return np.where(longer, put_in, replaced) & ((side == 0) | (shared < size // 2))


def near_pairs(size: int, group: np.ndarray, side: np.ndarray, role: np.ndarray, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places of near words in groups of words with ``size`` letters or one more.

    A pair of equal length comes in both directions, another one from the shorter word only.
    """
    letters = np.array(words, f"U{size + 1}").view(np.uint32).reshape(len(words), size + 1)
    of = np.full(0x250, len(LETTER_GROUPS), np.uint8)
    for k, members in enumerate(LETTER_GROUPS):
        of[[ord(c) for c in members]] = k
    kinds = of[np.minimum(letters, len(of) - 1)]
    kinds[letters == 0] = len(LETTER_GROUPS) + 1
    longer = letters[:, size] != 0
    levels = np.stack([longer, *((kinds == k).sum(1) for k in range(len(LETTER_GROUPS) + 1))], 1).astype(np.int32)
    order = np.lexsort([*levels.T[::-1], group])
    a, b, first = _leaves(group[order], levels[order])
    sizes = np.diff(np.r_[first, len(words)])
    ends = np.cumsum(sizes[a] * sizes[b])
    total = int(ends[-1]) if len(ends) else 0
    for start in range(0, total, PAIRS_AT_ONCE):
        number = np.arange(start, min(start + PAIRS_AT_ONCE, total))
        pair = np.searchsorted(ends, number, "right")
        left, right = a[pair], b[pair]
        place = number - (ends[pair] - sizes[left] * sizes[right])
        x, y = order[first[left] + place // sizes[right]], order[first[right] + place % sizes[right]]
        meet = (role[x] & 1 > 0) & (role[y] & 2 > 0) & (x != y)
        x, y = x[meet], y[meet]
        near = _one_edit(letters[x], letters[y], longer[y], size, side[x])
        yield x[near], y[near]


def _best(size: int, rows: pa.Table) -> pa.RecordBatch:
    """For each word of some whole groups that has near ones there: how many, and the most frequent of them."""
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    half, cell = (rows.column(c).to_numpy() for c in ("half", "cell"))
    group = np.cumsum(np.r_[False, (half[1:] != half[:-1]) | (cell[1:] != cell[:-1])])
    side, role = (rows.column(c).to_numpy() for c in ("side", "role"))
    rank = np.empty(len(words), np.int64)  # the most frequent word first, of equals the smallest
    rank[sorted(range(len(words)), key=lambda i: (-n[i], words[i]))] = np.arange(len(words))
    by_rank = np.argsort(rank)
    count, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for x, y in near_pairs(size, group, side, role, words):
        longer = np.array([len(words[i]) > size for i in y.tolist()], bool)
        for to, of in ((x, y), (y[longer], x[longer])):
            count += np.bincount(to, minlength=len(words))
            np.minimum.at(best, to, rank[of])
    found = np.flatnonzero(count)
    forms = by_rank[best[found]]
    return pa.record_batch([
        pa.array([words[i] for i in found.tolist()], pa.string()), pa.array(count[found]),
        pa.array(n[forms]), pa.array([words[i] for i in forms.tolist()], pa.string())], ["word", "n_near", "form_n", "form"])


def _search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search groups of words, which come one after the other, in blocks of whole groups of one size."""
    held: list[pa.RecordBatch] = []
    count, last = 0, None

    def searched() -> Iterator[pa.RecordBatch]:
        if count > 1:
            yield _best(last[0], pa.Table.from_batches(held))
        held.clear()

    for batch in rows:
        size, half, cell = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("size", "half", "cell"))
        starts = np.flatnonzero(np.r_[True, (half[1:] != half[:-1]) | (cell[1:] != cell[:-1]) | (size[1:] != size[:-1])])
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(batch)]):
            key = int(size[start]), int(half[start]), int(cell[start])
            if last and key != last and (key[0] != last[0] or count * key[0] >= LETTERS_AT_ONCE):
                yield from searched()
                count = 0
            held.append(batch.slice(start, end - start))
            count += end - start
            last = key
    yield from searched()


def near_words(words: DataFrame) -> DataFrame:
    """How many words are one edit away from each of ``words``, and which of them is the most frequent.

    ``words`` has distinct, non-null ``word`` and its count ``n``.  Returns ``word``,
    ``n``, ``n_near``, and ``form`` with ``form_n`` (null without near words);
    of equally frequent ones the smallest by code point counts.
    """
    dealt = _grouped(words).repartition("half", "cell").sortWithinPartitions("size", "half", "cell")
    found = dealt.mapInArrow(_search, FOUND)
    own = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"), F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))))
    both = own.unionByName(found.withColumn("n", F.lit(None).cast("long"))).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return both.select("word", "n", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """The last form that each word of ``forms`` (``word``, ``root``) leads to, by doubling the way at each step.

    ``most`` is the longest way possible.
    """
    for _ in range(math.ceil(math.log2(most)) if most > 1 else 0):
        after = forms.select(F.col("word").alias("root"), F.col("root").alias("after"))
        forms = materialize(forms.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root")), "spelling_roots")
    return forms


def variants(docs: DataFrame, least: int = 7, seen: int = 2, times: int = 10) -> DataFrame:
    """Group the spelling variants among the words of all texts.

    Words have at least ``least`` letters and ``seen`` occurrences.  A word's
    ``form`` is its most frequent near word, if that is at least ``times`` (two or
    more) as frequent; ``root`` is what its forms lead to in the end, or itself.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  Null and
    empty texts hold no words; a repeated text counts each time.
    """
    words = materialize(count_words(docs, least).where(F.col("n") >= seen), "spelling_words")
    formed = F.col("form_n") >= times * F.col("n")
    near = materialize(near_words(words).select(
        "word", F.when(formed, F.col("form")).alias("form"), "n", "n_near", F.when(formed, F.col("form_n")).alias("form_n")), "near_words")
    top = near.agg(F.max("n")).first()[0] or 1
    forms = _roots(near.where("form is not null").select("word", F.col("form").alias("root")), int(math.log(max(1, top), times)) + 1)
    return near.join(forms, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
