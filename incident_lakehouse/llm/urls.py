"""Allow and block lists for URLs, held in cascades of Bloom filters.

A rule names a host and the start of a path.  A URL's keys are all hosts above
its own, each with every start of its path that a rule could have.  One pass
over the corpus gathers all keys that occur.  The first filter of a cascade
holds the listed keys; the second one the other keys of the corpus that the
first lets through by mistake; the third the listed keys that the second lets
through, and so on until none is left.  For every key of the corpus the cascade
then answers exactly, though it takes only a few bits a listed key, and so the
pages themselves are judged where they are, without a join.  Lists too long for
filters of bounded size are cut by a hash of their keys; the pages then pass one
cascade after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_lakehouse.llm.columns import table
from incident_lakehouse.session import materialize

#: Rules of the standing list: host, start of the path, verdict.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Filters are sent to every task, no more than about this many bytes at once.
MOST_BYTES = 256 << 20


class Filter:
    """One Bloom filter; keys come as two 64-bit hashes."""

    def __init__(self, count: int, mistakes: float, level: int):
        self.hashes = max(1, round(-math.log2(mistakes)))
        self.size = max(64, math.ceil(count * self.hashes / math.log(2) / 64) * 64)
        self.level, self.words = np.uint64(2 * level + 1), np.zeros(self.size // 64, np.uint64)

    def places(self, one: np.ndarray, two: np.ndarray) -> Iterator[np.ndarray]:
        """Bits of each key, one hash function at a time."""
        one, two = one.astype(np.int64).view(np.uint64) * self.level, two.astype(np.int64).view(np.uint64) | np.uint64(1)
        for i in range(self.hashes):
            mixed = one + np.uint64(i) * two
            yield (mixed ^ (mixed >> np.uint64(29))) % np.uint64(self.size)

    def has(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        found = np.ones(len(one), bool)
        for at in self.places(one, two):
            found &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found

    def fill(self, keys: DataFrame) -> Filter:
        """Set the bits of all keys (columns ``one``, ``two``); tasks send the words they have set."""
        empty = self

        def words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = np.zeros(empty.size // 64, np.uint64)
            for batch in rows:
                for at in empty.places(batch.column(0).to_numpy(), batch.column(1).to_numpy()):
                    np.bitwise_or.at(own, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
            set_ = np.flatnonzero(own)
            yield pa.record_batch([pa.array(set_), pa.array(own[set_].view(np.int64))], ["word", "bits"])

        found = keys.select("one", "two").mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
        return self


class Cascade:
    """Exact membership, for the keys it was built over, in alternating filters."""

    def __init__(self, filters: list[Filter]):
        self.filters = filters

    def has(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """A key is listed if the first filter that lacks it is an even one."""
        listed, open_ = np.zeros(len(one), bool), np.arange(len(one))
        for level, level_filter in enumerate(self.filters):
            found = level_filter.has(one[open_], two[open_])
            listed[open_[~found]] = level % 2 == 1
            open_ = open_[found]
        listed[open_] = len(self.filters) % 2 == 1
        return listed


def _check(filters: list[Filter]):
    known = Cascade(filters)

    @F.pandas_udf(T.BooleanType())
    def passes(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series(known.filters[-1].has(one.to_numpy(), two.to_numpy()))

    return passes


def cascade(keys: DataFrame) -> Cascade:
    """Build a cascade from all keys of a corpus: ``one``, ``two`` (hashes) and ``listed``."""
    inside, outside = keys.where("listed"), keys.where("not listed")
    sizes = [inside.count(), outside.count()]
    filters: list[Filter] = []
    while sizes[0]:
        mistakes = min(0.5, sizes[0] / math.sqrt(2) / max(1, sizes[1])) if not filters else 0.5
        new = Filter(sizes[0], mistakes, len(filters))
        filters.append(new.fill(inside))
        outside = materialize(outside.where(_check(filters)("one", "two")), "bloom_mistakes")
        inside, outside, sizes = outside, inside, [outside.count(), sizes[0]]
    return Cascade(filters)


def _filter_bytes(listed: int, others: int) -> int:
    """About the size of a cascade: its first filter, and those after it, which take some more bits a listed key."""
    return math.ceil(listed * (max(1.0, math.log2(math.sqrt(2) * max(1, others) / max(1, listed))) + 4) / math.log(2) / 8)


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")), F.coalesce(path, F.lit(""))


def keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Keys that a rule for the URL can have, the longest first, of equals the one with the longer host."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    pairs = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda s: F.struct((-F.length(h) - F.length(s)).alias("size"), (-F.length(h)).alias("of_host"), F.concat(h, s).alias("key")))))
    return F.transform(F.array_sort(pairs), lambda p: p["key"])


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", most_bytes: int = MOST_BYTES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page by its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule fits
    its host and all hosts below it if the path starts with its own; the longest
    one that fits wins, and of a key listed both ways, block.  URLs that no rule
    fits get a null ``rule`` and the verdict ``otherwise``.  Filters of more than
    about ``most_bytes`` are built and used in several turns.
    """
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None) or [0]
    host, path = parts(F.col("url"))
    known = pages.select("page_id", host.alias("host"), path.alias("path"))
    own_keys = keys(F.col("host"), F.col("path"), lengths)
    listed = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.max(F.col("verdict") == "block").alias("block"))
    universe = known.select(F.explode(own_keys).alias("key")).distinct().join(listed, "key", "left")
    universe = materialize(universe.select(*_hashes(F.col("key")), "block"), "url_keys")
    all_keys, blocked, allowed = universe.agg(F.count("*"), F.count_if("block"), F.count_if(~F.col("block"))).first()
    turns = max(1, math.ceil(sum(_filter_bytes(n, all_keys - n) for n in (blocked, allowed)) / most_bytes))
    one, two = F.transform("keys", lambda k: _hashes(k)[0]), F.transform("keys", lambda k: _hashes(k)[1])
    known = known.withColumn("found", F.lit(0))
    for turn in range(turns):
        here = universe.where(F.pmod("two", F.lit(turns)) == turn)
        lists = [cascade(here.select("one", "two", F.coalesce(F.col("block") == block, F.lit(False)).alias("listed"))) for block in (True, False)]
        sent = pages.sparkSession.sparkContext.broadcast(lists)
        found = _first_listed(sent, turn, turns)(one, two)
        earlier = (F.col("found") != 0) & ((F.col("here") == 0) | (F.abs("found") < F.abs("here")))
        known = known.withColumn("keys", own_keys).withColumn("here", found).withColumn("found", F.when(earlier, F.col("found")).otherwise(F.col("here")))
        if turn + 1 < turns:
            known = materialize(known.select("page_id", "host", "path", "found"), "judged_urls")
            sent.destroy()
    rule = F.when(F.col("found") != 0, F.element_at("keys", F.abs(F.when(F.col("found") != 0, F.col("found")).otherwise(1))))
    verdict = F.when(F.col("found") > 0, "block").when(F.col("found") < 0, "allow").otherwise(otherwise)
    return known.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def _first_listed(lists: Broadcast, turn: int, turns: int):
    """Place of a row's first key that is listed in this turn, from 1; negative if it is allowed, 0 if there is none."""

    @F.pandas_udf(T.IntegerType())
    def first(one: pd.Series, two: pd.Series) -> pd.Series:
        sizes = one.map(len).to_numpy(dtype=np.int64)
        if not sizes.sum():
            return pd.Series(np.zeros(len(sizes), np.int32))
        flat = [np.concatenate(x.tolist()).astype(np.int64) for x in (one, two)]
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        if turns > 1:  # a cascade is exact for the keys of its own turn only
            mine = flat[1] % turns == turn
            flat, row, place = [x[mine] for x in flat], row[mine], place[mine]
        block, allow = (known.has(*flat) for known in lists.value)
        found = np.flatnonzero(block | allow)[::-1]
        out = np.zeros(len(sizes), np.int32)
        out[row[found]] = np.where(block[found], place[found], -place[found])  # the last to be written is the first of its row
        return pd.Series(out)

    return first


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key).alias("one"), F.xxhash64(key, F.lit(1)).alias("two")


def urls_query(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of the standing list for the whole ``pages`` table."""
    return judge(table(spark, root, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
