"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles;
texts that share most shingles differ in few bits.  Pairs within the allowed
distance are found in two steps:

1. *Dealing out.*  The 64 bits are cut into blocks, two more than the allowed
   distance.  Two near fingerprints then agree in at least two whole blocks, so
   each distinct fingerprint is sent once for every pair of blocks, to the
   task that owns those bits.
2. *Searching.*  A task sorts what it got by Gray rank, which puts codes that
   differ in few bits side by side, and builds a tree over them.  A node keeps
   the bits that all its codes share.  Two nodes whose shared bits already
   differ too often are dropped with all codes below them; two nodes whose
   codes can't differ too often are linked as a whole.

Only distinct fingerprints are compared, so exact copies cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_lakehouse.llm.columns import free_name, table, text_key, words
from incident_lakehouse.llm.components import components
from incident_lakehouse.session import materialize

FANOUT = 8
#: Pairs of tree nodes opened at once. Each may give the square of FANOUT new ones, all held until they are searched.
PAIRS_AT_ONCE = 1 << 13
ROWS_AT_ONCE = 1 << 18
#: Fingerprints with the same two blocks that one task compares at once; larger groups are cut up.
GROUP_CODES = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """Majority of the bits of the shingles' XXH64 hashes; 0 for a text without words."""
    found = words(text)
    if not found:
        return 0
    line = b" ".join(found)
    if len(found) <= shingle_words:
        return xxhash.xxh64_intdigest(line, seed)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: len(found) - shingle_words + 1].tolist()
    shingles = map(line.__getitem__, map(slice, starts, ends[shingle_words - 1:].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(starts))
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id``, ``text_key``, ``bits`` (the fingerprint as a signed long) of every document."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words, seed) for t in batch.column(2)), np.uint64, len(batch))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(bits.view(np.int64))], ["doc_id", "text_key", "bits"])

    taken = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("text"))
    return taken.mapInArrow(batches, "doc_id long, text_key long, bits long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Tree over groups of sorted codes, leaves first.

    Each level has, for its nodes, the bits that are 1 in all codes below, the
    bits that are 1 in any, and the first child and number of children.
    """
    every, some = codes, codes
    levels = [(every, some, np.arange(len(codes)), np.ones(len(codes), np.int64))]
    while sizes.max() > 1:
        nodes = -(-sizes // FANOUT)
        group = np.repeat(np.arange(len(sizes)), nodes)
        place = np.arange(len(group)) - np.repeat(np.cumsum(nodes) - nodes, nodes)
        first = (np.cumsum(sizes) - sizes)[group] + place * FANOUT
        every, some = np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first)
        levels.append((every, some, first, np.minimum(FANOUT, sizes[group] - place * FANOUT)))
        sizes = nodes
    return levels


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes of linked items; a label is the smallest item of its class."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_classes(codes: np.ndarray, sizes: np.ndarray, distance: int) -> np.ndarray:
    """Label codes so that two of one group within ``distance`` bits share a label.

    ``codes`` are in Gray order within each of the consecutive groups whose
    lengths are ``sizes``.  The label is the position of a class's first code.
    """
    levels = _levels(codes, sizes)
    labels = np.arange(len(codes))
    roots = np.arange(len(sizes))
    work = [(len(levels) - 1, roots[i: i + PAIRS_AT_ONCE], roots[i: i + PAIRS_AT_ONCE]) for i in range(0, len(roots), PAIRS_AT_ONCE)]
    while work:
        level, a, b = work.pop()
        every, some, first, children = levels[level]
        least = np.bitwise_count((every[a] & ~some[b]) | (every[b] & ~some[a]))
        most = np.bitwise_count((some[a] | some[b]) & ~(every[a] & every[b]))
        whole = most <= distance
        if whole.any():
            _join_whole(levels, level, labels, a[whole], b[whole])
        a, b = (x[(least <= distance) & ~whole] for x in (a, b))
        if not level or not len(a):
            continue
        width = children[a] * children[b]
        pair = np.repeat(np.arange(len(a)), width)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(width) - width, width)
        x, y = first[a][pair] + place // children[b][pair], first[b][pair] + place % children[b][pair]
        ordered = x < y if level == 1 else x <= y
        x, y = x[ordered], y[ordered]
        work += [(level - 1, x[i: i + PAIRS_AT_ONCE], y[i: i + PAIRS_AT_ONCE]) for i in range(0, len(x), PAIRS_AT_ONCE)]
    return labels


def _join_whole(levels: list, level: int, labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Link all codes below each pair of nodes, through the first code of each node."""
    head_a, head_b = a, b
    for _, _, first, _ in levels[level:0:-1]:
        head_a, head_b = first[head_a], first[head_b]
    _join(labels, head_a, head_b)
    nodes = np.unique(np.concatenate([a, b]))
    heads = np.arange(len(nodes))
    tops = nodes
    for _, _, first, _ in levels[level:0:-1]:
        tops = first[tops]
    for _, _, first, children in levels[level:0:-1]:
        count = children[nodes]
        below = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        heads, nodes = np.repeat(heads, count), np.repeat(first[nodes], count) + below
    _join(labels, tops[heads], nodes)


def near_links(codes: DataFrame, distance: int, group_codes: int = GROUP_CODES) -> DataFrame:
    """Links that connect all distinct fingerprints within ``distance`` bits of each other.

    ``codes`` has one long column ``bits`` without repeats.  Returns ``a``,
    ``b``: within a task each class of near codes is linked to one member, so
    the output never grows with the square of a class.  A group of more than
    ``group_codes`` fingerprints is cut into parts by a hash, and each pair of parts
    becomes a group of its own, so all still meet but no task holds them all.
    """
    edges = np.linspace(0, 64, distance + 3).round().astype(int)
    masks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges[:-1], edges[1:])]
    signed = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(masks, 2)]
    keys = F.array(*[F.struct(F.lit(i).cast("byte").alias("block"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])
    met = codes.select("bits", F.explode(keys).alias("key")).select("key.block", "key.part", "bits")
    large = materialize(met.groupBy("block", "part").count().where(F.col("count") > group_codes).select(
        "block", "part", F.ceil(F.col("count") / group_codes).alias("cuts")), "large_groups")
    own = F.pmod(F.xxhash64("bits"), F.col("cuts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda other: F.xxhash64("part", F.least(own, other), F.greatest(own, other)))
    groups = F.when(F.col("cuts").isNull(), F.array("part")).otherwise(pairs)
    dealt = met.join(large, ["block", "part"], "left").select("block", F.explode(groups).alias("part"), "bits").repartition("block", "part")

    def found(block: np.ndarray, part: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        codes = bits.view(np.uint64)
        order = np.lexsort((gray_rank(codes), part, block))
        block, part, codes = block[order], part[order], codes[order]
        starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (part[1:] != part[:-1])])
        sizes = np.diff(np.r_[starts, len(codes)])
        kept = np.repeat(sizes > 1, sizes)
        codes, sizes = codes[kept], sizes[sizes > 1]
        labels = near_classes(codes, sizes, distance) if len(codes) else np.arange(0)
        moved = np.flatnonzero(labels != np.arange(len(codes)))
        return pa.record_batch([pa.array(codes[x].view(np.int64)) for x in (moved, labels[moved])], ["a", "b"])

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in rows:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if sum(len(x[0]) for x in held) >= ROWS_AT_ONCE:
                # A group may go on in this batch: search what is complete and hold the last group back.
                block, part, bits = (np.concatenate(x) for x in zip(*held))
                last = (block == block[-1]) & (part == part[-1])
                if not last.all():
                    yield found(block[~last], part[~last], bits[~last])
                held = [[block[last], part[last], bits[last]]]
            held.append(new)
        if held:
            yield found(*(np.concatenate(x) for x in zip(*held)))

    return dealt.sortWithinPartitions("block", "part").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per document: ``doc_id``, ``text_key``, ``bits``, ``root``
    (one fingerprint of the group) and ``component_id`` (its smallest id).  Null, empty and blank
    texts have fingerprint 0 and so form one group.  Null ids count as larger
    than any other; a group of them alone has a null ``component_id``.
    """
    prints = materialize(fingerprints(docs, shingle_words, seed), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    roots = components(near_links(distinct.select("bits"), distance)).withColumnRenamed("node", "bits")
    grouped = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    known = grouped.join(least, "root").select("bits", "root", "component_id")
    return prints.join(known, "bits").select("doc_id", "text_key", "bits", "root", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest id stays, whole.

    Rows that share that id but not its text are told apart by their text; of
    rows that repeat exactly, one stays.  Columns are those of ``docs``.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    kept = near_duplicates(docs, shingle_words, distance).groupBy("root").agg(first).select("first.*")
    key = free_name(docs, "text_key")
    rows = docs.withColumn(key, text_key(F.col("text")))
    same = rows["doc_id"].cast("long").eqNullSafe(kept["doc_id"]) & (rows[key] == kept["text_key"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).select(*docs.columns)


def simhash_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: ``doc_id``, ``fingerprint``, ``component_id``."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
