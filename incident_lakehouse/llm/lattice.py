"""Near-duplicate vectors by lattice hashing, verified by cosine.

Vectors are scaled to length one and projected at random to eight dimensions,
several times.  Each projection is decoded to the nearest point of the E8
lattice, the densest packing there is in eight dimensions; near vectors mostly
share that cell.  A vector is also looked up in the neighbouring cells that its
projection lies closest to, so pairs that a border parts still meet.

Vectors that are equal are compared once, as one.  A cell with very many
vectors is cut into blocks, and each pair of blocks is a group of its own, so
no task holds more than two blocks.  Two vectors that meet in several cells are
linked in one of them only, so links can be counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_lakehouse.llm.columns import rows_of, table, usable
from incident_lakehouse.llm.components import components
from incident_lakehouse.session import materialize

TABLES = 4
NEIGHBOURS = 2
CELL = 0.5
BLOCK_ROWS = 2048
PAIRS_AT_ONCE = 1 << 16

#: The 240 shortest vectors of E8: two places of +-1, or all places +-1/2 with an even number of minus signs.
STEPS = np.array(
    [[s if i == a else t if i == b else 0 for i in range(8)] for a, b in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    + [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0])


def _even_points(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    points = np.rint(x)
    off = x - points
    odd = np.flatnonzero(points.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    points[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return points


def nearest_points(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice points: whole coordinates of even sum, or such a point moved by one half everywhere."""
    whole, half = _even_points(x), _even_points(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cells(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Keys of the cells of each vector: for each table its own cell, then the neighbours."""
    size = vectors.shape[1]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rng, keys = np.random.default_rng(size), []
    mix = rng.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
    for number in range(TABLES):
        axes = np.linalg.qr(rng.normal(size=(max(size, 8), 8)))[0][:size]
        spots = unit @ axes * (np.sqrt(size / 8) / CELL)
        own = nearest_points(spots)
        toward = np.argpartition(-(spots - own) @ STEPS.T, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
        for points in (own, *(own + STEPS[toward[:, i]] for i in range(NEIGHBOURS))):
            key = ((2 * points).astype(np.int64).view(np.uint64) * mix).sum(1, dtype=np.uint64)
            key = (key ^ (labels.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(size << 8 | number)) * np.uint64(0xD6E8FEB86659FD93)
            keys.append(key ^ (key >> np.uint64(32)))
    return np.stack(keys, 1).view(np.int64)


def _with_cells(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the cells to node, label, copies, vector; vectors of each length go by themselves."""
    for batch in rows:
        lengths = np.diff(batch.column(3).offsets.to_numpy())
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            keys = cells(rows_of(part.column(3)), part.column(1).to_numpy())
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel()))
            yield pa.record_batch([*part.columns, lists], ["node", "label", "copies", "vector", "cells"])


def _linked(key: int, mine: tuple, other: tuple | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with a cosine of ``least`` or more that meet in this cell first; without ``other``, pairs within ``mine``."""
    (x, my_cells), (y, its_cells) = mine, other or mine
    found = []
    for at in range(0, len(x), 256):
        i, j = np.nonzero(x[at: at + 256] @ y.T >= least)
        i += at
        found.append((i, j) if other else (i[i < j], j[i < j]))
    i, j = (np.concatenate(f) for f in zip(*found))
    first = np.zeros(len(i), bool)
    for at in range(0, len(i), PAIRS_AT_ONCE // 16):
        some = slice(at, at + PAIRS_AT_ONCE // 16)
        a, b = my_cells[i[some]], its_cells[j[some]]
        shared = a[:, :, None] == b[:, None, :]
        first[some] = np.where(shared, a[:, :, None], np.iinfo(np.int64).max).min((1, 2)) == key
    return i[first], j[first]


def _search(least: float):
    """Links within each run of rows with the same cell and blocks: node, number of links, and a node it is linked to."""

    def group(key: int, rows: pa.RecordBatch) -> pa.RecordBatch:
        lengths = np.diff(rows.column("vector").offsets.to_numpy())
        rows = rows if (lengths == lengths[0]).all() else rows.filter(pa.array(lengths == lengths[0]))
        node, copies, block = (rows.column(c).to_numpy() for c in ("node", "copies", "block"))
        vectors = rows_of(rows.column("vector"))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        keys = rows.column("cells").flatten().to_numpy().reshape(len(rows), -1)
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        if low == high:
            i, j = _linked(key, (vectors, keys), None, least)
        else:
            a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
            i, j = _linked(key, (vectors[a], keys[a]), (vectors[b], keys[b]), least)
            i, j = a[i], b[j]
        links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
        # Label each class of linked rows by its smallest row: linear output, whatever the number of pairs.
        root = np.arange(len(node))
        while len(i):
            x, y = root[i], root[j]
            i, j, x, y = (v[x != y] for v in (i, j, x, y))
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
        some = links > 0
        return pa.record_batch([pa.array(node[some]), pa.array(links[some].astype(np.int64)), pa.array(node[root[some]])], ["node", "links", "root"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
            starts = _starts(rows)
            yield from runs(rows.slice(0, starts[-1]), starts[:-1])
            held = rows.slice(starts[-1])
        if held is not None and len(held):
            yield from runs(held, _starts(held))

    def _starts(rows: pa.Table) -> np.ndarray:
        keys = [rows.column(c).to_numpy() for c in ("cell", "low", "high")]
        return np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)])

    def runs(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        whole, sizes = rows.combine_chunks().to_batches()[0], np.diff(np.r_[starts, len(rows)])
        keys = rows.column("cell").to_numpy()
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            yield group(int(keys[start]), whole.slice(start, size))

    return search


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Links between vectors of the same label with a cosine of ``least`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row for
    each: ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable by
    links) and ``kept`` (it is that one).  Vectors that are null or zero, or have
    a null or non-finite component or a null label, link with nothing; so do
    vectors of different lengths.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), F.col("label").cast("long"))
    rows = rows.withColumn("compared", usable(F.col("vector")) & F.col("label").isNotNull())
    distinct = rows.where("compared").groupBy("label", "vector").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    # Ids are fixed by writing them.
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")

    schema = T.StructType([*distinct.select("node", "label", "copies", "vector").schema, T.StructField("cells", T.ArrayType(T.LongType()))])
    dealt = materialize(distinct.select("node", "label", "copies", "vector").mapInArrow(_with_cells, schema), "vector_cells")
    cell = dealt.select(F.explode("cells").alias("cell"))
    full = cell.groupBy("cell").count().where(F.col("count") > BLOCK_ROWS).select("cell", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    placed = dealt.select("*", F.explode("cells").alias("cell")).join(full, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "vector", "cells")
    dealt_out = pairs.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    found = materialize(dealt_out.mapInArrow(_search(least), "node long, links long, root long"), "vector_links")

    roots = components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(lowest, "root").select("label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    joined = rows.where("compared").join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not compared").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def lattice_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors of the whole ``embeddings`` table."""
    return near_vectors(table(spark, root, "embeddings"))
