"""Nearest neighbours by randomly rotated one-bit codes.

Each vector, taken from a common centre, is rotated at random and kept as one
bit a dimension, with two scalars: its length, and how well the bits point its
way.  Together they give an estimate of its inner product with any query, and a
bound on the error.  Only vectors that could be among the nearest by that bound
are compared with the query in full.

The code table has a row for every vector and is stored once.  Queries are taken
in blocks of bounded size; each block is sent to all tasks, with a distance that
its answers can't exceed, known from a small sample.  A task returns its own
nearest vectors only, so no query's candidates are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_lakehouse.llm.columns import rows_of, table, usable
from incident_lakehouse.session import materialize

SAMPLE_ROWS = 4096
QUERIES_AT_ONCE = 8192
ROWS_AT_ONCE = 2048
#: Standard errors that the bound on an estimate allows for.
CERTAINTY = 2.5


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every run."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def coded(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bits of each vector, its distance from the centre, and the cosine between it and its bits."""
    turned = (vectors - centre) @ rotation(len(centre))
    length = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(1) / np.sqrt(len(centre)) / np.where(length > 0, length, 1)
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, fit, 1.0)


def possible(bits: np.ndarray, length: np.ndarray, fit: np.ndarray, queries: np.ndarray, centre: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, query) that may be nearer than ``most``, by the estimated distance less its error."""
    size = len(centre)
    turned = (queries - centre) @ rotation(size)
    reach = np.linalg.norm(turned, axis=1)
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * np.float32(2) - np.float32(1)
    inner = signs @ turned.T.astype(np.float32) / (np.sqrt(size) * fit[:, None])
    error = CERTAINTY * np.sqrt(np.maximum(0, 1 - fit**2) / max(1, size - 1)) / fit
    least = length[:, None] ** 2 + reach**2 - 2 * length[:, None] * (inner + error[:, None] * reach)
    return np.nonzero(least <= most**2 * (1 + 1e-5) + 1e-5)


def _nearest(query: np.ndarray, distance: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of each query's ``count`` nearest candidates, by query and distance, ties to the smaller id."""
    order = np.lexsort((ids, distance, query))
    ordered = query[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else np.arange(0)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < count]


def _search(queries, count: int):
    """The nearest rows of a task for each query of a block."""

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, most, centre = queries.value
        most = most.copy()
        best = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        for whole in rows:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                own, full = batch.column(0).to_numpy(zero_copy_only=False), rows_of(batch.column(1))
                bits = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(batch), -1)
                row, query = possible(bits, batch.column(3).to_numpy(), batch.column(4).to_numpy(), vectors, centre, most)
                other = own[row] != ids[query]
                row, query = row[other], query[other]
                for some in np.array_split(np.arange(len(row)), len(row) // 100_000 + 1):
                    distance = np.sqrt(((full[row[some]] - vectors[query[some]]) ** 2).sum(1))
                    new = (query[some], distance, own[row[some]])
                    best = [np.concatenate(x) for x in zip(best, new)]
                    kept = _nearest(*best, count)
                    best = [x[kept] for x in best]
                # A query with enough candidates needs none beyond the last of them.
                found, last = np.unique(best[0][::-1], return_index=True)
                enough = np.bincount(best[0], minlength=len(ids))[found] >= count
                most[found[enough]] = np.minimum(most[found[enough]], best[1][::-1][last][enough])
        yield pa.record_batch([pa.array(ids[best[0]]), pa.array(best[2]), pa.array(best[1])], ["query_id", "vec_id", "score"])

    return search


def index(vectors: DataFrame, centre: np.ndarray) -> DataFrame:
    """Code every vector: ``vec_id``, ``vector``, ``bits``, ``length``, ``fit``."""

    def code(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            bits, length, fit = coded(rows_of(batch.column(1)), centre)
            yield pa.record_batch([*batch.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(length), pa.array(fit)], ["vec_id", "vector", "bits", "length", "fit"])

    return materialize(vectors.mapInArrow(code, "vec_id long, vector array<double>, bits binary, length double, fit double"), "vector_codes")


def _matrix(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = rows.select("vec_id", "vector").toArrow().combine_chunks()
    ids = found.column("vec_id").to_numpy()
    return ids, rows_of(found.column("vector").combine_chunks()) if len(ids) else np.zeros((0, 0))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` nearest of ``vectors`` to each of ``queries`` by Euclidean distance.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id``, ``score`` (the distance).  Rows with a query's own id are no
    candidates for it.  Of queries that repeat an id, the one with the smallest
    vector is asked.  Vectors that are null or zero or hold a null or non-finite
    component take no part, nor do rows with a null id; vectors of different
    lengths have no distance.
    """
    def cleaned(rows: DataFrame) -> DataFrame:
        return rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))

    asked = materialize(cleaned(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    rows, found = cleaned(vectors), []
    for length, total in sorted(asked.groupBy(F.size("vector")).count().collect()):
        same = F.size("vector") == length
        sample_ids, sample = _matrix(rows.where(same).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS))
        centre = sample.mean(0) if len(sample) else np.zeros(length)
        codes = index(rows.where(same), centre)
        blocks = -(-total // QUERIES_AT_ONCE)
        for block in range(blocks):
            ids, points = _matrix(asked.where(same & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)))
            if len(ids) and len(sample):
                sent = vectors.sparkSession.sparkContext.broadcast((ids, points, _reach(ids, points, sample_ids, sample, count), centre))
                found.append(materialize(codes.mapInArrow(_search(sent, count), "query_id long, vec_id long, score double"), "near_vectors"))
                sent.unpersist()
    if not found:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _reach(ids: np.ndarray, points: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, count: int) -> np.ndarray:
    """A distance within which each query has ``count`` candidates in the sample (infinite if it has too few)."""
    most = np.full(len(ids), np.inf)
    for at in range(0, len(ids), 256):
        some = slice(at, at + 256)
        squares = (points[some] ** 2).sum(1)[:, None] + (sample**2).sum(1) - 2 * points[some] @ sample.T
        squares[ids[some][:, None] == sample_ids] = np.inf
        if len(sample) >= count:
            most[some] = np.sqrt(np.maximum(0, np.partition(squares, count - 1, axis=1)[:, count - 1]) + 1e-9)
    return most


def neighbours_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of ``embeddings``, searched among all of them."""
    vectors = table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
