"""Connected components of a link table, by alternating star contractions.

Each pass points every node at the smallest node it can see: first among all
its neighbours, then among its smaller ones.  The number of passes grows with
the logarithm of the longest chain.  A pass needs one minimum per node, which
is pre-aggregated before the shuffle, and one join, whose skewed partitions
adaptive execution can split; no node's neighbours are ever gathered in one
place.  Each pass is stored in the shared checkpoint folder, so that a lost
executor costs one pass at most and the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_lakehouse.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``links`` has two columns of whole numbers, in any direction, with repeats
    and self-links allowed.  Returns ``node``, ``root``; a node without links,
    and a component's smallest node, have no row.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    state = _state(stars)
    while state[0]:
        stars = materialize(_to_smaller(_to_all(stars)), "links")
        state, last = _state(stars), state
        if state == last:
            break
    return stars


def _state(stars: DataFrame) -> tuple:
    """Number of links and a sum over them that any change would alter."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _to_all(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node near it."""
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return (both.join(least, "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _to_smaller(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = stars.join(least, "node").where(F.col("root") != F.col("least")).select(F.col("root").alias("node"), "least")
    return moved.union(least).toDF("node", "root").distinct()
