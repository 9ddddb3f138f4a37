"""Dense surrogate keys 1..N over a total order, at any size.

The members are range-partitioned on the order columns, sorted and numbered within
each range, and written once to the shared checkpoint folder.  The number of
members in the ranges before it is added to each range's own numbers.  Range bounds come from sampling and
could change if they were computed again after a lost executor; the written
ranges can't, so every plan that uses the keys sees the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def dense_key(members: DataFrame, key: str, order_columns: Sequence[str]) -> DataFrame:
    """Number distinct ``members`` 1..N by ascending ``order_columns``, NULLs first.

    ``members`` must already be distinct on ``order_columns``.  The result has
    the key first, then the order columns.
    """
    cols = list(order_columns)
    order = [F.col(c).asc_nulls_first() for c in cols]
    # Spark's row number holds the partition above its lowest 33 bits and the place in the partition in them.
    ranged = materialize(
        members.select(*cols).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()),
        "dimension_members").withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ranged.join(F.broadcast(offsets), "_range").select((place + F.col("_offset")).cast("long").alias(key), *cols)
