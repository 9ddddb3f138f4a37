"""The most frequent value of each column within groups, each column on its own.

Values are counted before they are compared, and both steps add up partial
results in each task before any row is moved.  So a group with a large share of
all rows costs a task one row per distinct value, never the group itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def majority(rows: DataFrame, by: str, columns: Sequence[str], distinct: Sequence[str] = ()) -> DataFrame:
    """One row per value of ``by``: the non-NULL value on most rows for each of ``columns``.

    Ties go to the lowest value: strings by code point, false before true, numbers
    by size.  A column without values is NULL.  ``records`` counts the group's rows,
    and ``distinct_<column>`` the distinct non-NULL values of each column in ``distinct``.
    """
    types = {c: rows.schema[c].dataType for c in (*columns, *distinct)}
    every = list(dict.fromkeys((*columns, *distinct)))
    # One value a row: the column it belongs to has it, the others are NULL.
    values = F.array(*[F.struct(F.lit(i).alias("_of"), *[
        (F.col(c) if c == own else F.lit(None)).cast(types[c]).alias(f"_v_{c}") for c in every]) for i, own in enumerate(every)])
    rest = F.array(F.struct(F.lit(-1).alias("_of"), *[F.lit(None).cast(types[c]).alias(f"_v_{c}") for c in every]))
    counted = rows.select(by, F.inline(F.concat(rest, values))).groupBy(by, "_of", *[f"_v_{c}" for c in every]).agg(
        F.count(F.lit(1)).alias("_n"))

    def best(column: str):
        value = F.col(f"_v_{column}")
        return F.min(F.when(value.isNotNull(), F.struct((-F.col("_n")).alias("n"), value.alias("value"))))["value"]

    return counted.groupBy(by).agg(
        *[best(c).alias(c) for c in columns],
        *[F.count(f"_v_{c}").alias(f"distinct_{c}") for c in distinct],
        F.sum(F.when(F.col("_of") == -1, F.col("_n"))).alias("records"))
