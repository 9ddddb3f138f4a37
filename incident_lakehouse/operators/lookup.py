"""Left lookups of dimension members.

Spark picks the join: it broadcasts a dimension whose measured size in bytes is
small, and otherwise shuffles and splits skewed partitions (for example one
company holding a large share of all incidents).

A dimension with long attributes can be nearly as large as the rows that look it
up.  :func:`lookup_key_by_digest` then moves 16 bytes a row in their place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_equal(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """AND of ``left.c <=> right.c``: NULL matches NULL, still a hash-join key."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def lookup_key(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    columns: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Attach ``dim[key]`` to ``facts`` where all ``columns`` agree (left outer).

    With ``null_safe`` NULL equals NULL; otherwise a NULL never matches.
    """
    side = dim.select(key, *columns).alias("_dim")
    f = facts.alias("_fact")
    if null_safe:
        cond = reduce(lambda a, b: a & b, [F.col(f"_fact.{c}").eqNullSafe(F.col(f"_dim.{c}")) for c in columns])
    else:
        cond = reduce(lambda a, b: a & b, [F.col(f"_fact.{c}") == F.col(f"_dim.{c}") for c in columns])
    return f.join(side, cond, "left").select("_fact.*", F.col(f"_dim.{key}").alias(key))


def digest(columns: Sequence[str]) -> list[Column]:
    """128 bits that stand for the values of ``columns``, as two longs.

    Spark's hash passes over NULLs, so which values are NULL is hashed as well.
    Equal numbers (0.0 and -0.0, any NaN) have equal digests.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(F.lit(part), nulls, *[F.col(c) for c in columns]) for part in (0, 1)]


def lookup_key_by_digest(facts: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Like :func:`lookup_key`, NULL equal to NULL, but joined by digests; ``columns`` themselves are left out."""
    names = [f"{'_'.join(columns)}_digest_{part}" for part in (0, 1)]
    digests = [value.alias(name) for value, name in zip(digest(columns), names)]
    rest = [c for c in facts.columns if c not in columns]
    return facts.select(*rest, *digests).join(dim.select(key, *digests), names, "left").select(*rest, key)
