"""Small helpers shared by the operators: words, column names, held-out folds, tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, A-Z lower-cased.

    ``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at the six ASCII
    white-space characters only, so other scripts and spaces stay as they are.
    """
    return text.lower().split() if text else []


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold(key: Column, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to: crc32 of its key as text (a null key: no part)."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def some_of(key: Column, most: int, total: int) -> Column:
    """True for about ``most`` of ``total`` rows, chosen by a hash; for all if there are no more."""
    return F.pmod(key, F.lit(1 << 40)) < int(min(1.0, most / max(1, total)) * (1 << 40))


def text_key(text: Column) -> Column:
    """A 64-bit key that tells apart texts which share a document id."""
    return F.xxhash64(text)


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null or zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rows_of(lists: pa.Array) -> np.ndarray:
    """Lists of one length as rows of a matrix in double precision."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
