"""The fact at incident grain, stored and brought up to date by deliveries.

The store has one row for each id of any feed, with its latest records and the
fact's values.  It is cut into buckets by a hash of the id.  A delivery is
reduced to one row per id, merged with the stored rows of the buckets that it
touches, and only these buckets are written again, all at once.  Records of an
incident that isn't known yet wait in the store until it arrives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .incidents import FACT_VALUES, RECORDS, grain_fact, grain_values, latest_records, merged_records
from .publish import GOLD, Warehouse

STORE = "incident_store"
FACT = "incident_fact"
#: Parts of the store.  More of them make small deliveries cheaper; the number stays as it was when the store began.
BUCKETS = 64


def apply_delivery(warehouse: Warehouse, incidents: DataFrame, losses: DataFrame, market: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge cleaned records of the three feeds into the store; return the fact with each row's ``change``.

    ``change`` is ``inserted``, ``changed`` or ``unchanged``.  An older version changes
    nothing, whenever it comes, and neither does the same delivery again.  The fact
    is also known by name, ``cyber_gold.incident_fact``.
    """
    delivered = materialize(latest_records(incidents, losses, market).withColumn(
        "bucket", F.pmod(F.xxhash64("incident_id"), F.lit(buckets)).cast("int")), "delivery")
    touched = {r.bucket for r in delivered.select("bucket").distinct().collect()}  # at most `buckets` numbers
    if touched:
        _write(warehouse, delivered, _read(warehouse, touched))
    now = _read(warehouse, touched), _read(warehouse, touched, others=True)
    parts = [rows.select("incident_id", "fact.*", change.alias("change")).where("fact IS NOT NULL")
             for rows, change in zip(now, (F.col("change"), F.lit("unchanged"))) if rows is not None]
    if not parts:  # nothing was ever delivered
        return grain_fact(delivered).withColumn("change", F.lit("inserted"))
    return reduce(DataFrame.unionByName, parts)


def _write(warehouse: Warehouse, delivered: DataFrame, stored: DataFrame | None) -> None:
    """Merge a delivery with the stored rows of its buckets and write these again."""
    merged, change = delivered, F.lit("inserted")
    if stored is not None:
        states = delivered.unionByName(stored.select(*delivered.columns, "fact"), allowMissingColumns=True)
        merged = materialize(merged_records(states, "bucket", before=F.first("fact", ignorenulls=True)), "merged_incidents")
        change = F.when(F.col("before").isNull(), "inserted").when(F.col("before").eqNullSafe(F.col("fact")), "unchanged").otherwise("changed")
    facts = grain_values(merged, *[c for c in merged.columns if c != "incident_id"]).withColumn(
        "fact", F.when(F.col("incident").isNotNull(), F.struct(*FACT_VALUES)))
    rows = facts.select("incident_id", *RECORDS, "fact", change.alias("change"), "bucket")
    warehouse.replace_parts(rows.repartition("bucket"), GOLD, STORE, "bucket")
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {GOLD}.{FACT} AS SELECT incident_id, fact.* FROM {GOLD}.{STORE} WHERE fact IS NOT NULL")


def _read(warehouse: Warehouse, buckets: set[int], others: bool = False) -> DataFrame | None:
    """The stored rows of some buckets, or of all others; None if there are none."""
    folders = [path for n, path in warehouse.parts(GOLD, STORE, "bucket").items() if (n in buckets) != others]
    return warehouse.spark.read.option("basePath", warehouse.path(GOLD, STORE)).parquet(*folders) if folders else None
