"""Full refresh of Silver and Gold, and dimensions with stable keys.

:func:`full_refresh` rebuilds every table from one Bronze snapshot.  Each Gold
build is written below a build folder of its own and the published reporting
view is pointed at it last, so readers never see a fact of one build joined to
dimensions of another (dense keys move between builds when members sort in
earlier).

:func:`extend_dimension` is the alternative for facts that are stored and
appended over time: members of an earlier build keep their keys and new
members get the next keys, in attribute order among themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import dense_key
from ..schemas import FINANCIAL, INCIDENTS, MARKET
from ..sources.feeds import Feeds
from . import gold
from .bronze import LOAD_COLUMN
from .dimensions import Dimension, Dimensions, build_dimensions
from .publish import BRONZE, GOLD, SILVER, Warehouse
from .warehouse import Build

VIEW_NAME = "incident_360_reporting_v"
VIEW_ROWS = "incident_360_reporting"


@dataclass(frozen=True)
class StoredBuild:
    build_id: str
    fact: DataFrame
    dimensions: Dimensions
    view: DataFrame


def full_refresh(spark: SparkSession, feeds: Feeds, warehouse: Warehouse, store_view: bool = True) -> StoredBuild:
    """Rebuild Silver, the six dimensions, the fact and the reporting view.

    ``feeds`` are raw feeds or Bronze tables; Silver's rules take either.  The
    view is stored in the catalog and outlasts the session wherever the catalog does.
    With ``store_view`` its rows are stored beside the fact, so that reading it joins
    nothing; without, it joins the fact to its dimensions whenever it is read.
    Silver is written once; the dimensions and the fact read the stored Silver
    tables, so the feeds are cleaned a single time.
    """
    build = Build(feeds)
    silver_i = warehouse.publish(build.silver_incidents, SILVER, "incidents_master_clean")
    silver_l = warehouse.publish(build.silver_losses, SILVER, "financial_impact_clean")
    silver_m = warehouse.publish(build.silver_market, SILVER, "market_impact_clean")
    build_id = uuid.uuid4().hex
    layer = f"{GOLD}_build_{build_id}"
    dims = stored_dimensions(warehouse, layer, build_dimensions(silver_i))
    rows = gold.gold_rows(silver_i, silver_l, silver_m, dims)
    if store_view:
        # These rows have all columns of the fact, which is taken from them instead of being joined again.
        rows = warehouse.publish(gold.reporting_view(rows, "is_public_company"), layer, VIEW_ROWS)
    fact = warehouse.publish(gold.fact_cyber_incident(rows), layer, "fact_cyber_incident")
    warehouse.create_layer(GOLD)
    view = f"{GOLD}.{VIEW_NAME}"
    query = (f"SELECT {', '.join(gold.VIEW_COLUMNS)} FROM {layer}.{VIEW_ROWS}" if store_view
             else gold.star_view_sql(f"{layer}.fact_cyber_incident", dims, lambda dim: f"{layer}.{dim.name}"))
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    _retire_builds(warehouse, layer)
    return StoredBuild(build_id, fact, dims, spark.table(view))


#: Gold layers of the builds of this process, oldest first, by warehouse.
_builds: dict[str, list[str]] = {}


def _retire_builds(warehouse: Warehouse, newest: str, kept: int = 3) -> None:
    """Remove this process's older builds; the last few stay for those who still read them."""
    own = _builds.setdefault(warehouse.root, [])
    own.append(newest)
    while len(own) > kept:
        warehouse.retire(own.pop(0))


def refresh_from_bronze(spark: SparkSession, warehouse: Warehouse) -> StoredBuild:
    """Rebuild Silver and Gold from the Bronze tables, so that every loaded record counts."""
    incidents, losses, market = (spark.table(f"{BRONZE}.{feed}").drop(LOAD_COLUMN) for feed in (INCIDENTS, FINANCIAL, MARKET))
    return full_refresh(spark, Feeds(incidents, losses, market), warehouse, store_view=False)


def stored_dimensions(warehouse: Warehouse, layer: str, dims: Dimensions) -> Dimensions:
    """Write each dimension of a build and return the stored versions."""
    stored = {}
    for attr in ("date", "company", "country", "industry", "attack", "source_quality"):
        d = getattr(dims, attr)
        stored[attr] = Dimension(d.name, warehouse.publish(d.df, layer, d.name), d.key, d.attributes)
    return Dimensions.of(**stored)


def new_members(existing: DataFrame, members: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Number the distinct ``members`` that ``existing`` lacks, after its largest key.

    Attributes are compared one by one, NULL equal to NULL.  The new members are
    numbered in attribute order, by :func:`~incident_lakehouse.operators.keys.dense_key`.
    """
    attrs = list(attributes)
    fresh = members.select(*attrs).distinct().alias("n").join(
        existing.select(*attrs).alias("e"), on=_null_safe(attrs), how="left_anti")
    top = existing.agg(F.max(key)).first()[0] or 0
    return dense_key(fresh, "_n", attrs).select((F.col("_n") + F.lit(top)).cast("long").alias(key), *attrs)


def extend_dimension(existing: DataFrame, members: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Keep the keys of ``existing`` members and number new ``members`` after them."""
    return existing.select(key, *attributes).unionByName(new_members(existing, members, key, attributes))


def _null_safe(attrs: Sequence[str]):
    cond = None
    for c in attrs:
        term = F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}"))
        cond = term if cond is None else cond & term
    return cond
