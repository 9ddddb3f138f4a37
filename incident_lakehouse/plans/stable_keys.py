"""Dimension keys that never change, kept in a stored register.

Each dimension has a register: a table that only gets additions.  A build looks
up its members there, numbers those it doesn't find after the highest key so
far, and adds them in one step.  So stored facts keep joining to the same
members, whatever later data bring or lack, and a build that fails leaves the
register as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import lookup_key
from ..session import materialize
from .dimensions import NUMBERED, Dimension, members_of
from .gold import INCIDENT_INPUT
from .publish import GOLD, VERSION, Warehouse
from .refresh import new_members


def register(warehouse: Warehouse, members: DataFrame, name: str, key: str, attributes: tuple[str, ...]) -> DataFrame:
    """Keys of all distinct ``members``, with the ``version`` of the register that first had each.

    New members are numbered in attribute order among themselves.  One build at a
    time may write a register.
    """
    table = f"{name}_keys"
    known = warehouse.additions(GOLD, table)
    nothing = members.sparkSession.createDataFrame([], members.select(F.lit(0).cast("long").alias(key), *attributes).schema)
    added = new_members(nothing if known is None else known, members, key, attributes)
    if known is None or not added.isEmpty():
        warehouse.add(added, GOLD, table)
    keys = warehouse.additions(GOLD, table).select(F.struct(key, VERSION).alias("_known"), *attributes)
    return lookup_key(members, keys, "_known", attributes).select("_known.*", *attributes)


def stable_dimensions(warehouse: Warehouse, silver_incidents: DataFrame) -> list[Dimension]:
    """The numbered dimensions of a build, with keys that stay the same from build to build.

    Dates are left out: their keys are the dates.
    """
    rows = materialize(silver_incidents.select(*INCIDENT_INPUT), "key_input")
    return [Dimension(name, register(warehouse, materialize(members_of(name, rows), "members"), name, key, attributes), key, attributes)
            for name, (key, attributes) in NUMBERED.items()]


def member_keys(dimensions: list[Dimension], since: dict[str, int]) -> DataFrame:
    """All members in one table: ``dimension``, ``surrogate_key``, ``existed_before`` and every dimension's attributes.

    A member existed before if its register had it in the version that ``since`` gives for the dimension.
    """
    parts = [d.df.select(
        F.lit(d.name.removeprefix("dim_")).alias("dimension"), F.col(d.key).alias("surrogate_key"),
        (F.col(VERSION) <= since[d.name]).alias("existed_before"), *d.attributes) for d in dimensions]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def register_versions(warehouse: Warehouse, dimensions: list[Dimension]) -> dict[str, int]:
    """The newest version of each dimension's register."""
    return {d.name: max(warehouse.versions(GOLD, f"{d.name}_keys")) for d in dimensions}
