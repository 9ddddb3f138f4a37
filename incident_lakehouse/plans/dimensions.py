"""Gold dimensions: distinct member tuples with dense surrogate keys.

Every dimension is rebuilt whole from Silver incidents.  Members are found
with ``distinct`` (partial aggregation before the shuffle, so a hot value costs
one row per task, not one per record) and numbered 1..N by
:func:`~incident_lakehouse.operators.keys.dense_key` in ascending attribute
order, NULLs first, strings by code point.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.dates import calendar_columns
from ..operators.keys import dense_key
from ..session import materialize


@dataclass(frozen=True)
class Dimension:
    """A keyed dimension: its rows, key column and attributes."""

    name: str
    df: DataFrame
    key: str
    attributes: tuple[str, ...]


# Attribute order of each keyed dimension; the key numbers members in this order.
COMPANY_ATTRIBUTES = ("company_name", "stock_ticker", "is_public_company", "revenue_band", "employee_size_band")
COUNTRY_ATTRIBUTES = ("country_hq",)
INDUSTRY_ATTRIBUTES = ("industry_primary", "industry_secondary")
ATTACK_ATTRIBUTES = (
    "attack_vector_primary", "attack_vector_secondary", "attack_chain",
    "attributed_group", "attribution_confidence",
)
SOURCE_QUALITY_ATTRIBUTES = (
    "data_source_primary", "data_source_secondary", "data_source_type",
    "confidence_tier", "quality_score", "quality_grade", "review_flag",
)
DATE_ROLES = ("incident_date", "discovery_date", "disclosure_date")


def any_present(columns: tuple[str, ...]):
    """True when at least one column is not NULL (NaN counts as present)."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])


def company_members(silver_incidents: DataFrame) -> DataFrame:
    """Distinct company tuples with both bands; NULL names are not members."""
    return (
        silver_incidents.where(F.col("company_name").isNotNull())
        .select(
            "company_name", "stock_ticker", "is_public_company",
            bands.revenue_band("company_revenue_usd").alias("revenue_band"),
            bands.employee_size_band("employee_count").alias("employee_size_band"),
        )
        .distinct()
    )


def present_members(silver_incidents: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Distinct attribute tuples that have at least one value."""
    return silver_incidents.where(any_present(attributes)).select(*attributes).distinct()


#: Key and attributes of each numbered dimension.
NUMBERED = {
    "dim_company": ("company_key", COMPANY_ATTRIBUTES),
    "dim_country": ("country_key", COUNTRY_ATTRIBUTES),
    "dim_industry": ("industry_key", INDUSTRY_ATTRIBUTES),
    "dim_attack": ("attack_key", ATTACK_ATTRIBUTES),
    "dim_source_quality": ("source_quality_key", SOURCE_QUALITY_ATTRIBUTES),
}


def members_of(name: str, silver_incidents: DataFrame) -> DataFrame:
    """The distinct members of a numbered dimension, without keys."""
    return company_members(silver_incidents) if name == "dim_company" else present_members(silver_incidents, NUMBERED[name][1])


def _numbered(name: str, silver_incidents: DataFrame) -> Dimension:
    key, attributes = NUMBERED[name]
    return Dimension(name, dense_key(members_of(name, silver_incidents), key, attributes), key, attributes)


def dim_industry(silver_incidents: DataFrame) -> Dimension:
    return _numbered("dim_industry", silver_incidents)


def dim_date(silver_incidents: DataFrame) -> Dimension:
    """One row per date seen in any of the three roles; not a continuous calendar.

    The three role columns are read in one scan and exploded, instead of a
    union of three scans.
    """
    dates = (
        silver_incidents.select(F.explode(F.array(*[F.col(c) for c in DATE_ROLES])).alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    df = materialize(dates.select(*[v.alias(k) for k, v in calendar_columns(F.col("d")).items()]), "dim_date")
    return Dimension("dim_date", df, "date_key", ("full_date",))


class Dimensions:
    """The six dimensions of one build, each keyed (and written) on first use.

    A job that needs one dimension builds only that one; every later use in the
    same build reads the same stored members, so all tables of a build agree
    on the keys.
    """

    def __init__(self, silver_incidents: DataFrame | None):
        self._silver = silver_incidents

    @classmethod
    def of(cls, **built: Dimension) -> Dimensions:
        """Dimensions that are already built, for example read back from storage."""
        dims = cls(None)
        dims.__dict__.update(built)
        return dims

    @cached_property
    def date(self) -> Dimension:
        return dim_date(self._silver)

    @cached_property
    def company(self) -> Dimension:
        return _numbered("dim_company", self._silver)

    @cached_property
    def country(self) -> Dimension:
        return _numbered("dim_country", self._silver)

    @cached_property
    def industry(self) -> Dimension:
        return dim_industry(self._silver)

    @cached_property
    def attack(self) -> Dimension:
        return _numbered("dim_attack", self._silver)

    @cached_property
    def source_quality(self) -> Dimension:
        return _numbered("dim_source_quality", self._silver)

    def all(self) -> list[Dimension]:
        return [self.date, self.company, self.country, self.industry, self.attack, self.source_quality]


def build_dimensions(silver_incidents: DataFrame) -> Dimensions:
    """The six dimensions of one build, keyed consistently with each other."""
    return Dimensions(silver_incidents)
