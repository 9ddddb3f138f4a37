"""Tables at the grain of one incident, whatever number of records it has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import UNICODE_WHITESPACE
from .gold import derive_measures

_INCIDENT = ["company_name", "country_hq", "industry_primary", "attack_vector_primary", "incident_date",
             "data_compromised_records", "downtime_hours"]
_LOSS = ["total_loss_usd", "direct_loss_usd", "recovery_cost_usd", "legal_fees_usd", "regulatory_fine_usd",
         "insurance_payout_usd", "ransom_demanded_usd", "ransom_paid_usd"]
_MARKET = ["abnormal_return_1d", "abnormal_return_7d", "abnormal_return_30d", "days_to_price_recovery"]
_DERIVED = ["days_to_discovery", "days_to_disclosure", "has_financial_impact", "has_market_impact", "is_ransom_case",
            "is_data_breach", "is_operational_disruption", "loss_severity_band", "record_breach_band", "severity_band"]


#: Each feed's record in a state, with the columns that the fact needs of it.
RECORDS = {"incident": [*_INCIDENT, "discovery_date", "disclosure_date"], "loss": _LOSS, "market": _MARKET}


def latest_records(incidents: DataFrame, losses: DataFrame, market: DataFrame) -> DataFrame:
    """One row per id of any feed: its latest ``incident``, ``loss`` and ``market`` records, NULL without one.

    A record is led by its times and a hash, so the latest one is a maximum.  Maxima
    of parts merge into the maximum of all: states can be joined with later ones.
    """
    parts = []
    for name, rows in zip(RECORDS, (incidents, losses, market)):
        values = F.struct(*RECORDS[name])
        record = F.struct(F.col("updated_at"), F.col("created_at"), F.xxhash64(values).alias("tie"), values.alias("values"))
        parts.append(rows.where("incident_id IS NOT NULL").select("incident_id", record.alias(name)))
    return merged_records(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))


def merged_records(states: DataFrame, *by: str, **more: Column) -> DataFrame:
    """Merge the rows of each id; ``by`` are columns that depend on the id, ``more`` further aggregates."""
    return states.groupBy(*by, "incident_id").agg(*[F.max(name).alias(name) for name in RECORDS], *[c.alias(name) for name, c in more.items()])


def grain_fact(states: DataFrame, *also: str) -> DataFrame:
    """The fact's columns from the records of each id; ids without an incident record are left out."""
    return grain_values(states.where("incident IS NOT NULL"), *also)


def grain_values(states: DataFrame, *also: str) -> DataFrame:
    """The fact's columns from the records of each id, which mean nothing for ids without an incident record."""
    known = states.select(
        "incident_id", *also, *[F.col(f"{name}.values.{c}").alias(c) for name, columns in RECORDS.items() for c in columns],
        F.col("loss").isNotNull().alias("has_financial_impact"), F.col("market").isNotNull().alias("has_market_impact"))
    return derive_measures(known).select("incident_id", *also, *FACT_VALUES)


FACT_VALUES = [*_INCIDENT, *_LOSS, *_MARKET, *_DERIVED]


def incident_grain_fact(incidents: DataFrame, losses: DataFrame, market: DataFrame) -> DataFrame:
    """One row per incident id: its latest incident, loss and market records side by side.

    Records that were sent again or revised count once, so sums over this table
    are sums over incidents.  Impact records of unknown incidents are left out.
    """
    return grain_fact(latest_records(incidents, losses, market))


def attack_step_transitions(incidents: DataFrame) -> DataFrame:
    """How often one attack step follows another, counted in incidents.

    ``share`` relates a pair to the incidents in which anything follows its
    first step.  An incident counts once, however often its records or its
    chain repeat the pair.
    """
    steps = F.filter(
        F.transform(F.split("attack_chain", "->"), lambda s: F.lower(F.btrim(s, F.lit(UNICODE_WHITESPACE)))),
        lambda s: s != "")
    chains = incidents.where("incident_id IS NOT NULL AND attack_chain IS NOT NULL").select("incident_id", steps.alias("steps"))
    follow = F.greatest(F.size("steps") - 1, F.lit(0))
    pairs = (chains.select("incident_id", F.slice("steps", 1, follow).alias("from_step"), F.slice("steps", 2, follow).alias("to_step"))
             .select("incident_id", F.inline(F.arrays_zip("from_step", "to_step"))).distinct())
    per_pair = pairs.groupBy("from_step", "to_step").agg(F.count(F.lit(1)).alias("incidents"))
    per_step = pairs.select("incident_id", "from_step").distinct().groupBy("from_step").agg(F.count(F.lit(1)).alias("_all"))
    return per_pair.join(per_step, "from_step").select(
        "from_step", "to_step", "incidents", (F.col("incidents") / F.col("_all")).alias("share"))
