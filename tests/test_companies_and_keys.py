"""Company master records and stored dimension keys, with written-out results.  All companies are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incident_lakehouse.plans import stable_keys
from incident_lakehouse.plans.companies import company_master
from incident_lakehouse.plans.publish import GOLD, Warehouse
from incident_lakehouse.plans.silver import silver_incidents
from incident_lakehouse.schemas import INCIDENT_COLUMNS, text_schema


def silver(spark, *rows):
    records = [tuple(row.get(c) for c in INCIDENT_COLUMNS) for row in rows]
    return silver_incidents(spark.createDataFrame(records, text_schema(INCIDENT_COLUMNS)))


def test_company_master_takes_the_majority_of_each_column(spark):
    def row(name, ticker=None, country=None, industry=None, public=None, incident=None):
        return {"company_name": name, "stock_ticker": ticker, "country_hq": country, "industry_primary": industry, "is_public_company": public, "incident_id": incident}

    incidents = silver(
        spark,
        row("Élan  Works", "ELN", "FR", "Toys", "true", "A1"), row("élan works", "ELN", "FR", "toys", "false", "A1"),
        row("élan \tworks", "elx", "DE", None, None, "A2"), row("ÉLAN WORKS", "ELX", "DE", None, None, None), row("ÉLAN WORKS", "ELX", None, None, None, " "),
        row("Elan Works", None, None, None, None, "A3"), row("Bolt, Inc.", "B", "US", "Steel", "no", "A4"), row("Bolt, Inc", "B", "US", "Steel", "TRUE", "A5"),
        row(None, "NONE", "US", "Steel", "true", "A6"), row(" ", "NONE", "US", "Steel", "true", "A7"))
    got = sorted(map(tuple, company_master(incidents).collect()))
    assert got == [
        ("bolt, inc", "Bolt, Inc", "B", "US", "Steel", True, 1, 1, 1),
        ("bolt, inc.", "Bolt, Inc.", "B", "US", "Steel", None, 1, 1, 1),
        ("elan works", "Elan Works", None, None, None, None, 1, 1, 1),
        # ELX is on three rows; FR and DE, Toys and toys, true and false are on as many rows each.
        ("élan works", "ÉLAN WORKS", "ELX", "DE", "Toys", False, 4, 5, 2)]
    assert company_master(incidents.limit(0)).count() == 0


def keys(dimensions, name):
    dimension = next(d for d in dimensions if d.name == name)
    return {tuple(r[a] for a in dimension.attributes): r[dimension.key] for r in dimension.df.collect()}


def test_keys_outlast_runs_and_failures(spark, tmp_path):
    """Three runs, each with a warehouse object of its own; the second one fails on its way."""
    def run(*countries):
        rows = silver(spark, *[{"country_hq": c, "industry_primary": c} for c in countries])
        return keys(stable_keys.stable_dimensions(Warehouse(spark, str(tmp_path)), rows), "dim_country")

    assert run("DE", "US") == {("DE",): 1, ("US",): 2}
    bad = silver(spark, {"country_hq": "AA"}).withColumn("country_hq", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        stable_keys.stable_dimensions(Warehouse(spark, str(tmp_path)), bad)
    assert run("AT", "US", "ZA") == {("AT",): 3, ("US",): 2, ("ZA",): 4}
    assert run("DE", "BE") == {("DE",): 1, ("BE",): 5}
    stored = spark.table(f"{GOLD}.dim_country_keys")
    assert sorted(r.country_key for r in stored.collect()) == [1, 2, 3, 4, 5]


def test_members_of_a_later_build_say_whether_they_are_new(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    first = [{"company_name": "Acme", "industry_primary": "b"}, {"company_name": "Acme", "is_public_company": "true", "industry_secondary": "x"}]
    since = stable_keys.register_versions(warehouse, stable_keys.stable_dimensions(warehouse, silver(spark, *first)))
    for _ in range(2):  # the same later build again gives the same rows
        later = stable_keys.stable_dimensions(warehouse, silver(spark, *first, {"company_name": "Abc", "industry_primary": "a"}))
        got = stable_keys.member_keys(later, since).collect()
        assert sorted((r.dimension, r.surrogate_key, r.existed_before, r.company_name, r.is_public_company, r.industry_primary) for r in got if r.dimension == "company") == [
            ("company", 1, True, "Acme", None, None), ("company", 2, True, "Acme", True, None), ("company", 3, False, "Abc", None, None)]
        assert sorted((r.surrogate_key, r.existed_before, r.industry_primary, r.industry_secondary) for r in got if r.dimension == "industry") == [
            (1, True, None, "x"), (2, True, "b", None), (3, False, "a", None)]
