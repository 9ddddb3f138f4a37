"""Dimensions, bands, integrity reports and the refresh, with written-out members, edges and counts.  All records are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incident_lakehouse.functions import bands
from incident_lakehouse.plans import gold, refresh
from incident_lakehouse.plans.dimensions import build_dimensions
from incident_lakehouse.plans.publish import Warehouse
from incident_lakehouse.plans.warehouse import Build
from incident_lakehouse.schemas import FINANCIAL_COLUMNS, INCIDENT_COLUMNS, MARKET_COLUMNS, text_schema
from incident_lakehouse.sources.feeds import Feeds

INCIDENT_ROWS = [
    dict(incident_id="A1", company_name="bolt", company_revenue_usd="9999999", employee_count="99", country_hq="de", industry_primary="Energy", attack_vector_primary="Phishing",
         incident_date="2024-02-29", discovery_date="2024-12-30", confidence_tier="2", quality_score="0.5", data_compromised_records="100000", downtime_hours="1"),
    dict(incident_id="A1", company_name="bolt", company_revenue_usd="9999999", employee_count="99", country_hq="DE", industry_primary="Energy", incident_date="2024-02-29"),
    dict(incident_id="A2", company_name="Acme", company_revenue_usd="1e9", employee_count="10000", stock_ticker="acm", is_public_company="true", country_hq="AT", industry_secondary="Power",
         attack_vector_primary="phishing", attack_chain="a → b", disclosure_date="2024-02-29", quality_grade="gold", downtime_hours="72"),
    dict(incident_id=" ", company_revenue_usd="5"),
]
LOSS_ROWS = [dict(incident_id="A1", total_loss_usd="1e7"), dict(incident_id="A1", total_loss_usd="9999999.99"), dict(incident_id="A9", total_loss_usd="1")]
MARKET_ROWS = [dict(incident_id="A1")]


@pytest.fixture(scope="module")
def feeds(spark):
    return Feeds(*[spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], text_schema(columns)) for rows, columns in (
        (INCIDENT_ROWS, INCIDENT_COLUMNS), (LOSS_ROWS, FINANCIAL_COLUMNS), (MARKET_ROWS, MARKET_COLUMNS))])


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_members_and_their_order(feeds):
    dims = build_dimensions(Build(feeds).silver_incidents)
    assert rows(dims.date.df) == [
        (20240229, dt.date(2024, 2, 29), 29, 2, "February", 1, 2024, 9, 5, "Thursday", False),
        (20241230, dt.date(2024, 12, 30), 30, 12, "December", 4, 2024, 1, 2, "Monday", False)]
    assert rows(dims.company.df) == [(1, "Acme", "ACM", True, "1B+", "10,000+"), (2, "bolt", None, None, "< 10M", "< 100")]
    assert rows(dims.country.df) == [(1, "AT"), (2, "DE")]
    assert rows(dims.industry.df) == [(1, None, "Power"), (2, "Energy", None)]
    assert rows(dims.attack.df) == [(1, "phishing", None, None, None, None), (2, "phishing", None, "a -> b", None, None)]
    assert rows(dims.source_quality.df) == [(1, None, None, None, None, None, "Gold", None), (2, None, None, None, 2, 0.5, None, None)]


@pytest.mark.parametrize("band, kind, edges", [
    (bands.loss_severity_band, "decimal(38,9)", {None: "Unknown", "-1": "Low", "0": "Low", "9999999.999999999": "Low", "10000000": "Medium", "49999999.999999999": "Medium", "50000000": "High"}),
    (bands.record_breach_band, "bigint", {None: "Unknown", "0": "Low", "99999": "Low", "100000": "Medium", "999999": "Medium", "1000000": "High"})])
def test_a_value_on_an_edge_is_in_the_higher_band(spark, band, kind, edges):
    values = spark.createDataFrame([(v,) for v in edges], "text string").withColumn("value", F.col("text").cast(kind))
    assert {r[0]: r[1] for r in values.select("text", band("value")).collect()} == edges


def test_flags_and_bands_of_each_matching_loss(feeds):
    build = Build(feeds)
    found = gold.severity_rows(build.silver_incidents, build.silver_losses).select(
        "incident_id", F.col("total_loss_usd").cast("double"), "is_data_breach", "is_operational_disruption", "loss_severity_band", "record_breach_band", "severity_band")
    assert rows(found) == sorted([
        ("A1", 1e7, True, True, "Medium", "Medium", "High"), ("A1", 9999999.99, True, True, "Low", "Medium", "High"),
        ("A1", 1e7, False, False, "Medium", "Unknown", "High"), ("A1", 9999999.99, False, False, "Low", "Unknown", "Medium"),
        ("A2", None, False, True, "Unknown", "Unknown", "Critical"), (None, None, False, False, "Unknown", "Unknown", "Low")], key=repr)


def test_refresh_stores_one_build_and_keeps_the_earlier_view_on_failure(spark, feeds, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    built = refresh.full_refresh(spark, feeds, warehouse)
    want = rows(Build(feeds).reporting_view.drop("gold_loaded_at"))
    assert rows(built.view.drop("gold_loaded_at")) == want and len(want) == 6
    broken = Feeds(feeds.incidents, feeds.losses.withColumn("total_loss_usd", F.raise_error(F.lit("made to fail")).cast("string")), feeds.market)
    with pytest.raises(Exception, match="made to fail"):
        refresh.full_refresh(spark, broken, warehouse)
    assert rows(spark.table("cyber_gold.incident_360_reporting_v").drop("gold_loaded_at")) == want
