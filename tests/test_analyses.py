"""Every exact analysis over a small hand-made view, with written-out results.

The view has two records of one incident, a record without an id, groups that
are NULL, a downtime that is no number, and companies with equal losses.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from incident_lakehouse.plans import analytics

COLUMNS = {
    "incident_id": "string", "company_name": "string", "company_is_public_company": "boolean", "country_hq": "string", "industry_primary": "string",
    "attack_vector_primary": "string", "attributed_group": "string", "attribution_confidence": "string",
    "incident_date": "date", "discovery_date": "date", "disclosure_date": "date", "quality_grade": "string", "confidence_tier": "bigint", "quality_score": "double", "review_flag": "string",
    "severity_band": "string", "record_breach_band": "string", "has_market_impact": "boolean", "is_ransom_case": "boolean", "is_data_breach": "boolean",
    "data_compromised_records": "bigint", "downtime_hours": "double",
    **{c: "decimal(38,9)" for c in (*analytics.LOSS_COMPONENTS, "ransom_demanded_usd", "inflation_adjusted_usd")},
    **{c: "double" for c in (*analytics.RETURN_HORIZONS, "pct_change_disclosure_to_1d")}, "days_to_price_recovery": "bigint"}

#: Two records of A1 differ in their loss only; a row has no id; groups may be NULL.
A1 = dict(incident_id="A1", company_name="Acme", company_is_public_company=True, country_hq="DE", industry_primary="Energy", attack_vector_primary="phishing", attributed_group="Red",
          attribution_confidence="confirmed", incident_date=dt.date(2020, 2, 3), discovery_date=dt.date(2020, 2, 5), disclosure_date=dt.date(2020, 2, 4), quality_grade="Gold", confidence_tier=1,
          quality_score=0.5, severity_band="High", record_breach_band="Low", has_market_impact=True, is_ransom_case=True, is_data_breach=True, data_compromised_records=10, downtime_hours=4.0,
          direct_loss_usd=4, ransom_paid_usd=3, ransom_demanded_usd=2, insurance_payout_usd=5, inflation_adjusted_usd=12, abnormal_return_1d=-0.5, abnormal_return_30d=0.25, car_0_to_7=0.0,
          pct_change_disclosure_to_1d=-0.25, days_to_price_recovery=7)
ROWS = [
    A1 | dict(total_loss_usd=10), A1 | dict(total_loss_usd=20, ransom_paid_usd=None, insurance_payout_usd=None),
    dict(incident_id="A2", company_name="Acme", company_is_public_company=False, country_hq="US", industry_primary="Energy", attack_vector_primary="phishing", attributed_group="Red",
         incident_date=dt.date(2021, 5, 4), discovery_date=dt.date(2021, 5, 10), quality_grade="Gold", confidence_tier=1, review_flag="look", severity_band="Low", record_breach_band="Unknown",
         has_market_impact=False, is_ransom_case=False, is_data_breach=False, downtime_hours=float("nan"), days_to_price_recovery=8),
    dict(incident_id="A3", company_name="Bolt", country_hq="DE", incident_date=dt.date(2020, 2, 10), discovery_date=dt.date(2020, 2, 9), disclosure_date=dt.date(2020, 3, 10), severity_band="Critical",
         record_breach_band="High", has_market_impact=True, is_ransom_case=True, is_data_breach=True, data_compromised_records=5, total_loss_usd=30, ransom_demanded_usd=9, abnormal_return_1d=0.25,
         days_to_price_recovery=91),
    dict(company_name="Cog", company_is_public_company=True, industry_primary="Energy", severity_band="High", record_breach_band="Low", has_market_impact=False, is_ransom_case=False, is_data_breach=True,
         data_compromised_records=1, downtime_hours=8.0, total_loss_usd=30, direct_loss_usd=30),
]


@pytest.fixture(scope="module")
def view(spark):
    rows = [tuple(Decimal(r[c]) if t.startswith("decimal") and r.get(c) is not None else r.get(c) for c, t in COLUMNS.items()) for r in ROWS]
    given = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))
    return given.selectExpr(
        "*", "CAST(year(incident_date) AS BIGINT) AS incident_year", "CAST(quarter(incident_date) AS BIGINT) AS incident_quarter", "CAST(month(incident_date) AS BIGINT) AS incident_month",
        "date_format(incident_date, 'EEEE') AS incident_day_name", "CAST(datediff(discovery_date, incident_date) AS BIGINT) AS days_to_discovery",
        "CAST(datediff(disclosure_date, incident_date) AS BIGINT) AS days_to_disclosure")


EXPECTED = {
    "kpi_overview": {(3, 90, 22.5, 16 / 3)},
    "industry_comparison": {("Energy", 2, 60, 20.0, 16 / 3), (None, 1, 30, 30.0, None)},
    "country_comparison": {("DE", 2, 60, 20.0, 4.0), ("US", 1, None, None, None), (None, 0, 30, 30.0, 8.0)},
    "severity_analysis": {("Critical", 1, 30, 30.0, None), ("High", 1, 60, 20.0, 16 / 3), ("Low", 1, None, None, None)},
    "public_vs_private": {("private", 1, None, None, None), ("public", 1, 60, 20.0, 16 / 3), ("unknown", 1, 30, 30.0, None)},
    "top_industries_by_loss": {(1, "Energy", 60, 2), (2, None, 30, 1)},
    "top_companies_by_loss": {(1, "Acme", 30, 2), (2, "Bolt", 30, 1), (3, "Cog", 30, 0)},
    "repeat_victim_companies": {("Acme", 2, dt.date(2020, 2, 3), dt.date(2021, 5, 4), 30)},
    "threat_group_activity": {("Red", 2020, 1, 1, 30), ("Red", 2021, 1, 0, None)},
    "loss_growth_by_year": {("Energy", 2020, 30, None, None), ("Energy", 2021, None, 30, None), (None, 2020, 30, None, None)},
    "cumulative_loss_by_month": {(2020, 2, 2, 60, 60), (2021, 5, 1, None, 60)},
    "weekday_incident_profile": {("Monday", 2, 2 / 3, 60), ("Tuesday", 1, 1 / 3, None), (None, 0, 0.0, 30)},
    "insurance_coverage_by_industry": {("Energy", 1, 5, 10, 0.5, 1), (None, 0, None, None, None, 0)},
    "detection_timeline": {("Energy", 3, 10 / 3, 2.0, 2, 6), (None, 1, -1.0, -1.0, -1, -1)},
    "disclosure_delay": {("Energy", 2, 1.0, 1.0, 1, 1), (None, 1, 29.0, 29.0, 29, 29)},
    "market_reaction": {("Energy", 2, -0.25, -0.5, 7.0), (None, 1, None, 0.25, 91.0)},
    "return_horizons": {
        ("abnormal_return_1d", 3, -0.25, 2 / 3),
        ("abnormal_return_30d", 2, 0.25, 0.0),
        ("abnormal_return_7d", 0, None, None),
        ("car_0_to_30", 0, None, None),
        ("car_0_to_7", 2, 0.0, 0.0),
        ("car_0_to_90", 0, None, None),
        ("car_neg1_to_pos1", 0, None, None)},
    "attack_vector_analysis": {("phishing", 2, 30, 15.0, 4.0, 1, 1), (None, 1, 60, 30.0, 8.0, 1, 1)},
    "loss_component_breakdown": {("Energy", 38, 3, None, None, None, 5, 60), (None, None, None, None, None, None, None, 30)},
    "ransom_analysis": {(2020, 2, 1, 13, 3, 1)},
    "breach_size_analysis": {("High", 1, 5, 30, 30.0), ("Low", 1, 21, 60, 20.0), ("Unknown", 1, None, None, None)},
    "inflation_adjusted_loss_by_year": {(2020, 60, 24, 0.8), (2021, None, None, None), (None, 30, None, None)},
    "severity_by_attack_vector": {("phishing", 0, 1, 0, 1, 2), (None, 1, 0, 0, 0, 1)},
    "discovery_to_disclosure_gap": {(2020, 3, 28 / 3, 30, 2)},
    "industry_country_rollup": {
        ("industry", "Energy", None, 2, 60),
        ("industry", None, None, 1, 30),
        ("industry_country", "Energy", "DE", 1, 30),
        ("industry_country", "Energy", "US", 1, None),
        ("industry_country", "Energy", None, 0, 30),
        ("industry_country", None, "DE", 1, 30),
        ("total", None, None, 3, 90)},
    "source_quality_distribution": {("Gold", 1, 2, 0.5, 1), (None, None, 1, None, 0)},
    "price_recovery_distribution": {("0-7", 2, 1, 0.25), ("91+", 1, 1, None)},
    "incident_trend year": {(2020, 2, 60), (2021, 1, None), (None, 0, 30)},
    "incident_trend quarter": {(2020, 1, 2, 60), (2021, 2, 1, None), (None, None, 0, 30)},
    "incident_trend month": {(2020, 2, 2, 60), (2021, 5, 1, None), (None, None, 0, 30)},
}


def plain(value):
    """A decimal as a number, a float rounded to what its sum is good for."""
    return float(f"{value:.12g}") if isinstance(value, (float, Decimal)) else value


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_gives_the_written_out_rows(view, name):
    function, *arguments = name.split()
    got = [tuple(map(plain, row)) for row in getattr(analytics, function)(view, *arguments).collect()]
    assert len(got) == len(set(got)) and set(got) == {tuple(map(plain, row)) for row in EXPECTED[name]}


@pytest.mark.parametrize("filters, incidents, loss", [
    ({}, 3, 90), ({"industries": ["Energy"]}, 2, 60), ({"countries": ["DE", "FR"]}, 2, 60), ({"attack_vectors": ["phishing"], "countries": ["US"]}, 1, None),
    ({"date_from": "2020-02-03", "date_to": "2020-02-10"}, 2, 60), ({"date_from": dt.date(2020, 2, 4)}, 2, 30), ({"industries": []}, 0, None)])
def test_filters_keep_both_ends_of_a_range_and_drop_nulls(view, filters, incidents, loss):
    assert tuple(analytics.filtered_kpi_overview(view, **filters).first())[:2] == (incidents, loss)


def test_the_first_k_are_returned(view):
    assert [tuple(r)[:2] for r in analytics.top_companies_by_loss(view, 2).collect()] == [(1, "Acme"), (2, "Bolt")]
