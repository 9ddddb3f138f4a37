"""Tables with one row per incident, and merges into the current state.  All records are made up."""

from __future__ import annotations

import pytest

from incident_lakehouse.plans.bronze import read_feed_csv
from incident_lakehouse.plans.incidents import attack_step_transitions, incident_grain_fact
from incident_lakehouse.plans.silver import silver_incidents, silver_losses, silver_market
from incident_lakehouse.schemas import FEED_COLUMNS, FINANCIAL, INCIDENTS, MARKET, text_schema


def feed(spark, name, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in FEED_COLUMNS[name]) for r in rows], text_schema(FEED_COLUMNS[name]))


def test_revised_records_count_once(spark):
    incidents = silver_incidents(feed(
        spark, INCIDENTS, {"incident_id": "a", "company_name": "old", "updated_at": "2024-01-01"},
        {"incident_id": "a", "company_name": "new", "updated_at": "2024-01-02", "incident_date": "2024-01-01", "discovery_date": "2024-01-04"},
        {"incident_id": "a", "company_name": "undated"}, {"incident_id": "b"}, {"company_name": "no id"}))
    losses = silver_losses(feed(
        spark, FINANCIAL, {"incident_id": "a", "total_loss_usd": "5", "created_at": "2024-01-02"},
        {"incident_id": "a", "total_loss_usd": "7", "created_at": "2024-01-03"}, {"incident_id": "unknown", "total_loss_usd": "9"}))
    rows = {r.incident_id: r for r in incident_grain_fact(incidents, losses, silver_market(feed(spark, MARKET))).collect()}
    assert set(rows) == {"a", "b"}
    a, b = rows["a"], rows["b"]
    assert (a.company_name, a.total_loss_usd, a.days_to_discovery, a.has_financial_impact, a.has_market_impact) == ("new", 7, 3, True, False)
    assert (b.total_loss_usd, b.has_financial_impact) == (None, False)


def test_step_transitions_count_incidents(spark):
    chains = [("a", "Phish -> root->  -> leak"), ("a", "phish -> root -> phish -> root"), ("b", "PHISH -> phish"), ("c", "phish"), (None, "x -> y"), ("d", None)]
    rows = attack_step_transitions(spark.createDataFrame(chains, "incident_id string, attack_chain string")).collect()
    assert {(r.from_step, r.to_step): (r.incidents, r.share) for r in rows} == {
        ("phish", "root"): (1, 0.5), ("phish", "phish"): (1, 0.5), ("root", "leak"): (1, 1.0), ("root", "phish"): (1, 1.0)}


def test_bulk_columns_are_found_by_their_headers(spark, tmp_path):
    order = list(reversed(FEED_COLUMNS[FINANCIAL]))
    (tmp_path / "turned.csv").write_text(",".join(order) + "\n" + "," * 18 + "CYB-1\n")
    assert read_feed_csv(spark, str(tmp_path / "turned.csv"), FINANCIAL).first().incident_id == "CYB-1"
    (tmp_path / "misnamed.csv").write_text(",".join(["id", *order[1:]]) + "\n")
    with pytest.raises(ValueError, match="header"):
        read_feed_csv(spark, str(tmp_path / "misnamed.csv"), FINANCIAL)
