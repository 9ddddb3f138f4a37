"""The stored fact after deliveries, against a build from all records at once.  All records are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from incident_lakehouse.plans.incident_store import apply_delivery
from incident_lakehouse.plans.incidents import incident_grain_fact
from incident_lakehouse.plans.publish import Warehouse
from incident_lakehouse.plans.silver import silver_incidents, silver_losses, silver_market
from incident_lakehouse.schemas import FINANCIAL_COLUMNS, INCIDENT_COLUMNS, MARKET_COLUMNS, text_schema


def delivery(spark, *feeds):
    """Cleaned records of the three feeds, each given as a list of values by column."""
    layouts = (silver_incidents, INCIDENT_COLUMNS), (silver_losses, FINANCIAL_COLUMNS), (silver_market, MARKET_COLUMNS)
    return [clean(spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], text_schema(columns)))
            for rows, (clean, columns) in zip(feeds, layouts)]


def drawn(rng, count):
    """Records of few ids, so that most are revised; times may be missing."""
    def row(**values):
        time = rng.choice([None, *(f"2020-01-{d:02d}" for d in range(1, 28))])
        return {"incident_id": f"C{rng.randrange(12)}", "updated_at": time, "created_at": f"2019-01-{rng.randrange(1, 29):02d}T{rng.randrange(24):02d}:00:00", **values}

    return ([row(incident_date="2019-05-01", discovery_date=f"2019-05-{rng.randrange(1, 30):02d}", downtime_hours=rng.choice(["NaN", "30", None])) for _ in range(count)],
            [row(total_loss_usd=str(rng.randrange(9)) + "0000000") for _ in range(count)], [row(abnormal_return_1d=str(rng.random())) for _ in range(count)])


def as_set(df):
    return {tuple(map(str, r)) for r in df.collect()}


def test_deliveries_add_up_to_a_full_build(spark, tmp_path):
    rng, feeds, before = random.Random(4), ([], [], []), {}
    warehouse = Warehouse(spark, str(tmp_path))
    for count in (6, 3):
        new = drawn(rng, count)
        for held, rows in zip(feeds, new):
            held += rows
        want = {r.incident_id: tuple(map(str, r)) for r in incident_grain_fact(*delivery(spark, *feeds)).collect()}
        got = {r.incident_id: tuple(map(str, r)) for r in apply_delivery(warehouse, *delivery(spark, *new), buckets=4).collect()}
        assert {i: r[:-1] for i, r in got.items()} == want
        assert {i: r[-1] for i, r in got.items()} == {
            i: "inserted" if i not in before else "unchanged" if before[i] == r else "changed" for i, r in want.items()}
        before = want
    again = apply_delivery(warehouse, *delivery(spark, *new), buckets=4)
    assert {r.change for r in again.collect()} == {"unchanged"}
    assert as_set(spark.table("cyber_gold.incident_fact")) == set(before.values())


def test_a_failed_delivery_changes_nothing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    # The loss comes before its incident, and waits for it.
    assert apply_delivery(warehouse, *delivery(spark, [], [{"incident_id": "C1", "total_loss_usd": "7"}], []), buckets=2).count() == 0
    apply_delivery(warehouse, *delivery(spark, [{"incident_id": "C1", "country_hq": "de"}], [], []), buckets=2)
    kept = as_set(spark.table("cyber_gold.incident_fact"))
    assert len(kept) == 1 and "7.000000000" in next(iter(kept))
    incidents, losses, market = delivery(spark, [{"incident_id": "C1", "country_hq": "fr", "updated_at": "2020-01-01"}], [], [])
    with pytest.raises(Exception, match="made to fail"):
        apply_delivery(warehouse, incidents.withColumn("country_hq", F.raise_error(F.lit("made to fail")).cast("string")), losses, market, buckets=2)
    assert as_set(spark.table("cyber_gold.incident_fact")) == kept


def test_a_delivery_is_written_without_joining_it_to_itself(spark, small_root):
    from types import SimpleNamespace

    from pyspark.sql import functions as F

    from incident_lakehouse import jobs
    from incident_lakehouse.plans import incident_store, incidents

    b, written = jobs._build(spark, small_root), []
    delivered = incidents.latest_records(b.silver_incidents, b.silver_losses, b.silver_market).withColumn("bucket", F.lit(0))
    warehouse = SimpleNamespace(replace_parts=lambda rows, *_: written.append(rows), spark=SimpleNamespace(sql=lambda _: None))
    incident_store._write(warehouse, delivered, None)
    assert "Join" not in written[0]._jdf.queryExecution().executedPlan().toString()
