"""Running KPIs after each of several batches, against the analysis over all records so far.  All records are made up."""

from __future__ import annotations

import random

from incident_lakehouse.plans import analytics
from incident_lakehouse.plans.publish import GOLD, Warehouse
from incident_lakehouse.plans.warehouse import Build
from incident_lakehouse.schemas import FINANCIAL_COLUMNS, INCIDENT_COLUMNS, MARKET_COLUMNS, text_schema
from incident_lakehouse.sources.feeds import Feeds
from incident_lakehouse.streaming import running_kpis


def feeds(spark, *tables):
    return Feeds(*[spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], text_schema(columns))
                   for rows, columns in zip(tables, (INCIDENT_COLUMNS, FINANCIAL_COLUMNS, MARKET_COLUMNS))])


def drawn(rng, count):
    """Few ids and companies, so that rows multiply and companies get both kinds of members late."""
    def some_id():
        return rng.choice([None, *(f"C{i}" for i in range(7))])

    return ([{"incident_id": some_id(), "company_name": rng.choice([None, "Acme", "Bolt"]), "is_public_company": rng.choice([None, "true", "false"]),
              "downtime_hours": rng.choice([None, "NaN", "4", "8"])} for _ in range(count)],
            [{"incident_id": some_id(), "total_loss_usd": rng.choice([None, "0.000000001", "-3.5", "12345678901234567890.123456789"])} for _ in range(count)],
            [{"incident_id": some_id()} for _ in range(count // 2)])


def test_each_batch_gives_what_a_full_run_gives(spark, tmp_path):
    rng, held, warehouse = random.Random(3), ([], [], []), Warehouse(spark, str(tmp_path))
    for number, count in enumerate((3, 9)):
        new = drawn(rng, count)
        for rows, more in zip(held, new):
            rows += more
        batch = feeds(spark, *new)
        for _ in range(1 + number):  # the second batch is repeated, as after a stop
            running_kpis.apply_batch(warehouse, running_kpis.contribution_stream(batch.incidents, batch.losses, batch.market), f"batch {number}")
        got, want = running_kpis.latest_kpis(spark, str(tmp_path)).first(), analytics.kpi_overview(Build(feeds(spark, *held)).reporting_rows).first()
        assert (got.incidents, got.total_loss_usd) == (want.incidents, want.total_loss_usd)
        for column in ("avg_loss_usd", "avg_downtime_hours"):
            assert (got[column] is None) == (want[column] is None) and abs((got[column] or 0) - (want[column] or 0)) <= 1e-9 * abs(want[column] or 0)


def test_a_batch_writes_only_the_parts_of_its_ids(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for number, ids in enumerate((range(60), range(1))):
        batch = feeds(spark, [{"incident_id": f"C{i}", "company_name": f"Company {i}"} for i in ids], [], [])
        running_kpis.apply_batch(warehouse, running_kpis.contribution_stream(batch.incidents, batch.losses, batch.market), str(number))
    newest = [path for path in warehouse.parts(GOLD, running_kpis.STATE, "part").values() if "version=000002" in path]
    assert len(newest) == 3  # the id's part, its company's and the total
    assert running_kpis.latest_kpis(spark, str(tmp_path)).first().incidents == 60
