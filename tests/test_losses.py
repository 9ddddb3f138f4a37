"""Loss development against a plain loop, and loss estimates on held-out totals.  The records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from statistics import median

from incident_lakehouse.plans.losses import _AMOUNTS, estimate_losses, loss_development
from incident_lakehouse.plans.silver import silver_losses
from incident_lakehouse.sources.feeds import read_feeds


def test_losses_are_those_known_at_the_time(spark):
    rng = random.Random(3)
    day = lambda years: rng.choice([None, dt.date(rng.choice(years), 5, 1)])
    moment = lambda: rng.choice([None, dt.datetime(rng.randrange(2018, 2023), rng.choice([1, 12]), 31)])
    incidents = [(rng.choice([None, *"abcdefgh"]), day([2017, 2019, 2020, 2024])) for _ in range(25)]
    losses = [(rng.choice([None, *"abcdefghxy"]), moment(), moment(), rng.choice([None, Decimal(rng.randrange(99)) / 7])) for _ in range(120)]
    losses = [(i, u, c, t if t is None else t.quantize(Decimal("1e-9"))) for i, u, c, t in losses] * 2
    got = loss_development(
        spark.createDataFrame(incidents, "incident_id string, incident_date date"),
        spark.createDataFrame(losses, "incident_id string, updated_at timestamp, created_at timestamp, total_loss_usd decimal(38,9)"))
    assert got.schema["total_loss_usd"].dataType.simpleString() == "decimal(38,9)"
    first = {}
    for i, d in incidents:
        if i and d:
            first[i] = min(first.get(i, d), d)
    expected = {}
    for year in {d.year for d in first.values()}:
        for known in range(year, max(u for _, u, _, _ in losses if u).year + 1):
            totals = []
            for i in (i for i, d in first.items() if d.year == year):
                seen = [(u, c or dt.datetime.min, Decimal(-1) if t is None else t) for j, u, c, t in losses if j == i and u and u.year <= known]
                totals += [max(seen)[2]] if seen else []
            stated = [t for t in totals if t >= 0]
            expected[year, known] = len(totals), sum(stated) if stated else None
    assert {(r.incident_year, r.known_year): (r.incidents, r.total_loss_usd) for r in got.collect()} == expected
    assert loss_development(*[spark.createDataFrame([], s) for s in (
        "incident_id string, incident_date date", "incident_id string, updated_at timestamp, created_at timestamp, total_loss_usd decimal(38,9)")]).count() == 0


def test_estimates_are_close_and_finite(spark, mid_root):
    losses = silver_losses(read_feeds(spark, mid_root).losses)
    rows = estimate_losses(losses).collect()
    assert len(rows) == losses.count()
    assert all(0 < r.estimated_loss_usd < math.inf for r in rows)
    stated = [(float(r.total_loss_usd), r.estimated_loss_usd) for r in rows if r.total_loss_usd and r.total_loss_usd > 0]
    middle = median(t for t, _ in stated)
    assert median(abs(math.log(e / t)) for t, e in stated) < 0.1 * median(abs(math.log(middle / t)) for t, _ in stated)


def test_a_total_has_no_part_in_its_own_estimate(spark):
    schema = "incident_id string, total_loss_usd decimal(38,9), " + ", ".join(f"{c} decimal(38,9)" for c in _AMOUNTS)
    base = [(f"i{n}", Decimal(20 + n), Decimal(10), *[None] * 9) for n in range(20)]

    def estimates(total):
        rows = [("x", total, Decimal(5), *[None] * 9), ("x", Decimal(7), *[None] * 10), *base]
        return [r.estimated_loss_usd for r in estimate_losses(spark.createDataFrame(rows, schema)).where("incident_id = 'x'").collect()]

    assert estimates(Decimal(1)) == estimates(Decimal(10 ** 9)) == estimates(None)
    alone = spark.createDataFrame([("x", Decimal(9), Decimal(5), *[None] * 9), (None, None, Decimal(-5), *[None] * 9)], schema)
    assert sorted(r.estimated_loss_usd for r in estimate_losses(alone).collect())[1] >= 1
