"""Estimates from merged monthly summaries against the rows themselves.  All incidents are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

from incident_lakehouse.plans.summaries import monthly_summaries, rolling_summary, summary_between


def fits(row, rows):
    """Whether a row's estimates are near the exact values of (incident, loss) pairs."""
    incidents, losses = {i for i, _ in rows} - {None}, sorted(x for _, x in rows if x is not None)
    assert abs(row.approx_incidents - len(incidents)) <= 0.06 * len(incidents) and row.losses == len(losses)
    for share, found in ((0.5, row.p50_loss_usd), (0.9, row.p90_loss_usd)):
        if not losses:
            assert found is None
            continue
        ranks = [k + 1 for k, x in enumerate(losses) if x == found]
        assert min(abs(r - math.ceil(share * len(losses))) for r in ranks) <= 0.02 * len(losses)


def test_estimates_of_any_range_fit_the_rows(spark):
    rng, rows = random.Random(6), []
    for _ in range(30_000):
        industry = rng.choice(["big"] * 20 + ["small", None])
        date = dt.date(2019 + rng.randrange(2), rng.randrange(1, 13), rng.randrange(1, 29)) if rng.random() < 0.95 else None
        rows.append((industry, date, rng.choice([None, f"C{rng.randrange(9000)}"]), rng.choice([None, float(rng.randrange(10 ** 6))])))
    rows += [("quiet", dt.date(2019, 1, 5), None, None), ("quiet", dt.date(2020, 2, 5), "C1", 7.0), ("quiet", dt.date(2021, 1, 31), "C1", 9.0)]
    view = spark.createDataFrame(rows, "industry_primary string, incident_date date, incident_id string, total_loss_usd double")
    summaries = monthly_summaries(view.withColumn("total_loss_usd", view.total_loss_usd.cast("decimal(38,9)")))
    got = {(r.industry_primary, r.month_start): r for r in rolling_summary(summaries).collect()}
    assert set(got) == {(i, d.replace(day=1)) for i, d, *_ in rows if d}
    for (industry, month), row in got.items():
        since = dt.date(month.year - 1 + month.month // 12, month.month % 12 + 1, 1)
        fits(row, [r[2:] for r in rows if r[0] == industry and r[1] and since <= r[1] and (r[1].year, r[1].month) <= (month.year, month.month)])
    assert tuple(got["quiet", dt.date(2021, 1, 1)])[2:] == (1.0, 2, 7.0, 9.0)
    for row in summary_between(summaries, dt.date(2019, 3, 1), dt.date(2020, 6, 1)).collect():
        fits(row, [r[2:] for r in rows if r[0] == row.industry_primary and r[1] and dt.date(2019, 3, 1) <= r[1] < dt.date(2020, 7, 1)])
