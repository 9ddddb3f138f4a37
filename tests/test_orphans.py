"""Links of orphaned ids against a comparison with every incident.  All ids are made up."""

from __future__ import annotations

import random

from incident_lakehouse.plans.orphans import orphan_links


def distance(a, b):
    """Edits between two texts, by the plain table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_links_equal_a_comparison_with_every_incident(spark):
    rng = random.Random(2)
    def some_id():
        return "".join(rng.choice("ab1É") for _ in range(rng.randrange(1, 6)))

    incidents = [*(some_id() for _ in range(80)), "CYB-01", "CYB-10", "cyb-01x", None]
    orphans = sorted({("financial_impact", some_id().lower(), 2) for _ in range(40)} | {("market_impact", i, 3) for i in ("cyb-01", "CYB-0", "CYB-001", "ZZZ-99")})
    want = set()
    for feed, orphan, records in orphans:
        near = {i: d for i in set(incidents) - {None} if (d := distance(orphan.lower(), i.lower())) <= 1}
        found = {i: d for i, d in near.items() if d == min(near.values())}
        want |= {(feed, orphan, i, d, len(found), records) for i, d in found.items()}
    got = orphan_links(spark.createDataFrame(orphans, "feed string, incident_id string, rows long"), spark.createDataFrame([(i,) for i in incidents], "incident_id string"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_forms_are_never_sent_whole_to_every_task(spark):
    orphans = spark.createDataFrame([("market_impact", "CYB-0", 1)], "feed string, incident_id string, rows long")
    links = orphan_links(orphans, spark.createDataFrame([("CYB-01",), ("CYB-77",)], "incident_id string"))
    assert [r.incident_id for r in links.collect()] == ["CYB-01"]
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()
