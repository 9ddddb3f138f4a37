"""The product-limit estimate against a worked example and a plain computation.  All incidents are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from incident_lakehouse.plans.detection import undiscovered_share

SCHEMA = "incident_id string, industry_primary string, incident_date date, discovery_date date, updated_at timestamp, created_at timestamp"
START = dt.date(2020, 1, 1)


def incident(key, industry, found=None, open_for=None, start=START, created=None):
    updated = dt.datetime(2020, 1, 1, 23) + dt.timedelta(days=open_for) if open_for is not None else None
    return key, industry, start, None if found is None else START + dt.timedelta(days=found), updated, created


def test_worked_example(spark):
    rows = [incident("A", "x", found=2), incident("B", "x", open_for=3), incident("C", "x", found=5), incident("C", "x", found=5),
            incident("D", None, found=-4), incident("E", None, open_for=9), incident("F", "x"), incident("G", "x", found=1, start=None), incident(None, "x", found=1),
            incident("H", "y", found=7, open_for=1), incident("H", "y", found=3, open_for=2)]
    got = {(r.industry_primary, r.day): tuple(r)[2:] for r in undiscovered_share(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {("x", 2), ("x", 5), (None, 0), ("y", 3)}
    assert got["x", 2][:2] == (3, 1) and math.isclose(got["x", 2][2], 2 / 3)
    assert got["x", 5] == (1, 1, 0.0) and got[None, 0] == (2, 1, 0.5) and got["y", 3] == (1, 1, 0.0)


def test_equals_a_plain_computation(spark):
    rng, rows, cases = random.Random(8), [], defaultdict(list)
    for i in range(300):
        industry, length, found = rng.choice(["a", "b", None]), rng.randrange(12), rng.random() < 0.6
        rows.append(incident(str(i), industry, found=length if found else None, open_for=length))
        cases[industry].append((length, found))
    want = {}
    for industry, known in cases.items():
        share = 1.0
        for day in sorted({length for length, found in known if found}):
            at_risk, discovered = sum(length >= day for length, _ in known), sum((length, found) == (day, True) for length, found in known)
            share *= 1 - discovered / at_risk
            want[industry, day] = at_risk, discovered, share
    got = {(r.industry_primary, r.day): tuple(r)[2:] for r in undiscovered_share(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], abs_tol=1e-12) for k in want)
