"""Neighbours against a full comparison."""

import numpy as np
import pytest

from incident_lakehouse.llm import neighbours
from incident_lakehouse.llm.columns import table


def full(rows, queries, count=10):
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    found = set()
    for q, v in queries:
        distance = np.sqrt(((points - np.array(v, np.float32).astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:count]
        found |= {(q, rank, int(ids[i]), round(float(distance[i]), 9)) for rank, i in enumerate(order, 1)}
    return found


def rounded(df):
    return {(r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in df.collect()}


@pytest.mark.parametrize("queries_at_once", [8192, 7])
def test_neighbours_with_ties_and_odd_rows(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", queries_at_once)
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 300)
    rng = np.random.default_rng(10)
    rows = [(i, (rng.normal(size=24) + i % 5).tolist()) for i in range(2000)]
    rows += [(5000 - i, rows[100][1]) for i in range(30)]
    odd = [(6000, None), (6100, [0.0] * 24), (6200, [float("inf")] * 24), (6300, [None] * 24), (None, rows[0][1]), (6400, [1.0] * 3), (6500, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 as rank")
    got = rounded(neighbours.nearest(df, df.where("vec_id % 100 = 0")))
    want = full(rows, [r for r in rows if r[0] % 100 == 0])
    assert len(got & want) / len(want) > 0.99 and len(got) == len(want)
    few = df.where("vec_id in (1, 2, 3, 100)")
    assert rounded(neighbours.nearest(few, few)) == full([rows[i] for i in (1, 2, 3, 100)], [rows[i] for i in (1, 2, 3, 100)])
    assert neighbours.nearest(df.limit(0), df).count() == neighbours.nearest(df, df.limit(0)).count() == 0


def test_recall_over_the_whole_table(spark, mid_root):
    rows = [tuple(r) for r in table(spark, mid_root, "embeddings").where("embedding is not null").select("vec_id", "embedding").collect()]
    want = full(rows, [r for r in rows if r[0] % 100 == 0])
    got = rounded(neighbours.neighbours_query(spark, mid_root))
    assert len(got & want) / len(want) >= 0.99
