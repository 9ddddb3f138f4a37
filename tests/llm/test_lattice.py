"""Lattice points by their definition, and links against all pairs."""

import numpy as np
import pytest

from incident_lakehouse.llm import lattice
from incident_lakehouse.llm.columns import table


def all_pairs(rows, least=0.98):
    """Links and smallest reachable id of each row, by comparing every pair."""
    def fit(v, l):
        return v is not None and l is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    links, low = [set() for _ in rows], [r[0] for r in rows]
    for i, (_, v, l) in enumerate(rows):
        for j, (_, w, m) in enumerate(rows):
            if i != j and fit(v, l) and fit(w, m) and l == m and len(v) == len(w):
                a, b = np.array(v, np.float32).astype(float), np.array(w, np.float32).astype(float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                    links[i].add(j)
    changed = True
    while changed:
        changed = False
        for i, near in enumerate(links):
            for j in near:
                if low[i] is not None and (low[j] is None or low[i] < low[j]):
                    low[j], changed = low[i], True
    return sorted(((r[0], len(n), c, r[0] == c) for r, n, c in zip(rows, links, low)), key=str)


def test_nearest_points_are_in_the_lattice_and_nearest():
    rng = np.random.default_rng(8)
    x = rng.normal(scale=3, size=(500, 8))
    points = lattice.nearest_points(x)
    doubled = 2 * points
    assert (doubled == np.rint(doubled)).all() and (np.ptp(doubled % 2, axis=1) == 0).all() and (points.sum(1) % 2 == 0).all()
    off = ((x - points) ** 2).sum(1)
    assert (((x[:, None] - points[:, None] - lattice.STEPS) ** 2).sum(2) >= off[:, None] - 1e-9).all()


def test_vectors_that_meet_only_in_a_neighbouring_cell_of_both_are_linked():
    x, mine, other = np.ones((1, 8)) / np.sqrt(8), np.arange(12)[None], np.arange(100, 112)[None]
    mine[0, 1] = other[0, 2] = 77
    assert [len(i) for i in lattice._linked(77, (x, mine), (x, other), 0.98)] == [1, 1]


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", block_rows)
    rng, rows = np.random.default_rng(9), []
    for group in range(12):
        centre = rng.normal(size=32)
        for _ in range(60 if group == 0 else 8):
            rows.append((len(rows), (centre + rng.normal(scale=0.1, size=32)).tolist(), group % 3))
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)] + [(900, rows[0][1], 1), (901, rows[0][1], None), (902, None, 1), (903, [0.0] * 32, 1), (None, rows[70][1], rows[70][2]),
             (904, [float("nan")] + [1.0] * 31, 1), (905, [None] + [1.0] * 31, 1), (906, [1.0] * 8, 1), (907, [1.0] * 8, 1), (907, [1.0] * 8, 1), (908, [], 1), (909, [2.0] * 3, 1)]
    got = lattice.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == all_pairs(rows)
    assert lattice.near_vectors(got.limit(0).selectExpr("vec_id", "array(0f) embedding", "1 label")).count() == 0


def test_whole_table(spark, mid_root):
    rows = [tuple(r) for r in table(spark, mid_root, "embeddings").select("vec_id", "embedding", "label").collect()]
    got = sorted((tuple(r) for r in lattice.lattice_query(spark, mid_root).collect()), key=str)
    assert got == all_pairs(rows)
