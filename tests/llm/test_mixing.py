"""Targets against step-by-step sharing, and the words taken against the targets."""

import random
from collections import Counter, defaultdict

import pytest

from incident_lakehouse.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def shared(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share words by weight; cut what is above its limit and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in rest))
        over = [s for s in rest if level * weight[s] >= most * sizes[s]]
        if not over:
            return {s: fixed.get(s, level * weight[s]) for s in names}
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 10, "c": 5000, None: 40}, {"one": 70}, {"z": 0, "é": 10, "Z": 10, "a": 10}, {f"s{i}": i * i for i in range(30)}])
def test_targets_are_shared_by_weight_up_to_a_limit(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in mixing.targets(rows).collect()}
    assert got == pytest.approx(shared(sizes))


def corpus(spark, count):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(120)), None, rng.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(count)]
    rows += [(None, "no id", None, "b", 0), (1, None, None, "a", 0), (2, "", None, "a", 0), (3, "twice the same row", None, "c", 0), (3, "twice the same row", None, "c", 0)]
    return rows, spark.createDataFrame(rows, DOCS)


def test_words_taken_meet_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 50)
    monkeypatch.setattr(mixing, "BRANCHES", 4)
    rows, docs = corpus(spark, 2000)
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").split())
    got, taken = mixing.mix(docs).collect(), Counter()
    for r in got:
        taken[r.source] += len(r.text.split())
    for source, target in shared(sizes).items():
        assert abs(taken[source] - target) <= 60, source
    times = Counter((r.doc_id, r.text, r.source) for r in got)
    assert max(times[k] for k in times if k[0] != 3) <= 2
    assert Counter((r.doc_id, r.text) for r in mixing.mix(docs.repartition(7)).collect()) == Counter((r.doc_id, r.text) for r in got)
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_every_document_has_its_chance():
    """Over many chances a document is taken as often as its fraction says."""
    taken, rng = defaultdict(int), random.Random(5)
    for _ in range(20000):
        a, b = ["s", 0, 1, 0, 10.0, 0.5, 0.0], ["s", 0, 2, 0, 30.0, 0.2, rng.random()]
        mixing._trade(a, b)
        assert a[mixing.PART] in (0, 1) or b[mixing.PART] in (0, 1)
        assert a[mixing.PART] * 10 + b[mixing.PART] * 30 == pytest.approx(11)
        taken["a"] += a[mixing.PART]
    assert taken["a"] / 20000 == pytest.approx(0.5, abs=0.02)
