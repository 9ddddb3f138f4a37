"""Near words against a comparison of all pairs, forms and roots by example.  All words are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from incident_lakehouse.llm import spelling


def one_edit(a, b):
    """Whether two words are one insertion, deletion or replacement apart, by trying the first difference."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(counts, times=10):
    """Form, root, count, near words and form's count of each word, by comparing all pairs."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


def made_up_words(seed, count):
    rng = random.Random(seed)
    words = set()
    while len(words) < count:
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(4, 10)))
        words.add(word)
        if rng.random() < 0.2:
            words.add(word[1:] + word[0])
    return sorted(words)


@pytest.mark.parametrize("block, pairs", [(1 << 15, 1 << 18), (7, 50), (40, 3)])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, block, pairs):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng, words = random.Random(1), made_up_words(2, 400)
    texts = [(i, " ".join(w.title() if rng.random() < 0.2 else w for w in rng.choices(words, [1 / (k + 1) ** 1.5 for k in range(len(words))], k=200)))
             for i in range(60)]
    texts = [(i, t.replace("É", "é")) for i, t in texts] + [(60, None), (61, ""), (61, "1;2"), (62, "baab" * 3000 + " " + "baab" * 3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as word", "2 as n")
    counts = Counter(w for _, t in texts for w in (t or "").lower().replace(";", " ").split() if len(w) >= 5 and w.isalpha())
    got = {tuple(r) for r in spelling.variants(docs, least=5).collect()}
    assert got == expected({w: n for w, n in counts.items() if n >= 2})


def test_pairs_of_large_leaves_are_cut(monkeypatch):
    """Words of the same letters end in one leaf; every pair is still compared once."""
    words = sorted({"".join(random.Random(s).sample("aabbccdd", 8)) for s in range(300)} | {"aabbccd", "aabbccddd"[:8]})
    words = [w for w in words if len(w) == 8]
    group, side, role = np.zeros(len(words), int), np.zeros(len(words), int), np.full(len(words), 3)
    for most in (1 << 18, 100, 7):
        monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", most)
        found = [(words[i], words[j]) for x, y in spelling.near_pairs(8, group, side, role, words) for i, j in zip(x, y)]
        assert sorted(found) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_forms_lead_to_the_last_one(spark):
    text = "separatly " * 2 + "separately " * 30 + "seperately " * 3 + "separatelyy " * 400
    got = {r.word: r for r in spelling.variants(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()}
    assert {w: (r.form, r.root) for w, r in got.items()} == {
        "separatly": ("separately", "separatelyy"), "seperately": ("separately", "separatelyy"),
        "separately": ("separatelyy", "separatelyy"), "separatelyy": (None, "separatelyy")}
    assert spelling.variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
