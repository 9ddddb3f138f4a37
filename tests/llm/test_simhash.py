"""Near-duplicate groups against all pairs of fingerprints, and the cases with odd rows."""

import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from incident_lakehouse.llm import simhash
from incident_lakehouse.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def classes(nodes, linked):
    """Smallest member of each node's class, by plain search."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(7, 8), (3, 3), (60, 50), (50, 60)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = classes({x for l in links for x in l}, links)
    assert got == {n: r for n, r in want.items() if n != r}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four\x0bfive é six seven"
    words = ["one", "two", "three", "four", "five", "é six", "seven"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("spread, group_codes", [(3, 1 << 15), (12, 1 << 15), (64, 1 << 15), (12, 25)])
def test_near_links_connect_exactly_the_near_codes(spark, spread, group_codes):
    rng = np.random.default_rng(spread)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64) * np.uint64(2)
    codes = set()
    for c in centres:
        for _ in range(40):
            flips = rng.choice(spread, rng.integers(0, min(spread, 7)), replace=False)
            codes.add(int(c) ^ sum(1 << int(f) for f in flips))
    codes = [int(np.uint64(c).astype(np.int64)) for c in codes]
    arr = np.array(codes)
    near = np.bitwise_count((arr[:, None] ^ arr[None, :]).view(np.uint64)) <= 4
    want = classes(codes, [(codes[i], codes[j]) for i, j in np.argwhere(near) if i < j])
    found = simhash.near_links(spark.createDataFrame([(c,) for c in codes], "bits long"), 4, group_codes)
    roots = {r.node: r.root for r in components(found).collect()}
    assert {c: roots.get(c, c) for c in codes} == want


def test_groups_and_kept_rows_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (4, base.replace("w299", "end")), (9, base.upper()), (9, base.upper()), (None, base), (1, None), (2, ""),
            (3, " \n"), (7, "alone here"), (7, "another text with the same id"), (None, "no id at all")]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in rows], DOCS).withColumn("text_key", F.lit("clash"))
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got} == {(5, 4), (4, 4), (9, 4), (None, 4), (1, 1), (2, 1), (3, 1), (7, 7), (None, None)}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(4, rows[1][1]), (1, None), (7, rows[8][1]), (7, rows[9][1]), (None, "no id at all")], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_a_dense_group_is_searched_in_little_memory():
    """Thousands of near copies make most pairs of nodes worth opening."""
    rng = np.random.default_rng(0)
    flips = np.zeros(5000, np.uint64)
    for _ in range(8):
        flips ^= np.uint64(1) << rng.integers(0, 64, len(flips)).astype(np.uint64)
    codes = np.unique(flips)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    tracemalloc.start()
    try:
        simhash.near_classes(codes, np.array([len(codes)]), 4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100e6
