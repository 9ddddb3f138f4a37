"""Verdicts against a plain look at every rule, and cascades against sets."""

import random

import numpy as np
import pytest

from incident_lakehouse.llm import urls
from incident_lakehouse.llm.columns import table


def plain(url, rules):
    rest = (url or "").split("://", 1)
    if len(rest) < 2:
        return "", "", None, "allow"
    end = min(rest[1].find(c) % (len(rest[1]) + 1) for c in "/?#")
    host = "".join(c.lower() if c.isascii() else c for c in rest[1][:end])
    path = rest[1][end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


ODD = [None, "", "no scheme.com/en/", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "http://example.com", "http://notexample.com/en/", "http://a.b.example.com/en/1",
       "http://x.net?/es/", "https://É.net/es/ü", "a://b://c.net/fr/", "http://..com//", "http://x.net/es/" + "long" * 20000, "http://net/fr/\nline"]


def judged(spark, addresses, rules, **options):
    pages = spark.createDataFrame([(i % 50, u, "h") for i, u in enumerate(addresses)], "page_id long, url string, host string")
    got = urls.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), **options)
    return [(r.host, r.path, r.rule, r.verdict) for r in got.collect()]


def test_standing_rules_on_odd_addresses(spark):
    assert judged(spark, ODD, urls.RULES) == [plain(u, urls.RULES) for u in ODD]
    assert judged(spark, [], urls.RULES) == []


@pytest.mark.parametrize("most_bytes", [urls.MOST_BYTES, 150])
def test_many_rules(spark, most_bytes):
    rng = random.Random(11)
    hosts = [".".join(rng.choice("abcd") for _ in range(rng.randrange(1, 5))) for _ in range(300)]
    rules = [(h, rng.choice(["/", "/a", "/a/b/", "/cc/"]), rng.choice(["allow", "block"])) for h in hosts]
    rules = list({(h, p): (h, p, v) for h, p, v in rules}.values())
    addresses = [f"http://{rng.choice('abcdefgh')}.{rng.choice(hosts)}/{rng.choice(['', 'a', 'a/b/c', 'cc/', 'zz'])}" for _ in range(2000)]
    got = judged(spark, addresses, rules, most_bytes=most_bytes)
    assert sorted(got, key=str) == sorted((plain(u, rules) for u in addresses), key=str)


@pytest.mark.parametrize("listed", [0, 1, 40, 3000])
def test_cascade_is_exact_over_its_keys(spark, listed):
    rng = np.random.default_rng(12)
    rows = rng.integers(-(1 << 63), 1 << 63, (3000, 2))
    keys = spark.createDataFrame([(int(a), int(b), i < listed) for i, (a, b) in enumerate(rows)], "one long, two long, listed boolean")
    assert urls.cascade(keys).has(rows[:, 0], rows[:, 1]).tolist() == [i < listed for i in range(3000)]


def test_whole_table(spark, mid_root):
    pages = table(spark, mid_root, "pages").select("page_id", "url").collect()
    got = urls.urls_query(spark, mid_root).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((p.page_id, *plain(p.url, urls.RULES)) for p in pages), key=str)
