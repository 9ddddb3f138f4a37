"""Counts and scores against a plain count, odd texts, and accuracy on held-out documents."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from incident_lakehouse.llm import language
from incident_lakehouse.llm.columns import table


def grams(text):
    data = bytes(language.PLAIN[np.frombuffer(b" " + text.encode() + b" ", np.uint8)])
    return [data[i:i + n] for n in language.SIZES for i in range(len(data) - n + 1) if data[i:i + n].strip()]


def test_slots_are_those_of_each_text_alone():
    texts = ["Hello, World!", "", "é", "a", "12 34", "the end"]
    slots, owner = language._slots([t.encode() for t in texts])
    for i, text in enumerate(texts):
        alone, _ = language._slots([text.encode()])
        assert Counter(slots[owner == i].tolist()) == Counter(alone.tolist())
        assert len(alone) == len(grams(text))
        assert len(set(alone.tolist())) == len(set(grams(text)))


def test_scores_are_those_of_naive_bayes(spark):
    rows = [(1, "aba abab", "x"), (2, "abba", "x"), (3, "zyz zzyz", "y"), (4, "unlabelled", None)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    counts = {"x": Counter(grams(rows[0][1]) + grams(rows[1][1])), "y": Counter(grams(rows[2][1]))}
    text, logs = "ab zy", []
    for k, share in (("x", 2 / 3), ("y", 1 / 3)):
        total = sum(counts[k].values()) + language.SMOOTHING * language.SLOTS
        logs.append(np.log(share) + sum(np.log((counts[k][g] + language.SMOOTHING) / total) for g in grams(text)))
    want = np.exp(logs) / np.exp(logs).sum()
    np.testing.assert_allclose(model.posteriors([text.encode()])[0], want, rtol=1e-4)


def test_odd_texts(spark):
    known = spark.createDataFrame([(1, "the and of", "en"), (2, "der und die", "de")], "doc_id long, text string, lang string")
    rows = [(1, None, "en"), (2, "", None), (2, "12 !? \n", "de"), (None, "der die", "en"), (5, "the of " * 400000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.predict(docs, language.learn(known)).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.predict(docs, language.learn(known.limit(0))).collect()} == {"und"}
    assert language.predict(docs.limit(0), language.learn(known)).count() == 0


def test_held_out_documents_get_their_language(spark, mid_root):
    docs = table(spark, mid_root, "documents")
    got = language.language_query(spark, mid_root)
    assert got.count() == docs.count()
    held = got.where("held_out").join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in held) / len(held) > 0.95
