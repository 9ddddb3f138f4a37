"""Base scores against plain counts; the model's probabilities add up and beat the base on held-out texts."""

from collections import Counter
from math import isclose, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from incident_lakehouse.llm import likelihood
from incident_lakehouse.llm.columns import fold, table, words


@pytest.mark.parametrize("known_share", [1e-6, 0.02])
def test_counts_and_base_scores(spark, monkeypatch, known_share):
    monkeypatch.setattr(likelihood, "KNOWN_SHARE", known_share)
    monkeypatch.setattr(likelihood, "HEAD_WORDS", 6)
    rows = [(1, "The cat the dog"), (2, "a cat\tand a bird"), (2, "a cat\tand a bird"), (3, None), (4, ""), (None, "the unseen É word"), (5, "long text " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash"))
    got = likelihood.likelihood(docs, F.col("doc_id") <= 4).collect()
    counts = Counter(w for i, t in rows if i and i <= 4 for w in [*words((t or "").encode()), b"end"])
    total = sum(counts.values())
    want = []
    for i, text in rows:
        tokens = [*words((text or "").encode()), b"end"]
        want.append((i, len(tokens), sum(w in counts for w in tokens), total, sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)))
    got.sort(key=lambda r: (str(r.doc_id), r.n_tokens))
    want.sort(key=lambda r: (str(r[0]), r[1]))
    for r, w in zip(got, want, strict=True):
        assert tuple(r)[:4] == w[:4] and isclose(r.base_score, w[4], rel_tol=1e-9) and r.score < 0
    assert likelihood.likelihood(docs.limit(0), F.lit(True)).count() == 0
    assert likelihood.likelihood(docs, F.lit(False)).where("train_tokens = 0 and score <= 0").count() == len(rows)


def test_probabilities_of_all_next_words_add_up(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "HEAD_WORDS", 3)
    docs = spark.createDataFrame([(1, "a b c a b x yy zz a a"), (2, "b b c q")], "doc_id long, text string")
    counts = likelihood.count_words(docs)
    vocab = likelihood.vocabulary(counts)
    network = likelihood.train(docs, vocab)
    first = np.exp(network.score([np.array([n]) for n in range(3 + likelihood.SPELLINGS)]))
    share = Counter()
    for place, word in enumerate(vocab.known):
        if place >= 3:
            share[likelihood.spelling(word)] += 10 ** vocab.within[place]
    unseen = likelihood.SMOOTHING / vocab.rest_totals
    assert isclose(first[:3].sum() + sum(first[3 + k] * (share[k] + unseen[k]) for k in range(likelihood.SPELLINGS)), 1, rel_tol=1e-5)


def test_two_thousand_words_have_an_output_of_their_own():
    counts = np.arange(3000, 0, -1.0)
    vocab = likelihood.Vocabulary([b"w%d" % i for i in range(3000)], counts, int(counts.sum()), 3000, np.ones((likelihood.SPELLINGS, 2)))
    assert vocab.numbers[:2048].tolist() == list(range(2048)) and vocab.numbers[2048:].min() >= 2048


def test_all_texts_are_learned_from(spark):
    docs = spark.createDataFrame([(i, "red green blue grey " * 100) for i in range(400)], "doc_id long, text string")
    vocab = likelihood.vocabulary(likelihood.count_words(docs))
    text = [vocab.numbered(*vocab.read(b"red green blue grey " * 100))]
    untrained = likelihood.train(docs.limit(0), vocab).score(text)[0]
    assert likelihood.train(docs, vocab, most=1).score(text)[0] > untrained / 4


def test_texts_are_taken_apart_once(spark, monkeypatch):
    """Learning and scoring share the numbers of the words, also where a batch is cut."""
    monkeypatch.setattr(likelihood, "TOKENS_AT_ONCE", 7)
    docs = spark.createDataFrame([(i, "red green " * (i % 5)) for i in range(40)], "doc_id long, text string").coalesce(1)
    taken, read = [], likelihood.read
    monkeypatch.setattr(likelihood, "read", lambda *given: taken.append(given) or read(*given))
    got = likelihood.likelihood(docs, F.col("doc_id") > 9).collect()
    assert len(taken) == 1
    assert sorted((r.doc_id, r.n_tokens) for r in got) == [(i, 2 * (i % 5) + 1) for i in range(40)]
    assert len({(r.n_tokens, round(r.score, 4)) for r in got}) == 5


@pytest.mark.parametrize("at_once", [1, 7, 1 << 21])
def test_texts_are_taken_apart_by_columns(monkeypatch, at_once):
    """The words are those of one text at a time, whatever the bytes and however many texts are taken together."""
    monkeypatch.setattr(likelihood, "TOKENS_AT_ONCE", at_once)
    # Made up for the test, with bytes that are not UTF-8.
    texts = [b" a\x0bB\x1cc\xc2\xa0d  e\x00f\x85 \n", b"", None, b"\xc3\x89A \xff\xfe\xe2\x80\x83x\x1f y", b"  ", b"a a a"]
    got = []
    for sizes, places, distinct in likelihood.taken_apart(pa.array(texts, pa.binary())):
        found = np.array(distinct.to_pylist(), object)[places]
        got += [part.tolist() for part in np.split(found, np.cumsum(sizes)[:-1])]
    assert got == [[*words(text), likelihood.END] for text in texts]


def test_held_out_texts_are_likelier_than_by_counts(spark, mid_root):
    got = likelihood.likelihood_query(spark, mid_root)
    held = got.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert got.count() == table(spark, mid_root, "documents").count()
    assert held[2] == table(spark, mid_root, "documents").where(fold(F.col("doc_id"), 10) == 0).count()
    assert held[0] > held[1] * 0.97
