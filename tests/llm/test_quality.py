"""The machine's sums against all pairs of features, and accuracy on held-out documents.  All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from incident_lakehouse.llm import quality
from incident_lakehouse.llm.columns import fold, table


def machine(seed=3):
    rng = np.random.default_rng(seed)
    return quality.Machine(0.3, rng.normal(size=quality.SLOTS), rng.normal(size=(quality.SLOTS, quality.FACTORS)) * 0.1)


def test_score_equals_the_sum_over_all_pairs():
    slots = quality.Slots()
    texts = [b"some plain words, and plain words again.", b"", b"ONE", "Été à la mer! ".encode() * 5]
    documents = [quality.features(t, [len(t), None, float("nan")], slots) for t in texts]
    known = machine()
    for (found, weights), got in zip(documents, known.score(documents)):
        total = known.bias + known.single[found] @ weights
        for i in range(len(found)):
            for j in range(i):
                total += known.vectors[found[i]] @ known.vectors[found[j]] * weights[i] * weights[j]
        assert np.isclose(got, 1 / (1 + np.exp(-total)))


def test_pairs_are_learned_that_single_words_do_not_show():
    """Good texts have both of two words or neither, so that no word alone tells anything."""
    rng, slots = random.Random(5), quality.Slots()
    drawn = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(1500)]
    texts = [" ".join(["alpha" if a else "beta", "gamma" if b else "delta"]).encode() for a, b in drawn]
    labels = np.array([float(a == b) for a, b in drawn])
    documents = [quality.features(t, [], slots) for t in texts]
    fitted = quality.fit(documents[:1000], labels[:1000], np.ones(1000))
    assert ((fitted.score(documents[1000:]) > 0.5) == (labels[1000:] > 0)).mean() > 0.95


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, None), (1, "", 0), (None, "fine words here.", 16), (4, "word " * 200_000, -5), (4, "\n\n \t", 10 ** 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").withColumn("score", F.lit("x"))
    none = spark.createDataFrame([(1, None), (None, 1), (4, 7)], "doc_id long, quality int")
    unlearned = quality.learn(docs, none, ["n_chars"])
    scores = [r[0] for r in docs.select(quality.score(docs, unlearned, ["n_chars"])).collect()]
    assert len(scores) == 5 and all(abs(s - 0.5) < 0.05 for s in scores)
    one_label = quality.learn(docs, none.selectExpr("doc_id", "1 as quality"), ["n_chars"])
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.score(docs, one_label, ["n_chars"])).collect())
    assert docs.limit(0).select(quality.score(docs, one_label, [])).count() == 0


def test_held_out_documents_are_told_apart(spark, mid_root):
    labels = table(spark, mid_root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    scored = quality.quality_query(spark, mid_root)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scored.count() == table(spark, mid_root, "documents").count()
    assert scored.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.3)").count() == 0
    held = scored.join(labels, "doc_id").where(fold(F.col("doc_id"), 5) == 0).select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in held) / len(held) > 0.95
