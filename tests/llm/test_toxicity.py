"""The clause grammar by example, learned insults, and accuracy on held-out documents.  All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from incident_lakehouse.llm import toxicity
from incident_lakehouse.llm.columns import fold, table


@pytest.mark.parametrize("text, pattern", [
    ("You are an idiot.", "insult at someone"), ("What a moron", "insult"), ("I will kill you!", "threat at someone"),
    ("This is not stupid", "denied"), ("He said idiot", "quoted"), ("not one of these words, idiot", "insult"),
    ("Du bist ein trottel; gut", "insult at someone"), ("They said it. Idiot", "insult"),
    ("We kill time here", None), ("You kill time", None), ("They will kill everyone", "threat"), ("Ich werde dich töten", "threat at someone"),
    ("I will never hurt you", "denied"), ("He wrote: I kill you", "threat at someone"), ("He wrote I kill you", "quoted"),
    ("He is a piece of garbage", "insult at someone"), ("Take the garbage out", None), ("What a stupid film, he thinks", "insult")])
def test_a_clause_has_one_pattern(text, pattern):
    counts = toxicity.patterns(text.encode(), toxicity.Symbols(frozenset()))
    assert counts == [int(p == pattern) for p in toxicity.PATTERNS]


@pytest.mark.parametrize("machine, given, expected", [
    (toxicity.insult(), "AOFFOI.F", "OOIOOI.O"), (toxicity.insult(), "AOOOF", "OOOOO"),
    (toxicity.threat(), "KYOKOYKGBKG", "OJOOOYOHBJO"), (toxicity.target(), "YPCPOOCP.C", "TOTOOOOO.O"),
    (toxicity.negation(), "NOOIINJ.H", "NOODIND.H"), (toxicity.reported_speech(), "ISIJ.H", "ISQQ.H"),
    (toxicity.clause(), "TI.DQ.HJ.H.", [None, None, "insult at someone", None, None, "quoted", None, None, "threat at someone", None, "threat"])])
def test_each_machine_alone(machine, given, expected):
    assert machine.run(given) == list(expected)


def test_composed_machine_gives_what_the_parts_give():
    rng = random.Random(6)
    parts = [toxicity.insult(), toxicity.threat(), toxicity.target(), toxicity.negation(), toxicity.reported_speech(), toxicity.clause()]
    for _ in range(2000):
        line = "".join(rng.choice("ONSYBPGCKAFI.") for _ in range(rng.randrange(1, 30)))
        passed = line
        for part in parts:
            passed = part.run(passed)
        assert toxicity.GRAMMAR.run(line) == passed


def made_up_corpus(spark, count=600):
    """Random words; every tenth text holds an insult nobody knows, in changing forms."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(count):
        words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
        toxic = i % 10 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(40), "zorgl" + rng.choice(["en", "ix", "ung", "o"]))
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    copied = " ".join("".join(rng.choice("klmnop") for _ in range(6)) for _ in range(30)) + " idiot you moron"
    rows += [(count + i, copied, "x") for i in range(30)]
    labels += [(count + i, 1) for i in range(30)] + [(3, None), (None, 1), (10 ** 9, 1), (0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_unknown_insults_are_learned_and_copied_words_are_not(spark):
    docs, labels = made_up_corpus(spark)
    model = toxicity.learn(docs, labels)
    assert b"zorgl*" in model.insults
    assert all(t.startswith(b"zorg") for t in model.insults)
    kept = toxicity.reject_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(600) if i % 10}


def test_odd_rows_and_missing_labels(spark):
    docs, labels = made_up_corpus(spark, 5)
    rows = [(1, None), (1, None), (2, ""), (None, "You idiot"), (4, "fine " * 200000)]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn(docs, labels.limit(0))
    scores = [r[0] for r in odd.select(toxicity.score(odd, model)).collect()]
    assert scores[0] == scores[1] == scores[2] == scores[4] < 0.5 < scores[3]
    loud = spark.createDataFrame([("DU BLÖDMANN",), ("du blödmann",)], "text string")
    assert [r[0] for r in loud.select(toxicity.score(loud, model)).collect()] == [scores[3]] * 2
    assert toxicity.reject_toxic(docs.limit(0), labels.limit(0)).count() == 0


def test_held_out_documents_are_told_apart(spark, mid_root):
    labels = table(spark, mid_root, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored = toxicity.toxicity_query(spark, mid_root)
    assert scored.count() == table(spark, mid_root, "documents").count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    held = scored.join(labels, "doc_id").where(fold(F.col("doc_id"), 5) == 0).select("toxic", "predicted").collect()
    assert sum(r.toxic == r.predicted for r in held) / len(held) > 0.9
