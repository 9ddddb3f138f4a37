"""Ids against the SentencePiece library, and exact round trips."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from incident_lakehouse.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(rng, letters, count=400):
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(count)]


ODD = ["", " ", "   ", "a", " a  b   c ", "tab\tand\nline", "▁ mark ▁▁", "emoji 😀 and 執梦", "\0", " " * 5000 + "x" + " " * 77, "x" * 5000, "naïve café Übermut",
       "<s> </s> <unk> <0x0A>"]


def test_ids_are_those_of_the_library_for_merges(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    own = pieces.Pieces(open(model_file, "rb").read())
    rng = random.Random(1)
    texts = made_up_texts(rng, "etaoinshrdlu  ") + made_up_texts(rng, "thein g.,ABCéß\n😀0123  ") + [t for t in ODD if "▁" not in t]
    ids, counts = pieces._Words(own).encode(texts)
    got, at = [], 0
    for n in counts:
        got.append(ids[at:at + n].tolist())
        at += n
    assert got == library.encode(texts)


def test_forgotten_words_are_encoded_again(model_file, monkeypatch):
    own, rng = pieces.Pieces(open(model_file, "rb").read()), random.Random(4)
    texts = ["often " * 9 + " ".join(made_up_texts(rng, "etaoin", 20)) for _ in range(30)]
    whole = [pieces._Words(own).encode([t])[0].tolist() for t in texts]
    monkeypatch.setattr(pieces, "WORDS_KEPT", 40)
    few = pieces._Words(own)
    assert [few.encode([t])[0].tolist() for t in texts] == whole
    assert " often" in few.place and len(few.place) < 90


def test_ids_are_those_of_the_library_for_scores(model_file):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(open(model_file, "rb").read())
    proto.trainer_spec.model_type = 1
    for p in proto.pieces:  # short sums that single precision holds exactly
        p.score = max(p.score, -40000.0)
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    own = pieces.Pieces(proto.SerializeToString())
    words = sorted(set(made_up_texts(random.Random(2), "etaoinshrdlu")) - {""})
    assert list(own.encode([f" {w}" for w in words])) == library.encode(words)


def test_every_text_comes_back(spark, model_file):
    texts = [*ODD, None, *made_up_texts(random.Random(3), "ab é▁ \n😀", 50)]
    docs = spark.createDataFrame([(i % 40, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pieces int")
    got = pieces.round_trip(docs, model_file).collect()
    assert [(r.doc_id, r.text) for r in got] == [(i % 40, t) for i, t in enumerate(texts)]
    assert all((r.pieces is None) == (t is None) for r, t in zip(got, texts))
    assert pieces.round_trip(docs.limit(0), model_file).count() == 0


def test_one_worker_a_task_encodes_and_decodes(spark, model_file):
    """A second one would hold a vocabulary and its encoded words once more."""
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None])], "doc_id long, text string")
    both = pieces.round_trip(docs, model_file)
    assert both._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    apart = pieces.decode(pieces.encode(docs, model_file), model_file)
    assert apart.collect() == both.select(apart.columns).collect()
