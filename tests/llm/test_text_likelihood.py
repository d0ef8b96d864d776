"""The language model on small texts made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from starmart.llm import text_likelihood as lm

SCHEMA = "doc_id long, text string, held_out string, block int, word string"


def small_model(texts):
    data = [lm.normalised(t) for t in texts]
    joined = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
    spelling = lm.Spelling(np.bincount(joined[:-1] << 8 | joined[1:], minlength=1 << 16).reshape(256, 256))
    counts = lm.count_steps([data], spelling)
    weights = np.full((len(lm.TABLE_BITS) + 1, lm.GATES), 0.3 / lm.STEP, np.float32)
    model = lm.Model(spelling, lm.odds(counts[:, 0], counts[:, 1]), weights, np.zeros(lm.GATES * lm.BINS, np.float32))
    model.tune(data, counts)
    return model


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    return small_model([" ".join(rng.choice(["stone", "river", "light", "of", "the"]) for _ in range(60)) for _ in range(50)])


@pytest.mark.parametrize("before", [b"", b"the riv", b"the ", "the é".encode(), b"the stone of "])
def test_next_bytes_have_probabilities_that_add_up_to_one(model, before):
    data = [np.frombuffer(lm.LEAD + before + bytes([v]), np.uint8) for v in range(256)]
    bits = [float(model.bits(d, np.array([len(d) - 1]))[0]) for d in data]
    assert math.isclose(sum(2**-b for b in bits), 1, abs_tol=1e-4)


def test_cutting_a_text_changes_little(model, monkeypatch):
    text = lm.normalised("the river of light " * 300)
    whole = np.concatenate([model.bits(*p) for p in lm.pieces([text, b"\n"])])
    monkeypatch.setattr(lm, "PIECE", 1000)
    cut = np.concatenate([model.bits(*p) for p in lm.pieces([text, b"\n"])])
    assert len(whole) == len(cut) == len(text) + 1 and np.allclose(whole, cut, atol=0.01)


def test_scores_of_documents(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeiost") for _ in range(rng.randint(2, 9))) for _ in range(300)]

    def sentence(n):
        out = [rng.choice(vocabulary)]
        while len(out) < n:  # half of the words follow from the word before
            out.append(vocabulary[vocabulary.index(out[-1]) * 7 % 300] if rng.random() < 0.5 else rng.choice(vocabulary))
        return " ".join(out)

    texts = [sentence(60) for _ in range(500)] + [None, "", " \t\n", "A a b É", "x" * 9000, "same text", "same text", "zq%7 " * 200]
    rows = [(i, t, "x", None, "y") for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    got = {r["doc_id"]: r for r in lm.score_texts(spark.createDataFrame(rows, SCHEMA), block_bytes=40_000).collect()}
    assert len(got) == len(rows)

    def tokens(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall("[^\x20\x09-\x0d]+", low), None]

    out = {r[0]: r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 1 for r in rows}
    seen = Counter(w for r in rows if not out[r[0]] for w in tokens(r[1]))
    total = sum(seen.values())
    for doc, text, *_ in rows:
        own, row = tokens(text), got[doc]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (out[doc], len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
    held = [got[i] for i in range(500) if out[i]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert got[504]["score"] < -1000


def test_empty_and_untrained_tables(spark):
    assert lm.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    only = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 1)
    row = lm.score_texts(spark.createDataFrame([(only, "held out", None, None, None)], SCHEMA)).collect()[0]
    assert row["n_known"] == row["train_tokens"] == 0 and row["score"] < 0


def test_every_training_text_teaches_the_weights_however_long(spark):
    rng = random.Random(4)
    text = " ".join(rng.choice(["stone", "river", "light", "of", "the"]) for _ in range(15_000))  # made up for the test
    docs = spark.createDataFrame([(1, text, False), (2, "of the river", True)], "doc_id long, text string, held_out boolean")
    model = lm.train(docs, np.ones((256, 256)), len(text))
    assert not np.allclose(model.weights[:-1], 0.3 / lm.STEP)


def test_what_parts_of_a_collection_teach_adds_up(model):
    texts = [lm.normalised(t) for t in ("the river of light", "stone " * 40, "")]
    steps = sum(len(lm.read_steps(*p, model.spelling).went) for p in lm.pieces(texts))
    learner = replace(model, tables=lm.left_out(lm.count_steps([texts], model.spelling)))
    sums = sum(learner.learn([[t]]) for t in texts)
    numbers, outcomes = np.split(sums[model.weights.size :], [lm.GATES])
    assert numbers.sum() == outcomes.sum() == steps


def test_common_bytes_take_fewer_steps_after_the_pair_before(spark):
    words = [("queen ", 50_000), ("quiet ", 1_000), ("been ", 50_000), ("bat ", 50_000), ("\n", 9_000)]  # made up for the test
    counts = spark.createDataFrame([(w.encode(), n) for w, n in words], "word binary, c long")
    spelling = lm.learn_spelling(counts)
    frequency = np.zeros((256, 256))
    for word, n in words:
        for a, b in zip(" " + word, word, strict=False):
            frequency[ord(a), ord(b)] += n
    frequency[lm.END] = frequency[32]
    data = [lm.normalised("queen been bat")]
    short, plain = ([len(lm.read_steps(*p, s).went) for p in lm.pieces(data)] for s in (spelling, lm.Spelling(frequency)))
    assert sum(short) < sum(plain)
