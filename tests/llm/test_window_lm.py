"""Scores against plain loops, and natural against shuffled word order in held-back texts."""

from __future__ import annotations

import random

import numpy as np

from encore.llm import window_lm as lm


def fit(spark, docs, **kwargs):
    reader = lm.read_counts(spark, docs)
    return reader, lm.train(spark, lm.encode(spark, docs, reader), **kwargs)


def score(spark, docs, reader, network):
    return lm.score(spark, lm.encode(spark, docs, reader), reader, network)


def sentence(draw: random.Random) -> str:
    return f"the {draw.choice(['cat', 'dog', 'bird'])} sees a {draw.choice(['red', 'big'])} {draw.choice(['house', 'tree'])} and then sleeps ."


def test_word_order_matters(spark):
    draw = random.Random(1)
    texts = [" ".join(sentence(draw) for _ in range(12)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    reader, network = fit(spark, docs)
    held = [" ".join(sentence(draw) for _ in range(5)) for _ in range(20)]
    mixed = [" ".join(draw.sample(t.split(), len(t.split()))) for t in held]
    rows = list(enumerate(held + mixed)) + [(90, None), (91, " "), (92, "unseen"), (93, "the " * 30_000)]
    scored = score(spark, spark.createDataFrame(rows, "doc_id long, text string"), reader, network)
    found = {r.doc_id: r for r in scored.collect()}
    assert all(found[i].log_likelihood > found[i + 20].log_likelihood + 20 for i in range(20))
    assert found[90].n_tokens == found[91].n_tokens == 0 and found[90].log_likelihood == 0
    assert found[92].log_likelihood < -10 and found[93].n_tokens == 30_000
    # The same by plain loops over one text.
    words, total = held[0].split(), 0.0
    classes = [0] * lm.REACH + [int(reader.classes[reader.places[w]]) for w in words] + [0] * lm.REACH
    for i, word in enumerate(words, lm.REACH):
        near = [classes[i + d] for d in range(-lm.REACH, lm.REACH + 1) if d]
        units = np.tanh(sum(network.inside[p][c] for p, c in enumerate(near)))
        scores = np.append(units, 1) @ network.outside
        total += scores[classes[i]] - np.log(np.exp(scores).sum()) + reader.shares[reader.places[word]]
    assert abs(total - found[0].log_likelihood) < 0.01
    assert score(spark, docs.limit(0), *fit(spark, docs.limit(0))).count() == 0


def test_rare_words_keep_their_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "RARE", 1e-5)  # so that words seen twice are looked up
    texts = ["the " * 30_000] * 10 + ["rarely", "so rarely"]
    reader, network = fit(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = [(0, "rarely"), (1, "barely"), (2, "rarely rarely barely"), (2, "rarely rarely barely"), (3, "barely barely barely")]
    scored = score(spark, spark.createDataFrame(rows, "doc_id long, text string"), reader, network).collect()
    found = {r.doc_id: r.log_likelihood for r in scored}
    known = np.log(2) - 6 * lm.LETTER  # seen twice, against six letters
    assert len(scored) == 5 and abs(found[0] - found[1] - known) < 1e-3 and abs(found[2] - found[3] - 2 * known) < 1e-3


def test_other_columns_come_through(spark):
    docs = spark.createDataFrame([(1, "a b", 7, 8, 9), (None, None, None, None, None)], "doc_id long, text string, key long, row long, n_tokens long")
    found = score(spark, docs, *fit(spark, docs))
    assert found.columns == ["doc_id", "text", "key", "row", "n_tokens", "log_likelihood"]
    assert {tuple(r)[:5] for r in found.collect()} == {(1, "a b", 7, 8, 2), (None, None, None, None, 0)}


def test_network_learns_from_every_document(spark):
    for i in range(3):
        _, network = fit(spark, spark.createDataFrame([(i, "the cat sees the dog")], "doc_id long, text string"))
        assert network.outside.any()
