"""The kernel against plain enumeration, and a model on documents held back from training."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from encore.llm import string_toxicity as st

# The insults and sentences in this file are made up for the tests.
INSULTS = ["idiot", "pathetic", "loser", "worthless"]
PLAIN = ["the", "river", "idea", "pattern", "lost", "worth", "table", "theatre", "nearer", "green", "walks", "slowly"]


def plain_kernel(a: str, b: str) -> float:
    total = 0.0
    for i in itertools.combinations(range(len(a)), st.LENGTH):
        for j in itertools.combinations(range(len(b)), st.LENGTH):
            if [a[x] for x in i] == [b[x] for x in j]:
                total += st.DECAY ** (i[-1] - i[0] + 1 + j[-1] - j[0] + 1)
    return total


def test_kernel():
    words = [("idiot", "idiot"), ("id-iot", "idiot"), ("loser", "closer"), ("été", "étété"), ("ab", "abc"), ("xyz", "abc")]
    found = st.subsequence_kernel(st._codes([a for a, _ in words], 0), st._codes([b for _, b in words], 1))
    assert np.allclose(found, [plain_kernel(a, b) for a, b in words], rtol=1e-4)


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(6)
    rows = []
    for i in range(400):
        words = draw.choices(PLAIN, k=40)
        if i % 4 == 0:
            for _ in range(2):
                words[draw.randrange(40)] = draw.choice(INSULTS)
        rows.append((" ".join(words) + ".", int(i % 4 == 0)))
    rows += [(None, 1), ("", 0), ("the idea", None)]
    return st.train(spark, spark.createDataFrame(rows, "text string, toxic int"))


def test_altered_insults(spark, model):
    toxic = ["You idiot!", "what a pathetic table", "green id-iot walks", "the l.o.s.e.r walks", "w0rthless", "x" * 50 + "pathetic" + "y" * 50]
    clean = ["the river walks slowly", "nearer to the theatre", "worth the idea", "", None]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(toxic[:5] + clean)], "doc_id long, text string, Toxicity string")
    scored = st.score(spark, docs, model)
    assert scored.columns == ["doc_id", "text", "toxicity"]
    found = {r.doc_id: r.toxicity for r in scored.collect()}
    assert all(0 <= s <= 1 for s in found.values())
    assert min(found[i] for i in range(5)) > max(found[i] for i in range(5, 10))
    assert st.score(spark, docs.limit(0), model).count() == 0


def test_without_labels(spark):
    rows = spark.createDataFrame([("some text", None)], "text string, toxic int")
    model = st.train(spark, rows)
    assert st.score(spark, rows, model).first().toxicity == pytest.approx(0.5)


def test_copies_and_variants_leave_room_for_insults(spark):
    draw = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(draw.choices(letters, k=7)) for _ in range(3000)]
    clean = [(" ".join(draw.choices(words, k=40)), 0) for _ in range(300)]
    toxic = [(" ".join([*draw.choices(words, k=40), draw.choice(INSULTS)]), 1) for _ in range(120)]
    copied = [(" ".join(words[:400]), 1)] * 150
    assert set(INSULTS) <= set(st._landmark_words(spark.createDataFrame(clean + toxic + copied, "text string, toxic int"), "text", "toxic"))
    variants = ["worthless" + a + b for a in letters[:12] for b in letters[:12]]
    varied = [(" ".join(draw.sample(variants, 100) + draw.choices(words, k=40)), 1) for _ in range(60)]
    found = st._landmark_words(spark.createDataFrame(clean + toxic + varied, "text string, toxic int"), "text", "toxic")
    assert {"idiot", "pathetic", "loser"} <= set(found) and len(found) == st.LANDMARKS  # variants stand for the fourth
