"""Ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from encore.llm import piece_bpe

ODD = ["", " ", "  a", "a ", "a" * 5000, "\n\n", "</s><0x41>", "▁ ▁", "\u0000é é", "中文🙂퟿", "x" + " " * 37 + "y", "　 ﬁ"]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(model):
    library, own = SentencePieceProcessor(model_file=model), piece_bpe.Codec(piece_bpe.read_pieces(model))
    draw = random.Random(3)
    parts = ["a", "the", "ing", "str", "Thing", "qz", " ", "  ", "\n", "é", "ß", "中", "½", "42", ".", "!!", "🙂", "ing", "er"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(3000)]
    ids = [np.frombuffer(x, "<i4").tolist() for x in own.encode(texts)]
    assert ids == library.encode(texts, add_eos=True)
    assert [own.decode(x) for x in ids] == [library.decode(x) for x in ids]


def test_search_steps_back():
    """Made-up pieces whose longest match at the start leads nowhere."""
    scores = {"a": -9.0, "b": -9.0, "c": -9.0, "ab": -2.0, "bc": -1.0}
    own = object.__new__(piece_bpe.Codec)
    own.scores, own.apart = scores, defaultdict(dict)
    own.longest = piece_bpe.ahocorasick.Automaton()
    for piece in scores:
        own.longest.add_word(piece, (len(piece) - 1, piece))
    own.longest.make_automaton()
    own.shorter = {"ab": "a", "bc": "b"}
    assert own.split("abc") == own.merge("abc") == ["a", "bc"]
    assert own.split("ababc") == own.merge("ababc") == ["ab", "a", "bc"]


def test_frames(spark, model):
    rows = [(i, t, "kept") for i, t in enumerate(ODD)] + [(98, None, None), (99, "a ", "kept"), (99, "a ", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Piece_IDs string")
    coded = piece_bpe.encode(spark, docs, model)
    assert coded.columns == ["doc_id", "text", "piece_ids"]
    back = piece_bpe.decode(spark, coded, model).collect()
    assert len(back) == len(rows)
    assert all(r.decoded == (r.text or "").replace("▁", " ") for r in back)
    assert all(r.piece_ids == [2] for r in back if not r.text)
    assert piece_bpe.encode(spark, docs.limit(0), model).count() == 0
    unknown = spark.createDataFrame([([32000],)], "piece_ids array<int>")
    with pytest.raises(Exception, match="not in the vocabulary"):
        piece_bpe.decode(spark, unknown, model).collect()
