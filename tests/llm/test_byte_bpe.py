"""Token ids against a public tokenizer library, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from encore.llm import byte_bpe

ODD = ["", " ", "  ", " a", "a ", "a  b", "a   b", "\n \n a", "a" * 5000, "abcab" * 900, "ab\x1c c\x85 ½ Ⅷ's 'll 中文🙂"]


@pytest.fixture(scope="module")
def codec(ranks):
    return byte_bpe.Codec(byte_bpe.read_ranks(ranks))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})


def test_ids_equal_the_library(codec, library):
    draw = random.Random(5)
    parts = ["a", "the", "Thing", " ", "  ", "\n", "\t", "　", "'s", "é", "ß", "中文", "½", "42", ".", "!!", "🙂", "\r\n"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(2000)]
    packed = codec.encode(texts)
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == [library.encode_ordinary(t) for t in texts]
    assert [d.decode() for d in codec.decode(packed)] == texts


def test_unknown_id_raises(codec):
    with pytest.raises(ValueError):
        codec.decode([np.array([60000], "<u4").tobytes()])


def test_frames(spark, ranks):
    rows = [(i, t, "kept") for i, t in enumerate(ODD)] + [(98, None, None), (99, "a ", "kept"), (99, "a ", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Token_IDs string")
    coded = byte_bpe.encode(spark, docs, ranks)
    assert coded.columns == ["doc_id", "text", "token_ids"]
    back = byte_bpe.decode(spark, coded, ranks).collect()
    assert len(back) == len(rows)
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in back)
    assert byte_bpe.encode(spark, docs.limit(0), ranks).count() == 0
