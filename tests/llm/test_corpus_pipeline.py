"""The five stages over a small folder of tables."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken

corpus_pipeline = pytest.importorskip("corpus_pipeline")

PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"


def test_stages(spark, tmp_path, ranks):
    plain = " ".join(f"word{i}" for i in range(80))
    other = " ".join(f"term{i}" for i in range(90))
    # The insults and the credential are made up for this test.
    bad = [(100 + i, " ".join(f"{c}{i}x{k}" for k, c in enumerate("abcdefghij" * 3)) + " worthless idiot") for i in range(12)]
    good = [(200 + i, " ".join(f"{c}{i}y{k}" for k, c in enumerate("klmnopqrst" * 3))) for i in range(24)]
    rows = [(1, plain), (2, plain), (3, other + " password=abcdef0123456789"), (4, PASSAGE), (5, None), (6, "worthless idiot")] + bad + good
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, n_words int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 200)) for i, _ in bad + good], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path)).persist()
        assert now.columns == docs.columns
        seen[name] = {r.doc_id: r for r in now.collect()}
    assert {1, 2, 3, 4, 5} <= seen["toxicity"].keys() and 6 not in seen["toxicity"]
    assert {1, 3, 4, 5} <= seen["near-duplicates"].keys() and 2 not in seen["near-duplicates"]
    assert {1, 3, 5} <= seen["benchmark decontamination"].keys() and 4 not in seen["benchmark decontamination"]
    assert seen["secrets"][3].text == other + " [secret]" and seen["secrets"][3].n_chars == len(other) + 9
    assert seen["secrets"][3].n_words == 1 and seen["secrets"][1].text == plain
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert out.keys() == seen["secrets"].keys()
    from encore.llm.byte_bpe import SPLIT, Codec, read_ranks
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=Codec(read_ranks(ranks)).ranks, special_tokens={})
    assert np.frombuffer(out[1].token_ids, "<u4").tolist() == library.encode_ordinary(plain)
