"""Hit words against a plain search for every window."""

from __future__ import annotations

import random
import re

from encore.llm import benchmark_overlap


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window):
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        own = plain_words(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit |= set(range(j, j + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def tables(spark):
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choices(["a", "B", "é1", "c-d", "x.", "Zz"], k=n))
    items = [(i, text(draw.randint(0, 14))) for i in range(30)] + [(30, None), (7, "again Another text"), (7, "again Another text")]
    docs = [(i, text(draw.randint(0, 60))) for i in range(60)] + [(60, None), (61, ""), (61, "Again: another TEXT!")]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"), docs, items)


def test_hits_equal_plain_search(spark, monkeypatch):
    docs, items, doc_rows, item_rows = tables(spark)
    wanted = sorted((i, *plain_hits(t, item_rows, 5)) for i, t in doc_rows)
    for words in (200_000, 60):  # the second takes several passes
        monkeypatch.setattr(benchmark_overlap, "BLOCK_WORDS", words)
        found = benchmark_overlap.overlaps(spark, docs, items, window=5).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r.hit_items) for r in found) == wanted


def test_cut_passages(spark):
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Ah! One, two three four; five. Oh"), (2, "one two three"), (3, None)], "doc_id long, text string")
    found = benchmark_overlap.overlaps(spark, docs, items, window=4)
    cut = {r.doc_id: r.text for r in benchmark_overlap.cut_passages(spark, found, least=4).collect()}
    assert cut == {1: "Ah! . Oh", 2: "one two three", 3: None}
    assert [r.doc_id for r in found.where(benchmark_overlap.contaminated()).collect()] == [1]


def test_empty_tables(spark):
    docs, items, doc_rows, _ = tables(spark)
    assert benchmark_overlap.overlaps(spark, docs.limit(0), items).count() == 0
    assert benchmark_overlap.overlaps(spark, docs, items.limit(0)).where("n_hit > 0").count() == 0
