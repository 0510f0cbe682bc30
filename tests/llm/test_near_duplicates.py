"""Fingerprints and groups against plain loops over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from encore.llm import near_duplicates


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: dict[int, int]) -> dict[int, int]:
    ids, reached = sorted(values), {}
    for start in ids:
        if start not in reached:
            reached[start], open_ends = start, [start]
            while open_ends:
                x = open_ends.pop()
                for y in ids:
                    if y not in reached and (values[x] ^ values[y]).bit_count() <= 4:
                        reached[y] = start
                        open_ends.append(y)
    return reached


def test_links_inside_a_node():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 40, dtype=np.uint64)
    values = np.repeat(centres, 30)
    for _ in range(3):
        values = values ^ np.uint64(1) << draw.integers(0, 64, len(values), dtype=np.uint64)
    values = np.unique(values)
    a, b = near_duplicates.link_inside(np.zeros(len(values), int), values, 4)
    assert len(a) < len(values)
    wanted = plain_groups(dict(enumerate(values.tolist())))
    place = {v: i for i, v in enumerate(values.tolist())}
    root = {i: i for i in place.values()}
    for x, y in zip(a.tolist(), b.tolist()):
        root[place[x]] = place[y]
    classes = {}
    for i in root:
        top = i
        while root[top] != top:
            top = root[top]
        classes.setdefault(top, set()).add(i)
    plain = {}
    for i, top in wanted.items():
        plain.setdefault(top, set()).add(i)
    assert sorted(map(sorted, classes.values())) == sorted(map(sorted, plain.values()))


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 12)  # so that crowded nodes are cut further
    draw = random.Random(4)
    words = ["alpha", "Beta", "gamma", "delta", "été", "zeta", "eta", "theta", "iota", "kappa"]
    texts = [None, "", "one", "one", "Two  words", " \t\n", "a b c d e"]
    for _ in range(25):
        base = draw.choices(words, k=draw.choice([6, 80, 300]))
        for _ in range(6):
            base = list(base)
            base[draw.randrange(len(base))] = draw.choice(words)
            texts.append(" ".join(base))
    rows = list(enumerate(texts, 10))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, Fingerprint string")
    found = {r.doc_id: r for r in near_duplicates.groups(spark, docs).collect()}
    values = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == values
    wanted = plain_groups(values)
    assert {i: r.component_id for i, r in found.items()} == wanted
    kept = near_duplicates.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(wanted.values())


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text"), (3, "same text")], "doc_id long, text string")
    assert sorted(r.component_id for r in near_duplicates.groups(spark, docs).collect()) == [1] * 4
    assert sorted(str(r.doc_id) for r in near_duplicates.drop_near_duplicates(spark, docs).collect()) == ["1", "1", "None"]
    assert near_duplicates.groups(spark, docs.limit(0)).count() == 0
