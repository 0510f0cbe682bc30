"""Roots and proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from encore.llm import merkle_manifest as merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str], paths: list[list[str]]) -> tuple[str, list[list[str]]]:
    """The root of these nodes, and the siblings on the way there for each of them."""
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 3 * 3:place // 3 * 3 + 3]
            paths[i] = paths[i] + run[:place % 3] + run[place % 3 + 1:]
        nodes, at = [sha("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)], [place // 3 for place in at]
    return nodes[0], paths


def in_python(rows: list[tuple]) -> dict:
    """Leaf hash -> (subroot, root, proof digest)."""
    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves: dict = {}
    for source, place, text in rows:
        leaves.setdefault(source, []).append((place is not None, place, sha(value(place) + value(source) + value(text))))
    found, sources = {}, sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    for s in sources:
        own = [h for _, _, h in sorted(leaves[s], key=lambda x: (x[0], x[1] or 0, x[2]))]
        found[s] = own, *climb(own, [[] for _ in own])
    root, tops = climb([found[s][1] for s in sources], [[] for _ in sources])
    return {h: (found[s][1], root, sha("".join(path + top))) for s, top in zip(sources, tops)
            for h, path in zip(found[s][0], found[s][2])}


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    """Small blocks make several rounds of a few rows."""
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** levels)
    sizes = {None: 4, "": 1, "a": 27, "b": 28, "é": 3, "z": 10} | {f"s{k}": 1 for k in range(8)}
    rows = [(s, 7 * i % 1000, f"text {i}\n") for s, n in sizes.items() for i in range(n)]
    rows += [("z", None, None), ("z", 7, "text 1\n"), ("z", 7, "other"), ("b", 5, "")]  # a repeated row and id, nulls
    docs = spark.createDataFrame(rows, "tree string, rank long, text string")
    hashed = docs.withColumn("leaf", merkle.leaf(F.col("rank"), F.col("tree"), F.col("text")))
    made = merkle.manifest(hashed, "tree", "rank", "leaf", ["leaf", "text"])
    got = made.select("leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof"),
                      merkle.folded(F.col("leaf"), F.col("path")).alias("folded"),
                      merkle.folded(merkle.leaf(F.lit("x")), F.col("path")).alias("wrong")).collect()
    wanted = in_python(rows)
    assert len(got) == len(rows)
    repeated = merkle_leaf_of("z", 7, "text 1\n")
    for r in got:
        assert (r.subroot, r.root) == wanted[r.leaf][:2]
        assert r.leaf == repeated or r.proof == wanted[r.leaf][2]
        assert r.folded == r.root != r.wrong


def merkle_leaf_of(source: str, place: int, text: str) -> str:
    return sha("".join(f"{len(str(v).encode())}:{v}" for v in (place, source, text)))


def test_one_row_and_none(spark):
    one = spark.createDataFrame([("a", 1, "h")], "s string, i long, leaf string")
    row = merkle.manifest(one, "s", "i", "leaf", ["i"]).first()
    assert row.asDict() == {"i": 1, "subroot": "h", "root": "h", "path": []}
    assert merkle.manifest(one.limit(0), "s", "i", "leaf", ["i"]).count() == 0
