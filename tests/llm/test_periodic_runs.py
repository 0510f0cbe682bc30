"""Runs of repeating words against a search over every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from encore.llm import periodic_runs


def by_trial(words: list, shortest: int, repeats: int) -> list[tuple]:
    """Every maximal stretch for every period, kept if no smaller period fits it."""
    found, n = [], len(words)
    for q in range(1, n // repeats + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            if end > at and length >= max(shortest, repeats * q):
                smaller = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, q))
                if not smaller:
                    found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(draw: random.Random) -> list[str]:
    """Random words with loops in between, some of them inside others."""
    words = []
    for _ in range(draw.randint(0, 5)):
        part = draw.choices("abcd", k=draw.randint(1, 14))
        if draw.random() < 0.4:
            part = part * draw.randint(2, 4) + draw.choices("ef", k=draw.randint(0, 3))
        words += (part * draw.randint(1, 7))[:draw.randint(1, 120)] + draw.choices("abcdefgh", k=draw.randint(0, 9))
    return words


@pytest.mark.parametrize("shortest,repeats", [(24, 3), (1, 3), (7, 4), (10, 3)])
def test_runs_equal_a_search_over_all_periods(shortest, repeats):
    draw = random.Random(shortest)
    texts = [made_up(draw) for _ in range(150)]
    words = np.array([ord(w) for own in texts for w in own])
    number = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    starts = np.cumsum([0, *map(len, texts)])
    runs = periodic_runs.find_runs(words, number, shortest, repeats)
    for i, own in enumerate(texts):
        got = [(a - starts[i], n, q) for t, a, n, q in runs.tolist() if t == i]
        assert got == by_trial(own, shortest, repeats)
    assert len(runs) > 50


def test_frames(spark):
    loop = "see the menu "
    rows = [(1, "start " + loop * 9 + "end", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (None, " \x0b", "x"),
            (4, "no　loop  here\n", "x"), (5, "a " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    found = periodic_runs.collapse(spark, docs)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert got == {1: (29, [(1, 27, 3)], "start see the menu end"), 2: (0, [], ""), 3: (0, [], ""), None: (0, [], ""),
                   4: (2, [], "no　loop here"), 5: (50_000, [(0, 50_000, 1)], "a")}
    assert found.count() == len(rows)
    assert periodic_runs.collapse(spark, docs.limit(0)).count() == 0


def test_two_periods_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.find_runs(np.array([1]), np.array([0]), repeats=2)
