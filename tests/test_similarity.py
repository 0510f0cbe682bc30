"""The prefix-filtered similarity join and the graph operators against brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from encore.operators import graph, similarity
from encore.plans import taste


def _random_sets(seed: int, items: int, members: int, hot: int):
    rnd = random.Random(seed)
    rows = set()
    for i in range(items):
        for _ in range(rnd.randint(0, 12)):
            rows.add((i, rnd.randint(0, members - 1)))
        if rnd.random() < 0.5:
            rows.add((i, hot))  # a member held by about half of all items
    return sorted(rows)


def _brute(rows):
    sets = {}
    for i, m in rows:
        sets.setdefault(i, set()).add(m)
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        if inter:
            out[(a, b)] = (inter, inter / len(sets[a] | sets[b]))
    return out


def test_overlap_and_jaccard_thresholds(spark):
    for seed in (1, 2):
        rows = _random_sets(seed, 60, 25, 999)
        df = spark.createDataFrame(rows + rows[:5], "item long, member long")  # repeated rows too
        brute = _brute(rows)
        for t in (2, 3, 5):
            got = {(r.item_a, r.item_b): r.overlap for r in similarity.similar_pairs(df, min_overlap=t).collect()}
            assert got == {k: v[0] for k, v in brute.items() if v[0] >= t}
        for tau in (0.2, 0.4):
            got = {(r.item_a, r.item_b): r.jaccard for r in similarity.similar_pairs(df, min_jaccard=tau).collect()}
            want = {k: v[1] for k, v in brute.items() if v[1] >= tau - 1e-12}
            assert got.keys() == want.keys()
            assert all(abs(got[k] - want[k]) < 1e-12 for k in got)


def test_connected_components(spark):
    edges = [(1, 2), (2, 3), (3, 1), (10, 11), (11, 12), (12, 13), (20, 21), (5, 4)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in graph.connected_components(spark, df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 12: 10, 13: 10, 20: 20, 21: 20, 4: 4, 5: 4}


def test_label_propagation(spark):
    edges = spark.createDataFrame([(1, 2, 5), (2, 3, 5), (3, 4, 1), (4, 5, 9), (6, 7, 1)],
                                  "src long, dst long, weight long")
    seeds = spark.createDataFrame([(1, "Pop"), (2, None), (3, None), (4, None), (5, "Rock"), (6, None),
                                   (7, None)], "node long, label string")
    got = {r.node: (r.label, r.round) for r in graph.propagate_labels(spark, edges, seeds).collect()}
    assert got[1] == ("Pop", 0) and got[5] == ("Rock", 0)
    assert got[2] == ("Pop", 1) and got[4] == ("Rock", 1)
    assert got[3] == ("Pop", 2)  # weight 5 to node 2 beats weight 1 to node 4
    assert got[6] == (None, None) and got[7] == (None, None)


def _most_rows(df) -> int:
    """The most rows that any step of the query made."""
    df.collect()
    steps, most = [df._jdf.queryExecution().executedPlan()], 0
    while steps:
        step = steps.pop()
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            steps.append(step.plan())
        children, rows = step.children(), step.metrics().get("numOutputRows")
        steps += [children.apply(i) for i in range(children.size())]
        most = max(most, rows.get().value() if rows.isDefined() else 0)
    return most


def _acquainted(spark, items: int):
    """Every two items share one member that no other item has."""
    return spark.range(items).crossJoin(spark.range(items).withColumnRenamed("id", "other")).where("id != other") \
        .selectExpr("id AS item", "least(id, other) * 1000 + greatest(id, other) AS member")


def test_pairs_with_one_shared_member_cost_one_row(spark):
    sets = _acquainted(spark, 80)
    assert _most_rows(similarity.similar_pairs(sets, min_overlap=5)) <= 3 * sets.count()


def test_busy_item_links_without_reading_its_members_again(spark):
    """One item has all members of the others."""
    sets = _acquainted(spark, 60)
    busy = sets.groupBy("member").count().selectExpr("-1L AS item", "member")
    found = similarity.similar_pairs(sets.union(busy), min_overlap=5)
    assert {(r.item_a, r.item_b, r.overlap) for r in found.collect()} == {(-1, i, 59) for i in range(60)}
    assert _most_rows(found) <= 3 * (sets.count() + busy.count())


@pytest.mark.parametrize("alike", [0.4, 0.1])
def test_unlike_sets_are_dropped_by_their_count(spark, alike):
    sets = _acquainted(spark, 80)
    assert _most_rows(similarity.similar_pairs(sets, min_jaccard=alike)) <= 3 * sets.count()


def test_pairs_that_share_too_little_are_dropped_before_counting(spark):
    """All items share the same three members, and each has four of its own."""
    sets = spark.range(200).selectExpr("id AS item", "explode(concat(array(-1L, -2L, -3L), sequence(id * 4, id * 4 + 3))) AS member")
    found = similarity.similar_pairs(sets, min_overlap=5)
    assert _most_rows(found) <= 3 * sets.count() and found.isEmpty()


def test_small_items_are_left_out(spark):
    sets = spark.createDataFrame([(i, m) for i, n in ((1, 4), (2, 4), (3, 3)) for m in range(n)], "item long, member long")
    found = similarity.similar_pairs(sets, min_jaccard=0.5, min_size=4).collect()
    assert [(r.item_a, r.item_b, r.overlap) for r in found] == [(1, 2, 4)]


@pytest.mark.parametrize("query", [taste.artist_listener_overlap, taste.artist_similarity_neighbours])
def test_artists_are_compared_without_building_history_again(spark, sf001, query):
    assert not any("listen_feed" in file for file in query(spark, sf001).inputFiles())
