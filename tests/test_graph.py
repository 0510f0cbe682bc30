"""Components and label filling on long paths."""

from __future__ import annotations

from encore.operators import graph


def test_long_path_is_one_component(spark):
    edges = spark.range(130).selectExpr("id AS src", "id + 1 AS dst").union(spark.sql("SELECT 500L, 500L UNION ALL SELECT 601L, 600L"))
    found = {r.node: r.component for r in graph.connected_components(spark, edges).collect()}
    assert found == {i: 0 for i in range(131)} | {500: 500, 600: 600, 601: 600}


def test_label_travels_to_the_end(spark):
    edges = spark.range(12).selectExpr("id AS src", "id + 1 AS dst", "1 AS weight")
    seeds = spark.range(13).selectExpr("id AS node", "if(id = 0, 'jazz', null) AS label")
    found = {r.node: r for r in graph.propagate_labels(spark, edges, seeds).collect()}
    assert all(r.label == "jazz" and r.round == node for node, r in found.items())
