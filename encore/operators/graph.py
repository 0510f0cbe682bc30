"""Connected components and label propagation over edge DataFrames.

Both are iterative: a round joins and aggregates the edges, the loop stops when a round
changes nothing (the driver only reads one small row per round), and ``checkpoint()`` into the
shared checkpoint folder cuts the lineage after each round, so the plan stays small and no
round is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir

def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` (undirected) -> ``(node, component)``, the component being the
    smallest node id reachable.

    Alternates two star steps: every node hands its smallest neighbour first to its larger
    neighbours, then to its smaller ones. Paths shorten by a power each time, so few rounds
    are needed, and the loop ends only when a round changes no edge. A loop edge keeps its
    node as a component of one; edges with a null end are ignored.
    """
    ensure_checkpoint_dir(spark)
    given = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL") \
        .checkpoint(eager=True)  # what finds the edges may cost far more than reading them twice
    alone = given.select(F.col("src").alias("node"), F.col("src").alias("component")).where("src = dst")
    stars = given.where("src != dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")) \
        .distinct().checkpoint(eager=True)
    seen = None
    while seen != (seen := _summary(stars)):
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.where("root > node").join(smallest, "node") \
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        stars = large.join(smallest, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root")) \
            .union(smallest.select("node", F.col("least").alias("root"))).distinct().checkpoint(eager=True)
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component"))
    return stars.select("node", F.col("root").alias("component")).union(roots).union(alone) \
        .groupBy("node").agg(F.min("component").alias("component"))


def _summary(edges: DataFrame) -> tuple:
    """Count and order-free hash of an edge set, equal for equal sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def propagate_labels(spark: SparkSession, weighted_edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Fill missing labels from neighbours until no label changes.

    ``weighted_edges(src, dst, weight)`` undirected; ``seeds(node, label)`` with a NULL
    label for nodes to fill. Known labels never change. Each round an unlabelled node
    takes the label with the greatest total edge weight among its labelled neighbours
    (ties to the smallest label). Returns ``(node, label, round)``; ``round`` is 0 for a
    seed and the round of filling otherwise (NULL if never filled).
    """
    ensure_checkpoint_dir(spark)
    e = weighted_edges.select("src", "dst", "weight").union(
        weighted_edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")).checkpoint(eager=True)
    state = seeds.select("node", "label", F.when(F.col("label").isNotNull(), F.lit(0)).alias("round"))
    rounds = 0
    while True:  # a filled label stays, so this ends once no more nodes can be filled
        rounds += 1
        known = state.filter(F.col("label").isNotNull()).select(F.col("node").alias("src"), "label")
        votes = e.join(known, "src").groupBy(F.col("dst").alias("node"), "label").agg(F.sum("weight").alias("w"))
        pick = votes.groupBy("node").agg(
            F.min(F.struct((-F.col("w")).alias("nw"), F.col("label").alias("l"))).alias("_p")
        ).select("node", F.col("_p.l").alias("offer"))
        nxt = state.join(pick, "node", "left").select(
            "node",
            F.coalesce("label", "offer").alias("label"),
            F.when(F.col("label").isNull() & F.col("offer").isNotNull(), F.lit(rounds)).otherwise(F.col("round"))
            .alias("round"),
            (F.col("label").isNull() & F.col("offer").isNotNull()).alias("_new"),
        )
        nxt = nxt.checkpoint(eager=True)
        changed = nxt.filter("_new").count()
        state = nxt.drop("_new")
        if changed == 0:
            break
    return state
