"""A Merkle tree over the rows of a dataset: one root for all, and for each row a proof of its place.

Rows are ranked within their group and hashed. Every three neighbours become the hash of their
digests, level by level, until a group has one digest; the digests of the groups, in the order of
the groups, become the root in the same way.

The digits of a rank in base 3 say where a row hangs. They are grouped away one after the other,
each time nesting the children in their parent, until a block of 3^7 rows is one nested struct.
Blocks are ranked as rows were, so the same step goes on over their digests until one is left. Then
the structs are opened from the top: each level hands its children the digests to their left and
right. No task needs more than a block at once, and nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir

#: Children of a node.
FAN = 3
#: Levels of the tree in one block, which then holds up to 2,187 nodes.
LEVELS = 7
BLOCK = FAN ** LEVELS


def leaf(*values: Column) -> Column:
    """Hash of a row's values: each as its length in UTF-8 bytes, a colon and itself; null is a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's hash leads to along its path."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One hash of all digests on a path, from the row to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _ranked(rows: DataFrame) -> DataFrame:
    """``(tree, rank, count, digest, item)`` from rows ``(tree, place, digest, item)``: their rank by
    place within their tree, and how many rows the tree has.

    Rows are sorted into ranges, which split large trees. The rows of a tree in a range are led by
    one that counts those before them, and a running sum turns it into the ranks of the others.
    """
    dealt = rows.repartitionByRange("tree", "place", "digest").withColumn("range", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    leads = dealt.groupBy("tree", "range").agg(F.count("*").alias("n")).select(
        "tree", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("step"), F.sum("n").over(whole).alias("count"))
    both = dealt.withColumn("step", F.lit(1).cast("long")).unionByName(leads, allowMissingColumns=True)
    so_far = Window.partitionBy("tree", "range").orderBy(F.col("count").isNull(), "place", "digest") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return both.select("tree", (F.sum("step").over(so_far) - 1).alias("rank"), F.first("count").over(so_far).alias("count"),
                       "digest", "item", F.col("count").isNull().alias("own")).where("own").drop("own")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``(tree, rank, count, digest, item)`` for every block: its nodes, nested, and their common digest.
    ``count`` still counts nodes."""
    names = [f"d{k}" for k in range(LEVELS)]
    digits = [(F.floor(F.col("rank") / FAN ** k) % FAN).alias(name) for k, name in enumerate(names)]
    rows = nodes.select("tree", F.floor(F.col("rank") / BLOCK).alias("block"), "count", *digits, "digest", "item") \
        .repartition("tree", "block")
    for k, name in enumerate(names):
        rows = rows.groupBy("tree", "block", "count", *names[k + 1:]) \
            .agg(F.sort_array(F.collect_list(F.struct(name, "digest", "item"))).alias("item")) \
            .withColumn("digest", F.when(_joined(k), F.sha2(F.array_join("item.digest", ""), 256)).otherwise(F.col("item.digest")[0]))
    return rows.select("tree", F.col("block").alias("rank"), "count", "digest", "item")


def _joined(level: int) -> Column:
    """Whether the tree has several nodes on this level, so that another one joins them."""
    return F.col("count") > FAN ** level


def _opened(blocks: DataFrame) -> DataFrame:
    """``(tree, rank, item, path, top)`` for every node of blocks ``(tree, rank, count, item, path, top)``."""
    rows = blocks
    for k in reversed(range(LEVELS)):
        digests = F.col("item.digest")
        children = F.transform("item", lambda child, i: F.struct(
            (F.col("rank") * FAN + i).alias("rank"), child["item"].alias("item"),
            F.array_join(F.slice(digests, 1, i), "").alias("left"), F.array_join(F.slice(digests, i + 2, FAN), "").alias("right")))
        path = F.when(_joined(k), F.concat(F.array(F.struct("left", "right")), "path")).otherwise(F.col("path"))
        rows = rows.select("tree", "count", "path", "top", F.inline(children)) \
            .select("tree", "rank", "count", "item", path.alias("path"), "top")
    return rows.drop("count")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, blocks of these blocks and so on; the last has one row for each tree."""
    rounds = [_blocks(nodes).checkpoint()]
    while (rounds[-1].agg(F.max("count")).first()[0] or 0) > BLOCK:
        upper = rounds[-1].select("tree", "rank", F.ceil(F.col("count") / BLOCK).alias("count"), "digest", F.lit(None).cast("int").alias("item"))
        rounds.append(_blocks(upper).checkpoint())
    return rounds


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(tree, item, path, top)`` for every node, from ``tops (tree, path, top)``, the paths above the trees."""
    above = tops.withColumn("rank", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        met = blocks.drop("digest").unionByName(above.select("tree", "rank", "path", "top"), allowMissingColumns=True)
        above = _opened(met.groupBy("tree", "rank").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("count", "item", "path", "top"))))
    return above.drop("rank")


NO_PATH = "cast(array() AS array<struct<left: string, right: string>>)"


def manifest(rows: DataFrame, group: str, place: str, digest: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with ``subroot``, ``root`` and ``path``.

    ``digest`` holds the rows' hashes (see :func:`leaf`). Groups are in ascending order, null first,
    and so are rows in their group by ``place``; rows of equal place are in the order of their hashes,
    so equal rows may change places without changing any digest. ``path`` lists for every level
    the digests to the ``left`` and ``right`` (:func:`folded` recomputes the root from them). An
    empty table gives an empty manifest.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    leaves = rows.select(F.col(group).alias("tree"), F.col(place).alias("place"), F.col(digest).alias("digest"),
                         F.struct(*keep).alias("item"))
    rounds = _climb(_ranked(leaves))
    groups = rounds[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "digest",
                               F.struct("tree", F.col("digest").alias("subroot")).alias("item"))
    group_rounds = _climb(_ranked(groups))
    tops = _descend(group_rounds, group_rounds[-1].select("tree", F.expr(NO_PATH).alias("path"), F.col("digest").alias("top")))
    own = tops.select("item.tree", "path", F.struct("item.subroot", F.col("top").alias("root")).alias("top"))
    return _descend(rounds, own).select("item.*", "top.*", "path")
