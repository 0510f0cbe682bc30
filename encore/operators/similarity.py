"""Exact set-similarity joins without scoring every pair.

Input: a DataFrame of ``(item, member)`` rows - e.g. artist and listener, or track and
listener-day. Output: pairs of items whose member sets overlap by at least a threshold
(a count, or a Jaccard fraction), with the exact overlap.

Prefix filtering: order every item's members by a global order that puts rare members
first (member frequency, then id). If two sets share at least ``t`` members, the first
``|A| - t + 1`` members of ``A`` and of ``B`` must intersect, and so must longer prefixes
(for a Jaccard threshold ``tau``, ``|A| - ceil(tau |A|) + 1`` members are enough). So candidate pairs come only
from members inside some item's prefix - the rare members - and a member held by nearly
everyone (the viral track, the shared account) almost never generates candidates.

Most candidates share one rare member and nothing else. For an overlap threshold, each item brings
its members as a few bits, which tell for nearly all such pairs that they can't share enough, before
the pairs are shuffled. What two sets share outside their
common prefixes lies in the tail of one of them, so a pair whose shared prefix members and
a whole tail don't add up to the threshold is dropped by its count alone. Only for the few
pairs left are the tails looked up in the other set, which makes the overlap exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import new_run_dir


def _with_frequency(sets: DataFrame) -> DataFrame:
    freq = sets.groupBy("member").agg(F.count(F.lit(1)).alias("_freq"))
    return sets.join(freq, "member")


def _split_by_overlap(sets: DataFrame, t: int, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prefix (with the item's size and bits), tail, and items with their size and where their tail starts, for a tail of the ``t`` last members in the
    rare-first order, for items of at least ``least`` members. Only those few are ranked, as a per-item
    top-k that Spark limits on the map side before the shuffle, so a huge item is never sorted in one task."""
    s = _with_frequency(sets)
    last_first = Window.partitionBy("item").orderBy(F.col("_freq").desc(), F.col("member").desc())
    tail = s.withColumn("_r", F.row_number().over(last_first)).filter(F.col("_r") <= t)
    cut = tail.filter(F.col("_r") == t).select("item", F.col("_freq").alias("_cut_freq"), F.col("member").alias("_cut_member"))
    items = sets.groupBy("item").agg(F.count(F.lit(1)).alias("size"), *_bits()).filter(F.col("size") >= least).join(cut, "item", "left")
    before = F.col("_cut_freq").isNull() | (F.col("_freq") < F.col("_cut_freq")) | (
        (F.col("_freq") == F.col("_cut_freq")) & (F.col("member") < F.col("_cut_member")))
    prefix = s.join(items, "item").filter(before).select("item", "member", "size", *BITS)
    return prefix, tail.select("item", "member"), items.select(
        "item", "size", F.struct("_cut_freq", "_cut_member").alias("_cut"))


# Each item's members as bits by their hash, in words of 64.
BITS = ["bits_0", "bits_1"]


def _bits() -> list[Column]:
    bit = "shiftleft(1L, CAST(pmod(xxhash64(member), 64) AS INT))"
    word = f"pmod(shiftright(xxhash64(member), 6), {len(BITS)})"
    return [F.expr(f"bit_or(IF({word} = {i}, {bit}, 0L))").alias(name) for i, name in enumerate(BITS)]


def _most_shared() -> Column:
    """No more members than this are in both sets: each bit that only one set has stands for a member
    of it, at least, that the other lacks."""
    def shared(a: str, b: str) -> Column:
        return F.col(f"size_{a}") - sum(F.bit_count(F.col(f"{x}_{a}").bitwiseAND(F.bitwise_not(F.col(f"{x}_{b}")))) for x in BITS)

    return F.least(shared("a", "b"), shared("b", "a"))


# Rank accuracy of the per-item cut-off quantile (rank error at most size / accuracy).
CUTOFF_ACCURACY = 10_000
# The cut-off is read off a grid of quantiles, rounded up to the next step.
CUTOFF_STEPS = 100
# Slack of bounds on counts, so that a rounded product drops no pair.
ROUNDING = 1e-6


def _split_by_jaccard(sets: DataFrame, sizes: DataFrame, tau: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prefix (with the item's size), tail, and items with their size and cut-off, for a Jaccard threshold: at least the first
    ``|A| - ceil(tau |A|) + 1`` members in rare-first order, and the others.

    Each item's cut-off is a quantile of a numeric order key (member frequency, then a
    member hash), read from a grid of quantiles at the first step beyond the needed rank
    plus the sketch's rank error, so rounding and error can only lengthen the prefix. Quantile sketches merge map-side, so even an item
    held by most members is never sorted in one task; a longer prefix only adds candidates,
    and every candidate is verified exactly.
    """
    s = _with_frequency(sets).withColumn(
        "_key", F.col("_freq") * F.lit(1 << 32) + F.xxhash64("member").bitwiseAND(F.lit(0xFFFFFFFF)))
    plen = F.col("size") - F.ceil(F.col("size") * F.lit(tau)) + 1
    share = F.least(F.lit(1.0), (plen + F.col("size") / F.lit(CUTOFF_ACCURACY) + 1) / F.col("size"))
    grid = F.array(*[F.lit(i / CUTOFF_STEPS) for i in range(CUTOFF_STEPS + 1)])
    cuts = s.groupBy("item").agg(F.percentile_approx("_key", grid, CUTOFF_ACCURACY).alias("_cuts"))
    cut = cuts.join(sizes, "item").select(
        "item", "size", F.element_at("_cuts", (F.ceil(share * CUTOFF_STEPS) + 1).cast("int")).alias("_cut"))
    ranked = s.join(cut, "item")
    return (ranked.filter(F.col("_key") <= F.col("_cut")).select("item", "member", "size"),
            ranked.filter(F.col("_key") > F.col("_cut")).select("item", "member"), cut)


def similar_pairs(sets: DataFrame, min_overlap: int | None = None, min_jaccard: float | None = None,
                  min_size: int = 1) -> DataFrame:
    """Pairs ``item_a < item_b`` with ``overlap >= min_overlap`` or ``jaccard >= min_jaccard``.

    ``sets`` has columns ``item`` and ``member`` (repeated rows are ignored); items with fewer than
    ``min_size`` members are left out. Returns ``item_a, item_b, overlap, size_a, size_b, jaccard``.
    The sets are stored in the shared folder first, as they are read several times.
    """
    if (min_overlap is None) == (min_jaccard is None):
        raise ValueError("give exactly one of min_overlap and min_jaccard")
    stored = new_run_dir(sets.sparkSession, "sets")
    sets.select("item", "member").distinct().write.parquet(stored)
    sets = sets.sparkSession.read.parquet(stored)
    if min_overlap is not None:
        spare = min_overlap // 2  # a longer tail makes fewer candidates, a shorter one drops more of them
        prefix, tail, items = _split_by_overlap(sets, spare, max(min_overlap, min_size))
        fits, least = _most_shared() >= min_overlap, F.lit(min_overlap - spare)
    else:
        sizes = sets.groupBy("item").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= min_size)
        prefix, tail, items = _split_by_jaccard(sets, sizes, min_jaccard)
        smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
        fits = smaller >= larger * min_jaccard - ROUNDING
        least = F.ceil((smaller + larger) * (min_jaccard / (1 + min_jaccard)) - ROUNDING) - F.ceil(larger * min_jaccard) + 1
    a, b = (prefix.withColumnsRenamed({c: f"{c}_{x}" for c in prefix.columns if c != "member"}) for x in "ab")
    met = a.join(b, "member").filter((F.col("item_a") < F.col("item_b")) & fits)
    candidates = met.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("_met"), F.max(least).alias("_least")) \
        .filter(F.col("_met") >= F.col("_least"))
    for x in "ab":
        candidates = candidates.join(items.withColumnsRenamed({c: f"{c}_{x}" for c in items.columns}), f"item_{x}")
    # the item whose prefix ends first has all other shared members in its tail
    first = F.coalesce(F.col("_cut_a") <= F.col("_cut_b"), F.lit(True))
    ordered = candidates.select("item_a", "item_b", "size_a", "size_b", "_met", F.when(first, F.col("item_a")).otherwise(F.col("item_b")).alias("_of"),
                                F.when(first, F.col("item_b")).otherwise(F.col("item_a")).alias("_in"))
    held = sets.select(F.col("item").alias("_in"), "member", F.lit(True).alias("_held"))
    shared = ordered.join(tail.withColumnRenamed("item", "_of"), "_of", "left").join(held, ["_in", "member"], "left") \
        .groupBy("item_a", "item_b", "size_a", "size_b", "_met").agg(F.count_if("_held").alias("_more")) \
        .withColumn("overlap", F.col("_met") + F.col("_more"))
    if min_overlap is not None:
        shared = shared.filter(F.col("overlap") >= min_overlap)
    out = shared.withColumn("jaccard", F.col("overlap") / (F.col("size_a") + F.col("size_b") - F.col("overlap")))
    if min_jaccard is not None:
        out = out.filter(F.col("jaccard") >= min_jaccard)
    return out.select("item_a", "item_b", "overlap", "size_a", "size_b", "jaccard")
