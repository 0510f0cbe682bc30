"""SimHash near-duplicates: fingerprints, links between close ones, and their groups.

A fingerprint has 64 bits, one for each bit position that is set in over half of a text's
shingle hashes. Fingerprints that differ in at most ``max_bits`` bits are linked through a
hierarchical index:

* An upper node holds the fingerprints that share a masked bit pattern. The bits are cut into
  ``max_bits + 1`` blocks, so two linked fingerprints agree on one block at least and meet in
  that node. Nodes with too many members are cut again along their remaining bits.
* Inside a node, fingerprints are sorted by their rank in the Gray code, where neighbours
  differ in few bits. Runs of them form groups, and groups of groups, each with the bits that
  all its members share. Two groups whose shared bits differ too often are left out whole.

Nodes give back one link for each member that joins others, never all pairs, so a large group
of copies costs as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.support import put, ready, slices, strings, with_fields
from encore.operators.graph import connected_components
from encore.session import ensure_checkpoint_dir

#: Members from which an upper node is cut along further bits.
NODE_ROWS = 10_000
#: Members of a group inside a node, and pairs that are compared at once.
FAN, PAIRS = 16, 2_000_000


def simhash(texts: list[str], words: int, seed: int = 42) -> np.ndarray:
    """The fingerprints of texts over shingles of so many words, A-Z in lower case."""
    digest, hashes, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        own = text.encode().lower().split()
        joined = b" ".join(own)
        ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1)
        starts = [0, *ends[:len(own) - words].tolist()] if len(own) > words else [0] * bool(own)
        ends = (ends[words - 1:] - 1).tolist() if len(own) >= words else [len(joined)]
        found = [digest(joined[a:b], seed) for a, b in zip(starts, ends)]
        hashes += found
        sizes.append(len(found))
    out, sizes = np.zeros(len(texts), np.uint64), np.array(sizes)
    full = np.flatnonzero(sizes)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.cumsum(sizes[full]) - sizes[full]
        most = np.add.reduceat(bits, starts, axis=0, dtype=np.int32) * 2 > sizes[full, None]
        out[full] = np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(spark: SparkSession, docs: DataFrame, text: str = "text", words: int = 4) -> DataFrame:
    """Add ``fingerprint`` (a long with the 64 bits) to every row.

    A text of fewer words than a shingle is hashed whole; one without words, or null, has
    fingerprint 0. A column of that name is replaced.
    """
    ready(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 3_000_000):
                yield put(part, fingerprint=pa.array(simhash(strings(part, text), words).view(np.int64)))

    return docs.mapInArrow(run, with_fields(docs, fingerprint=T.LongType()))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in the reflected binary code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ values >> np.uint64(shift)
    return values


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels, each the smallest position of its group, after linking positions a and b."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (shorter := labels[labels]).tobytes() != labels.tobytes():
            labels = shorter


def link_inside(nodes: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For distinct fingerprints and the upper node of each: links (from, to) that join those
    that differ in at most ``max_bits`` bits within a node, one for each that isn't the first."""
    order = np.lexsort((gray_rank(values), nodes))
    nodes, values = nodes[order], values[order]
    count = len(values)
    # Levels from single fingerprints up to one group for each node: first member, bits set in all, in any.
    levels = [(np.arange(count), values, values)]
    owner = nodes
    while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
        opens = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.repeat(opens, np.diff(np.r_[opens, len(owner)]))
        starts = np.flatnonzero(place % FAN == 0)
        _, every, some = levels[-1]
        levels.append((starts, np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)))
        owner = owner[starts]
    labels = np.arange(count)
    firsts = [labels]  # the first fingerprint of each group, by level
    for starts, _, _ in levels[1:]:
        firsts.append(firsts[-1][starts])
    top = np.arange(len(owner))
    waiting = [(len(levels) - 1, top, top)]
    while waiting:
        level, a, b = waiting.pop()
        if level == 0:
            labels = _join(labels, a, b)
            continue
        low, high = np.minimum.reduceat(labels, firsts[level]), np.maximum.reduceat(labels, firsts[level])
        apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])  # else all are joined by now
        a, b = a[apart], b[apart]
        starts = levels[level][0]
        sizes = np.diff(np.r_[starts, len(levels[level - 1][0])])
        each = sizes[a] * sizes[b]
        if not len(a):
            continue
        if each.sum() > PAIRS and len(a) > 1:
            waiting += [(level, a[len(a) // 2:], b[len(a) // 2:]), (level, a[:len(a) // 2], b[:len(a) // 2])]
            continue
        pair = np.repeat(np.arange(len(a)), each)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
        wide = sizes[b][pair]
        below_a, below_b = starts[a][pair] + at // wide, starts[b][pair] + at % wide
        _, every, some = levels[level - 1]
        shared = ~(every ^ some)
        differ = np.bitwise_count((every[below_a] ^ every[below_b]) & shared[below_a] & shared[below_b])
        keep = (differ <= max_bits) & (below_a < below_b if level == 1 else below_a <= below_b)
        waiting.append((level - 1, below_a[keep], below_b[keep]))
    joined = np.flatnonzero(labels != np.arange(count))
    return values[joined], values[labels[joined]]


def _blocks(mask: int, parts: int) -> list[int]:
    """``mask`` with a further share of the other bits set, for each of so many shares."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(spark: SparkSession, distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` between distinct ``fingerprint`` values that lead from each to every
    other that it can reach over steps of at most ``max_bits`` differing bits."""
    ready(spark)
    ensure_checkpoint_dir(spark)
    masks, members, done = [0], distinct.select(F.lit(0).cast("long").alias("mask"), "fingerprint"), None
    while True:
        cut = {mask: _blocks(mask, max_bits + 1) for mask in masks}
        masks = [m for own in cut.values() for m in own]
        below = spark.createDataFrame([(_signed(m), _signed(x)) for m, own in cut.items() for x in own], "mask long, below long")
        members = members.join(F.broadcast(below), "mask").select(
            F.col("below").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("below")).alias("pattern"), "fingerprint")
        large = members.groupBy("mask", "pattern").count().where(F.col("count") > NODE_ROWS) \
            .select("mask", "pattern").checkpoint(eager=True)
        if large.isEmpty():
            done = members if done is None else done.union(members)
            break
        rest = members.join(large, ["mask", "pattern"], "left_anti")
        done = rest if done is None else done.union(rest)
        members = members.join(large, ["mask", "pattern"], "left_semi").select("mask", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            rows = np.concatenate(held, axis=1)
            new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            whole = rows.shape[1] if last else int(new[-1]) if len(new) else 0  # the last node may go on
            held[:] = [rows[:, whole:]]
            if whole:
                nodes = np.searchsorted(new, np.arange(whole), side="right")
                a, b = link_inside(nodes, rows[2, :whole].view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

        for batch in batches:
            held.append(np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]))
            if sum(rows.shape[1] for rows in held) > 20 * NODE_ROWS:
                yield from flush(False)
        if held:
            yield from flush(True)

    return done.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern") \
        .select("mask", "pattern", "fingerprint").mapInArrow(run, "src long, dst long")


def groups(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text",
           words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that a document reaches over links, itself included.
    Rows without words share fingerprint 0 and are linked like others. Repeated rows come back
    as often as they are in ``docs``; a row without an id counts for links but gives no
    component its id. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(spark)
    own = fingerprints(spark, docs.select(id_column, text), text, words).select(id_column, "fingerprint").checkpoint(eager=True)
    firsts = own.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    joined = connected_components(spark, links(spark, firsts.select("fingerprint"), max_bits))
    reached = firsts.join(joined, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    return own.join(reached.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint") \
        .select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group, with their columns.

    Rows with the same id are one document and stay or go together; rows without an id stay.
    """
    found = groups(spark, docs, id_column, text, words, max_bits)
    extra = found.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(extra, id_column, "left_anti").select(*docs.columns)
