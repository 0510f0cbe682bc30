"""Byte-level BPE: texts to token ids by a rank file, and token ids back to bytes.

A text falls into pieces by the split pattern, and each piece is merged on its own. Tasks
merge every distinct piece once, in one recursive DuckDB query: each token position joins the
merge table, and the leftmost pair of the lowest rank contracts, until no pair merges.
Decoding looks the token of every id up and aggregates their bytes in the order of the ids.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.llm.support import put, ready, slices, strings, with_fields

#: Contractions, words, numbers and signs with at most one space before them, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct parts of texts that a task remembers between batches, a few hundred MB at most.
REMEMBERED = 450_000

#: Pieces of more bytes than this are merged with a heap: each contraction below copies the piece.
LONG_PIECE = 200

MERGE_SQL = """
WITH RECURSIVE step(word, toks, live) AS (
    SELECT word, list(tok ORDER BY pos), true FROM symbols GROUP BY word
    UNION ALL
    SELECT word,
           CASE WHEN best IS NULL THEN toks
                ELSE toks[:(best & 255) - 1] || [(best >> 8)::{tok}] || toks[(best & 255) + 2:] END,
           best IS NOT NULL
    FROM step LEFT JOIN (
        SELECT word, min(merged::{pair} << 8 | pos) AS best
        FROM (SELECT word, unnest(range(1, len(toks)))::{pair} AS pos,
                     unnest(toks[:-2])::{pair} << {bits} | unnest(toks[2:]) AS pair
              FROM step WHERE live)
        JOIN merges USING (pair) GROUP BY word) USING (word)
    WHERE live
)
SELECT word, toks FROM step WHERE NOT live
"""

DECODE_SQL = """
SELECT list_aggregate(list_select(getvariable('latin'), list_transform(ids, lambda id: id + 1)), 'string_agg', '')
FROM coded ORDER BY doc
"""


def read_ranks(path: str) -> bytes:
    """The rank file: a line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Merges and decodes for one rank file inside a Python worker."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines()) if t}
        self.known = set(self.ranks.values())
        self.split = regex.compile(SPLIT).findall
        self.bytes_to_id = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.inside_space: set[str] = set()
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        found = [(self.ranks[a], self.ranks[b], r) for t, r in self.ranks.items() for k in range(1, len(t))
                 if (a := t[:k]) in self.ranks and (b := t[k:]) in self.ranks]
        left, right, merged = np.array(found, np.int64).T
        narrow = max(self.ranks.values()) < 1 << 16
        self.merge_sql = MERGE_SQL.format(tok="USMALLINT" if narrow else "INTEGER", bits=16 if narrow else 31,
                                          pair="UINTEGER" if narrow else "BIGINT")
        self.token = np.uint16 if narrow else np.int32
        self._table("merges", pair=(left << (16 if narrow else 31) | right).astype(np.uint32 if narrow else np.int64),
                    merged=merged.astype(self.token))
        by_id = {r: t.decode("latin-1") for t, r in self.ranks.items()}  # a character for each byte
        self._table("vocabulary", latin=[by_id.get(i) for i in range(max(by_id) + 1)], id=range(max(by_id) + 1))
        self.db.sql("SET VARIABLE latin = (SELECT list(latin ORDER BY id) FROM vocabulary)")

    def _table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.sql(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def close(self) -> None:
        """Give back all memory: the worker may run other operators next."""
        self.db.close()
        self.__dict__.clear()
        pa.default_memory_pool().release_unused()

    def merge(self, pieces: Iterable[str]) -> None:
        """Remember the ids of these pieces, as packed little-endian 32-bit numbers."""
        new = [p for p in pieces if p not in self.pieces]
        raw = [p.encode() for p in new]
        left = []
        for i, data in enumerate(raw):
            if data in self.ranks:
                self.pieces[new[i]] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG_PIECE:
                self.pieces[new[i]] = self._merge_long(data)
            else:
                left.append(i)
        if not left:
            return
        sizes = np.array([len(raw[i]) for i in left])
        flat = np.frombuffer(b"".join([raw[i] for i in left]), np.uint8)
        self._table("symbols", word=np.repeat(np.array(left, np.int32), sizes), pos=_positions(sizes),
                    tok=self.bytes_to_id[flat].astype(self.token))
        out = self.db.sql(self.merge_sql).to_arrow_table()
        words, lists = out.column("word").to_pylist(), out.column("toks").combine_chunks()
        data, ends = lists.values.to_numpy().astype("<u4").tobytes(), (lists.offsets.to_numpy() * 4).tolist()
        for word, start, end in zip(words, ends, ends[1:]):
            self.pieces[new[word]] = data[start:end]

    def _merge_long(self, data: bytes) -> bytes:
        """The same contraction for one long piece, its pairs in a heap by rank and position."""
        ranks, end = self.ranks, len(data)
        after = list(range(1, end + 1))  # where the token that starts here ends; 0: none starts here
        before = list(range(-1, end))
        heap = [(r, i, i + 2) for i in range(end - 1) if (r := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = after[i]
            if not middle or middle >= end or after[middle] != stop:
                continue  # one of the two tokens has merged with another since
            after[i], after[middle] = stop, 0
            if stop < end:
                before[stop] = i
                if (r := ranks.get(data[i:after[stop]])) is not None:
                    heapq.heappush(heap, (r, i, after[stop]))
            if i and (r := ranks.get(data[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        return b"".join([ranks[data[i:stop]].to_bytes(4, "little") for i, stop in enumerate(after) if stop])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text.

        No piece reaches over a single space, so texts are cut at spaces and each distinct
        part is split once. Texts with longer white space around a space are split whole.
        """
        if len(self.chunks) > REMEMBERED:
            self.pieces, self.chunks, self.inside_space = {}, {}, set()
        chunks, split = self.chunks, self.split
        cut = [text.split(" ") for text in texts]
        new = set()
        for parts in cut:
            new.update(parts[1:])
        new -= chunks.keys()
        self.inside_space.update([p for p in new if not p or p[0].isspace()])
        found = {p: split(" " + p) for p in new}
        own = [split(text if len(parts) > 1 and not self.inside_space.isdisjoint(parts[1:]) else parts[0])
               for text, parts in zip(texts, cut)]
        self.merge(set().union(*found.values(), *own))
        ids = self.pieces
        for part, pieces in found.items():
            chunks[part] = b"".join([ids[p] for p in pieces])
        out = []
        for parts, pieces in zip(cut, own):
            packed = [ids[p] for p in pieces]
            if len(parts) > 1 and self.inside_space.isdisjoint(parts[1:]):
                packed += [chunks[p] for p in parts[1:]]
            out.append(b"".join(packed))
        return out

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that packed ids stand for; an id outside the vocabulary raises."""
        ids = np.frombuffer(b"".join(packed), "<i4")
        if not self.known.issuperset(np.unique(ids).tolist()):
            raise ValueError("an id is not in the vocabulary")
        ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
        self._table("coded", doc=range(len(packed)), ids=pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)))
        return [(x or "").encode("latin-1") for x, in self.db.sql(DECODE_SQL).fetchall()]


def _positions(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on inside each of the groups of these sizes."""
    return (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)


def encode(spark: SparkSession, docs: DataFrame, rank_file: str, text: str = "text",
           decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian 32-bit ids) to every row of ``docs``.

    With ``decoded``, the ids are decoded again into ``decoded`` (binary), so that a job can
    prove that nothing was lost. A null text encodes as the empty text: no ids. Columns of
    these names that ``docs`` has already are replaced; an empty table gives an empty table.
    """
    ready(spark)
    ranks = read_ranks(rank_file)
    new = {"token_ids": T.BinaryType()} | ({"decoded": T.BinaryType()} if decoded else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codec(ranks)
        for batch in batches:
            for part in slices(batch, text, 3_000_000):
                ids = own.encode(strings(part, text))
                columns = {"token_ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array(own.decode(ids), pa.binary())
                yield put(part, **columns)
        own.close()

    return docs.mapInArrow(run, with_fields(docs, **new))


def decode(spark: SparkSession, encoded: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary) to rows that hold packed ids; null ids decode to no bytes."""
    ready(spark)
    ranks = read_ranks(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codec(ranks)
        for batch in batches:
            for part in slices(batch, ids, 5_000_000):
                packed = [x or b"" for x in part.column(ids).to_pylist()]
                yield put(part, decoded=pa.array(own.decode(packed), pa.binary()))
        own.close()

    return encoded.mapInArrow(run, with_fields(encoded, decoded=T.BinaryType()))
