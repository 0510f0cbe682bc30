"""Chat formatting with a loss mask that is aligned to token offsets.

A conversation is rendered once and encoded once. The spans of its assistant texts and the
spans of its tokens are both sorted, so binary search finds the tokens that carry loss. Markers of
turns are tokens of their own, added to the tokenizer's, so no token reaches from one into a text. Control
strings inside texts get a backslash after their first character, or one more if they have some
already, so that no text can open or close a turn and every text can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from encore.llm.support import ready, slices

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Starts of this template's markers, and the markers of other common ones.
_CONTROL = re.compile(r"<(\\*)(\||/?s>)|\[(\\*)(/?INST\])")
_ESCAPED = re.compile(r"<\\(\\*)(\||/?s>)|\[\\(\\*)(/?INST\])")
_READ = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """The text with every control string broken by a backslash."""
    return _CONTROL.sub(lambda m: f"<\\{m[1]}{m[2]}" if m[2] else f"[\\{m[3]}{m[4]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: f"<{m[1]}{m[2]}" if m[2] else f"[{m[3]}{m[4]}", text)


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the texts to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        role, text = escape(role), escape(text)
        at += len(TURN) + len(role) + len(TEXT)
        if role == learn and text:
            spans.append((at, at + len(text)))
        at += len(text) + len(END)
        parts += [TURN, role, TEXT, text, END]
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _READ.findall(formatted)]


def masked(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which tokens meet the spans, and the parts of the text under those tokens."""
    mask, parts = np.zeros(len(offsets), bool), []
    for start, end in spans:
        first, last = np.searchsorted(offsets[:, 1], start, side="right"), np.searchsorted(offsets[:, 0], end, side="left")
        mask[first:last] = True
        if first < last:
            parts.append((int(offsets[first, 0]), int(offsets[last - 1, 1])))
    return mask, parts


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    own = Tokenizer.from_str(definition)
    own.encode_special_tokens = True
    own.add_tokens([AddedToken(marker, normalized=False) for marker in (TURN, TEXT, END)])
    own.post_processor = processors.ByteLevel(trim_offsets=False)
    return own


def format_conversations(spark: SparkSession, turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row for each ``conv_id`` of ``turns(conv_id, turn, role, text)``.

    The markers of turns get the three ids after those of ``tokenizer_file``; a model that learns
    from the result needs room for them. Returns ``formatted``, ``token_ids``, ``loss_mask`` (1 for tokens of assistant texts) and
    ``loss_spans`` (start and end of the text under the mask, in code points). Turns follow
    each other by number, then by role and text; repeated rows stay. Null roles and texts are
    empty. A conversation is one row of the result, so its turns come together in one task.
    """
    ready(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    own = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rendered = [render([(t["role"], t["text"]) for t in row]) for row in part.column("turns").to_pylist()]
                columns = [[], [], []]
                for (text, spans), coded in zip(rendered, tokenizer.encode_batch([t for t, _ in rendered], add_special_tokens=False)):
                    mask, parts = masked(np.array(coded.offsets).reshape(-1, 2), spans)
                    for column, value in zip(columns, (coded.ids, mask.astype(np.int8), [x for p in parts for x in p])):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([t for t, _ in rendered], pa.string()), pa.array(columns[0], pa.list_(pa.int32())),
                     pa.array(columns[1], pa.list_(pa.int8())), pa.array(columns[2], pa.list_(pa.int32()))],
                    ["conv_id", "formatted", "token_ids", "loss_mask", "loss_spans"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {kind}, formatted string, token_ids array<int>, loss_mask array<tinyint>, loss_spans array<int>")


def read_back(spark: SparkSession, formatted: DataFrame) -> DataFrame:
    """``(conv_id, formatted, turns, loss_text)`` from rows of :func:`format_conversations`: the
    roles and texts that went in, and the plain text under the loss mask."""
    ready(spark)
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "formatted"):
                texts = part.column("formatted").to_pylist()
                loss = ["".join([unescape(text[a:b]) for a, b in zip(flat[::2], flat[1::2])])
                        for text, flat in zip(texts, part.column("loss_spans").to_pylist())]
                turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), part.column("formatted"), pa.array(turns, turn), pa.array(loss, pa.string())],
                                                 ["conv_id", "formatted", "turns", "loss_text"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans") \
        .mapInArrow(run, f"conv_id {kind}, formatted string, turns array<struct<role:string,text:string>>, loss_text string")
