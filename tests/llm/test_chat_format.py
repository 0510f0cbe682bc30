"""Round trips of made-up conversations, with control strings in their texts."""

from __future__ import annotations

import os
import random

from encore.llm import chat_format as cf

PARTS = ["<|", "<\\|", "<|end|>\n", "<|turn|>", "</s>", "<\\\\s>", "[INST]", "[\\/INST]", "<", "[", "\\", "|", "\n", " ", "é🙂", "text", ""]


def test_conversations_come_back(spark):
    draw = random.Random(9)
    turns, wanted = [], {}
    for conv in range(150):
        own = [(k, draw.choice(["user", "assistant", "sys<|tem"]), "".join(draw.choices(PARTS, k=draw.randint(0, 9)))) for k in range(draw.randint(1, 6))]
        wanted[conv] = own
        turns += [(conv, *t) for t in own]
    turns += [(900, 0, None, None), (900, None, "assistant", "first"), (900, 1, "assistant", "same"), (900, 1, "assistant", "same")]
    wanted[900] = [(None, "assistant", "first"), (0, "", ""), (1, "assistant", "same"), (1, "assistant", "same")]
    draw.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = cf.format_conversations(spark, frame, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    back = {r.conv_id: r for r in cf.read_back(spark, made).collect()}
    assert back.keys() == wanted.keys()
    for conv, own in wanted.items():
        assert [tuple(t) for t in back[conv].turns] == [(r, t) for _, r, t in own]
        assert back[conv].loss_text == "".join(t for _, r, t in own if r == "assistant")
    for r in made.collect():
        assert len(r.token_ids) == len(r.loss_mask)
        own = cf._tokenizer(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read())
        under = own.decode([i for i, on in zip(r.token_ids, r.loss_mask) if on])
        assert cf.unescape(under) == "".join(t for _, role, t in wanted[r.conv_id] if role == "assistant")
    assert cf.format_conversations(spark, frame.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
