"""Tokens against Python's own keyed hashes, and the masked table against the wide one."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from encore.plans import masking, model_tables


@pytest.mark.parametrize("secret", ["", "made up for this test", "é" * 70])
def test_tokens_are_keyed_hashes(spark, secret):
    rows = spark.createDataFrame([(1,), (None,), (-(2**40),)], "user_id long").select("user_id", masking.token("user_id", secret).alias("t"))
    for r in rows.collect():
        assert r.t == (None if r.user_id is None else hmac.new(secret.encode(), str(r.user_id).encode(), hashlib.sha256).hexdigest())


def test_masked_table(spark, odd):
    wide = {r.stream_id: r for r in model_tables.listen_wide_current(spark, odd).collect()}
    first, again, other = (masking.masked_listening_table(spark, odd, s).collect() for s in ("made up", "made up", None))
    assert sorted(first, key=str) == sorted(again, key=str)
    assert not {r.listener_token for r in first} & {r.listener_token for r in other} - {None}
    assert len(first) == len(wide) and "user_name" not in first[0] and "user_id" not in first[0]
    pairs = {(r.listener_token, wide[r.stream_id].user_id) for r in first}
    assert len({t for t, _ in pairs}) == len({u for _, u in pairs}) == len(pairs)
    assert all(r[c] == wide[r.stream_id][c] for r in first for c in r.__fields__ if c != "listener_token")
