"""The wide listening table for readers who may not see personal data."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.star import WIDE_COLUMNS
from encore.plans.layers import Layers
from encore.session import new_run_dir

#: Columns of the wide table that name a person, besides the id.
NAMES = ("user_name",)


def token(value: str, secret: str) -> Column:
    """A keyed hash (HMAC-SHA256) of a column, in hex; null stays null.

    Nobody can find a value from its token without the secret, not even by trying all values. Equal
    secrets give equal tokens in every run. The secret is part of the running job's plan, so keep
    query plans and event logs from those who must not see it.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.encode(F.col(value).cast("string"), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def masked(wide: DataFrame, secret: str) -> DataFrame:
    """Rows of the wide table with ``listener_token`` in place of ``user_id`` and without names."""
    return wide.select(*(token(c, secret).alias("listener_token") if c == "user_id" else F.col(c) for c in WIDE_COLUMNS if c not in NAMES))


def publish_masked(spark: SparkSession, root: str, secret: str, out: str) -> DataFrame:
    """Store the masked form of the current wide table in the new folder ``out``, and read it."""
    masked(Layers(spark, root).wide("current"), secret).write.parquet(out)
    return spark.read.parquet(out)


def masked_listening_table(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """The masked table, stored apart from all others in the shared folder. Without a ``secret``, a
    random one is drawn and forgotten, so these tokens can't be linked to those of other runs."""
    return publish_masked(spark, root, secrets.token_hex(32) if secret is None else secret, new_run_dir(spark, "masked"))
