"""The published state of a stored star: which folders make up each table right now.

A refresh never changes a file that readers may be using. It writes new folders next to the old
ones and at the end one small file that lists the folders of all tables. That file appears as a
whole, so a reader gets either the star before the refresh or the one after it. Folders that no
longer belong to any table stay until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = ("generation string, buckets long, fact_ids long, applied map<string, long>, "
           "tables map<string, array<struct<bucket: long, folder: string>>>")


@dataclass(frozen=True)
class Star:
    """One published state. ``tables`` maps a table (``gold/tracks``) to its (bucket, folder) pairs,
    ``applied`` a source (``tracks/feed1``) to the last micro-batch that it counts in."""

    root: str
    generation: str
    buckets: int
    fact_ids: int
    run: int = 0
    applied: dict[str, int] = field(default_factory=dict)
    tables: dict[str, list[tuple[int, str]]] = field(default_factory=dict)

    @property
    def home(self) -> str:
        """Where landed batches and streaming progress of this generation lie."""
        return f"{self.root}/{self.generation}"

    def folders(self, table: str, buckets: Iterable[int] | None = None) -> list[str]:
        wanted = None if buckets is None else set(buckets)
        return [f"{self.root}/{folder}" for bucket, folder in self.tables.get(table, []) if wanted is None or bucket in wanted]

    def read(self, spark: SparkSession, table: str, schema: T.StructType | str | None = None,
             buckets: Iterable[int] | None = None) -> DataFrame:
        """Rows of a table, or of some of its buckets. A table without any folder needs a ``schema``."""
        found = self.folders(table, buckets)
        if not found:
            if schema is None:
                raise ValueError(f"the star at {self.root} has no table {table}")
            return spark.createDataFrame([], schema)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(*found)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder is there; any other failure to read it is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def current(spark: SparkSession, root: str) -> Star | None:
    """The newest published state under ``root``, or None if nothing was published there."""
    root = root.rstrip("/")
    if not exists(spark, f"{root}/published"):
        return None
    states = spark.read.schema(f"{POINTER}, run string").parquet(f"{root}/published")
    newest = states.agg(F.max("run")).first()[0]
    row = states.where(F.col("run") == newest).first()
    tables = {name: [(p.bucket, p.folder) for p in parts] for name, parts in row.tables.items()}
    return Star(root, row.generation, row.buckets, row.fact_ids, int(newest.split("-")[0]), dict(row.applied), tables)


def publish(spark: SparkSession, star: Star) -> None:
    """Make ``star`` the state that readers get from now on."""
    row = (star.generation, star.buckets, star.fact_ids, star.applied, star.tables)
    spark.createDataFrame([row], POINTER).coalesce(1).write.parquet(
        f"{star.root}/published/run={star.run:010d}-{uuid.uuid4().hex[:8]}")


def leaf_folders(spark: SparkSession, root: str, folder: str) -> list[tuple[int, str]]:
    """(bucket, folder) for each ``bucket=`` folder with files under ``root/folder``."""
    files = spark.read.schema("bucket long").parquet(f"{root}/{folder}").inputFiles()
    found = {int(f.rsplit("/bucket=", 1)[1].split("/")[0]) for f in files}
    return [(bucket, f"{folder}/bucket={bucket}") for bucket in sorted(found)]


def write_buckets(rows: DataFrame, root: str, folder: str) -> list[tuple[int, str]]:
    """Store ``rows`` by their ``bucket`` column in a new folder; returns its (bucket, folder) pairs.

    Rows of a bucket are brought together first, so that a bucket is a few files; Spark splits a
    bucket that is much larger than the others.
    """
    rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/{folder}")
    return leaf_folders(rows.sparkSession, root, folder)
