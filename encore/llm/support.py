"""What the operators of this package share: shipping code, slicing batches, packed numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.session import ship_package


def ready(spark: SparkSession) -> None:
    """Let Python workers import this package where the session names a shared folder.

    Without one, the package is expected on the workers (``--py-files`` or an installation).
    """
    if spark.conf.get("spark.checkpoint.dir", None):
        ship_package(spark)


def slices(batch: pa.RecordBatch, column: str, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose ``column`` holds about ``most`` bytes each (one row at least),
    so that what a task keeps besides a batch doesn't depend on how long its texts are."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first = 0
    while first < batch.num_rows:
        last = int(ends.searchsorted(ends[first] + most, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def strings(batch: pa.RecordBatch, column: str) -> list[str]:
    """A string column as Python strings; null reads as the empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


def with_fields(df: DataFrame, **fields: T.DataType) -> T.StructType:
    """The schema of ``df`` with these columns at its end; one of the same name gives way."""
    taken = {name.lower() for name in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    return T.StructType(kept + [T.StructField(name, kind, True) for name, kind in fields.items()])


def put(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with these columns at its end, in the order that :func:`with_fields` states."""
    taken = {name.lower() for name in columns}
    kept = [i for i, name in enumerate(batch.schema.names) if name.lower() not in taken]
    names = [batch.schema.names[i] for i in kept] + list(columns)
    return pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + list(columns.values()), names)
