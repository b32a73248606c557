"""Arrow batches in and out of a function that works on plain Python or numpy values."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

_ARROW = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def map_batches(
    df: DataFrame, schema: dict[str, str], start: Callable[[], Callable[[pa.RecordBatch], Iterator[list]]]
) -> DataFrame:
    """Apply a per-batch function in every task.

    `start` runs once per task (load models there) and returns a function from
    a record batch to an iterator of column lists in the order of `schema`.
    """
    names, types = list(schema), [_ARROW[t] for t in schema.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for columns in work(batch):
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in schema.items()))


def map_rows(df: DataFrame, schema: dict[str, str], work: Callable[[Iterator[tuple]], Iterator[tuple]], size: int = 1000) -> DataFrame:
    """Apply a function from all rows of a partition, in order, to output rows; nothing is held beyond `size` rows."""
    names, types = list(schema), [_ARROW[t] for t in schema.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        made = work(rows)
        while part := list(islice(made, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types, strict=True)], names=names)

    return df.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in schema.items()))
