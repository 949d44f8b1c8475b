"""Helpers for passing NumPy arrays through Spark with bounded memory and without a row per element."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from newsloom.session import default_settings

Batches = Iterable[pa.RecordBatch]

_MAX_BUCKET_TASKS = 10_000


def chunks(batches: Batches, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches into even chunks with at most ``max_bytes`` in ``column``, plus one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        num_chunks = end_offsets[-1] // max_bytes + 1
        split_points = np.searchsorted(
            end_offsets, end_offsets[-1] * np.arange(1, num_chunks) // num_chunks
        )
        for start, end in pairwise(np.unique([0, *split_points, batch.num_rows])):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain the chunks' memory.
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager:
    """Limit Spark's Arrow batches to at most one chunk for jobs run inside the ``with`` block."""
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes * 9 // 10)}
    return default_settings(spark, settings)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1], dtype=np.int32)
    return indices


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive offsets into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_arrays(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into values and offsets. This is the inverse of ``packed``."""
    parts = column.to_pylist()
    values = np.frombuffer(b"".join(parts), dtype)
    return (
        values,
        lengths_to_offsets(np.fromiter(map(len, parts), np.int64)) // values.itemsize,
    )


def pack_into_buckets(
    keys: np.ndarray, buckets: int, **arrays: np.ndarray
) -> dict[str, pa.Array]:
    """Partition arrays by ``keys % buckets`` into packed columns with one row per ``bucket``."""
    bucket_ids = (keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, sizes = np.unique(bucket_ids[order], return_counts=True)
    columns = {
        name: packed(values[order], lengths_to_offsets(sizes))
        for name, values in arrays.items()
    }
    return {"bucket": pa.array(unique_buckets, pa.int32()), **columns}


def group_by_bucket(df: DataFrame, buckets: int) -> GroupedData:
    """Group rows by ``bucket``.

    With few buckets, each gets its own partition, since hash partitioning would be skewed.
    """
    if buckets <= _MAX_BUCKET_TASKS:
        df = df.repartitionById(buckets, "bucket")
    return df.groupBy("bucket")


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Sum the matrices that ``partition_fn`` computes for each partition.

    The sum is aggregated by matrix row, so no task receives more than its share of the partial
    matrices, and only one matrix of the given shape is collected.
    """
    column_names = [f"c{column}" for column in range(shape[1])]

    def emit_nonzero_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
        matrix = partition_fn(batches)
        nonzero = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero, *matrix[nonzero].T.astype(np.float64)], ["row", *column_names]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in column_names)])
    sums = (
        df.mapInArrow(emit_nonzero_rows, schema)
        .groupBy("row")
        .agg(*map(F.sum, column_names))
        .toArrow()
    )
    row_indices, *columns = (column.to_numpy() for column in sums.columns)
    total = np.zeros(shape)
    total[row_indices] = np.column_stack(columns)
    return total


def save_arrays(spark: SparkSession, folder: str, **arrays: np.ndarray | float) -> None:
    """Save fixed-size model parameters as a new single-row Parquet table."""

    def serialize(array: np.ndarray | float) -> list[bytes]:
        np.save(buffer := BytesIO(), array)
        return [buffer.getvalue()]

    table = pa.table({name: serialize(array) for name, array in arrays.items()})
    spark.createDataFrame(table).write.parquet(folder)


def load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, keyed by name."""
    row = spark.read.parquet(folder).first()
    return {
        name: np.load(BytesIO(serialized)) for name, serialized in row.asDict().items()
    }
