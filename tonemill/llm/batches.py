"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.shipping import ship_package

Batches = Iterable[pa.RecordBatch]
ColumnBatches = Iterator[Sequence]

SLICE_BYTES = 2 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], ColumnBatches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield sequences of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def slice_batches_by_bytes(
    batches: Batches, target_bytes: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that ``column`` exceeds ``target_bytes`` by at most one value per slice."""
    for batch in batches:
        for start, stop in chunk_ranges_by_cost(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)


def chunk_ranges_by_cost(
    costs: np.ndarray, target_cost: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges that exceed ``target_cost`` by at most their last item."""
    return runs(sizes_to_offsets(costs)[:-1] // target_cost)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, stop) indices of each run of consecutive equal values."""
    return pairwise([*np.flatnonzero(run_start_mask(values)).tolist(), len(values)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous layout, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``values``, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``data`` at the given element offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)
