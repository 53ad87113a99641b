"""Utilities for slicing Arrow batches by size and handling ragged arrays as values and offsets."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Vectorised text processing allocates about 20x the input size in temporary arrays.
SLICE_BYTES = 1 << 20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB unless the session already has a limit configured.

    Every running task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "8m")


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array by splitting ``values`` at ``offsets``, without copying the values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls count as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for each run of equal keys. Empty input yields one empty run."""
    return pairwise(
        [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    )


def slice_by_weight(weights: np.ndarray) -> list[slice]:
    """Return slices of whole rows, each with a total weight of about ``SLICE_BYTES``."""
    return [
        slice(*run)
        for run in iter_key_runs(lengths_to_offsets(weights)[:-1] // SLICE_BYTES)
    ]


def slice_by_text_size(texts: pa.Array) -> list[slice]:
    """Return slices of whole rows, each with about ``SLICE_BYTES`` of text."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy())


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_text_size(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        text.cast("string")
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size without splitting groups. Input must be sorted by ``key``.

    This lets one call process many small groups, whereas ``applyInArrow`` makes a call per group.
    """
    pending = []
    for batch in batches:
        for rows in slice_by_text_size(batch["text"]):
            chunk = batch[rows]
            *_, (last_group_start, _) = iter_key_runs(chunk[key].to_numpy())
            if last_group_start or (pending and pending[0][key][0] != chunk[key][0]):
                yield pa.concat_batches([*pending, chunk[:last_group_start]])
                pending = []
            pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
