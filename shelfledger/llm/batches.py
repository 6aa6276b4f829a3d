"""Helpers for running NumPy code on a Spark task's Arrow batches in bounded memory."""

import gc
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

SLICE_BYTES = 4 << 20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def text_to_binary(column: str = "text") -> Column:
    """Cast text to binary, treating null as empty. This keeps text that was truncated mid-character readable."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def apply_text_udf(
    df: DataFrame, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column of ``df`` as an Arrow UDF, a few megabytes at a time."""

    @arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    _limit_arrow_batch_size(df.sparkSession)
    return process_texts(text_to_binary())


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on a DataFrame with a binary ``text`` column, in batches of a few megabytes."""

    def process_batches(batches: Batches) -> Batches:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into consecutive row slices. Only a slice's last text can push it over ``slice_bytes``."""
    start_offsets = byte_view(texts)[1][:-1]
    split_indices = np.flatnonzero(np.diff(start_offsets // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def broadcast_lazy(
    spark: SparkSession, factory: Callable[[], object]
) -> Callable[[], object]:
    """Broadcast ``factory`` and return a getter that lazily builds its result once per Python worker.

    The result is reused across tasks, so it may hold a cache. Objects captured by ``factory`` must be bounded in size.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> object:
        state = broadcast.value
        if "built" not in state:
            # On a reused worker, first release memory left over from earlier jobs.
            gc.collect()
            pa.default_memory_pool().release_unused()
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]

    return get_or_create


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and value offsets. The inverse of :func:`byte_view`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal, non-null keys, followed by the end index of the last one."""
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_boundary)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch input sorted by ``keys`` so that no group spans two batches. The caller must keep groups small."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_bounds(combined, keys)[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the user set it, since Spark holds several off-heap copies of a batch."""
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, SLICE_BYTES)
