"""Executor-side helpers for Arrow text arrays: size-bounded slicing and zero-copy byte access."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Maximum bytes of text a task processes at a time. Limits memory use without affecting results.
MAX_SLICE_BYTES = 6 << 20


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_bounded_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = to_utf8_buffer(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end


def iter_bounded_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their ``text`` column, using `iter_bounded_slices`."""
    for batch in batches:
        offset = 0
        for texts in iter_bounded_slices(batch["text"]):
            yield batch.slice(offset, len(texts))
            offset += len(texts)
    # Release unused memory at the end of the task; the idle worker would otherwise retain it.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def each_value(values: pa.Array) -> Iterator:
    """Lazily convert the values to Python objects."""
    return (value.as_py() for value in values)


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert a list of NumPy arrays to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate([np.empty(0, dtype), *arrays])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the ``values`` between each pair of consecutive offsets into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
