"""Segment-level text encoding with a cache, so frequent words are encoded only once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireloom.llm.arrays import iter_bounded_slices, to_utf8_buffer

_ID_LIST_TYPE = pa.list_(pa.int32())

# These settings bound worker memory usage and do not affect results.
_REMEMBERED_BYTES = 64 << 20
_ENCODE_BATCH_BYTES = 2 << 10
_CACHE_DECAY = 0.75


class SegmentEncoder:
    """Splits texts at boundaries no token can span and caches the token IDs of frequent segments.

    ``find_boundaries`` returns the positions at which a UTF-8 buffer can safely be split, and
    ``encode_segments`` returns the token IDs of each segment in a list.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_segments: Callable[[list[str]], Iterable[list[int]]],
    ) -> None:
        self._find_cuts = find_boundaries
        self._encode_segments = encode_segments
        self._segments = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Texts must not be null."""
        return _concat_id_lists(map(self._encode_slice, iter_bounded_slices(texts)))

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[self._find_cuts(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._look_up(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct segments, encoding and caching any cache misses."""
        input_indices = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        hit_slots = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(segments), -1)
        slots[input_indices[hit_slots]] = hit_slots
        miss_indices = np.flatnonzero(slots < 0)
        slots[miss_indices] = len(self._segments) + np.arange(len(miss_indices))
        new_segments = segments.take(miss_indices)
        self._segments = pa.concat_arrays([self._segments, new_segments])
        new_ids = map(
            self._encode_new, iter_bounded_slices(new_segments, _ENCODE_BATCH_BYTES)
        )
        self._ids = _concat_id_lists([self._ids, *new_ids])
        self._uses = np.append(self._uses, np.zeros(len(new_segments), np.float32))
        self._uses[slots] += 1
        ids = self._ids.take(slots)
        if self._segments.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        return ids

    def _encode_new(self, segments: pa.Array) -> pa.ListArray:
        values, offsets = array("i"), array("i", [0])
        for ids in self._encode_segments(
            segments.to_numpy(zero_copy_only=False).tolist()
        ):
            values.fromlist(ids)
            offsets.append(len(values))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(values))

    def _forget(self) -> None:
        """Evict the least frequently used segments to halve the cache, then decay usage counts."""
        usage_order = np.argsort(-self._uses, kind="stable")
        cumulative_bytes = (
            pc.binary_length(self._segments).to_numpy()[usage_order].cumsum()
        )
        retained = usage_order[cumulative_bytes <= cumulative_bytes[-1] // 2]
        self._segments, self._ids = self._segments.take(retained), self._ids.take(
            retained
        )
        self._uses = self._uses[retained] * _CACHE_DECAY


def _concat_id_lists(parts: Iterable[pa.ListArray]) -> pa.ListArray:
    return pa.concat_arrays([pa.array([], _ID_LIST_TYPE), *parts])
