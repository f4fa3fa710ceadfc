"""A fixed-size memoization cache for byte strings, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartline.llm.arrays import to_byte_buffers


class MemoCache:
    """A direct-mapped cache that stores keys and values interleaved in a single buffer.

    It uses a third of the memory of a dict. A key evicted by a hash collision is recomputed. When
    the buffer is full, the newer half is evicted, because frequent keys tend to appear early.
    """

    def __init__(self, size_bytes: int):
        self._data = np.empty(size_bytes // 2, np.uint8)
        self._offsets = np.zeros(size_bytes // 24, np.int32)
        self._entry_by_hash = np.zeros(size_bytes // 12, np.int32)
        # The first two entries are a sentinel empty key and its value. Unused slots point to them.
        self._entries = 2

    def values_of(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each key's value, computing and caching any misses. Keys must be non-empty."""
        hashes = np.fromiter(
            map(hash, keys.to_numpy(zero_copy_only=False)), np.int64, len(keys)
        )
        slots = hashes % len(self._entry_by_hash)
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.binary(), self._entries, buffers)
        entries = self._entry_by_hash[slots]

        misses = np.flatnonzero(pc.not_equal(cached.take(entries), keys))
        computed = compute(keys.take(misses))
        value_indices = np.arange(len(keys))
        value_indices[misses] = len(keys) + np.arange(len(misses))
        values = pa.concat_arrays([cached.take(entries + 1), computed]).take(
            value_indices
        )
        self._remember(slots[misses], keys.take(misses), computed)
        return values

    def _remember(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        interleaved_indices = np.arange(2 * len(keys)).reshape(2, -1).T.ravel()
        data, offsets = to_byte_buffers(
            pa.concat_arrays([keys, values]).take(interleaved_indices)
        )
        first_entry = self._entries
        start = int(self._offsets[self._entries])
        if first_entry + len(offsets) > len(self._offsets) or start + len(data) > len(
            self._data
        ):
            self._entries = max(first_entry // 4 * 2, 2)
            self._entry_by_hash[self._entry_by_hash >= self._entries] = 0
            return
        self._data[start : start + len(data)] = data
        self._offsets[first_entry : first_entry + len(offsets)] = start + offsets
        self._entry_by_hash[slots] = first_entry + 2 * np.arange(len(keys))
        self._entries += len(interleaved_indices)
