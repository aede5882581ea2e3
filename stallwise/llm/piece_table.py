"""Incremental dictionary encoding of text pieces, with cost proportional to the batch size."""

from __future__ import annotations

from itertools import islice

import numpy as np

from stallwise.llm.arrays import GOLDEN_RATIO_64, to_binary_array, mix64

# Keys are 16 bytes: the piece's bytes, zero padding, and its length in the last byte.
_KEY_BYTES = 15
_LOW_MASKS = np.array([(1 << 8 * min(size, 8)) - 1 for size in range(16)], np.uint64)
_HIGH_MASKS = np.array(
    [(1 << 8 * max(size - 8, 0)) - 1 for size in range(16)], np.uint64
)


class PieceTable:
    """A hash table with linear probing. Two pieces share an ID only if their bytes are equal."""

    def __init__(self):
        self._count = 0
        self._slots = np.zeros(0, np.int32)
        self._low = np.zeros(0, np.uint64)
        self._high = np.zeros(0, np.uint64)
        self._long_keys: dict[bytes, int] = {}

    def __len__(self) -> int:
        return self._count

    def number(
        self, raw: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID of each piece and, for each new ID, the index of one piece that has it.

        ``offsets`` must strictly increase from 0 to ``len(raw)``. IDs are sequential across calls.
        """
        low, high = self._keys(raw, offsets)
        if (min_capacity := 2 * (self._count + len(low))) > len(self._slots):
            self._lay_out(1 << min_capacity.bit_length())
        ids = np.empty(len(low), np.int64)
        pending = np.arange(len(low))
        slots = self._places(low, high)
        new_indices = [pending[:0]]
        while len(pending):
            stored_ids = self._slots.take(slots).astype(np.int64)
            candidates = np.flatnonzero(stored_ids < 0)
            # When several pieces probe the same empty slot, the last write wins.
            self._slots[slots[candidates]] = candidates
            inserted = candidates[self._slots[slots[candidates]] == candidates]
            self._add(low[inserted], high[inserted], slots[inserted])
            new_indices.append(pending[inserted])
            stored_ids[candidates] = self._slots[slots[candidates]]
            ids[pending] = stored_ids
            is_collision = (self._low.take(stored_ids) != low) | (
                self._high.take(stored_ids) != high
            )
            collisions = np.flatnonzero(is_collision)
            pending = pending[collisions]
            low = low[collisions]
            high = high[collisions]
            slots = (slots[collisions] + 1) & (len(self._slots) - 1)
        return ids, np.concatenate(new_indices)

    def mark(self) -> tuple[int, int]:
        """Return a savepoint for :meth:`roll_back`."""
        return self._count, len(self._long_keys)

    def roll_back(self, savepoint: tuple[int, int]) -> None:
        """Remove the pieces added after the savepoint. The remaining pieces keep their IDs."""
        self._count, long_count = savepoint
        self._long_keys = dict(islice(self._long_keys.items(), long_count))
        self._lay_out(len(self._slots))

    def _keys(
        self, raw: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return both halves of each key. Pieces too long to inline get a surrogate ID and length 0."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        padded = np.append(raw, np.zeros(_KEY_BYTES, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        low = uint64_view[starts] & _LOW_MASKS.take(sizes, mode="clip")
        high = sizes.astype(np.uint64) << 56
        wide_idx = np.flatnonzero(sizes > 8)
        high[wide_idx] |= uint64_view[starts[wide_idx] + 8] & _HIGH_MASKS.take(
            sizes[wide_idx], mode="clip"
        )
        long_idx = wide_idx[sizes[wide_idx] > _KEY_BYTES]
        long_keys = self._long_keys
        long_pieces = (
            to_binary_array(raw, sizes).take(long_idx).to_numpy(zero_copy_only=False)
        )
        low[long_idx], high[long_idx] = [
            long_keys.setdefault(piece, len(long_keys)) for piece in long_pieces
        ], 0
        return low, high

    def _places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix64(low * GOLDEN_RATIO_64 + high).view(np.int64) & (
            len(self._slots) - 1
        )

    def _add(self, low: np.ndarray, high: np.ndarray, slots: np.ndarray) -> None:
        self._slots[slots] = np.arange(self._count, self._count + len(slots))
        self._low = write_with_resize(self._low, self._count, low)
        self._high = write_with_resize(self._high, self._count, high)
        self._count += len(slots)

    def _lay_out(self, size: int) -> None:
        self._slots = np.full(size, -1, np.int32)
        ids = np.arange(self._count, dtype=np.int32)
        slots = self._places(self._low[: self._count], self._high[: self._count])
        while len(ids):
            is_empty = self._slots[slots] < 0
            self._slots[slots[is_empty]] = ids[is_empty]
            is_collision = self._slots[slots] != ids
            ids = ids[is_collision]
            slots = (slots[is_collision] + 1) & (size - 1)


def write_with_resize(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the buffer, reallocating it if it is too small."""
    stop = start + len(values)
    if stop > len(buffer):
        existing = buffer[:start]
        buffer = np.empty(2 * stop, buffer.dtype)
        buffer[:start] = existing
    buffer[start:stop] = values
    return buffer
