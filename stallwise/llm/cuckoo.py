"""A cuckoo filter (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014)."""

from __future__ import annotations

import random

import numpy as np

from stallwise.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500
_EMPTY = 0


class CuckooFilter:
    """An approximate membership filter for 64-bit keys that supports deletion.

    There are no false negatives, and the false positive rate is at most 1 in 8,000. A key's 16-bit
    fingerprint is stored in one of two buckets, each derivable from the other and the fingerprint.
    """

    def __init__(self, data: bytes):
        self._slots = np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from the keys, with a load factor of at most 50% to allow more inserts."""
        n_buckets = 1 << (2 * len(keys) // SLOTS_PER_BUCKET).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._slots.tobytes()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely absent."""
        fingerprints, primary, alternate = self._locate(keys)
        expected = fingerprints[:, None]
        return (
            (self._slots[primary] == expected) | (self._slots[alternate] == expected)
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert the keys. Return False if the filter overflowed and must be rebuilt."""
        self._slots = self._slots.copy()
        rng = random.Random(0)
        return all(self._place(*entry, rng) for entry in zip(*self._locate(keys)))

    def delete(self, keys: np.ndarray) -> None:
        """Delete inserted keys. Deleting any other key may remove a colliding key's fingerprint."""
        self._slots = self._slots.copy()
        for fingerprint, primary, alternate in zip(*self._locate(keys)):
            if not self._replace(primary, fingerprint, _EMPTY):
                self._replace(alternate, fingerprint, _EMPTY)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        fingerprints = np.maximum(keys >> 48, 1).astype(np.uint16)
        primary = keys % len(self._slots)
        return fingerprints, primary, self._other(primary, fingerprints)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ mix64(fingerprints.astype(np.uint64))) % len(self._slots)

    def _place(
        self, fingerprint: int, primary: int, alternate: int, rng: random.Random
    ) -> bool:
        if self._replace(primary, _EMPTY, fingerprint):
            return True
        bucket = alternate
        for _ in range(_MAX_KICKS):
            if self._replace(bucket, _EMPTY, fingerprint):
                return True
            slot = rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._slots[bucket, slot] = (
                self._slots[bucket, slot],
                fingerprint,
            )
            bucket = self._other(bucket, np.array([fingerprint]))[0]
        return False

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        entries = self._slots[bucket].tolist()
        if old in entries:
            self._slots[bucket, entries.index(old)] = new
        return old in entries
