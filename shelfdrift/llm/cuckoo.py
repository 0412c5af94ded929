"""A cuckoo filter: approximate membership with deletion (Fan et al., 2014)."""

import random

import numpy as np

from shelfdrift.llm.batches import mix64

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500


class CuckooFilter:
    """Stores 16-bit fingerprints of random 64-bit keys, each in one of two four-slot buckets.

    There are no false negatives, and the false positive rate is about 1 in 8,000.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from the keys, with a load factor of at most 50%."""
        num_buckets = 1 << (2 * len(keys) // SLOTS_PER_BUCKET + 1).bit_length()
        while not (
            cuckoo_filter := cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2"))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter written by :meth:`to_bytes`."""
        return cls(np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        """Serialize the slots in order; zero marks an empty slot."""
        return self.table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        fingerprints, primary, alternate = self._homes(keys)
        expected = fingerprints[:, None]
        return (
            (self.table[primary] == expected) | (self.table[alternate] == expected)
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return ``False`` if the filter overflowed and must be rebuilt."""
        rng = random.Random(0)
        return all(self._place(*entry, rng) for entry in zip(*self._homes(keys)))

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key may remove a colliding one."""
        for fingerprint, *buckets in zip(*self._homes(keys)):
            if not any(self._replace(bucket, fingerprint, 0) for bucket in buckets):
                raise KeyError("the key is not in the filter")

    def _homes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        primary = (keys % np.uint64(len(self.table))).astype(np.int64)
        return fingerprints, primary, primary ^ self._jumps(fingerprints)

    def _jumps(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            mix64(fingerprints.astype(np.uint64)) % np.uint64(len(self.table))
        ).astype(np.int64)

    def _place(
        self, fingerprint: int, primary: int, bucket: int, rng: random.Random
    ) -> bool:
        if self._replace(primary, 0, fingerprint):
            return True
        for _ in range(MAX_KICKS):
            if self._replace(bucket, 0, fingerprint):
                return True
            slot = rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self.table[bucket, slot] = (
                self.table[bucket, slot],
                fingerprint,
            )
            bucket ^= self._jumps(np.array([fingerprint]))[0]
        return False

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self.table[bucket].tolist()
        if found := int(old) in slots:
            self.table[bucket, slots.index(int(old))] = new
        return found
