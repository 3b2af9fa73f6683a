"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) for arrays of hashed keys."""

import math
from dataclasses import dataclass

import numpy as np

_SLOTS = 4
_MAX_LOAD = 0.9
_MAX_KICKS = 500


@dataclass
class CuckooFilter:
    """An approximate set of uint64 hashes with no false negatives and a false positive rate of at most 1 in 8,000.

    Each key takes about two bytes: a 16-bit fingerprint in one of its two buckets, where 0 marks a free slot.
    Fingerprints that don't fit overflow into `stash`, so an overloaded filter is slower but still correct.
    """

    buckets: np.ndarray
    stash: np.ndarray

    @classmethod
    def with_capacity(cls, n_keys: int) -> "CuckooFilter":
        n_buckets = (
            1 << (max(1, math.ceil(n_keys / _MAX_LOAD / _SLOTS)) - 1).bit_length()
        )
        return cls(np.zeros((n_buckets, _SLOTS), "<u2"), np.zeros(0, "<i8"))

    @classmethod
    def from_bytes(cls, content: bytes) -> "CuckooFilter":
        buckets_offset = 8 + 8 * int.from_bytes(content[:8], "little")
        buckets = np.frombuffer(content, "<u2", offset=buckets_offset).reshape(
            -1, _SLOTS
        )
        return cls(buckets.copy(), np.frombuffer(content[8:buckets_offset], "<i8"))

    def to_bytes(self) -> bytes:
        return (
            len(self.stash).to_bytes(8, "little")
            + self.stash.astype("<i8").tobytes()
            + self.buckets.tobytes()
        )

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bucket, fingerprint = self._locate(keys)
        slots = np.hstack(
            [self.buckets[bucket], self.buckets[self._other(bucket, fingerprint)]]
        )
        return (slots == fingerprint[:, None]).any(axis=1) | np.isin(
            self._entry(bucket, fingerprint), self.stash
        )

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys. Each round places one fingerprint per bucket; evicted ones retry in their alternate bucket."""
        bucket, fingerprint = self._locate(np.sort(keys))
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(bucket):
                return
            target, insert_idx = np.unique(bucket, return_index=True)
            is_free = self.buckets[target] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(_SLOTS, size=len(target)),
            )
            self.buckets[target, slot], fingerprint[insert_idx] = (
                fingerprint[insert_idx],
                self.buckets[target, slot],
            )
            bucket[insert_idx] = self._other(target, fingerprint[insert_idx])
            bucket = bucket[fingerprint != 0]
            fingerprint = fingerprint[fingerprint != 0]
        self.stash = np.append(self.stash, self._entry(bucket, fingerprint))

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys. Each key must have been inserted previously."""
        bucket, fingerprint = self._locate(keys)
        for _ in range(2):
            for slot in self.buckets.T:
                matches = np.flatnonzero(slot[bucket] == fingerprint)
                matched_buckets, first_idx = np.unique(
                    bucket[matches], return_index=True
                )
                slot[matched_buckets] = 0
                bucket = np.delete(bucket, matches[first_idx])
                fingerprint = np.delete(fingerprint, matches[first_idx])
            bucket = self._other(bucket, fingerprint)
        entries, counts = np.unique(self.stash, return_counts=True)
        np.subtract.at(
            counts, np.searchsorted(entries, self._entry(bucket, fingerprint)), 1
        )
        self.stash = np.repeat(entries, counts)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys % len(self.buckets)).astype(np.int64), np.maximum(
            keys >> 48, 1
        ).astype(np.int64)

    def _other(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return bucket ^ ((fingerprint * 0x5BD1E995 >> 8) % len(self.buckets))

    def _entry(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return np.minimum(bucket, self._other(bucket, fingerprint)) << 16 | fingerprint
