"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from dataclasses import dataclass

import numpy as np

from crawlsieve.llm.common.arrays import mix64


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known 64-bit keys one-to-one to slots 0 to n - 1, and other keys to arbitrary slots.

    Each key hashes to one of n buckets. The bucket's ``pilot`` is either a seed under which all its
    keys hash to free slots or, for a single-key bucket, the bitwise complement of the key's slot.
    """

    pilots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash for one or more distinct keys, placing the largest buckets first."""
        num_keys = len(keys)
        if not num_keys or len(np.unique(keys)) < num_keys:
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        buckets = (keys % num_keys).astype(np.intp)
        sizes = np.bincount(buckets)[buckets]
        pilots = np.zeros(num_keys, np.int32)
        is_free = np.ones(num_keys, bool)
        for size in range(sizes.max(), 1, -1):
            pending = np.flatnonzero(sizes == size)
            while pending.size:
                pilots[buckets[pending]] += 1
                slots = _displaced_slots(
                    keys[pending], pilots[buckets[pending]], num_keys
                )
                collisions = ~is_free[slots] | (np.bincount(slots)[slots] > 1)
                failed = np.isin(buckets[pending], buckets[pending[collisions]])
                is_free[slots[~failed]] = False
                pending = pending[failed]
        pilots[buckets[sizes == 1]] = ~np.flatnonzero(is_free)
        return cls(pilots)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key."""
        pilots = self.pilots[keys % len(self.pilots)]
        return np.where(
            pilots < 0, ~pilots, _displaced_slots(keys, pilots, len(self.pilots))
        )


def _displaced_slots(
    keys: np.ndarray, pilots: np.ndarray, num_slots: int
) -> np.ndarray:
    return (mix64(keys ^ mix64(pilots.astype(np.uint64))) % num_slots).astype(np.intp)
