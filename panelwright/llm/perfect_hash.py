"""A minimal perfect hash over byte strings, using the hash-and-displace algorithm (Belazzougui et al. 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_UINT64_MASK = 2**64 - 1


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1, so that a lookup takes one probe and one comparison.

    Keys are hashed into buckets. Largest first, each bucket is assigned a pilot that maps all its keys to free slots.
    A single-key bucket is assigned a free slot directly, encoded as a negative pilot.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        size = len(keys)
        hashes = list(map(xxh3_64_intdigest, keys))
        if not keys or len(set(hashes)) < size:
            raise ValueError("A perfect hash needs distinct keys, and at least one.")
        buckets: dict[int, list[int]] = {}
        for index, key_hash in enumerate(hashes):
            buckets.setdefault(key_hash % size, []).append(index)
        self._pilots = np.zeros(size, np.int64)
        self._index_at = np.zeros(size, np.int64)
        free_slots = set(range(size))
        for bucket, key_indices in sorted(
            buckets.items(), key=lambda entry: -len(entry[1])
        ):
            if len(key_indices) == 1:
                slots = [free_slots.pop()]
                pilot = ~slots[0]
            else:
                for pilot in count():
                    slots = [
                        _displace_hash(hashes[key_index], pilot) % size
                        for key_index in key_indices
                    ]
                    if len(free_slots.intersection(slots)) == len(key_indices):
                        break
                free_slots.difference_update(slots)
            self._pilots[bucket] = pilot
            self._index_at[slots] = key_indices
        self._key_at = pa.array(keys, pa.binary()).take(self._index_at)

    def find(self, candidates: Sequence[bytes]) -> np.ndarray:
        """Return each candidate's index in the original keys, or -1 if it is not found."""
        size = len(self._pilots)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, candidates), np.uint64, len(candidates)
        )
        pilots = self._pilots[hashes % size]
        slots = np.where(
            pilots < 0,
            ~pilots,
            (_displace_hash(hashes, pilots.astype(np.uint64)) % size).astype(np.int64),
        )
        is_key = pc.equal(self._key_at.take(slots), pa.array(candidates, pa.binary()))
        return np.where(
            is_key.to_numpy(zero_copy_only=False), self._index_at[slots], -1
        )


def _displace_hash(
    key_hash: int | np.ndarray, pilot: int | np.ndarray
) -> int | np.ndarray:
    """Mix a hash with a pilot, giving identical results for Python integers and uint64 arrays."""
    return (
        ((key_hash ^ (pilot * _HASH_MULTIPLIER)) * _HASH_MULTIPLIER) & _UINT64_MASK
    ) >> 32
