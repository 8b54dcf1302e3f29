"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014), used as one shard of the duplicate-line index."""

import numpy as np

from playframe.llm.arrays import mix64

NUM_BUCKETS = 4_096
SLOTS_PER_BUCKET = 4
_MAX_KICKS = 250


def _get_alternate_bucket(
    bucket: np.ndarray | int, fingerprint: np.ndarray | int
) -> np.ndarray | int:
    """Return a fingerprint's other bucket. The mapping is symmetric, so relocation does not need the original key."""
    return bucket ^ (1 + fingerprint * 40_507 % (NUM_BUCKETS - 1))


def _compute_fingerprints_and_buckets(
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's nonzero 16-bit fingerprint and its two candidate buckets."""
    hashes = (mix64(keys.astype(np.uint64)) >> 1).astype(np.int64)
    fingerprints = 1 + hashes // NUM_BUCKETS % 0xFFFF
    primary = hashes % NUM_BUCKETS
    return fingerprints, primary, _get_alternate_bucket(primary, fingerprints)


class CuckooFilter:
    """A probabilistic set of 64-bit keys with no false negatives and a false positive rate of about 1 in 10,000.

    When an insert exceeds the eviction limit, every bucket gains more slots, so inserts never fail.
    """

    def __init__(self, serialized: bytes = bytes(2 * NUM_BUCKETS * SLOTS_PER_BUCKET)):
        self._slots = np.frombuffer(serialized, "<u2").reshape(NUM_BUCKETS, -1).copy()

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, primary, alternate = _compute_fingerprints_and_buckets(keys)
        probes = fingerprints.astype(np.uint16)[:, None]
        return (
            (self._slots[primary] == probes) | (self._slots[alternate] == probes)
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys, which must not already be members."""
        rng = np.random.default_rng(0)
        for fingerprint, bucket, alternate in zip(
            *(array.tolist() for array in _compute_fingerprints_and_buckets(keys))
        ):
            if self._swap(alternate, 0, fingerprint):
                continue
            kicks = 0
            while not self._swap(bucket, 0, fingerprint):
                if (kicks := kicks + 1) > _MAX_KICKS:
                    self._slots = np.pad(self._slots, ((0, 0), (0, SLOTS_PER_BUCKET)))
                    continue
                slot = rng.integers(self._slots.shape[1])
                fingerprint, self._slots[bucket, slot] = (
                    int(self._slots[bucket, slot]),
                    fingerprint,
                )
                bucket = _get_alternate_bucket(bucket, fingerprint)

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys known to be members. Deleting a non-member could remove another key's fingerprint."""
        for fingerprint, primary, alternate in zip(
            *(array.tolist() for array in _compute_fingerprints_and_buckets(keys))
        ):
            if not (
                self._swap(primary, fingerprint, 0)
                or self._swap(alternate, fingerprint, 0)
            ):
                raise KeyError("The filter does not hold the key that is to be deleted")

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        slots = self._slots[bucket].tolist()
        if old in slots:
            self._slots[bucket, slots.index(old)] = new
        return old in slots
