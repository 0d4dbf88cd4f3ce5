"""A cuckoo filter (Fan et al., 2014) over the digests in one index shard."""

from array import array
from collections.abc import Collection

BUCKET_SLOTS = 4
MAX_KICKS = 500
MIN_BUCKETS = 8


class CuckooFilter:
    """A set of 16-bit fingerprints with no false negatives and about 1 in 10,000 false positives.

    Each fingerprint is stored in one of two buckets, and either bucket can be derived from the
    other and the fingerprint. The first four bytes of a digest determine its shard, so they are not
    used here.
    """

    def __init__(self, serialized: bytes):
        self._slots = array("H", serialized)
        self.buckets = len(self._slots) // BUCKET_SLOTS

    @classmethod
    def holding(
        cls, digests: Collection[bytes], num_buckets: int = MIN_BUCKETS
    ) -> "CuckooFilter":
        """Build a filter from digests, doubling ``num_buckets`` (a power of two) until they fit."""
        while True:
            candidate = cls(bytes(2 * BUCKET_SLOTS * num_buckets))
            if all(map(candidate.add, digests)):
                return candidate
            num_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._home(digest)
        return (
            self._find(fingerprint, bucket, self._alternative(fingerprint, bucket))
            is not None
        )

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow, which drops a fingerprint and requires a rebuild."""
        fingerprint, bucket = self._home(digest)
        for kick in range(MAX_KICKS):
            free_slot = self._find(0, bucket, self._alternative(fingerprint, bucket))
            if free_slot is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = bucket * BUCKET_SLOTS + (fingerprint + kick) % BUCKET_SLOTS
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
            bucket = self._alternative(fingerprint, bucket)
        return False

    def remove(self, digest: bytes) -> None:
        """Delete a digest that is known to have been inserted."""
        fingerprint, bucket = self._home(digest)
        self._slots[
            self._find(fingerprint, bucket, self._alternative(fingerprint, bucket))
        ] = 0

    def _home(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[4:6]) or 1,
            int.from_bytes(digest[6:12]) % self.buckets,
        )

    def _alternative(self, fingerprint: int, bucket: int) -> int:
        return bucket ^ ((fingerprint * 0x9E3779B97F4A7C15 >> 32 | 1) % self.buckets)

    def _find(self, fingerprint: int, *buckets: int) -> int | None:
        for bucket in buckets:
            slots = self._slots[bucket * BUCKET_SLOTS : (bucket + 1) * BUCKET_SLOTS]
            if fingerprint in slots:
                return bucket * BUCKET_SLOTS + slots.index(fingerprint)
        return None
