"""A cuckoo filter in numpy: approximate set membership with deletion, for 64-bit keys."""

from __future__ import annotations

import io

import numpy as np

SLOTS = 4
ROUNDS = 200


class CuckooFilter:
    """Answers "surely absent" or "maybe present" for keys that can be added and removed again.

    Each key leaves a 16-bit mark in one of two buckets. A key whose buckets stay full after
    ROUNDS displacements leaves its mark in an overflow list that every lookup also reads, so the
    filter never forgets a key. Add each key once and remove only keys that were added.
    """

    def __init__(self, capacity: int):
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.8))))
        self.table = np.zeros((buckets, SLOTS), np.uint16)
        self.overflow = np.zeros((0, 2), np.int64)  # mark, smaller bucket

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        marks = (mixed >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        return marks, ((mixed >> np.uint64(8)) % np.uint64(len(self.table))).astype(np.int64)

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (marks.astype(np.int64) * 0x5BD1E995 % len(self.table))

    def add(self, keys: np.ndarray) -> None:
        marks, buckets = self._places(keys)
        for turn in range(ROUNDS):
            for _ in range(2):
                for slot in range(SLOTS):
                    free = np.flatnonzero(self.table[buckets, slot] == 0)
                    free = free[np.unique(buckets[free], return_index=True)[1]]
                    self.table[buckets[free], slot] = marks[free]
                    left = np.ones(len(marks), bool)
                    left[free] = False
                    marks, buckets = marks[left], buckets[left]
                buckets = self._other(marks, buckets)
            if not len(marks):
                return
            # Each full bucket gives up one mark, which moves on to its other bucket.
            swap, slot = np.unique(buckets, return_index=True)[1], turn % SLOTS
            out = self.table[buckets[swap], slot].copy()
            self.table[buckets[swap], slot] = marks[swap]
            marks[swap] = out
            buckets[swap] = self._other(out, buckets[swap])
        self.overflow = np.concatenate([self.overflow, self._overflow_rows(marks, buckets)])

    def _overflow_rows(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return np.stack([marks.astype(np.int64), np.minimum(buckets, self._other(marks, buckets))], 1)

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been added; ``False`` is certain."""
        marks, buckets = self._places(keys)
        found = (self.table[buckets] == marks[:, None]).any(1)
        found |= (self.table[self._other(marks, buckets)] == marks[:, None]).any(1)
        if len(self.overflow):
            rows = self._overflow_rows(marks, buckets)
            found |= np.isin(rows @ [1 << 40, 1], self.overflow @ [1 << 40, 1])
        return found

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before."""
        for mark, bucket in zip(*self._places(keys)):
            for place in (bucket, self._other(mark[None], bucket[None])[0]):
                slot = np.flatnonzero(self.table[place] == mark)
                if len(slot):
                    self.table[place, slot[0]] = 0
                    break
            else:
                row = self._overflow_rows(mark[None], bucket[None])[0]
                held = np.flatnonzero((self.overflow == row).all(1))[:1]
                self.overflow = np.delete(self.overflow, held, axis=0)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, table=self.table, overflow=self.overflow)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        held = cls(0)
        with np.load(io.BytesIO(data)) as arrays:
            held.table, held.overflow = arrays["table"], arrays["overflow"]
        return held
