"""Minimal perfect hashing: every known 64-bit key gets a slot of its own, from 0 on without gaps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .words import mix

_WORD = np.uint64(64)


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)


@dataclass
class PerfectHash:
    """Keys that share their place with another on one level are placed again on the next.

    ``bits`` marks the places of all levels that hold one key, ``before`` counts the marks before each
    64 of them, and ``keys`` holds the key of each slot, which tells known keys from others.
    """

    sizes: list[int]
    bits: np.ndarray
    before: np.ndarray
    keys: np.ndarray

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        """A hash of distinct ``keys``."""
        sizes, marks, left = [], [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = _place(left, len(sizes), size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            marks.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[place]]
        bits = np.concatenate([np.zeros(0, np.uint64), *marks])
        counts = np.cumsum(np.bitwise_count(bits), dtype=np.uint32)
        made = PerfectHash(sizes, bits, np.concatenate([[np.uint32(0)], counts])[:-1] if len(bits) else counts, np.zeros(len(keys), np.uint64))
        made.keys[made._slots(keys)] = keys
        return made

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each known key; others get that of some known key, or -1."""
        slots, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = _place(keys[left], level, size) + np.uint64(start)
            word, bit = place // _WORD, place % _WORD
            here = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            lower = self.bits[word[here]] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            slots[left[here]] = self.before[word[here]] + np.bitwise_count(lower)
            left, start = left[~here], start + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not known."""
        slots = self._slots(keys)
        if len(self.keys):
            slots[self.keys[slots] != keys] = -1
        return slots
