"""Words of many texts found and hashed at once in the flat bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = [_powers(_BASE, SLICE_BYTES + 1), _powers(_BASE_INVERSE, SLICE_BYTES + 1)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts: ``hashes`` of all words, ``starts``/``ends`` in ``data``, and the
    first word of each text in ``bounds`` (one more entry than texts)."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each begins; null is empty."""
    flat = texts.cast(pa.large_binary())
    if flat.null_count:
        flat = flat.fill_null(b"")
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(flat) + 1, np.int64)
    data = np.frombuffer(flat.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``SLICE_BYTES`` each, with the index of their first text."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end


def find_words(texts: pa.Array, letters: np.ndarray = _IS_WORD) -> Words:
    """Maximal runs of ``letters`` (a flag per byte value; all but blank and 0x09-0x0D), hashed with A-Z folded to a-z."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = letters[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[edges[edges > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    powers, inverse = _POWERS if len(data) <= SLICE_BYTES else (_powers(_BASE, len(data) + 1), _powers(_BASE_INVERSE, len(data) + 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for each run of words ``first`` to ``last`` (exclusive), whatever its length."""
    n = len(hashes) + 1
    powers, inverse = _POWERS if n <= SLICE_BYTES else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))
    sums = np.zeros(n, np.uint64)
    np.cumsum(hashes * powers[: n - 1], out=sums[1:])
    return mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``size`` words, sorted; all its words as one run if it has fewer."""
    counts = np.diff(words.bounds)
    runs = np.maximum(counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(runs)
    first = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.bounds[:-1] - (ends - runs), runs)
    last = np.minimum(first + size, np.repeat(words.bounds[1:], runs))
    hashes = run_hashes(words.hashes, first, last)
    for begin, end in zip(ends - runs, ends):
        yield np.unique(hashes[begin:end])
